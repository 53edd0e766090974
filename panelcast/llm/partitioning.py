"""Helpers for distributing work evenly across tasks, even when keys are skewed."""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Sequence]

# Groups are a few megabytes each, so a task sorts at most a few hundred megabytes.
GROUPS_PER_TASK = 64


def shuffle_partitions(df: DataFrame, n_groups: int = 0) -> int:
    """Return the session's shuffle partition count, increased if ``n_groups`` would overload that many tasks."""
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, math.ceil(n_groups / GROUPS_PER_TASK))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key, salting the join keys to handle skew in ``df``.

    Each key's rows are hashed into as many salt buckets as there are shuffle partitions, and its ``lookup`` row is
    replicated only to the buckets in use. ``df`` is read twice, so it should be cheap to read.
    """
    salted = df.withColumn("lane", pmod(xxhash64(salt_by), lit(shuffle_partitions(df))))
    replicated_lookup = salted.select(*keys, "lane").distinct().join(lookup, keys)
    return salted.join(replicated_lookup, [*keys, "lane"], how).drop("lane")


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
    n_groups: int = 0,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound group sizes; ``n_groups`` is an optional group count hint.

    Groups can cost far more to process than their size suggests, so an explicit repartition stops adaptive query
    execution from coalescing their partitions.
    """
    output_schema = arrow_schema(schema)
    groups = df.repartition(shuffle_partitions(df, n_groups), *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.table(func(group), output_schema), schema
    )


def rows_to_columns(rows: Sequence[tuple], names: Sequence[str]) -> Columns:
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}
