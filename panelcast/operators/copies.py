"""Row deduplication in bounded memory.

Spark's map-side aggregation keeps every key of a file split in a hash table, although nearly all keys are unique. Large
tables are instead deduplicated within each Arrow batch, then shuffled into a partition count based on the table size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelcast.sources.sizing import estimate_partition_count


def deduplicate_by_key(
    df: DataFrame, key_cols: list[str], dealt_by: list[str] | None = None
) -> DataFrame:
    """Deduplicate like ``dropDuplicates``. Large tables are partitioned by ``key_cols``, or its subset ``dealt_by``."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = (
                pa.table(batch)
                .select(key_cols)
                .append_column("place", pa.array(np.arange(len(batch))))
            )
            first_indices = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    if n_partitions := estimate_partition_count(df):
        df = df.mapInArrow(deduplicate_batches, df.schema).repartition(
            n_partitions, *(dealt_by or key_cols)
        )
    return df.dropDuplicates(key_cols)


def with_duplicate_counts(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Pre-aggregate identical rows into an ``n_copies`` count for grouping by ``key_cols``. Duplicates may remain."""
    columns = df.columns

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                [*columns, "n_copies"]
            ).to_batches()

    if n_partitions := estimate_partition_count(df):
        return df.mapInArrow(
            count_duplicates, StructType(list(df.schema)).add("n_copies", "long")
        ).repartition(n_partitions, *key_cols)
    return df.withColumn("n_copies", lit(1))
