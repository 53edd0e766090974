"""Skew-resistant left joins for data with hot keys.

The rows of a hot key are salted, and the matching lookup row is replicated for each salt. Both sides then feed the
join directly from a shuffle, which also lets adaptive query execution (AQE) split partitions that remain skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

NUM_SALTS = 64


def salt_column(*columns: Column | str) -> Column:
    """Return a deterministic salt based on row content, so a recomputed task sends the row to the same partition."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int")


def used_salts_bitmap(salt: Column) -> Column:
    """Aggregate the salts used by a key's rows into a bitmap column named ``lanes``."""
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), salt)).alias(
        "lanes"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt: Column,
    how: str = "left",
) -> DataFrame:
    """Perform a salted join. If ``lookup_df`` has a ``lanes`` bitmap, replicate its rows for those salts only."""
    replicated_df = lookup_df.withColumn(
        "lane", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    if "lanes" in lookup_df.columns:
        replicated_df = replicated_df.filter(getbit("lanes", "lane") == 1).drop("lanes")
    else:
        # Spark's size estimate ignores the replication, so prevent a broadcast. A shuffle hash join holds only one
        # lookup partition per task and streams the other side; a sort-merge join would buffer and sort all its rows.
        replicated_df = replicated_df.hint("shuffle_hash")
    return (
        df.withColumn("lane", salt)
        .join(replicated_df, [*join_keys, "lane"], how)
        .drop("lane")
    )


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, join_keys: list[str], spread_by: list[str]
) -> DataFrame:
    """Left join a much smaller table with unique keys. Broadcast it if it fits, otherwise salt by ``spread_by``."""
    if fits_broadcast(dimension_df):
        return df.join(broadcast(dimension_df), join_keys, "left")
    return salted_join(df, dimension_df, join_keys, salt_column(*spread_by))


def join_store_weeks(df: DataFrame, store_weeks_df: DataFrame) -> DataFrame:
    """Left join a table with one row per store and week.

    The join key uses epoch days instead of dates. With the raw columns, Spark would reuse the partitioning from
    deduplicating ``store_weeks_df``, which would prevent AQE from splitting the skewed partitions of a hot store.
    """
    epoch_day = unix_date("week_date")
    lookup_df = store_weeks_df.withColumn("day_no", epoch_day).drop("week_date")
    return (
        df.withColumn("day_no", epoch_day)
        .join(lookup_df, ["store", "day_no"], "left")
        .drop("day_no")
    )
