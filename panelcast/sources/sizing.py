"""Estimate partition counts from input file sizes.

Spark sizes tasks by compressed bytes. A sales row takes about 6 bytes on disk, but 100 in a hash table and 200 with its
covariates, so a default-sized task would hold gigabytes. Steps that buffer rows therefore request more partitions.
"""

import math

from pyspark.sql import DataFrame

TASK_BYTES_SETTING = "spark.panelcast.taskBytes"
DEFAULT_TASK_BYTES = 4 << 20
MAX_TASKS = 100_000


def estimate_partition_count(df: DataFrame) -> int | None:
    """A task per ``spark.panelcast.taskBytes`` of the rows' files; ``None`` while a task per core is enough.

    It is never below the session's shuffle partitions, to which a join would raise it. Tables of unknown size add none.
    """
    spark = df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = [leaves.apply(i) for i in range(leaves.size())]
    sizes = [
        node.relation().sizeInBytes()
        for node in leaf_nodes
        if node.nodeName() == "LogicalRelation"
    ]
    n_bytes = sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
    n_partitions = math.ceil(
        n_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return None
    return max(min(n_partitions, MAX_TASKS), sql_conf.defaultNumShufflePartitions())


def repartition_by_size(df: DataFrame, key: list[str]) -> DataFrame:
    """Repartition a large table by ``key`` using ``estimate_partition_count``. Return a small table unchanged."""
    n_partitions = estimate_partition_count(df)
    return df.repartition(n_partitions, *key) if n_partitions else df
