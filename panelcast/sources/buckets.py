"""Read and write bucketed, sorted Spark tables, storing the bucket spec alongside the data.

Spark keeps bucketing metadata in its catalog, which may not persist across sessions. The spec is therefore also
written to a sidecar file so later sessions can re-register the table. Other readers see a plain Parquet directory.
"""

import hashlib
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from panelcast.sources.folders import Folder

LAYOUT_FILE = "_buckets.json"
BUCKET_BYTES = 128 << 20


def estimate_bucket_count(df: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Estimate a bucket count: one per ``bucket_bytes`` of source data, but enough to use the session's cores.

    Leaf relation sizes are summed because Spark's join estimate would multiply them. If any size is unknown, the
    shuffle partition count is used instead. That count also caps the contribution of a cached relation or
    micro-batch, whose size may itself be an inflated join estimate.
    """
    spark = df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_partitions = sql_conf.defaultNumShufflePartitions()
    n_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        size = int(leaf.stats().sizeInBytes())
        is_estimate = leaf.nodeName() in ("InMemoryRelation", "LogicalRDD")
        n_bytes += min(size, n_partitions * bucket_bytes) if is_estimate else size
    n_buckets = (
        math.ceil(n_bytes / bucket_bytes)
        if n_bytes < sql_conf.defaultSizeInBytes()
        else n_partitions
    )
    return min(
        max(n_buckets, min(n_partitions, spark.sparkContext.defaultParallelism)),
        sql_conf.bucketingMaxBuckets(),
    )


def write_bucketed(
    df: DataFrame, folder: Folder, bucket_by: list[str], sort_by: list[str]
) -> None:
    """Write a bucketed, sorted table to a new directory, choosing the bucket count from the estimated data size."""
    n_buckets = estimate_bucket_count(df)
    # Rebalance by bucket ID so each task gets whole buckets and writes few files. AQE still splits skewed buckets.
    rebalanced_df = df.withColumn(
        "bucket_no", pmod(F.hash(*bucket_by), lit(n_buckets))
    ).hint("rebalance", "bucket_no")
    writer = (
        rebalanced_df.drop("bucket_no")
        .write.bucketBy(n_buckets, bucket_by)
        .sortBy(sort_by)
    )
    writer.saveAsTable(_table_name(folder), "parquet", path=folder.uri)
    folder.write_json(
        LAYOUT_FILE,
        {"n_buckets": n_buckets, "bucket_by": bucket_by, "sort_by": sort_by},
    )


def is_bucketed(folder: Folder) -> bool:
    return folder.is_folder() and folder.has(LAYOUT_FILE)


def read_bucketed(folder: Folder, schema: str) -> DataFrame:
    """Register and read a bucketed table so that aggregations and joins on the bucket columns avoid a shuffle."""
    bucket_spec = folder.read_json(LAYOUT_FILE)
    table_name = _table_name(folder)
    location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    folder.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet LOCATION '{location}'
        CLUSTERED BY ({", ".join(bucket_spec["bucket_by"])}) SORTED BY ({", ".join(bucket_spec["sort_by"])})
        INTO {bucket_spec["n_buckets"]} BUCKETS"""
    )
    return folder.spark.table(table_name)


def _table_name(folder: Folder) -> str:
    return f"panelcast_{hashlib.sha256(folder.uri.encode()).hexdigest()[:24]}"
