"""Global cumulative offsets without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from panelcast.session import checkpoint_dataframe, create_small_dataframe


def with_cumulative_offset(
    df: DataFrame, order_cols: list[str], size_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``size_col`` over all preceding rows, ordered by ``order_cols``, which must form a unique key.

    Rows are range-partitioned and summed within each partition; only one total per partition is collected and
    broadcast. Range bounds are sampled, so the partitioned data is checkpointed: recomputing it could change them.
    """
    ranged_df = checkpoint_dataframe(
        df.repartitionByRange(*order_cols).withColumn("range_no", spark_partition_id())
    )
    partition_totals = dict(
        sorted(ranged_df.groupBy("range_no").agg(F.sum(size_col)).collect())
    )
    offsets_df = create_small_dataframe(
        df.sparkSession,
        zip(
            partition_totals,
            accumulate(partition_totals.values(), initial=0),
            strict=False,
        ),
        "range_no int, range_start bigint",
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.join(broadcast(offsets_df), "range_no")
        .withColumn(
            output_col,
            col("range_start") + F.sum(size_col).over(running_window) - col(size_col),
        )
        .drop("range_no", "range_start")
    )
