"""Operators that apply late-arriving rows and corrections to the sales history and track downstream changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, lit, struct, when

from panelcast.columns import SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.operators.history import deduplicate_sales

VALUE_COLUMNS = ["weekly_sales", "is_holiday"]
PRECEDENCE_COLUMNS = ["received_at", "update_id"]
TRACKED_COLUMNS = [*SERIES_WEEK_KEYS, *VALUE_COLUMNS, "update_id", "received_at"]


def to_tracked_history(sales: DataFrame) -> DataFrame:
    """Deduplicate the sales by key and add null columns for tracking the last update applied to each row."""
    return deduplicate_sales(sales).select(
        *SERIES_WEEK_KEYS,
        *VALUE_COLUMNS,
        lit(None).cast("bigint").alias("update_id"),
        lit(None).cast("timestamp_ltz").alias("received_at"),
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the most recently received update per series and week, breaking ties by highest ``update_id``."""
    latest = F.max(struct(*PRECEDENCE_COLUMNS, *VALUE_COLUMNS)).alias("winner")
    return (
        updates.groupBy(SERIES_WEEK_KEYS)
        .agg(latest)
        .select(*SERIES_WEEK_KEYS, "winner.*")
        .select(TRACKED_COLUMNS)
    )


def get_superseding_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update per key, unless the tracked history already has that update or a newer one."""
    applied = history.filter(col("update_id").isNotNull()).select(
        *SERIES_WEEK_KEYS, struct(*PRECEDENCE_COLUMNS).alias("applied")
    )
    return (
        get_latest_updates(updates)
        .join(applied, SERIES_WEEK_KEYS, "left")
        .filter(
            col("applied").isNull() | (struct(*PRECEDENCE_COLUMNS) > col("applied"))
        )
        .drop("applied")
    )


def rows_near_updates(observed: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the latest updates (one per key) and the observations immediately before and after them.

    Each update and the row after it are flagged ``affected``. Preceding rows provide the baseline for their deltas.
    """
    base_rows = observed.select(
        *SERIES_WEEK_KEYS, *VALUE_COLUMNS, lit(False).alias("is_update")
    )
    timeline = base_rows.union(
        latest_updates.select(*SERIES_WEEK_KEYS, *VALUE_COLUMNS, lit(True))
    )
    series_window = Window.partitionBy(SERIES_KEYS).orderBy("week_date", "is_update")
    is_affected = col("is_update") | lag("is_update", default=False).over(series_window)
    return (
        timeline.withColumn(
            "replaced",
            lead("week_date").over(series_window).eqNullSafe(col("week_date")),
        )
        .filter(~col("replaced"))
        .withColumns(
            {
                "affected": is_affected,
                "precedes_update": lead("is_update").over(series_window),
            }
        )
        .filter(col("affected") | col("precedes_update"))
        .select(*SERIES_WEEK_KEYS, *VALUE_COLUMNS, "affected")
    )


def diff_by_key(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return changed keys with their new values and an ``outcome`` of ``inserted``, ``updated`` or ``deleted``."""
    values = struct(*[name for name in new.columns if name not in keys])
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), keys, "full"
    )
    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *keys, outcome.alias("outcome"), "new.*"
    )
