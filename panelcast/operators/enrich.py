"""Row-preserving joins that add store attributes and weekly covariates to sales or request rows."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from panelcast.columns import COVARIATES, ECONOMIC_INDICES, MARKDOWNS, STORE_WEEK_KEYS
from panelcast.functions.dates import is_before
from panelcast.operators.history import (
    WEEKS_PER_BITMAP,
    dept_block,
    collect_observation_arrays,
    count_observations_per_store_week,
    bitmap_start_date,
    bitmap_week_offset,
)
from panelcast.operators.joins import fits_broadcast, join_store_weeks, join_dimension
from panelcast.operators.quantiles import exact_medians
from panelcast.sources.sizing import repartition_by_size


def join_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's attributes; an unknown store gets nulls.

    Given ``stores_by_block``, rows that are already dealt by store and ``dept_block`` stay where they are.
    """
    if "dept_block" in stores.columns:
        return rows.join(stores.hint("shuffle_hash"), ["store", "dept_block"], "left")
    return join_dimension(rows, stores, ["store"], spread_by=["dept"])


def replicate_stores_by_block(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Replicate each store for every ``dept_block`` in its sales, unless ``stores`` is small enough to broadcast."""
    return (
        stores
        if fits_broadcast(stores)
        else _distinct_store_blocks(sales).join(stores, "store")
    )


def attach_covariates(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Join covariates on store and week, keeping the holiday flag from ``rows``."""
    return join_store_weeks(
        rows, features.drop("is_holiday").dropDuplicates(STORE_WEEK_KEYS)
    )


def attach_agreeing_covariates(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Join covariates on store, week and holiday flag; rows with a mismatched flag get nulls."""
    return rows.join(
        features.dropDuplicates(STORE_WEEK_KEYS),
        [*STORE_WEEK_KEYS, "is_holiday"],
        "left",
    )


def join_store_records(
    sales: DataFrame, features: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Join each observation to its store's record, in which ``lookup_covariates`` can look up any week.

    Sales are shuffled by series and deduplicated into the ``weeks`` array; ``place`` is each output row's index in it.
    If covariates and stores can be broadcast, no other shuffle is needed. Otherwise, the arrays are shuffled again by
    store and ``dept_block``, and each store's record is replicated across its blocks to avoid hot keys.

    Large sales tables always get the second shuffle, so that each partition's exploded rows can be sorted in memory.
    """
    series = repartition_by_size(
        collect_observation_arrays(sales).select("*", dept_block()),
        ["store", "dept_block"],
    )
    per_store = [
        table for table in (stores, _build_store_records(features)) if table is not None
    ]
    if all(fits_broadcast(table) for table in (stores, features) if table is not None):
        joined = reduce(_join_by_store, map(broadcast, per_store), series)
    else:
        # Rescanning two key columns is cheaper than reading the shuffled arrays twice.
        per_block = reduce(_join_by_store, per_store, _distinct_store_blocks(sales))
        # Force a sort-merge join: Spark underestimates the size of arrays and might otherwise broadcast them.
        joined = series.join(per_block.hint("merge"), ["store", "dept_block"], "left")
    return joined.select("*", posexplode_outer("weeks").alias("place", "week")).select(
        "*", "week.*"
    )


def lookup_covariates(day: Column) -> Column:
    """Return the covariates and holiday flag for ``day`` from the store's record, or null if absent."""
    candidate = get("store_weeks", get("store_index", _week_slot_index(day)))
    return when(candidate["week_date"] == day, candidate)


def join_sources(sales: DataFrame, stores: DataFrame, features: DataFrame) -> DataFrame:
    return join_stores(attach_agreeing_covariates(sales, features), stores)


def compute_index_medians(
    sales: DataFrame, features: DataFrame, before: date | None = None
) -> dict[str, float | None]:
    """Compute the median price index and unemployment rate over all observations, or those ``before`` a date.

    Each store-week counts once per department, so observations are pre-aggregated and only the counts are joined.
    """
    counts = count_observations_per_store_week(
        sales if before is None else sales.filter(is_before(before))
    )
    store_weeks = counts.join(features.dropDuplicates(STORE_WEEK_KEYS), STORE_WEEK_KEYS)
    return exact_medians(store_weeks, ECONOMIC_INDICES, copies="count")


def fill_nulls(rows: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    return rows.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def impute_covariates(
    rows: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Impute missing covariates for the sequence models: 0 for markdowns, the median for economic indices.

    ``has_markdown`` is based on the sum of the markdowns, so a negative value can cancel a positive one.
    """
    imputed = fill_nulls(rows, {**dict.fromkeys(MARKDOWNS, 0.0), **medians})
    return imputed.withColumn(
        "has_markdown", (sum(map(col, MARKDOWNS)) > 0).cast("int")
    )


def _join_by_store(rows: DataFrame, per_store: DataFrame) -> DataFrame:
    return rows.join(per_store, "store", "left")


def _distinct_store_blocks(sales: DataFrame) -> DataFrame:
    return sales.select("store", dept_block()).distinct()


def _build_store_records(features: DataFrame) -> DataFrame:
    """Build each store's ``store_weeks`` array and an index mapping a date's slot to its only candidate entry.

    Only bitmap periods with covariates get slots, so an outlier date adds just one period to the index.
    """
    week = struct(
        bitmap_start_date("week_date").alias("origin"),
        "week_date",
        "is_holiday",
        *COVARIATES
    )

    def backfill_slots(slot: Column, position: Column) -> Column:
        return array_repeat(
            position, slot - coalesce(get("slots", position - 1), lit(-1))
        )

    return (
        features.groupBy("store")
        .agg(sort_array(collect_set(week)).alias("store_weeks"))
        .withColumn("store_origins", array_distinct("store_weeks.origin"))
        .withColumn("slots", transform("store_weeks.week_date", _week_slot_index))
        .withColumn("store_index", flatten(transform("slots", backfill_slots)))
        .drop("slots")
    )


def _week_slot_index(day: Column) -> Column:
    """Return a date's week index across the bitmap periods in ``store_origins``; negative if its period is absent."""
    period_index = (
        array_position("store_origins", bitmap_start_date(day)).cast("int") - 1
    )
    return period_index * WEEKS_PER_BITMAP + bitmap_week_offset(day)
