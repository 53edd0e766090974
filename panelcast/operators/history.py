"""Extraction of observations (distinct rows with non-null sales) from the raw sales export.

Duplicates are always combined map-side, before any shuffle. A deduplicated series has at most one row per calendar
day regardless of store size, so it is safe to sort or collect into an array.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from panelcast.columns import SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.functions.dates import is_before, weeks_after, weeks_between
from panelcast.operators.copies import deduplicate_by_key
from panelcast.operators.joins import fits_broadcast

DEPTS_PER_BLOCK = 256
DEPT_BLOCK = f"coalesce(dept, 0) div {DEPTS_PER_BLOCK}"
WEEKS_PER_BITMAP = 60


def dept_block() -> Column:
    """Bucket a store's departments into blocks with a bounded number of series. Most stores fit in one block."""
    return expr(DEPT_BLOCK).alias("dept_block")


def series_window(df: DataFrame) -> WindowSpec:
    """Return a per-series window ordered by date. Includes the join key ``dept_block``, if any, to avoid a shuffle."""
    return Window.partitionBy(
        *SERIES_KEYS, *{"dept_block"}.intersection(df.columns)
    ).orderBy("week_date")


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Return one row per series and week, including rows with null sales."""
    return deduplicate_by_key(sales, SERIES_WEEK_KEYS)


def observations(sales: DataFrame) -> DataFrame:
    """Return observations partitioned by series and week, ready for joins on that key."""
    return deduplicate_sales(sales.filter(col("weekly_sales").isNotNull()))


def collect_observation_arrays(sales: DataFrame) -> DataFrame:
    """Collect each series' ``week_date``, ``weekly_sales`` and ``is_holiday`` into ``weeks``, sorted by date."""
    # Nulls are filtered out; coalesce only marks the field non-nullable so Spark can sort and copy it as a primitive.
    week = struct(
        "week_date",
        coalesce("weekly_sales", lit(0.0)).alias("weekly_sales"),
        "is_holiday",
    )
    non_null_sales = sales.filter(col("weekly_sales").isNotNull())
    return non_null_sales.groupBy(SERIES_KEYS).agg(
        sort_array(collect_set(week)).alias("weeks")
    )


def observations_by_series(sales: DataFrame) -> DataFrame:
    """Return observations partitioned by series, so per-series windows can reuse the deduplication shuffle."""
    return collect_observation_arrays(sales).select(*SERIES_KEYS, inline_outer("weeks"))


def bitmap_week_offset(day: Column | str) -> Column:
    """Return a date's week offset within its bitmap period, a fixed calendar span of ``WEEKS_PER_BITMAP`` weeks."""
    return pmod(floor(unix_date(day) / 7), lit(WEEKS_PER_BITMAP)).cast("int")


def bitmap_start_date(day: Column | str) -> Column:
    """Return the first date with the same bitmap period and weekday as ``day``."""
    return weeks_after(day, -bitmap_week_offset(day))


def count_distinct_weeks(day: Column | str) -> Column:
    """Count distinct dates in a group of rows that share a ``bitmap_start_date``. Null counts as a date."""
    return bit_count(bit_or(_bit_mask(zeroifnull(bitmap_week_offset(day)))))


def build_week_bitmaps(
    sales: DataFrame, *aggregates: Column, **conditions: Column
) -> DataFrame:
    """Aggregate observations map-side into bitmaps, with one row per series, weekday and bitmap period.

    Bit ``n`` of ``observed`` is set if there is an observation ``n`` weeks after ``origin``. Each of ``conditions``
    adds a similar bitmap of the matching observations. Extra ``aggregates`` must be insensitive to duplicates.
    """
    bitmaps = [
        bit_or(
            when(condition, _bit_mask(bitmap_week_offset("week_date"))).otherwise(0)
        ).alias(name)
        for name, condition in {"observed": lit(True), **conditions}.items()
    ]
    non_null_sales = sales.filter(col("weekly_sales").isNotNull())
    return non_null_sales.groupBy(
        *SERIES_KEYS, bitmap_start_date("week_date").alias("origin")
    ).agg(*bitmaps, *aggregates)


def count_observations_per_store_week(sales: DataFrame) -> DataFrame:
    """Return the observation ``count`` for each observed store and date. Only bitmaps and counts are shuffled."""
    exploded = build_week_bitmaps(sales).withColumn(
        "place", explode(sequence(lit(0), lit(WEEKS_PER_BITMAP - 1)))
    )
    observed = exploded.filter(getbit("observed", "place") == 1)
    return observed.groupBy(
        "store", weeks_after("origin", col("place")).alias("week_date")
    ).count()


def get_observed_weeks_since(sales: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Return each series' observed dates and holiday flags, starting at its last one on or before ``earliest``.

    A few earlier rows may be included. History is shuffled only as bitmaps, and only the required bits are exploded.
    """
    bitmaps = build_week_bitmaps(sales, holidays=col("is_holiday"))
    n_bits = least(
        greatest(weeks_between("origin", "earliest") + 1, lit(0)), lit(WEEKS_PER_BITMAP)
    )
    bits_through_earliest = col("observed") % _bit_mask(n_bits)
    first_bit, last_bit = (
        length(F.bin(bits)) - 1 for bits in (bits_through_earliest, "observed")
    )
    return (
        bitmaps.join(start_dates, SERIES_KEYS)
        .withColumn("place", explode(sequence(first_bit, last_bit)))
        .filter(getbit("observed", "place") == 1)
        .select(
            *SERIES_KEYS,
            weeks_after("origin", col("place")).alias("week_date"),
            (getbit("holidays", "place") == 1).alias("is_holiday"),
        )
    )


def temporal_split(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before the cutoff and those on or after it."""
    return df.filter(is_before(cutoff)), df.filter(~is_before(cutoff))


def actuals(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the observations on or after the cutoff, with sales renamed to ``y``, for scoring forecasts."""
    return observations(sales.filter(~is_before(cutoff))).withColumnRenamed(
        "weekly_sales", "y"
    )


def split_observation_arrays(sales: DataFrame, cutoff: date) -> DataFrame:
    """Split each series into ``history`` (sales before the cutoff, gaps unfilled) and ``actuals`` (remaining weeks)."""
    history_weeks = F.filter("weeks", lambda week: is_before(cutoff, week["week_date"]))
    holdout_weeks = F.filter(
        "weeks", lambda week: ~is_before(cutoff, week["week_date"])
    )
    return collect_observation_arrays(sales).select(
        *SERIES_KEYS,
        history_weeks["weekly_sales"].alias("history"),
        holdout_weeks.alias("actuals"),
    )


def filter_by_series(df: DataFrame, target_series: DataFrame) -> DataFrame:
    """Keep the rows whose series occurs in ``target_series``. ``df`` must already be deduplicated."""
    return df.join(
        target_series.select(SERIES_KEYS).distinct(), SERIES_KEYS, "left_semi"
    )


def get_observations_for_series(
    sales: DataFrame, target_series: DataFrame
) -> DataFrame:
    """Return the observations for the series in ``target_series``.

    A small key set is broadcast to filter during the scan. A large one needs a shuffle join, so deduplicate first.
    """
    series_keys = target_series.select(SERIES_KEYS).distinct()
    if fits_broadcast(series_keys):
        return observations_by_series(
            sales.join(broadcast(series_keys), SERIES_KEYS, "left_semi")
        )
    return filter_by_series(observations_by_series(sales), series_keys)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)
