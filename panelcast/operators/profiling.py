"""Descriptive statistics for the sales data, the panel and the stored tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    date_sub,
    explode,
    format_string,
    greatest,
    inline,
    isnull,
    lit,
    next_day,
    posexplode_outer,
    sequence,
    size,
    struct,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    unix_date,
    weekofyear,
    when,
    xxhash64,
    year,
)

from panelcast.columns import SERIES_KEYS
from panelcast.functions.dates import is_before, peak_season_name
from panelcast.operators.history import observations

# Sketches with 2^14 entries are exact up to that cardinality and have a standard error under 1% above it.
SKETCH_SIZE_LOG2 = 14


def build_sales_report(observations_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute row count, mean sales and date range overall, per split, per holiday flag and per week of each year.

    Rows are pre-aggregated by date and holiday flag before being exploded into the four sections.
    """

    def build_section(name: str, label: Column, peak: Column | None = None) -> Column:
        return struct(
            lit(name).alias("section"),
            label.alias("label"),
            lit(peak).cast("string").alias("peak"),
        )

    week_label = format_string("%04d-W%02d", year("week_date"), weekofyear("week_date"))
    sections = array(
        build_section("all", lit("all")),
        build_section("split", when(is_before(cutoff), "train").otherwise("valid")),
        build_section(
            "holiday", when(col("is_holiday"), "holiday").otherwise("regular")
        ),
        build_section("season", week_label, peak_season_name("week_date")),
    )
    return (
        observations_df.groupBy("week_date", "is_holiday")
        .agg(F.count("*").alias("n_rows"), F.sum("weekly_sales").alias("total"))
        .select("*", inline(sections))
        .groupBy("section", "label", "peak")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("total") / F.sum("n_rows")).alias("mean_sales"),
            F.min("week_date").alias("first_date"),
            F.max("week_date").alias("last_date"),
        )
        .select(
            "section",
            "label",
            "n_rows",
            "mean_sales",
            "first_date",
            "last_date",
            "peak",
        )
    )


def compute_holiday_lift(sales: DataFrame, group_col: str) -> DataFrame:
    """Compute mean holiday and regular-week sales per group, and their ratio where the regular mean is positive."""
    is_holiday = col("is_holiday")
    means_df = (
        observations(sales)
        .groupBy(group_col)
        .agg(
            count_if(is_holiday).alias("n_holiday"),
            count_if(~is_holiday).alias("n_regular"),
            avg(when(is_holiday, col("weekly_sales"))).alias("holiday_mean"),
            avg(when(~is_holiday, col("weekly_sales"))).alias("regular_mean"),
        )
    )
    regular_mean = col("regular_mean")
    return means_df.withColumn(
        "lift", when(regular_mean > 0, col("holiday_mean") / regular_mean)
    )


def compute_panel_totals(summary_df: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate ``summarise_series`` output into a single row of panel totals.

    ``horizon`` counts the distinct panel dates on or after the cutoff. Series are pre-aggregated by their first and
    last validation Friday, so the number of rows to explode is bounded by the calendar, not the number of series.
    """
    in_panel = col("n_weeks") > 0
    counts = {
        "n_series": in_panel.cast("bigint"),
        "n_new_series": (in_panel & (col("n_train") == 0)).cast("bigint"),
        "n_train": col("n_train"),
        "n_valid": col("n_weeks") - col("n_train"),
        "n_filled": col("n_weeks") - col("n_recorded"),
        "n_observed_valid": col("n_valid"),
    }
    validation_start = greatest(
        "first_date", next_day(date_sub(lit(str(cutoff)), 1), "Fri")
    )
    date_ranges_df = summary_df.groupBy(
        validation_start.alias("start"), "final_date"
    ).agg(*[F.sum(count).alias(name) for name, count in counts.items()])
    start = unix_date("start")
    end = unix_date("final_date")
    validation_days = when(start <= end, sequence(start, end, lit(7)))
    is_first_row = coalesce("place", lit(0)) == 0
    return date_ranges_df.select(
        "*", posexplode_outer(validation_days).alias("place", "day")
    ).agg(
        *[
            coalesce(F.sum(when(is_first_row, col(name))), lit(0)).alias(name)
            for name in counts
        ],
        size(collect_set("day")).cast("bigint").alias("horizon"),
    )


def estimate_active_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct counts of active series and stores per month, per year and overall.

    Sketches are built once per month and then merged for the longer periods. A theta sketch retains the smallest
    hashes of its input, so it is unaffected by duplicates and row order.
    """
    monthly_sketches_df = (
        sales.filter(col("weekly_sales").isNotNull())
        .groupBy(trunc("week_date", "month").alias("month"))
        .agg(
            F.min("week_date").alias("first_date"),
            F.max("week_date").alias("last_date"),
            theta_sketch_agg(xxhash64(*SERIES_KEYS), SKETCH_SIZE_LOG2).alias("series"),
            theta_sketch_agg("store", SKETCH_SIZE_LOG2).alias("stores"),
        )
    )
    month = col("month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))

    def estimate_distinct(sketch_col: str) -> Column:
        return F.round(
            theta_sketch_estimate(theta_union_agg(sketch_col, SKETCH_SIZE_LOG2))
        ).cast("bigint")

    return (
        monthly_sketches_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            estimate_distinct("series").alias("n_series"),
            estimate_distinct("stores").alias("n_stores"),
        )
    )


def profile_table_by_store(table_name: str, df: DataFrame) -> DataFrame:
    """Compute row count, null count and date range per store, for checking that a copy of the table is complete."""
    week_date = (
        col("week_date") if "week_date" in df.columns else lit(None).cast("date")
    )
    return df.groupBy(lit(table_name).alias("table_name"), "store").agg(
        F.count("*").alias("n_rows"),
        F.sum(sum(isnull(name).cast("int") for name in df.columns)).alias("n_nulls"),
        F.min(week_date).alias("first_date"),
        F.max(week_date).alias("last_date"),
    )
