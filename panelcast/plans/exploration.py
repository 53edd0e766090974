"""Jobs for exploratory analysis of the sales data before model training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode_outer, lit, map_from_arrays

from panelcast.columns import COVARIATES, SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.defaults import CUTOFF, PREVIEW_ROWS
from panelcast.functions.dates import is_before
from panelcast.operators.enrich import attach_covariates, join_sources
from panelcast.operators.history import observations
from panelcast.operators.profiling import (
    estimate_active_counts,
    compute_holiday_lift,
    build_sales_report,
)
from panelcast.operators.quality import compute_covariate_coverage
from panelcast.operators.quantiles import explode_percentiles, percentile_sketch
from panelcast.sources.tables import Source, Tables
from panelcast.sources.workspace import Workspace

QUARTILES = [25, 50, 75]


def explore_sales_report(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    output: str | None = None
) -> DataFrame:
    """Report counts, date ranges and mean sales: overall, per split, per holiday flag and per week.

    The first merged rows are written to ``merged_preview``. Both lookup tables are unique on their join keys, so the
    joins cannot change row counts and Spark eliminates them from the report's query plan.
    """
    tables = Tables(spark, source)
    Workspace(spark, output).write("merged_preview", _first_merged_rows(tables))
    merged = join_sources(
        observations(tables.sales),
        tables.stores.dropDuplicates(["store"]),
        tables.features,
    )
    return build_sales_report(merged, cutoff)


def holiday_lift_by_dept(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each department's sales lift in holiday weeks, which have the highest weight in the error metric."""
    return compute_holiday_lift(Tables(spark, source).sales, "dept")


def covariate_join_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the observations that would lack covariates in the tree models' input, by store and cause."""
    tables = Tables(spark, source)
    return compute_covariate_coverage(tables.sales, tables.stores, tables.features)


def approx_series_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate active series and store counts per month, per year and overall, without shuffling the sales."""
    return estimate_active_counts(Tables(spark, source).sales)


def approx_training_quantiles(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate the training quartiles of the sales and of every covariate in a single pass."""
    tables = Tables(spark, source)
    training = attach_covariates(
        observations(tables.sales.filter(is_before(cutoff))), tables.features
    )
    columns = ["weekly_sales", *COVARIATES]
    sketches = map_from_arrays(
        lit(columns), array(*[percentile_sketch(name, QUARTILES) for name in columns])
    )
    return (
        training.agg(sketches.alias("sketches"))
        .select(explode_outer("sketches").alias("column_name", "sketch"))
        .select("column_name", explode_percentiles(col("sketch"), QUARTILES))
    )


def _first_merged_rows(tables: Tables) -> DataFrame:
    """Return the first N merged rows. They fall in the first N series, whose keys are pushed down to every scan."""
    first_series = (
        tables.sales.dropna(subset="weekly_sales")
        .select(SERIES_KEYS)
        .distinct()
        .orderBy(SERIES_KEYS)
        .take(PREVIEW_ROWS)
    )
    store_filter, dept_filter = (
        col(name).isin([series[name] for series in first_series])
        for name in SERIES_KEYS
    )
    observed = observations(tables.sales.filter(store_filter & dept_filter))
    merged = join_sources(
        observed,
        tables.stores.filter(store_filter),
        tables.features.filter(store_filter),
    )
    return merged.orderBy(SERIES_WEEK_KEYS).limit(PREVIEW_ROWS)
