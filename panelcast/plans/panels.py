"""Jobs that build and profile the sequence models' input: a gap-filled weekly panel of all series."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from panelcast.columns import (
    ECONOMIC_INDICES,
    PAST_COVARIATES,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    STORE_ATTRIBUTES,
)
from panelcast.defaults import (
    CUTOFF,
    MIN_SARIMA_WEEKS,
    MIN_TREND_WEEKS,
    PREVIEW_ROWS,
    SEED,
)
from panelcast.functions.dates import calendar_columns, is_before, is_friday
from panelcast.functions.keys import series_id, type_code
from panelcast.functions.metrics import holiday_weight
from panelcast.operators import panel
from panelcast.operators.enrich import (
    attach_covariates,
    join_stores,
    fill_nulls,
    impute_covariates,
    compute_index_medians,
)
from panelcast.operators.history import (
    observations,
    get_observations_for_series,
    split_observation_arrays,
)
from panelcast.operators.horizon import generate_future_weeks
from panelcast.operators.ordering import with_cumulative_offset
from panelcast.operators.profiling import compute_panel_totals
from panelcast.operators.quality import find_store_violations
from panelcast.operators.scaling import SalesScale
from panelcast.session import cached, run_concurrently
from panelcast.sources.tables import Source, Tables
from panelcast.sources.workspace import Workspace


def enrich_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each observation with store attributes, imputed weekly covariates and calendar features.

    Economic indices are imputed with medians over all dates; ``training_median_fill`` excludes validation weeks.
    """
    tables = Tables(spark, source)
    medians = compute_index_medians(tables.sales, tables.features)
    imputed_df = impute_covariates(
        attach_covariates(observations(tables.sales), tables.features), medians
    )
    return (
        join_stores(imputed_df, tables.stores)
        .select(
            *SERIES_WEEK_KEYS,
            "weekly_sales",
            col("is_holiday").cast("int"),
            *STORE_ATTRIBUTES,
            *PAST_COVARIATES,
        )
        .withColumns(calendar_columns())
    )


def training_median_fill(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Impute missing CPI and unemployment values with their training medians and add missing-value flags."""
    tables = Tables(spark, source)
    flagged_df = attach_covariates(observations(tables.sales), tables.features).select(
        *SERIES_WEEK_KEYS,
        *ECONOMIC_INDICES,
        *[isnull(name).alias(f"{name}_missing") for name in ECONOMIC_INDICES],
    )
    return fill_nulls(
        flagged_df, compute_index_medians(tables.sales, tables.features, before=cutoff)
    )


def long_panel(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    fill_gaps: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Build a long-format panel of consecutive Fridays, with calendar features and forward-filled covariates.

    Writes the training and validation splits separately, quarantines rows excluded from the panel, and logs the
    series count and horizon. Store attributes are static; see ``series_static_features``. If ``fill_gaps`` is
    false, only observed Fridays are kept.
    """
    tables = Tables(spark, source)
    workspace = Workspace(spark, output)

    def write_panel() -> DataFrame:
        covariate_df = panel.build_covariate_panel(
            tables.sales,
            tables.features,
            compute_index_medians(tables.sales, tables.features),
        )
        panel_df = covariate_df.select(
            series_id().alias("unique_id"),
            *SERIES_WEEK_KEYS,
            "y",
            col("is_holiday").cast("int"),
            *[column.alias(name) for name, column in calendar_columns().items()],
            *PAST_COVARIATES,
            "is_observed",
            is_before(cutoff).alias("is_train"),
        )
        return workspace.write_split(
            "long_panel", panel_df if fill_gaps else panel_df.filter("is_observed")
        )

    write_quarantine = partial(
        workspace.write, "long_panel_quarantine", panel.find_excluded_rows(tables.sales)
    )
    output_df, _ = run_concurrently(spark, write_panel, write_quarantine)
    totals = output_df.agg(
        count_distinct(*SERIES_KEYS).alias("n_series"),
        count_distinct(when(~is_before(cutoff), col("week_date"))).alias("horizon"),
    ).first()
    workspace.log_run("long_panel", {"cutoff": cutoff}, metrics=totals.asDict())
    return output_df


def robust_scale_target(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Scale each observation by the training median and interquartile range, and include the inverse transform."""
    sales_df = Tables(spark, source).sales
    scaler = SalesScale.fit(sales_df, cutoff)
    scaled = scaler.scaled(col("weekly_sales"))
    columns = {
        **scaler.columns(),
        "scaled": scaled,
        "restored": scaler.restored(scaled),
    }
    return (
        observations(sales_df).withColumns(columns).select(*SERIES_WEEK_KEYS, *columns)
    )


def series_static_features(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Return each panel series' string ID, store type code and store size, with a status explaining any nulls.

    Stores with an invalid type are written, along with that type, to the ``invalid_store_types`` table.
    """
    tables = Tables(spark, source)
    Workspace(spark, output).write(
        "invalid_store_types",
        find_store_violations(tables.stores).select("store", "store_type"),
    )
    series_df = (
        tables.sales.filter(isnotnull("weekly_sales") & is_friday("week_date"))
        .select(SERIES_KEYS)
        .distinct()
    )
    status = when(type_code().isNull(), "bad_type").otherwise("ok")
    return join_stores(series_df, tables.stores.withColumn("status", status)).select(
        series_id().alias("unique_id"),
        *SERIES_KEYS,
        type_code().alias("type_code"),
        "store_size",
        coalesce("status", lit("unknown_store")).alias("status"),
    )


def observed_validation(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the validation rows and sample weights used to score all models, excluding gap-filled weeks."""
    arrays_df = split_observation_arrays(Tables(spark, source).sales, cutoff)
    actuals_df = arrays_df.select(
        *SERIES_KEYS, (F.size("history") > 0).alias("has_history"), "actuals"
    )
    return actuals_df.select("*", inline("actuals")).select(
        series_id().alias("unique_id"),
        *SERIES_WEEK_KEYS,
        col("weekly_sales").alias("y"),
        "is_holiday",
        holiday_weight().alias("sample_weight"),
        "has_history",
    )


def panel_profile(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return a one-row panel summary: series counts, training and validation row counts, filled gaps and horizon."""
    totals_df = compute_panel_totals(
        panel.summarise_series(Tables(spark, source).sales, cutoff), cutoff
    )
    return totals_df.select(
        "n_series",
        "n_new_series",
        "n_train",
        "n_valid",
        "n_filled",
        "horizon",
        "n_observed_valid",
    )


def future_calendar(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    horizon: int | None = None,
) -> DataFrame:
    """Generate the weeks following each series' training period, with calendar features.

    ``horizon`` defaults to the number of panel dates on or after the cutoff.
    """
    summary_df = panel.summarise_series(Tables(spark, source).sales, cutoff)
    n_steps = (
        compute_panel_totals(summary_df, cutoff).select("horizon").scalar()
        if horizon is None
        else horizon
    )
    future_df = generate_future_weeks(summary_df.filter(col("n_train") > 0), n_steps)
    return future_df.select(*SERIES_KEYS, "step", "week_date").withColumns(
        calendar_columns()
    )


def series_stats(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return training statistics per series: length, gap-filled week count, date range and maximum sales."""
    summary_df = panel.summarise_series(Tables(spark, source).sales, cutoff)
    return summary_df.filter(col("n_train") > 0).select(
        *SERIES_KEYS, "n_train", "n_filled", "first_date", "last_date", "max_y"
    )


def eligible_series(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the series eligible for the trend-seasonal model and flag those long enough for SARIMA."""
    summary_df = panel.summarise_series(Tables(spark, source).sales, cutoff)
    return panel.filter_eligible_series(summary_df, MIN_TREND_WEEKS).select(
        *SERIES_KEYS,
        "n_train",
        "n_valid",
        (col("n_train") >= MIN_SARIMA_WEEKS).alias("sarima_eligible"),
    )


def sample_series(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    size: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Return all panel rows for a deterministic sample of eligible series, for experimenting with slow models."""
    sales_df = Tables(spark, source).sales
    sample_df = panel.sample_series_by_hash(
        panel.filter_eligible_series(
            panel.summarise_series(sales_df, cutoff), MIN_TREND_WEEKS
        ),
        size,
        seed,
    )
    panel_df = panel.explode_panel_arrays(
        panel.build_panel_arrays(get_observations_for_series(sales_df, sample_df))
    )
    return panel_df.select(series_id().alias("unique_id"), *SERIES_WEEK_KEYS, "y")


def series_arrays(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Collect each series' training history into an array, for models that take a whole series as input."""
    arrays_df = panel.build_panel_arrays(Tables(spark, source).sales, cutoff)
    return arrays_df.select(*SERIES_KEYS, "first_date", "last_date", "history")


def series_gaps(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the ranges of consecutive missing weeks, which appear in the panel as zero-sales weeks."""
    return panel.find_gaps(Tables(spark, source).sales, cutoff)


def sorted_panel_export(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write the full panel sorted by string ID and date, with row numbers in lexicographic and numeric key order.

    Only the series are ranked; each row number is derived from the series offset plus the week index. The first
    rows are also written to ``sorted_panel_preview``.
    """
    workspace = Workspace(spark, output)
    with cached(panel.build_panel_arrays(Tables(spark, source).sales)) as arrays_df:
        offsets_df = arrays_df.select(
            series_id().alias("unique_id"), *SERIES_KEYS, "n_weeks"
        )
        offsets_df = with_cumulative_offset(
            offsets_df, SERIES_KEYS, "n_weeks", "numeric_offset"
        )
        offsets_df = with_cumulative_offset(
            offsets_df, ["unique_id"], "n_weeks", "text_offset"
        ).drop("n_weeks")
        sorted_df = panel.explode_panel_arrays(
            arrays_df.join(offsets_df, SERIES_KEYS).orderBy("text_offset")
        ).select(
            "unique_id",
            *SERIES_WEEK_KEYS,
            "y",
            (col("text_offset") + col("week_no") + 1).alias("text_position"),
            (col("numeric_offset") + col("week_no") + 1).alias("numeric_position"),
        )
        output_df = workspace.write("sorted_panel", sorted_df)
    preview_df = (
        output_df.filter(col("text_position") <= PREVIEW_ROWS)
        .orderBy("text_position")
        .limit(PREVIEW_ROWS)
    )
    workspace.write("sorted_panel_preview", preview_df)
    return output_df
