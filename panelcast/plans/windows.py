"""Jobs that generate sliding windows from the training panel for sequence models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from panelcast.columns import SERIES_KEYS
from panelcast.defaults import CUTOFF, HORIZON, INPUT_WEEKS
from panelcast.operators import windows
from panelcast.operators.enrich import compute_index_medians, replicate_stores_by_block
from panelcast.operators.history import split_observation_arrays
from panelcast.operators.panel import (
    build_covariate_arrays,
    build_covariate_panel,
    build_panel_arrays,
)
from panelcast.operators.scaling import SalesScale
from panelcast.sources.sizing import repartition_by_size
from panelcast.sources.tables import Source, Tables

WINDOW_KEY = [*SERIES_KEYS, "origin"]


def sliding_windows(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    input_weeks: int = INPUT_WEEKS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build sliding windows of ``input_weeks`` inputs followed by ``horizon`` targets for each series."""
    windows_df = windows.build_full_windows(
        _load_training_arrays(spark, source, cutoff), input_weeks, horizon
    )
    return windows_df.select(*WINDOW_KEY, "inputs", "targets")


def padded_windows(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    input_weeks: int = INPUT_WEEKS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build left-padded windows with an input mask so that short series are included in training."""
    windows_df = windows.build_masked_windows(
        _load_training_arrays(spark, source, cutoff), input_weeks, horizon
    )
    return windows_df.select(*WINDOW_KEY, "inputs", "input_mask", "targets")


def decompose_windows(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    input_weeks: int = INPUT_WEEKS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Decompose each window's inputs into the trend and seasonal components used by the linear model."""
    windows_df = sliding_windows(
        spark, source, cutoff=cutoff, input_weeks=input_weeks, horizon=horizon
    )
    return windows.decompose_inputs(windows_df).select(*WINDOW_KEY, "trend", "seasonal")


def normalize_windows(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    input_weeks: int = INPUT_WEEKS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Scale each window by its inputs' median and median absolute deviation to make series comparable."""
    # Reverse the keys; otherwise Spark may eliminate this shuffle as redundant and then coalesce the partitions.
    arrays_df = repartition_by_size(
        _load_training_arrays(spark, source, cutoff), SERIES_KEYS[::-1]
    )
    windows_df = windows.build_full_windows(arrays_df, input_weeks, horizon)
    scaled_df = windows.normalise_windows(
        windows.sort_by_scale(windows.with_robust_scale(windows_df))
    )
    return scaled_df.select(*WINDOW_KEY, "center", "spread", "inputs", "targets")


def patch_windows(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    input_weeks: int = 104,
    horizon: int = HORIZON,
    patch_weeks: int = 8,
    stride: int = 4,
) -> DataFrame:
    """Standardise each window and split its inputs (two years by default) into overlapping patches."""
    windows_df = sliding_windows(
        spark, source, cutoff=cutoff, input_weeks=input_weeks, horizon=horizon
    )
    scaled_df = windows.normalise_windows(windows.with_standard_scale(windows_df))
    patched_df = windows.with_patches(scaled_df, input_weeks, patch_weeks, stride)
    return patched_df.select(*WINDOW_KEY, "center", "spread", "patches", "targets")


def covariate_windows(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    input_weeks: int = INPUT_WEEKS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build sliding windows that include the input weeks' covariates and the store type and size."""
    tables = Tables(spark, source)
    panel_df = build_covariate_panel(
        tables.sales,
        tables.features,
        compute_index_medians(tables.sales, tables.features),
    )
    arrays_df = build_covariate_arrays(
        panel_df, replicate_stores_by_block(tables.stores, tables.sales), cutoff
    )
    windows_df = windows.build_covariate_windows(arrays_df, input_weeks, horizon)
    return windows_df.select(
        *WINDOW_KEY, "inputs", "covariates", "type_code", "store_size", "targets"
    )


def context_tail(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    input_weeks: int = INPUT_WEEKS,
) -> DataFrame:
    """Build the linear model's scaled, padded context window for each series with validation rows."""
    sales_df = Tables(spark, source).sales
    context = SalesScale.fit(sales_df, cutoff).context("history", input_weeks)
    return (
        split_observation_arrays(sales_df, cutoff)
        .filter(size("actuals") > 0)
        .select(
            *SERIES_KEYS,
            size("history").cast("bigint").alias("n_history"),
            context.alias("context"),
        )
    )


def _load_training_arrays(
    spark: SparkSession, source: Source, cutoff: date
) -> DataFrame:
    return build_panel_arrays(Tables(spark, source).sales, cutoff)
