"""Jobs that evaluate external forecasts against actual sales and select the best forecasters and blends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.columns import SERIES_WEEK_KEYS
from panelcast.defaults import CUTOFF, LATE_CUTOFF
from panelcast.functions.metrics import absolute_error
from panelcast.operators import evaluation
from panelcast.operators.blending import (
    best_convex_blend,
    member_columns,
    weight_grid_scores,
)
from panelcast.operators.history import actuals
from panelcast.operators.quantiles import explode_percentiles, percentile_sketch
from panelcast.session import create_small_dataframe
from panelcast.sources.tables import Source, Tables

ERROR_PERCENTILES = [50, 90, 99]


def series_wmae(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the WMAE of raw forecasts per forecaster and series. A missing prediction makes that score null."""
    tables = Tables(spark, source)
    forecasts = evaluation.distinct_forecasts(tables.forecasts)
    return evaluation.series_scores(
        actuals(tables.sales, cutoff).join(forecasts, SERIES_WEEK_KEYS)
    )


def forecast_leaderboard(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Rank the forecasters on the validation rows that all of them predict, and report their coverage gaps."""
    tables = Tables(spark, source)
    return evaluation.leaderboard(tables.sales, tables.forecasts, cutoff)


def error_by_segment(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Report each forecaster's error and bias by store type, holiday flag and weeks ahead."""
    tables = Tables(spark, source)
    return evaluation.segment_errors(
        _load_evaluation_pairs(tables, cutoff), tables.stores, cutoff
    )


def worst_series(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF, top: int = 20
) -> DataFrame:
    """List the series that contribute most to each forecaster's error and should be investigated first."""
    return evaluation.largest_errors(
        _load_evaluation_pairs(Tables(spark, source), cutoff), top
    )


def best_forecaster_per_series(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    test_from: date = LATE_CUTOFF,
) -> DataFrame:
    """Select the best forecaster per series on the early validation weeks and evaluate it on the later ones."""
    return evaluation.series_champions(
        _load_evaluation_pairs(Tables(spark, source), cutoff), test_from
    )


def approx_error_quantiles(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate each forecaster's median and tail absolute errors, separately for holiday and regular weeks."""
    group_keys = ["forecaster", "is_holiday"]
    sketch = percentile_sketch(absolute_error(), ERROR_PERCENTILES).alias("sketch")
    sketches = (
        _load_evaluation_pairs(Tables(spark, source), cutoff)
        .groupBy(group_keys)
        .agg(sketch)
    )
    return sketches.select(
        *group_keys, explode_percentiles(col("sketch"), ERROR_PERCENTILES)
    )


def blend_weight_search(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    first: str = "alpha",
    second: str = "beta",
    intervals: int = 20,
) -> DataFrame:
    """Grid-search evenly spaced weights for a blend of two forecasters and flag the best."""
    predictions, columns = _load_member_predictions(
        Tables(spark, source), cutoff, [first, second]
    )
    return weight_grid_scores(predictions, *columns, intervals)


def optimal_blend_weights(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    members: Sequence[str] = ("alpha", "beta", "gamma"),
) -> DataFrame:
    """Find the convex blend weights that minimise WMAE on the rows that all members predict."""
    best = best_convex_blend(
        *_load_member_predictions(Tables(spark, source), cutoff, members)
    )
    weights_ddl = ", ".join(f"`{name}_weight` double" for name in members)
    return create_small_dataframe(
        spark,
        [(best.n_rows, *best.weights, best.wmae)],
        f"n_rows bigint, {weights_ddl}, wmae double",
    )


def best_trials(spark: SparkSession, source: Source) -> DataFrame:
    """Select the best run of each logged tuning experiment. Failed runs are counted but never selected."""
    return evaluation.best_runs(Tables(spark, source).read("trial_runs"))


def _load_evaluation_pairs(tables: Tables, cutoff: date) -> DataFrame:
    return evaluation.usable_pairs(tables.sales, tables.forecasts, cutoff)


def _load_member_predictions(
    tables: Tables, cutoff: date, members: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the validation rows that all members predict, and the names of their prediction columns."""
    columns = [f"member_{i}" for i in range(len(members))]
    forecasts = tables.forecasts.filter(col("forecaster").isin(list(members)))
    predictions = member_columns(
        forecasts, dict(zip(members, columns, strict=True))
    ).dropna(subset=columns)
    return actuals(tables.sales, cutoff).join(predictions, SERIES_WEEK_KEYS), columns
