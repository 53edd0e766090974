"""Per-series univariate forecasting jobs: baselines and classical models.

Backtests fit every eligible series by default. Set ``sample_size`` to try out settings on a deterministic sample.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, isnotnull, isnull, size

from panelcast.columns import SCORING_COLUMNS, SERIES_KEYS
from panelcast.defaults import CUTOFF, HORIZON, MIN_SARIMA_WEEKS, MIN_TREND_WEEKS, SEED
from panelcast.functions.dates import weeks_between
from panelcast.functions.forecasts import clip_at_zero
from panelcast.models import baselines
from panelcast.models.presets import SARIMA, TREND_SEASON
from panelcast.models.sarima import Sarima
from panelcast.models.trend_season import TrendSeason
from panelcast.operators.history import collect_observation_arrays, filter_by_series
from panelcast.operators.horizon import align_actuals_by_date
from panelcast.operators.panel import sample_series_by_hash, build_panel_arrays
from panelcast.plans.backtest import Backtest
from panelcast.sources.tables import Source, Tables


def seasonal_naive_backtest(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Backtest the seasonal naive baseline: sales from the same week last year, if present in the training data."""
    backtest = Backtest("seasonal_naive_backtest", spark, source, cutoff, output)
    predictions_df = baselines.seasonal_naive(
        collect_observation_arrays(backtest.tables.sales), cutoff
    )
    return backtest.scored(
        backtest.store(
            "predictions",
            predictions_df.select(*SCORING_COLUMNS, clip_at_zero("yhat").alias("yhat")),
        )
    )


def seasonal_difference_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast series with enough history as last year's pattern at this year's level, clipped to [0, cap]."""
    arrays_df = build_panel_arrays(
        Tables(spark, source).sales, cutoff, MIN_SARIMA_WEEKS
    )
    return baselines.seasonal_difference(arrays_df, horizon).select(
        *SERIES_KEYS, "step", "week_date", "yhat"
    )


def linear_trend_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    horizon: int = HORIZON,
) -> DataFrame:
    """Fit a linear trend to each series with enough history and extrapolate it over the horizon."""
    arrays_df = build_panel_arrays(Tables(spark, source).sales, cutoff, MIN_TREND_WEEKS)
    forecasts_df = baselines.straight_trend(arrays_df, horizon)
    return forecasts_df.select(
        *SERIES_KEYS, "step", "week_date", "intercept", "slope", "yhat"
    )


def sarima_backtest(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    settings: Sarima = SARIMA,
    sample_size: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit a seasonal ARIMA model to each eligible series and score its clipped forecasts.

    Series that fail to fit keep their rows with null forecasts and are written, with the failure reason, to the
    ``sarima_backtest_skipped`` table.
    """
    backtest = Backtest("sarima_backtest", spark, source, cutoff, output)
    forecasts_df = settings.forecast(
        _build_eligible_arrays(backtest, settings.min_weeks, sample_size), "n_steps"
    )
    forecasts_df = backtest.store(
        "forecasts",
        forecasts_df.select(
            *SERIES_KEYS, "last_date", "actuals", "cap", "yhats", "failure"
        ),
    )
    skipped_df = forecasts_df.filter(isnotnull("failure")).select(
        *SERIES_KEYS, col("failure").alias("reason")
    )
    n_skipped = backtest.store("skipped", skipped_df).count()
    predictions_df = align_actuals_by_date(forecasts_df).select(
        *SCORING_COLUMNS, "cap", isnull("failure").alias("fitted"), "yhat"
    )
    return backtest.scored(
        predictions_df,
        settings,
        n_fitted=forecasts_df.count() - n_skipped,
        n_skipped=n_skipped,
    )


def trend_seasonal_backtest(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    settings: TrendSeason = TREND_SEASON,
    sample_size: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit a piecewise trend with yearly seasonality to each eligible series and score its forecasts."""
    backtest = Backtest("trend_seasonal_backtest", spark, source, cutoff, output)
    arrays_df = _build_eligible_arrays(backtest, settings.min_weeks, sample_size)
    forecasts_df = arrays_df.withColumn(
        "yhats", settings.forecast("history", "n_steps")
    )
    forecasts_df = backtest.store(
        "forecasts", forecasts_df.select(*SERIES_KEYS, "last_date", "actuals", "yhats")
    )
    predictions_df = align_actuals_by_date(forecasts_df).select(
        *SCORING_COLUMNS, clip_at_zero("yhat").alias("yhat")
    )
    return backtest.scored(predictions_df, settings, n_eligible=forecasts_df.count())


def _build_eligible_arrays(
    backtest: Backtest, min_weeks: int, sample_size: int | None
) -> DataFrame:
    """Build arrays for series with enough history and validation rows; ``n_steps`` extends to the last actual."""
    arrays_df = build_panel_arrays(
        backtest.tables.sales, backtest.cutoff, min_weeks
    ).filter(size("actuals") > 0)
    if sample_size is not None:
        arrays_df = filter_by_series(
            arrays_df, sample_series_by_hash(arrays_df, sample_size, SEED)
        )
    return arrays_df.withColumn(
        "n_steps", weeks_between("last_date", array_max("actuals.week_date"))
    )
