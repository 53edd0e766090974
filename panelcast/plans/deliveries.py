"""Jobs that post-process external forecasts: assigning dates, clipping, blending and matching them to requests."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.columns import SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.defaults import CUTOFF
from panelcast.functions.forecasts import audit_counts, blended, clipped, sales_cap
from panelcast.operators.blending import member_columns
from panelcast.operators.evaluation import FORECAST_KEY, distinct_forecasts
from panelcast.operators.history import count_distinct_weeks, bitmap_start_date
from panelcast.operators.horizon import (
    explode_forecast_steps,
    get_earliest_predictions,
    align_forecasts_to_requests,
)
from panelcast.operators.panel import summarise_series
from panelcast.operators.requests import match_predictions
from panelcast.sources.submission import deliver_predictions
from panelcast.sources.tables import Source, Tables
from panelcast.sources.workspace import Workspace

BLEND_WEIGHTS = {
    "pair_blend": {"alpha": 0.45, "beta": 0.55},
    "even_blend": {"alpha": 1.0, "beta": 1.0, "gamma": 1.0},
}


def date_forecast_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each undated forecast path into one dated row per step."""
    return explode_forecast_steps(Tables(spark, source).paths).select(
        "path_id", "step", *SERIES_WEEK_KEYS, "yhat"
    )


def assign_horizon(spark: SparkSession, source: Source) -> DataFrame:
    """Align each series' first forecast path with its requested weeks, repeating the path if it is too short.

    Steps are assigned both by position and by date; the two diverge when the requests skip a week.
    """
    tables = Tables(spark, source)
    return align_forecasts_to_requests(tables.requests, tables.paths)


def match_requests(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Match each request to the earliest forecast path that covers it, defaulting to 0, and write the submission."""
    tables = Tables(spark, source)
    predictions = match_predictions(
        tables.requests, get_earliest_predictions(tables.paths), ["path_id"]
    )
    return deliver_predictions(Workspace(spark, output), "match_requests", predictions)


def submission_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total, missing, negative and duplicate predictions for each forecaster.

    Distinct weeks are counted with bitmaps, so tasks hold and shuffle one row per series and bucket, not per forecast.
    """
    buckets = Tables(spark, source).forecasts.groupBy(
        "forecaster", *SERIES_KEYS, bitmap_start_date("week_date")
    )
    counts = buckets.agg(
        *audit_counts("yhat"), count_distinct_weeks("week_date").alias("n_weeks")
    )
    return counts.groupBy("forecaster").agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_missing", "n_negative")],
        F.sum(col("n_rows") - col("n_weeks")).alias("n_repeated"),
    )


def clip_forecasts(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Clip diverging forecasts to between 0 and twice the series' maximum weekly sales in the training period."""
    tables = Tables(spark, source)
    caps = summarise_series(tables.sales, cutoff).select(
        *SERIES_KEYS, sales_cap(col("max_y")).alias("cap")
    )
    with_caps = distinct_forecasts(tables.forecasts).join(caps, SERIES_KEYS, "left")
    return with_caps.select(
        *FORECAST_KEY, "cap", clipped("yhat", "cap").alias("clipped")
    )


def blend_forecasts(
    spark: SparkSession,
    source: Source,
    *,
    blends: Mapping[str, Mapping[str, float]] = BLEND_WEIGHTS,
) -> DataFrame:
    """Blend the forecasters' floored predictions. ``blends`` maps each output column to its forecaster weights."""
    forecasters = sorted({name for weights in blends.values() for name in weights})
    column_by_forecaster = {name: f"member_{i}" for i, name in enumerate(forecasters)}
    columns = [
        blended(
            {column_by_forecaster[name]: weight for name, weight in weights.items()}
        ).alias(blend)
        for blend, weights in blends.items()
    ]
    return member_columns(Tables(spark, source).forecasts, column_by_forecaster).select(
        *SERIES_WEEK_KEYS, *columns
    )
