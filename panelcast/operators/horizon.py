"""Conversion of forecast arrays (``yhats``) to dated rows. Step k predicts the k-th week after ``last_date``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    element_at,
    explode,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from panelcast.columns import SCORING_COLUMNS, SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.functions.arrays import cyclic_step
from panelcast.functions.dates import forecast_step, weeks_after
from panelcast.functions.forecasts import nan_to_null


def generate_future_weeks(series: DataFrame, horizon: Column | int) -> DataFrame:
    """Generate one row per series and ``step`` from 1 to the horizon, with its ``week_date``."""
    steps = when(lit(horizon) > 0, sequence(lit(1), lit(horizon).cast("int")))
    return series.withColumn("step", explode(steps)).withColumn(
        "week_date", weeks_after("last_date", col("step"))
    )


def explode_forecast_steps(forecast_paths: DataFrame) -> DataFrame:
    """Explode ``yhats`` into one row per element, with its ``step``, ``week_date`` and ``yhat``."""
    exploded = forecast_paths.select("*", posexplode("yhats").alias("place", "yhat"))
    step = col("place") + 1
    step_cols = {
        "step": step,
        "week_date": weeks_after("last_date", step),
        "yhat": nan_to_null("yhat"),
    }
    return exploded.withColumns(step_cols).drop("place", "yhats")


def align_actuals_by_date(forecasts: DataFrame) -> DataFrame:
    """Explode ``actuals`` into rows with ``y`` and the ``yhat`` for the same week, or null if there is none."""
    return _with_step_forecast(
        _explode_actuals(forecasts), forecast_step("last_date", "week_date")
    )


def align_actuals_by_position(forecasts: DataFrame) -> DataFrame:
    """Like ``align_actuals_by_date``, for models indexed by observation: match actual k to step k, wrapping around."""
    return _with_step_forecast(
        _explode_actuals(forecasts), cyclic_step(col("place") + 1, size("yhats"))
    )


def zip_forecast_steps(forecasts: Mapping[str, Column]) -> Column:
    """Zip several models' forecast arrays into one array of structs with a field per model."""
    return arrays_zip(*[steps.alias(name) for name, steps in forecasts.items()])


def align_model_forecasts(
    series: DataFrame, forecasts: Mapping[str, Column]
) -> DataFrame:
    """Explode ``actuals`` into rows with each model's forecast for that week in a column named after the model."""
    zipped = series.select(
        *SERIES_KEYS,
        "last_date",
        "actuals",
        zip_forecast_steps(forecasts).alias("yhats"),
    )
    return align_actuals_by_date(zipped).select(*SCORING_COLUMNS, "yhat.*")


def get_earliest_predictions(forecast_paths: DataFrame) -> DataFrame:
    """Return the ``yhat`` with the lowest ``path_id`` for each series and week, even if it is null."""
    return (
        explode_forecast_steps(forecast_paths)
        .groupBy(SERIES_WEEK_KEYS)
        .agg(F.min("path_id").alias("path_id"), min_by("yhat", "path_id").alias("yhat"))
    )


def align_forecasts_to_requests(
    requests: DataFrame, forecast_paths: DataFrame
) -> DataFrame:
    """Look up the requested weeks in each series' first non-empty forecast path, both by position and by date."""
    first_paths = (
        forecast_paths.filter(size("yhats") > 0)
        .groupBy(SERIES_KEYS)
        .agg(min_by(struct("path_id", "last_date", "yhats"), "path_id").alias("path"))
        .select(*SERIES_KEYS, "path.*")
    )
    requested_dates = requests.groupBy(SERIES_KEYS).agg(
        sort_array(collect_set("week_date")).alias("dates")
    )

    def get_forecast_at(step: Column) -> Column:
        return nan_to_null(element_at("yhats", cyclic_step(step, size("yhats"))))

    position_step = col("place") + 1
    date_step = forecast_step("last_date", "week_date")
    return (
        requested_dates.join(first_paths, SERIES_KEYS, "left")
        .select("*", posexplode_outer("dates").alias("place", "week_date"))
        .select(
            *SERIES_WEEK_KEYS,
            "path_id",
            position_step.alias("position_step"),
            date_step.alias("date_step"),
            get_forecast_at(position_step).alias("by_position"),
            get_forecast_at(date_step).alias("by_date"),
        )
    )


def _explode_actuals(forecasts: DataFrame) -> DataFrame:
    exploded = forecasts.select("*", posexplode("actuals").alias("place", "actual"))
    return (
        exploded.select("*", "actual.*")
        .withColumnRenamed("weekly_sales", "y")
        .drop("actuals", "actual")
    )


def _with_step_forecast(df: DataFrame, step: Column) -> DataFrame:
    return df.withColumns({"step": step, "yhat": try_element_at("yhats", step)}).drop(
        "place", "yhats"
    )
