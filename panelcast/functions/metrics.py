"""Holiday-weighted mean absolute error (WMAE) aggregates over rows with ``y`` and ``is_holiday`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, format_string, isnotnull, when

HOLIDAY_WEIGHT = 5


def holiday_weight() -> Column:
    """Return the row weight. ``is_holiday`` may be a boolean or a 0/1 number."""
    return when(col("is_holiday").cast("boolean"), HOLIDAY_WEIGHT).otherwise(1)


def absolute_error(yhat: Column | str = "yhat") -> Column:
    return F.abs(col("y") - (col(yhat) if isinstance(yhat, str) else yhat))


def weighted_mean(value: Column) -> Column:
    """Return the holiday-weighted mean of the non-null values, or null if there are none."""
    weight = when(value.isNotNull(), holiday_weight())
    return F.sum(weight * value) / F.sum(weight)


def matched_wmae(yhat: Column | str = "yhat") -> Column:
    """Return the WMAE over rows that have a prediction. Report it alongside the count of missing predictions."""
    return weighted_mean(absolute_error(yhat))


def wmae(yhat: Column | str = "yhat") -> Column:
    """Return the WMAE, or null if any prediction is missing, so that skipping hard rows cannot improve the score."""
    return when(bool_and(isnotnull(yhat)), matched_wmae(yhat))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to 12 significant digits for deterministic ranking.

    The low-order bits of a distributed sum depend on the summation order. Rounding them off lets equal scores tie, so
    the explicit tie-breaker determines the ranking instead of the partitioning.
    """
    return when(isnotnull(score), format_string("%.11e", score).cast("double"))
