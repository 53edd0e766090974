"""Expressions for cleaning, clipping and blending predictions. Null predictions always stay null."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Apply to external values before comparing them, as Spark sorts NaN above all numbers."""
    return nanvl(value, lit(None).cast("double"))


def clip_at_zero(value: Column | str) -> Column:
    """Clip negative predictions to 0, preserving nulls. ``greatest`` alone would turn a null into 0."""
    return when(isnotnull(value), greatest(value, lit(0.0)))


def clipped(value: Column | str, cap: Column | str) -> Column:
    """Clip a prediction to ``[0, cap]``. A negative cap overrides the lower bound, and a null cap is ignored."""
    return when(isnotnull(value), least(clip_at_zero(value), cap))


def sales_cap(max_sales: Column) -> Column:
    """Return the upper bound for a series' forecast: twice its maximum weekly sales in the training data."""
    return 2 * max_sales


def blended(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the named columns, or null if any column with a nonzero weight is null."""
    total = math.fsum(weights.values())
    if not math.isfinite(total) or abs(total) <= 1e-12 * math.fsum(
        map(abs, weights.values())
    ):
        raise ValueError(
            f"Blend weights must be finite and must not sum to 0: {list(weights.values())}"
        )
    norm_weights = {name: weight / total for name, weight in weights.items() if weight}
    mean = sum(weight * col(name) for name, weight in norm_weights.items())
    if len(norm_weights) == 1 or min(norm_weights.values()) < 0:
        return mean
    # Clamp to the range of the inputs so that floating-point error cannot shift the mean of equal values.
    return when(
        mean.isNotNull(),
        least(greatest(mean, least(*norm_weights)), greatest(*norm_weights)),
    )


def audit_counts(prediction_col: str) -> list[Column]:
    """Return aggregates that count all rows, missing predictions and negative predictions."""
    prediction = nan_to_null(prediction_col)
    return [
        count("*").alias("n_rows"),
        count_if(prediction.isNull()).alias("n_missing"),
        count_if(prediction < 0).alias("n_negative"),
    ]
