"""Exact and approximate column quantiles.

Spark's ``median`` and ``percentile`` collect every distinct value in one task. The exact quantiles here instead
build a histogram and iteratively refine only the bucket containing the target rank. Each pass shuffles a bounded
number of buckets; two passes are typically enough for millions of rows and three for a trillion.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    signum,
    sqrt,
    struct,
    var_pop,
    when,
)

from panelcast.session import cached

FIRST_PASS_BUCKETS = 1 << 13
BUCKETS_PER_PASS = 1 << 17
SKETCH_ACCURACY = 10_000


class Distribution(NamedTuple):
    """The count, mean, population variance and requested quantiles of a column's non-null values."""

    n_values: int
    mean: float
    variance: float
    quantiles: list[float | None]


class _ValueRange(NamedTuple):
    """A column's value range from ``low`` to ``high``, with its row count and the number of values below it."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    n_rows: int = 0
    n_below: int = 0


class _Histogram(NamedTuple):
    """The non-empty buckets of a value range, in ascending order."""

    span: _ValueRange
    lows: np.ndarray
    highs: np.ndarray
    n_rows: np.ndarray
    n_values: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def holding(self, rank: int) -> _ValueRange:
        """Return the bucket containing ``rank``, narrowed to one value if the rank is the bucket's first or last."""
        cumulative_counts = np.cumsum(np.append(self.span.n_below, self.n_values))
        index = np.searchsorted(cumulative_counts, rank, side="right") - 1
        low = float(self.lows[index])
        high = float(self.highs[index])
        if rank == cumulative_counts[index]:
            high = low
        elif rank == cumulative_counts[index + 1] - 1:
            low = high
        return _ValueRange(
            self.span.column,
            low,
            high,
            int(self.n_rows[index]),
            int(cumulative_counts[index]),
        )

    def moments(self) -> tuple[int, float, float]:
        n_rows = int(self.n_rows.sum())
        weights = self.n_rows / max(n_rows, 1)
        mean = float(weights @ self.means)
        return (
            n_rows,
            mean,
            float(weights @ (self.variances + (self.means - mean) ** 2)),
        )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float],
    copies: str | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column's non-null values, which must be finite.

    For each probability p in ``shares``, the quantile is linearly interpolated at position p * (n - 1) of the sorted
    values, or is ``None`` if there are no values. ``copies`` names an optional column of frequency weights.
    """
    with cached(df.select(*columns, *([copies] if copies else []))) as cached_df:
        histograms = _histograms(
            cached_df,
            [_ValueRange(name) for name in columns],
            _magnitude_bucket(),
            copies,
        )
        return _refine_quantiles(cached_df, histograms, shares, copies)


def exact_medians(
    df: DataFrame, columns: Sequence[str], copies: str | None = None
) -> dict[str, float | None]:
    return {
        name: median
        for name, (median,) in exact_quantiles(df, columns, [0.5], copies).items()
    }


def distributions(
    rows: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, Distribution]:
    """Compute each column's exact quantiles and moments in the same passes. ``rows`` should be cached."""
    histograms = _histograms(
        rows, [_ValueRange(name) for name in columns], _magnitude_bucket(), None
    )
    quantiles = _refine_quantiles(rows, histograms, shares, None)
    return {
        hist.span.column: Distribution(*hist.moments(), quantiles[hist.span.column])
        for hist in histograms
    }


def percentile_sketch(value: Column | str, percentiles: Sequence[int]) -> Column:
    """Aggregate the non-null count and approximate percentiles in one pass, with a rank error of at most 0.01%."""
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    return struct(count(value).alias("n_values"), estimates.alias("estimates"))


def explode_percentiles(sketch: Column, percentiles: Sequence[int]) -> Column:
    """Explode the result of ``percentile_sketch`` into rows of ``pct``, ``n_values`` and ``estimate``."""
    structs = [
        struct(
            lit(percentile).alias("pct"),
            sketch["n_values"].alias("n_values"),
            get(sketch["estimates"], i).alias("estimate"),
        )
        for i, percentile in enumerate(percentiles)
    ]
    return inline(array(*structs))


def _refine_quantiles(
    rows: DataFrame,
    histograms: list[_Histogram],
    shares: Sequence[float],
    copies: str | None,
) -> dict[str, list[float | None]]:
    """Refine the histograms to resolve the ranks on both sides of each quantile, sharing passes across all ranks."""
    positions, ranges = {}, {}
    for hist in histograms:
        name, n_values = hist.span.column, int(hist.n_values.sum())
        positions[name] = [
            probability * (n_values - 1) for probability in shares if n_values
        ]
        ranks = {
            round_fn(pos)
            for pos in positions[name]
            for round_fn in (math.floor, math.ceil)
        }
        ranges |= {(name, rank): hist.holding(rank) for rank in ranks}
    while unresolved := sorted(
        {span for span in ranges.values() if span.low < span.high}
    ):
        refined = {
            h.span: h
            for h in _histograms(
                rows, unresolved, _equal_width_bucket(unresolved), copies
            )
        }
        ranges |= {
            (name, rank): refined[span].holding(rank)
            for (name, rank), span in ranges.items()
            if span in refined
        }

    def interpolate(name: str, pos: float) -> float:
        lower = ranges[name, math.floor(pos)].low
        upper = ranges[name, math.ceil(pos)].low
        return lower + (upper - lower) * (pos % 1)

    return {
        c: [interpolate(c, pos) for pos in targets] or [None] * len(shares)
        for c, targets in positions.items()
    }


def _magnitude_bucket() -> Column:
    """Bucket values of unknown magnitude near-logarithmically by mapping their 16th root to a fixed bucket count."""
    root = sqrt(sqrt(sqrt(sqrt(F.abs("value")))))
    return signum("value") * ceil(FIRST_PASS_BUCKETS * (1 - 1 / (1 + root)))


def _equal_width_bucket(spans: list[_ValueRange]) -> Column:
    """Assign equal-width buckets within each range. A range with few enough rows gets one bucket per value."""
    value = bucket = col("value")
    for i, span in enumerate(spans):
        if span.n_rows > BUCKETS_PER_PASS:
            bucket_index = floor(
                (value - span.low) / (span.high - span.low) * BUCKETS_PER_PASS
            )
            bucket = when(col("span_no") == i, bucket_index).otherwise(bucket)
    return bucket


def _histograms(
    rows: DataFrame, spans: list[_ValueRange], bucket: Column, copies: str | None
) -> list[_Histogram]:
    """Build histograms for all ranges in a single pass. ``bucket`` must be non-decreasing in ``value``."""
    values = [col(span.column).cast("double") for span in spans]
    in_range = [
        when(value.between(span.low, span.high), value)
        for value, span in zip(values, spans, strict=True)
    ]
    weight = col(copies) if copies else lit(1)
    # Constant buckets need exact moments: rounding errors from merging partial sums would give a non-zero variance.
    has_variance = F.min("value") < F.max("value")
    bucket_stats = (
        rows.select(
            weight.alias("weight"),
            posexplode(array(*in_range)).alias("span_no", "value"),
        )
        .filter(isnotnull("value"))
        .groupBy("span_no", bucket)
        .agg(
            F.min("value").alias("lows"),
            F.max("value").alias("highs"),
            count("*").alias("n_rows"),
            F.sum("weight").alias("n_values"),
            when(has_variance, avg("value")).otherwise(F.min("value")).alias("means"),
            when(has_variance, var_pop("value")).otherwise(0.0).alias("variances"),
        )
        .toArrow()
        .sort_by("lows")
    )
    span_indices = bucket_stats["span_no"].to_numpy()
    return [
        _Histogram(
            span,
            *[
                bucket_stats[field].to_numpy()[span_indices == i]
                for field in _Histogram._fields[1:]
            ],
        )
        for i, span in enumerate(spans)
    ]
