"""Per-series piecewise linear trend plus yearly seasonality (Taylor and Letham, 2018), as a penalised regression.

Series of equal length share a design matrix, because the Fourier terms span the same space for any start date.
Each task factorises it once per length and then fits those series together, each with its own coefficients.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from panelcast.defaults import MIN_TREND_WEEKS
from panelcast.models.batches import make_arrow_udf, to_list_array, to_padded_matrix

DAYS_PER_YEAR = 365.25
MIN_NOISE = 1e-12


@dataclass(frozen=True)
class TrendSeason:
    """Settings for the trend and seasonality model.

    The slope may change at ``changepoints`` evenly spaced points within the first ``changepoint_range`` of a history.
    Slope changes have a Laplace prior of scale ``changepoint_scale``, relative to the series' maximum absolute sales,
    which shrinks most of them to zero.
    """

    changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_scale: float = 0.05
    harmonics: int = 10
    iterations: int = 15
    min_weeks: int = MIN_TREND_WEEKS

    def forecast(self, history: Column | str, min_steps: Column | str) -> Column:
        """Fit a separate model to each history and return its forecast as an array column."""

        def fit_batch(histories: pa.Array, steps: pa.Array) -> pa.Array:
            (sales, lengths), horizon = (
                to_padded_matrix(histories),
                steps.to_numpy().max(),
            )
            yhats = np.empty((len(sales), horizon))
            for length in np.unique(lengths):
                yhats[lengths == length] = self.fit_and_forecast(
                    sales[lengths == length, :length], horizon
                )
            return to_list_array(yhats)

        return make_arrow_udf(fit_batch, "array<double>")(history, min_steps)

    def fit_and_forecast(self, sales: np.ndarray, horizon: int) -> np.ndarray:
        """Return a forecast for each row of ``sales``.

        The linear trend and seasonality are unpenalised, so they are projected out of both the sales and the
        changepoint (hinge) features. The slope changes are then fitted to the residuals.
        """
        n_weeks = sales.shape[1]
        base_features, hinges = self._design(n_weeks, horizon)
        projection = base_features @ np.linalg.pinv(base_features[:n_weeks])
        baseline = sales @ projection.T
        hinges = hinges - projection @ hinges[:n_weeks]
        scales = np.abs(sales).max(axis=1, keepdims=True)
        residuals = (sales - baseline[:, :n_weeks]) / np.where(scales > 0, scales, 1.0)
        return (
            baseline[:, n_weeks:]
            + scales
            * self._bend_sizes(residuals, hinges[:n_weeks])
            @ hinges[n_weeks:].T
        )

    def _design(self, n_weeks: int, horizon: int) -> tuple[np.ndarray, np.ndarray]:
        """Build two design matrices over past and future weeks: linear and Fourier terms, and changepoint features."""
        week = np.arange(n_weeks + horizon)[:, None]
        time = week / max(n_weeks - 1, 1)
        angles = 2 * np.pi * 7 * week / DAYS_PER_YEAR * np.arange(1, self.harmonics + 1)
        hinges = np.maximum(
            time - np.linspace(0, self.changepoint_range, self.changepoints + 1)[1:], 0
        )
        return (
            np.hstack([np.ones_like(time), time, np.sin(angles), np.cos(angles)]),
            hinges,
        )

    def _bend_sizes(self, targets: np.ndarray, hinges: np.ndarray) -> np.ndarray:
        """Estimate MAP slope changes by iteratively reweighted ridge; small changes and noisy series shrink more."""
        gram = hinges.T @ hinges
        moments = (targets @ hinges)[:, :, None]
        deltas = np.full(moments.shape, self.changepoint_scale)
        residuals = targets
        for _ in range(self.iterations):
            noise_variance = np.maximum((residuals**2).mean(axis=1), MIN_NOISE)[
                :, None, None
            ]
            prior_variance = self.changepoint_scale * np.abs(deltas)
            deltas = np.linalg.solve(
                prior_variance * gram + noise_variance * np.eye(len(gram)),
                prior_variance * moments,
            )
            residuals = targets - deltas[:, :, 0] @ hinges.T
        return deltas[:, :, 0]
