"""Per-series seasonal ARIMA models, fitted by conditional sum of squares (Box and Jenkins, 1970).

Spark distributes the series across tasks. Within a task, fitting is vectorised over a matrix with one column per
series, each with its own coefficients, so Python overhead is incurred per batch rather than per series.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, transform

from panelcast.defaults import MIN_SARIMA_WEEKS, SEASON_WEEKS
from panelcast.functions.forecasts import clipped, sales_cap
from panelcast.models.batches import make_arrow_udf, to_list_array, to_padded_matrix

# Bounding the partial autocorrelations keeps the model stationary and invertible.
MAX_CORRELATION = 0.98
FINITE_DIFFERENCE_STEP = 1e-6
MIN_IMPROVEMENT = 1e-6

# A lag polynomial as (lag, per-series coefficient) pairs, omitting the leading 1.
LagPolynomial = list[tuple[int, np.ndarray | float]]


@dataclass(frozen=True)
class Sarima:
    """SARIMA settings. Orders are given as (autoregression, differencing, moving average)."""

    order: tuple[int, int, int] = (1, 1, 1)
    seasonal_order: tuple[int, int, int] = (0, 1, 1)
    period: int = SEASON_WEEKS
    max_iterations: int = 50
    min_weeks: int = MIN_SARIMA_WEEKS

    def forecast(self, series: DataFrame, min_steps: Column | str) -> DataFrame:
        """Add the forecast for each ``history`` as ``yhats``, clipped to [0, ``cap``] because SARIMA can diverge.

        If a series cannot be fitted, the reason is recorded in ``failure`` and no exception is raised.
        """

        def fit_batch(histories: pa.Array, steps: pa.Array) -> pa.Array:
            with np.errstate(all="ignore"):
                yhats, failures = self.fit_and_forecast(
                    *to_padded_matrix(histories), steps.to_numpy().max()
                )
            failed = failures != ""
            fields = [
                to_list_array(yhats, failed),
                pa.array(failures, pa.string(), mask=~failed),
            ]
            return pa.StructArray.from_arrays(fields, ["yhats", "failure"])

        fit_result = make_arrow_udf(
            fit_batch, "struct<yhats: array<double>, failure: string>"
        )("history", min_steps)
        fitted = series.withColumns(
            {"cap": sales_cap(array_max("history")), "fit": fit_result}
        )
        clipped_yhats = transform("fit.yhats", lambda yhat: clipped(yhat, "cap"))
        return fitted.withColumns(
            {"yhats": clipped_yhats, "failure": col("fit.failure")}
        ).drop("fit")

    def fit_and_forecast(
        self, sales: np.ndarray, lengths: np.ndarray, horizon: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forecast and failure reason (empty on success) for each row, ignoring padding past its length."""
        differencing = [[(1, -1.0)]] * self.order[1] + [
            [(self.period, -1.0)]
        ] * self.seasonal_order[1]
        n_burn_in = self.order[1] + self.seasonal_order[1] * self.period
        values = np.pad(sales.T, [(0, horizon), (0, 0)])
        week = np.arange(len(values))[:, None]
        is_valid = (week >= n_burn_in) & (week < lengths)
        differenced = _apply_lag_polynomials(differencing, values)
        stationary = np.where(is_valid, differenced, 0)

        fit_range = slice(n_burn_in, sales.shape[1])
        ar_factors, ma_factors = self._factors(
            self._estimate(stationary[fit_range], is_valid[fit_range])
        )
        residuals = np.where(
            is_valid,
            _divide(ma_factors, _apply_lag_polynomials(ar_factors, stationary)),
            0,
        )
        # Forecast by running the model forward on the past residuals, with future residuals set to zero.
        extended = _divide(ar_factors, _apply_lag_polynomials(ma_factors, residuals))
        levels = _divide(
            differencing, np.where(week < n_burn_in, differenced, extended)
        )
        yhats = np.take_along_axis(
            levels, lengths + np.arange(horizon)[:, None], axis=0
        ).T
        failure_masks = [
            lengths - n_burn_in <= self._n_coefficients(),
            ~np.isfinite(yhats).all(axis=1),
        ]
        return yhats, np.select(
            failure_masks,
            ["too short after differencing", "forecast is not finite"],
            "",
        )

    def _n_coefficients(self) -> int:
        return (
            self.order[0]
            + self.seasonal_order[0]
            + self.order[2]
            + self.seasonal_order[2]
        )

    def _factors(
        self, pacf: np.ndarray
    ) -> tuple[list[LagPolynomial], list[LagPolynomial]]:
        """Return the AR and MA lag polynomials, each as a non-seasonal and a seasonal factor."""
        parts = np.split(
            pacf, np.cumsum([self.order[0], self.seasonal_order[0], self.order[2]])
        )
        factors = [
            _pacf_to_lag_polynomial(part, step)
            for part, step in zip(parts, [1, self.period] * 2, strict=True)
        ]
        return factors[:2], factors[2:]

    def _estimate(self, stationary: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
        """Estimate the partial autocorrelations by damped Gauss-Newton, stopping each series once it converges.

        Unidentifiable coefficients, such as a seasonal one with less than a season of data, stay at 0.
        """
        n_coefficients = self._n_coefficients()
        n_series = stationary.shape[1]
        pacf = np.zeros((n_coefficients, n_series))
        damping = np.full(n_series, 0.1)
        norms = np.linalg.norm(stationary, axis=0)
        normalized, active = stationary / norms, np.flatnonzero(
            np.isfinite(norms) & (norms > 0)
        )

        def compute_residuals(candidate: np.ndarray) -> np.ndarray:
            ar_factors, ma_factors = self._factors(candidate)
            return (
                _divide(
                    ma_factors,
                    _apply_lag_polynomials(ar_factors, normalized[:, active]),
                )
                * is_valid[:, active]
            )

        for _ in range(self.max_iterations):
            if not (n_coefficients and active.size):
                break
            current = pacf[:, active]
            residuals = compute_residuals(current)
            deltas = FINITE_DIFFERENCE_STEP * np.eye(n_coefficients)[:, :, None]
            jacobian = np.stack(
                [
                    (compute_residuals(current + delta) - residuals).T
                    / FINITE_DIFFERENCE_STEP
                    for delta in deltas
                ],
                axis=1,
            )
            hessian = jacobian @ jacobian.mT + damping[active, None, None] * np.eye(
                n_coefficients
            )
            step = np.linalg.solve(hessian, jacobian @ residuals.T[:, :, None])[
                :, :, 0
            ].T
            candidate = np.clip(current - step, -MAX_CORRELATION, MAX_CORRELATION)
            improvement = (residuals**2).sum(axis=0) - (
                compute_residuals(candidate) ** 2
            ).sum(axis=0)
            pacf[:, active] = np.where(improvement > 0, candidate, current)
            damping[active] = np.maximum(
                damping[active] * np.where(improvement > 0, 0.3, 5.0), 1e-6
            )
            active = active[np.abs(improvement) > MIN_IMPROVEMENT]
        return pacf


def _pacf_to_lag_polynomial(pacf: np.ndarray, step: int) -> LagPolynomial:
    """Convert partial autocorrelations to a lag polynomial using the Durbin-Levinson recursion."""
    coefficients = pacf[:0]
    for correlation in pacf:
        coefficients = np.vstack(
            [coefficients - correlation * coefficients[::-1], correlation]
        )
    return [
        (step * lag, -coefficient)
        for lag, coefficient in enumerate(coefficients, start=1)
    ]


def _apply_lag_polynomials(
    factors: list[LagPolynomial], values: np.ndarray
) -> np.ndarray:
    """Apply lag polynomials to a matrix with one series per column, treating pre-sample values as 0."""
    for factor in factors:
        previous, values = values, values.copy()
        for lag, coefficient in factor:
            values[lag:] += coefficient * previous[:-lag]
    return values


def _divide(factors: list[LagPolynomial], values: np.ndarray) -> np.ndarray:
    """Invert ``_apply_lag_polynomials``."""
    values = values.copy()
    for factor in filter(None, factors):
        for week in range(factor[0][0], len(values)):
            for lag, coefficient in factor:
                if lag <= week:
                    values[week] -= coefficient * values[week - lag]
    return values
