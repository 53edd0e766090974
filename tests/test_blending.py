"""Tests that compare blend weight optimization with a dense grid search."""

from itertools import product

import numpy as np
import pytest
from panelcast.plans.evaluation import optimal_blend_weights
from panelcast.statements import load_statement
from tests.comparison import run_sql

ROW_SCHEMA = "y double, is_holiday boolean, a double, b double, c double"
WEIGHT_GRID = (
    np.array(
        [(a, b, 100 - a - b) for a, b in product(range(101), repeat=2) if a + b <= 100]
    )
    / 100
)


def compute_blend_wmae(weights, predictions, y, is_holiday):
    return np.average(
        np.abs(np.atleast_2d(weights) @ predictions.T - y),
        axis=1,
        weights=np.where(is_holiday, 5, 1),
    )


def assert_optimal(weights, wmae, predictions, y, is_holiday):
    assert min(weights) >= 0
    assert sum(weights) == pytest.approx(1, abs=1e-12)
    assert wmae == pytest.approx(
        compute_blend_wmae(weights, predictions, y, is_holiday)[0], abs=1e-6
    )
    assert (
        wmae
        <= compute_blend_wmae(WEIGHT_GRID, predictions, y, is_holiday).min() * 1.0005
        + 1e-6
    )
    assert wmae <= compute_blend_wmae(np.eye(3), predictions, y, is_holiday).min() * (
        1 + 1e-12
    )


def test_job_optimizes_weights_on_rows_predicted_by_all_forecasters(spark, awkward):
    pairs_pdf = run_sql(awkward, load_statement("forecast_pairs")).to_pandas()
    wide_pdf = pairs_pdf.pivot(
        index=["store", "dept", "week_date", "y", "is_holiday"],
        columns="forecaster",
        values="yhat",
    )
    wide_pdf = wide_pdf[["alpha", "beta", "gamma"]].dropna()
    n_rows, *weights, wmae = optimal_blend_weights(spark, awkward).first()
    assert n_rows == len(wide_pdf)
    y, is_holiday = (
        wide_pdf.index.get_level_values(name).to_numpy() for name in ("y", "is_holiday")
    )
    assert_optimal(weights, wmae, wide_pdf.to_numpy(), y, is_holiday)
