"""Tests for the fast paths in per-region histogram aggregation."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.boosting import histograms
from panelcast.boosting.bins import BIN_TYPE, to_feature_matrix
from panelcast.boosting.regions import sort_by_id_features
from panelcast.boosting.splits import HistogramLayout

N_BINS = [20, 10, 7, 2, 200, 52, 2, 2, 150, 150, 150]


def make_binned_panel(n_rows: int = 40_000) -> np.ndarray:
    """Generate bins for store, dept, two store attributes, temperature, week, two flags and three sparse markdowns."""
    rng = np.random.default_rng(0)
    store, dept, temperature, week = rng.integers([20, 10, 200, 52], size=(n_rows, 4)).T
    markdowns = np.where(
        rng.random(n_rows) < 0.2, rng.integers(150, size=(3, n_rows)), 75
    )
    columns = [
        store,
        dept,
        store % 7,
        store % 2,
        temperature,
        week,
        week == 47,
        week > 49,
        *markdowns,
    ]
    return np.column_stack(columns).astype(BIN_TYPE)


def sort_bins_by_ids(bins: np.ndarray, layout: HistogramLayout) -> np.ndarray:
    return to_feature_matrix(
        sort_by_id_features(
            pa.record_batch({"bins": [row.tobytes() for row in bins]}), layout
        )["bins"]
    )


@pytest.mark.parametrize("ids", [[], [0, 1], list(range(len(N_BINS)))])
@pytest.mark.parametrize("is_ordered", [False, True])
def test_fast_paths_match_bincount_even_when_a_row_violates_feature_dependencies(
    ids, is_ordered
):
    layout, bins, rng = (
        HistogramLayout(N_BINS, False, ids),
        make_binned_panel(),
        np.random.default_rng(1),
    )
    bins[123, [3, 6]] ^= 1
    bins = sort_bins_by_ids(bins, layout) if is_ordered else bins
    weights = rng.integers(-99, 99, len(bins)).astype(float)
    builder = histograms.HistogramBuilder(bins, layout)
    for fraction in 0, 0.01, 0.5, 1:
        rows = np.flatnonzero(rng.random(len(bins)) < fraction)
        expected = [
            np.bincount(column, weights[rows], n_bins)
            for column, n_bins in zip(bins[rows].T, N_BINS)
        ]
        np.testing.assert_array_equal(
            builder.of(rows, weights), np.concatenate(expected)
        )


def test_eleven_feature_panel_needs_fewer_than_three_additions_per_row(monkeypatch):
    layout = HistogramLayout(N_BINS, False, [0, 1])
    original_add_rows = histograms.add_rows
    addition_counts = []

    def add_rows_spy(sums, indices, weights):
        addition_counts.append(indices.size)
        return original_add_rows(sums, indices, weights)

    monkeypatch.setattr(histograms, "add_rows", add_rows_spy)
    bins = sort_bins_by_ids(make_binned_panel(), layout)
    histograms.HistogramBuilder(bins, layout).of(
        np.arange(len(bins)), np.ones(len(bins))
    )
    assert sum(addition_counts) < 3 * len(bins)
