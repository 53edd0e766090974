"""Build histograms over any subset of a fixed set of rows, with far fewer additions than one per row and feature.

The following optimisations are selected by profiling the data and do not change the sums.

* Features that are constant within a run of equal ids, such as store size, are accumulated once per run.
* Features with low joint cardinality, such as a week and its holiday flags, are accumulated as one bundle.
* Sparse features, such as imputed markdowns, are accumulated only for rows outside the dominant bin.
"""

from typing import NamedTuple

import numpy as np

from panelcast.boosting.splits import HistogramLayout

# Rows are aggregated in chunks small enough to fit in the CPU cache.
ROWS_PER_CHUNK = 16_384
# Below this row count, every feature is accumulated directly because the optimisations cost more than they save.
SMALL_ROW_COUNT = 1024
# Approximate limit on a bundle's cardinality, and the sample size used to estimate it.
MAX_COMBINATIONS = 1024
PROFILE_SAMPLE_ROWS = 50_000
# A bin is dominant if it holds at least this fraction of the rows.
DOMINANT_BIN_FRACTION = 0.55
# Average run length above which pre-aggregating runs is faster.
MIN_RUN_LENGTH = 12


class _Bundle(NamedTuple):
    """Dictionary-encoded features: ``codes`` gives each row's combination, ``cells`` each combination's cells."""

    codes: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, places: np.ndarray) -> "_Bundle":
        cells, codes = _factorize(places)
        return cls(codes, cells[:, None])

    def joined(self, other: "_Bundle", step: int = 1) -> "_Bundle":
        pairs, codes = _factorize(
            self.codes[::step].astype(np.intp) * len(other.cells) + other.codes[::step]
        )
        left_codes, right_codes = np.divmod(pairs, len(other.cells))
        return _Bundle(
            codes, np.hstack([self.cells[left_codes], other.cells[right_codes]])
        )


class HistogramBuilder:
    """Aggregates rows of ``bins`` by histogram cell. Fastest when the rows are clustered by their id features."""

    def __init__(self, bins: np.ndarray, cells: HistogramLayout):
        self._n_cells = cells.count
        self._by_row = cells.of(bins)
        columns = self._by_row.T.copy()
        is_run_start = np.append(True, np.diff(columns[list(cells.ids)]).any(axis=0))
        is_static = np.array(
            [
                ((column[1:] == column[:-1]) | is_run_start[1:]).all()
                for column in columns
            ]
        )
        self._runs = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._by_run = self._by_row[is_run_start].compress(is_static, axis=1)

        # Combinations are accumulated in extra entries after the last cell, then scattered to their own cells.
        self._n_places, self._shared, indices = cells.count, [], []
        for codes, bundle_cells in _bundle_features(
            [_Bundle.of(columns[i]) for i in np.flatnonzero(~is_static)]
        ):
            bundle_indices = bundle_cells[:, 0]
            if bundle_cells.shape[1] > 1:
                bundle_indices = self._n_places + np.arange(len(bundle_cells))
                self._shared.append((bundle_indices, bundle_cells))
                self._n_places += len(bundle_cells)
            indices.append(
                bundle_indices.astype(np.min_scalar_type(self._n_places))[codes]
            )
        indices = np.array(indices, np.min_scalar_type(self._n_places)).reshape(
            -1, len(bins)
        )

        dominant = np.array(
            [np.bincount(column).argmax() for column in indices], indices.dtype
        )
        is_nondominant = indices != dominant[:, None]
        is_sparse = 1 - is_nondominant.mean(axis=1) >= DOMINANT_BIN_FRACTION
        self._dense = indices[~is_sparse].T.copy()
        self._sparse = indices[is_sparse].T.copy()
        self._usual = dominant[is_sparse]
        self._is_unusual = is_nondominant[is_sparse].any(axis=0)

    def of(self, rows: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts`` by histogram cell over the given row indices."""
        if len(rows) < SMALL_ROW_COUNT:
            return add_rows(
                np.zeros(self._n_cells, amounts.dtype),
                self._by_row.take(rows, 0),
                amounts.take(rows),
            )
        sums = np.zeros(self._n_places, amounts.dtype)
        for start in range(0, len(rows), ROWS_PER_CHUNK):
            chunk = rows[start : start + ROWS_PER_CHUNK]
            chunk_amounts = amounts.take(chunk)
            run_ids = self._runs.take(chunk)
            run_starts = np.append(0, (run_ids[1:] != run_ids[:-1]).nonzero()[0] + 1)
            run_sums = np.add.reduceat(chunk_amounts, run_starts)
            add_rows(sums, self._by_run.take(run_ids.take(run_starts), 0), run_sums)
            add_rows(sums, self._dense.take(chunk, 0), chunk_amounts)
            (nondominant,) = self._is_unusual.take(chunk).nonzero()
            add_rows(
                sums,
                self._sparse.take(chunk.take(nondominant), 0),
                sparse_amounts := chunk_amounts.take(nondominant),
            )
            sums[self._usual] += run_sums.sum() - sparse_amounts.sum()
        for bundle_indices, cells in self._shared:
            add_rows(sums, cells, sums.take(bundle_indices))
        return sums[: self._n_cells]


def add_rows(sums: np.ndarray, places: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Scatter-add each amount into ``sums`` at every index in the matching row of ``places``."""
    if len(amounts) < SMALL_ROW_COUNT:
        np.add.at(sums, places.astype(np.intp).ravel(), amounts.repeat(places.shape[1]))
    else:
        for column in places.T:
            np.add.at(sums, column.astype(np.intp), amounts)
    return sums


def scatter_add_runs(sums: np.ndarray, places: np.ndarray, amounts: np.ndarray) -> None:
    """Scatter-add ``amounts`` into ``sums`` at ``places``, pre-aggregating runs of equal indices if they are long."""
    is_boundary = places[1:] != places[:-1]
    if np.count_nonzero(is_boundary) * MIN_RUN_LENGTH < len(places):
        run_starts = np.append(0, is_boundary.nonzero()[0] + 1)
        places = places.take(run_starts)
        amounts = np.add.reduceat(amounts, run_starts)
    np.add.at(sums, places, amounts)


def _bundle_features(features: list[_Bundle]) -> list[_Bundle]:
    """Bundle features greedily, least skewed first.

    Each feature joins the bundle whose cardinality it increases least, or starts a new bundle if it fits in none.
    """
    bundles = []
    for feature in sorted(
        features, key=lambda feature: np.bincount(feature.codes).max()
    ):
        step = len(feature.codes) // PROFILE_SAMPLE_ROWS + 1
        candidates = []
        for index, bundle in enumerate(bundles):
            may_fit = max(len(bundle.cells), len(feature.cells)) <= MAX_COMBINATIONS
            if (
                may_fit
                and (cardinality := len(bundle.joined(feature, step).cells))
                <= MAX_COMBINATIONS
            ):
                candidates.append((cardinality - len(bundle.cells), index))
        if candidates:
            _, index = min(candidates)
            bundles[index] = bundles[index].joined(feature)
        else:
            bundles.append(feature)
    return bundles


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and inverse indices of small non-negative integers, without sorting."""
    is_present = np.bincount(values) > 0
    (distinct,) = is_present.nonzero()
    return distinct, (np.cumsum(is_present) - is_present).astype(
        np.min_scalar_type(len(distinct))
    ).take(values)
