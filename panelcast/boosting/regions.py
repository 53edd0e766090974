"""Grow many trees in one Spark job when they share their top splits (the trunk).

A region is the set of rows under one leaf of the trunk, and must fit in a single task. A row's residual depends only on
the leaves it reaches, which all lie in its own region. Spark therefore shuffles the rows by region once, and each task
grows its subtree of each successive tree without synchronising with other tasks. This is the in-memory step of PLANET
(Panda et al., 2009), applied to several consecutive trees at once.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from panelcast.boosting.bins import to_feature_matrix
from panelcast.boosting.blocks import with_residuals
from panelcast.boosting.histograms import HistogramBuilder
from panelcast.boosting.splits import (
    HistogramLayout,
    Node,
    SplitSearch,
    Subtree,
    grow_best_first,
)

# With at least this fraction of a region's rows, the larger child keeps a mask, which splits faster than row indices.
MIN_MASK_FRACTION = 1 / 6
# Below this out-of-bag fraction, scanning the excluded rows twice is cheaper than scanning the sampled rows once.
MAX_EXCLUDED_FRACTION = 0.25


def sort_by_id_features(
    batch: pa.RecordBatch, cells: HistogramLayout
) -> pa.RecordBatch:
    """Sort rows by their id features to speed up histogram building."""
    return (
        batch.take(
            np.lexsort(to_feature_matrix(batch["bins"]).T[list(cells.ids)[::-1]])
        )
        if cells.ids
        else batch
    )


class Region:
    """In-memory rows of one region, with residuals that are updated after each tree."""

    def __init__(self, batch: pa.RecordBatch, cells: HistogramLayout):
        bins = to_feature_matrix(batch["bins"])
        self._rows = batch
        self._cells = cells
        self._histograms = HistogramBuilder(bins, cells)
        self._by_feature = [
            column.astype(np.min_scalar_type(column.max())) for column in bins.T.copy()
        ]
        self._tickets = batch["ticket"].to_numpy()
        self._weights = batch["weight"].to_numpy()
        # Pack each row's weighted residual and weight into a complex number to sum both in one pass.
        self._amounts = (batch["residual"].to_numpy() + 1j) * self._weights
        # Scale up integer weights so that the low-order bits can hold the row count in the same pass.
        self._weight_scale = (
            _count_packing_scale(self._weights) if cells.n_lines == 3 else None
        )
        if self._weight_scale:
            self._amounts.imag = self._weights * self._weight_scale + 1
        # Deferred offset to subtract from every residual. The limit keeps sums small enough to preserve precision.
        self._pending, self._pending_limit = (
            0.0,
            np.abs(self._amounts.real).sum() / self._weights.sum(),
        )
        # Cached histogram of all rows. At high sampling rates it is derived from the leaf sums and the excluded rows.
        self._whole: np.ndarray | None = None

    def grow(
        self,
        search: SplitSearch,
        root_id: int,
        max_leaves: int,
        leaf_value: Callable[[Node], float],
    ) -> Subtree:
        """Grow the next tree's subtree under node ``root_id`` and subtract its leaf values from the residuals."""
        in_bag = search.draws(self._tickets)
        excluded = _to_row_indices(~in_bag)
        all_in_bag = not len(excluded)
        # Caching needs the leaf sums, for which a depth-limited tree would have to scan its entire last level.
        cache_sums = all_in_bag or (
            search.settings.max_leaves
            and len(excluded) < MAX_EXCLUDED_FRACTION * len(in_bag)
        )
        root_sums = (
            self._sums(_to_row_indices(in_bag))
            if self._whole is None
            else self._whole - self._sums(excluded)
        )
        node_rows = {root_id: np.ones_like(in_bag)}
        node_sums = {root_id: root_sums.copy()}

        def evaluate_children(node: Node) -> None:
            self._divide(node_rows, node)
            parent_sums, (small, large) = node_sums.pop(
                node.number
            ), _order_children_by_size(node)
            if cache_sums or search.may_split(large):
                rows = node_rows[small.number]
                # Histogram subtraction: the larger child's sums are the parent's minus the smaller child's.
                node_sums[small.number] = small_sums = self._sums(
                    rows if all_in_bag else rows.compress(in_bag.take(rows))
                )
                node_sums[large.number] = np.subtract(
                    parent_sums, small_sums, out=parent_sums
                )
                for child in filter(search.may_split, node.children):
                    search.examine(child, node_sums[child.number])

        subtree = grow_best_first(
            search.examined_root(root_id, root_sums), max_leaves, evaluate_children
        )
        leaf_values = {leaf: leaf_value(leaf) for leaf in subtree.leaves}
        self._subtract(leaf_values, node_rows)
        if cache_sums:
            for leaf, value in leaf_values.items():
                root_sums[0] -= value * node_sums[leaf.number][1]
        self._whole = root_sums + self._sums(excluded) if cache_sums else None
        return subtree

    def rows(self) -> pa.RecordBatch:
        """Return the rows with their residuals updated for all trees grown so far."""
        return with_residuals(self._rows, self._residuals)

    @property
    def _residuals(self) -> np.ndarray:
        return self._amounts.real / self._weights - self._pending

    def _subtract(
        self, leaf_values: dict[Node, float], node_rows: dict[int, np.ndarray]
    ) -> None:
        """Subtract the leaf values from the residuals.

        Later trees put most rows in one leaf, so its value is deferred as a global offset and only the rows in other
        leaves are updated.
        """
        dominant_value = leaf_values[max(leaf_values, key=lambda leaf: leaf.n_rows)]
        for leaf, value in leaf_values.items():
            if value != dominant_value:
                rows = _to_row_indices(node_rows[leaf.number])
                weights = 1 if self._cells.n_lines == 2 else self._weights.take(rows)
                np.subtract.at(
                    self._amounts.real, rows, (value - dominant_value) * weights
                )
        self._pending += dominant_value
        if abs(self._pending) > self._pending_limit:
            self._amounts.real -= self._pending * self._weights
            self._pending = 0.0

    def _divide(self, node_rows: dict[int, np.ndarray], node: Node) -> None:
        """Partition a node's rows, sampled or not, between its children. The smaller child always gets row indices."""
        rows, (small, large) = node_rows.pop(node.number), _order_children_by_size(node)
        bins = self._by_feature[self._cells.features.item(node.cell)]
        split_bin = self._cells.bins.item(node.cell)
        compare = np.less_equal if small is node.children[0] else np.greater
        if rows.dtype == bool:
            in_small_child = compare(bins, split_bin)
            in_small_child &= rows
            rows ^= in_small_child
            node_rows[small.number] = _to_row_indices(in_small_child)
            node_rows[large.number] = (
                rows
                if large.n_rows >= MIN_MASK_FRACTION * len(rows)
                else _to_row_indices(rows)
            )
        else:
            in_small_child = compare(bins.take(rows), split_bin)
            node_rows[small.number], node_rows[large.number] = (
                rows.compress(in_small_child),
                rows[~in_small_child],
            )

    def _sums(self, rows: np.ndarray) -> np.ndarray:
        packed_sums = self._cells.accumulate(self._histograms.of(rows, self._amounts))
        weights, counts = packed_sums.imag, []
        if self._weight_scale:
            weights = np.floor(packed_sums.imag * (1 / self._weight_scale))
            counts = [packed_sums.imag - weights * self._weight_scale]
        elif self._cells.n_lines == 3:
            counts = [self._cells.accumulate(self._histograms.of(rows, self._ones))]
        return np.array([packed_sums.real - self._pending * weights, weights, *counts])

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.ones(len(self._weights))


def _count_packing_scale(weights: np.ndarray) -> float | None:
    """Return a power of two above the row count, or None if weights are fractional or too large to sum exactly."""
    scale = 2.0 ** len(weights).bit_length()
    return (
        scale
        if (weights == np.floor(weights)).all() and (weights.sum() + 1) * scale <= 2**52
        else None
    )


def _order_children_by_size(node: Node) -> tuple[Node, Node]:
    left, right = node.children
    return (left, right) if left.n_rows <= right.n_rows else (right, left)


def _to_row_indices(rows: np.ndarray) -> np.ndarray:
    return rows.nonzero()[0] if rows.dtype == bool else rows
