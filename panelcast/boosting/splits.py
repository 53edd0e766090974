"""Histogram-based split finding, independent of where the histograms are aggregated.

A histogram has one cell per (feature, bin) pair. Its first row holds weighted residual sums, its second weight sums
and its last row counts. For unweighted data, the weights and counts share one row.
"""

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from panelcast.boosting.settings import BoostedTrees


@dataclass(eq=False)
class Node:
    """A tree node with the ``totals`` of its rows and, once evaluated, its best split if any reduces the error."""

    number: int
    totals: Sequence[float] = (0.0, 0.0)
    gain: float = 0.0
    cell: int = -1
    children: tuple["Node", ...] = ()

    @property
    def n_rows(self) -> float:
        return self.totals[-1]

    @property
    def mean(self) -> float:
        return self.totals[0] / self.totals[1] if self.totals[1] else 0.0

    def propose(self, cell: int, gain: float, left_totals: list[float]) -> None:
        right_totals = [parent - left for parent, left in zip(self.totals, left_totals)]
        self.cell, self.gain = cell, gain
        self.children = Node(2 * self.number, left_totals), Node(
            2 * self.number + 1, right_totals
        )


class Subtree(NamedTuple):
    splits: list[Node]
    leaves: list[Node]


class HistogramLayout:
    """Maps (feature, bin) pairs to histogram cells, given each feature's bin count. ``ids`` lists the ID features."""

    def __init__(self, n_bins: list[int], is_weighted: bool, ids: Sequence[int] = ()):
        self.count = sum(n_bins)
        self.n_lines = 3 if is_weighted else 2
        self.ids = ids
        self.starts = np.cumsum([0, *n_bins[:-1]], dtype=np.int32)
        self.features = np.repeat(np.arange(len(n_bins)), n_bins)
        self.bins = np.arange(self.count) - self.starts[self.features]
        self._first_feature = slice(n_bins[0])
        self._restarts = self.starts[1:].astype(np.intp)

    def of(self, bins: np.ndarray) -> np.ndarray:
        """Convert rows of bin indices to histogram cell indices."""
        return bins + self.starts.astype(np.min_scalar_type(self.count))

    def accumulate(self, histogram: np.ndarray) -> np.ndarray:
        """Compute per-feature cumulative sums of a histogram, or one of its rows, in place."""
        # All features have the same totals, so subtracting them at each feature boundary resets the running sum.
        histogram.T[self._restarts] -= np.add.reduce(
            histogram[..., self._first_feature], axis=-1
        )
        return np.add.accumulate(histogram, axis=-1, out=histogram)


class SparseHistogramLayout(HistogramLayout):
    """A layout restricted to the cells present in ``bins``. ``origins`` holds their indices in the full layout.

    An empty cell partitions the rows the same way as the previous cell, so dropping it does not affect any split.
    """

    def __init__(self, cells: HistogramLayout, bins: np.ndarray):
        nonempty_bins = [
            np.flatnonzero(np.bincount(feature_bins)) for feature_bins in bins.T
        ]
        super().__init__(list(map(len, nonempty_bins)), cells.n_lines == 3, cells.ids)
        self.bins = np.concatenate(nonempty_bins)
        self._all = cells
        self.origins = cells.starts[self.features] + self.bins

    def of(self, bins: np.ndarray) -> np.ndarray:
        sparse_indices = np.searchsorted(self.origins, np.arange(self._all.count))
        return sparse_indices.astype(np.min_scalar_type(self.count))[self._all.of(bins)]


@dataclass
class SplitSearch:
    """Split finder for one tree. Row and feature sampling use the seed and tree index, so all tasks sample alike.

    Features in ``in_use`` are always part of the feature sample, and ``settled`` maps node IDs to fixed split cells.
    A node is split only if it has more than ``small_enough`` rows, and each child must get at least the fraction
    ``min_share`` of them.
    """

    cells: HistogramLayout
    settings: BoostedTrees
    tree: int
    in_use: Sequence[int] = ()
    settled: Mapping[int, int] = field(default_factory=dict)
    small_enough: float = 0
    min_share: float = 0

    def __post_init__(self) -> None:
        rng = np.random.default_rng([self.settings.seed, self.tree])
        sampling_keys = rng.random(len(self.cells.starts))
        sampling_keys[list(self.in_use)] = -1
        n_sampled = max(round(self.settings.column_fraction * len(sampling_keys)), 1)
        self._is_left_out = (sampling_keys > np.sort(sampling_keys)[n_sampled - 1])[
            self.cells.features
        ]
        self._multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
        self._unsplit_rows = max(
            2 * self.settings.min_rows_per_leaf - 1, self.small_enough
        )

    def draws(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows sampled for this tree."""
        if self.settings.row_fraction == 1:
            return np.ones(len(row_hashes), bool)
        return row_hashes.view(np.uint64) * self._multiplier < int(
            self.settings.row_fraction * 2**64
        )

    def may_split(self, node: Node) -> bool:
        return (
            node.n_rows > self._unsplit_rows
            and node.number.bit_length() <= self.settings.max_depth
        )

    def examined_root(self, node_id: int, cum_sums: np.ndarray) -> Node:
        """Create and evaluate a root node, reading its totals from the histogram instead of a parent."""
        node = Node(node_id, cum_sums[:, -1].tolist())
        if self.may_split(node):
            self.examine(node, cum_sums)
        return node

    def examine(self, node: Node, cum_sums: np.ndarray) -> None:
        """Find the split that most reduces squared error in the node's cumulative histogram; ties go to the first."""
        if (cell := self.settled.get(node.number)) is not None:
            return node.propose(cell, np.inf, cum_sums[:, cell].tolist())
        weight = node.totals[1]
        n_rows = node.n_rows
        left_weights = cum_sums[1]
        min_child_rows = max(
            self.settings.min_rows_per_leaf, int(self.min_share * n_rows)
        )
        weight_product = left_weights * (weight - left_weights)
        row_product = (
            weight_product
            if len(cum_sums) == 2
            else cum_sums[2] * (n_rows - cum_sums[2])
        )
        # An infinite denominator gives ineligible splits zero gain.
        weight_product[
            (row_product < min_child_rows * (n_rows - min_child_rows))
            | self._is_left_out
        ] = np.inf
        gains = np.square(cum_sums[0] - node.mean * left_weights) / weight_product
        if (gain := gains.item(cell := int(gains.argmax()))) > 0:
            node.propose(cell, gain * weight, cum_sums[:, cell].tolist())


def grow_best_first(
    root: Node, max_leaves: int, on_split: Callable[[Node], None] | None = None
) -> Subtree:
    """Repeatedly split the highest-gain leaf until ``max_leaves`` is reached or no split reduces the error.

    The ``on_split`` callback can evaluate a node's children. Unevaluated children remain leaves.
    """
    splits = []
    leaf_heap = [(-root.gain, root.number, root)]
    while len(leaf_heap) < max_leaves and leaf_heap[0][0] < 0:
        splits.append(node := heapq.heappop(leaf_heap)[-1])
        if on_split:
            on_split(node)
        for child in node.children:
            heapq.heappush(leaf_heap, (-child.gain, child.number, child))
    return Subtree(splits, [node for _, _, node in leaf_heap])
