"""A k2-treap (Brisaboa et al., 2014) with k = 2: weighted grid points stored in a quadtree that is also a max-heap.

Each node stores the maximum-weight point in its region that no ancestor has stored, so there is exactly one node per
point, and a node's weight is an upper bound for its subtree. A node is serialised as a four-bit mask of its non-empty
quadrants, its point's offset within the region, and the weight delta from its parent.
"""

from dataclasses import dataclass

import numpy as np

from panelcast.llm.arrays import run_starts

STORED_SCHEMA = "height int, n_points int, quarters binary, places binary, drops binary"
# Number of column ranges dequeued in each search step.
RANGES_PER_STEP = 256
# Masks that select runs of 32, 16, 8, 4, 2 and 1 bits, separated by gaps of the same width.
_MORTON_MASKS = [(2**64 - 1) // (2**width + 1) for width in (32, 16, 8, 4, 2, 1)]


def compress(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> dict[str, int | bytes]:
    """Encode points as ``STORED_SCHEMA`` fields. Requires one or more distinct points with non-negative weights."""
    height = int(max(rows.max(), columns.max(), 1)).bit_length()
    # Sorting in Z-order makes the points in each node's region contiguous.
    codes = _spread_bits(rows) << 1 | _spread_bits(columns)
    order = np.argsort(codes)
    codes = codes[order]
    weights = weights[order].astype(np.int64)
    child_masks = [np.zeros(0, bool)]
    offsets = []
    weight_deltas = []
    parents = parent_weights = None
    for shift in range(2 * height, -1, -2):
        max_indices = _argmax_per_run(codes >> shift, weights)
        nodes = codes[max_indices] >> shift
        offsets.append(codes[max_indices] - (nodes << shift))
        if parents is None:
            weight_deltas.append(weights[max_indices])
        else:
            parent_indices = np.searchsorted(parents, nodes >> 2)
            child_masks.append(
                np.bincount(
                    4 * parent_indices + (nodes & 3), minlength=4 * len(parents)
                )
                > 0
            )
            weight_deltas.append(parent_weights[parent_indices] - weights[max_indices])
        parents = nodes
        parent_weights = weights[max_indices]
        codes = np.delete(codes, max_indices)
        weights = np.delete(weights, max_indices)
    return {
        "height": height,
        "n_points": len(order),
        "quarters": np.packbits(np.concatenate(child_masks)).tobytes(),
        "places": _to_byte_planes(np.concatenate(offsets)),
        "drops": _to_byte_planes(np.concatenate(weight_deltas)),
    }


@dataclass(frozen=True)
class K2Treap:
    """A decoded, searchable treap. Nodes are numbered in level order from 1; 0 is the sentinel for an empty node.

    ``children[column_bit, 2 * node + row_bit]`` is the node's child in the quadrant selected by those two bits.
    """

    height: int
    children: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def open(
        cls, height: int, n_points: int, quarters: bytes, places: bytes, drops: bytes
    ) -> "K2Treap":
        # The n-th set bit represents node n + 1, and its position encodes that node's parent and quadrant.
        slots = np.flatnonzero(np.unpackbits(np.frombuffer(quarters, np.uint8))) + 4
        children = np.zeros(4 * (n_points + 1), np.int32)
        children[slots] = np.arange(2, n_points + 1)
        codes, weights = (
            np.append(0, _from_byte_planes(planes, n_points))
            for planes in (places, drops)
        )
        origins, start = np.zeros_like(codes), 2
        for shift in range(2 * height - 2, -1, -2):
            end = 2 + np.searchsorted(slots, 4 * start)
            parents, quadrants = np.divmod(slots[start - 2 : end - 2], 4)
            origins[start:end] = origins[parents] | quadrants << shift
            weights[start:end] = weights[parents] - weights[start:end]
            start = end
        codes |= origins
        child_table = children.reshape(-1, 2).T.copy()
        return cls(
            height,
            child_table,
            _compact_bits(codes >> 1).astype(np.int32),
            _compact_bits(codes),
            weights,
        )

    def best_columns(
        self, rows: np.ndarray, factors: np.ndarray, k: int, min_score: int = 1
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` columns, including ties, and their scores.

        A column's score is the sum of factor times weight over ``rows``. Scores below ``min_score``, which must be
        positive, are excluded. The search is branch and bound over a queue of column ranges, each with the current node
        for every row and an upper bound on its scores. Ranges with the highest bounds are split first, and a range is
        pruned as soon as ``k`` fully scored columns exceed its bound.
        """
        scores = np.zeros((1 << self.height) + 1, np.int64)
        row_bits = (rows >> np.arange(self.height)[:, None] & 1).astype(np.int32)
        starts = np.array([0])
        shifts = np.array([self.height])
        nodes = np.ones((1, len(rows)), np.int32)
        self._add_points(scores, nodes, rows, factors)
        bounds = np.array([np.iinfo(np.int64).max])
        top_columns = np.zeros(0, np.int64)
        while len(bounds):
            batch, pending = np.split(np.argsort(-bounds), [RANGES_PER_STEP])
            shift = shifts[batch] - 1
            child_nodes = self.children.take(
                2 * nodes[batch] + row_bits[shift], axis=1
            ).reshape(-1, len(rows))
            start = np.append(starts[batch], starts[batch] + (1 << shift))
            shift = np.append(shift, shift)
            # A column's score is its partial score from ancestor nodes plus at most one more point per row.
            max_partial = np.maximum.reduceat(
                scores, np.column_stack([start, start + (1 << shift)]).ravel()
            )[::2]
            bound = max_partial + self.weights.take(child_nodes) @ factors
            self._add_points(scores, child_nodes, rows, factors)

            top_columns = np.append(top_columns, start[shift == 0])
            if len(top_columns) >= k:
                min_score = max(min_score, np.partition(scores[top_columns], -k)[-k])
            top_columns = top_columns[scores[top_columns] >= min_score]
            pending, is_open = pending[bounds[pending] >= min_score], (shift > 0) & (
                bound >= min_score
            )
            queues = zip(
                (starts, shifts, nodes, bounds), (start, shift, child_nodes, bound)
            )
            starts, shifts, nodes, bounds = (
                np.concatenate([old[pending], new[is_open]]) for old, new in queues
            )
        return top_columns, scores[top_columns]

    def _add_points(
        self,
        scores: np.ndarray,
        nodes: np.ndarray,
        rows: np.ndarray,
        factors: np.ndarray,
    ) -> None:
        """Add factor times weight to the column score for each node whose point lies in the row being traversed."""
        hits = np.flatnonzero((self.rows.take(nodes) == rows) & (nodes > 0))
        hit_nodes = nodes.take(hits)
        np.add.at(
            scores,
            self.columns[hit_nodes],
            self.weights[hit_nodes] * factors[hits % len(rows)],
        )


def _argmax_per_run(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the index of the maximum weight in each run of equal keys."""
    n_bits = len(keys).bit_length()
    return (
        np.maximum.reduceat(weights << n_bits | np.arange(len(keys)), run_starts(keys))
        & (1 << n_bits) - 1
    )


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit ``i`` of each value to position ``2 * i``."""
    values = values.astype(np.int64)
    for width, mask in zip((16, 8, 4, 2, 1), _MORTON_MASKS[1:]):
        values = (values | values << width) & mask
    return values


def _compact_bits(values: np.ndarray) -> np.ndarray:
    """Move bit ``2 * i`` of each value to position ``i`` and drop the others."""
    values = values & _MORTON_MASKS[-1]
    for width, mask in zip((1, 2, 4, 8, 16), _MORTON_MASKS[-2::-1]):
        values = (values | values >> width) & mask
    return values


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Encode values as byte planes, least significant first. The upper planes are mostly zeros and compress well."""
    width = (int(values.max()).bit_length() + 7) // 8
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_byte_planes(planes: bytes, length: int) -> np.ndarray:
    values = np.zeros((length, 8), np.uint8)
    values[:, : len(planes) // length] = (
        np.frombuffer(planes, np.uint8).reshape(-1, length).T
    )
    return values.view("<i8").ravel()
