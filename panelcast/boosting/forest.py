"""Tree ensemble represented as three flat arrays, used for training, storage, broadcasting and scoring."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from panelcast.sources.folders import Folder

LEAF = -1
STORED_SCHEMA = "tree bigint, features array<smallint>, values array<double>"
NODES_PER_FILE = 1 << 20
# Number of levels to traverse before filtering out rows that have reached a leaf.
LEVELS_PER_PASS = 4
# Bitmap scoring is only faster with enough rows and, on average, few enough nodes and distinct predicates per tree.
MIN_BITMAP_ROWS = 2048
MAX_BITMAP_NODES = 1200
MAX_BITMAP_TESTS = 64
MAX_BITMAP_BYTES = 64 << 20


@dataclass(frozen=True, eq=False)
class Forest:
    """A sequence of trees, each stored in breadth-first order. ``sizes`` holds the node count of each tree.

    Child pointers are implicit: a tree's k-th split (zero-based) has children at 2k + 1 and 2k + 2. A row goes left if
    its feature value is at most the split's value. A ``LEAF`` node's value is the tree's contribution to the prediction.
    """

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_nodes(
        cls,
        tree_ids: np.ndarray,
        node_ids: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
    ) -> "Forest":
        """Build a forest sorted by tree id from unordered nodes. Roots have id 1; node n has children 2n and 2n + 1."""
        keys = tree_ids.astype(np.int64) << 32 | node_ids
        order = np.argsort(keys)
        keys = keys[order]
        is_reachable = np.zeros(len(order), bool)
        frontier = np.unique(tree_ids).astype(np.int64) << 32 | 1
        while len(frontier):
            indices = np.searchsorted(keys, frontier)
            if not np.array_equal(keys.take(indices, mode="clip"), frontier):
                raise ValueError(
                    "A tree lacks its root, or a split one of its children."
                )
            is_reachable[indices] = True
            parents = frontier[features[order[indices]] != LEAF]
            frontier = np.add.outer(parents + (parents & 0xFFFFFFFF), [0, 1]).ravel()
        nodes = order[is_reachable]
        return cls(
            np.unique(tree_ids[nodes], return_counts=True)[1],
            features[nodes].astype(np.int16),
            values[nodes],
        )

    @classmethod
    def joined(cls, forests: Sequence["Forest"]) -> "Forest":
        empty = np.zeros(0, np.int64), np.zeros(0, np.int16), np.zeros(0)
        return cls(
            *map(np.concatenate, zip(empty, *(forest.arrays for forest in forests)))
        )

    @classmethod
    def load(cls, folder: Folder) -> "Forest":
        """Load the trees saved in ``folder``, or return an empty forest if it does not exist."""
        if not folder.names():
            return cls.joined([])
        table = (
            folder.spark.read.schema(STORED_SCHEMA)
            .parquet(folder.path)
            .toArrow()
            .sort_by("tree")
        )
        features, values = (
            table[name].combine_chunks() for name in ("features", "values")
        )
        return cls(
            features.value_lengths().to_numpy(),
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def save(self, folder: Folder, n_earlier: int = 0) -> None:
        """Append one row per tree to a Parquet table of ``n_earlier`` trees. An interrupted save leaves no gaps."""
        for chunk in self.parts(NODES_PER_FILE):
            list_arrays = [
                pa.ListArray.from_arrays(chunk.bounds, column)
                for column in (chunk.features, chunk.values)
            ]
            table = pa.table(
                [n_earlier + np.arange(len(chunk)), *list_arrays],
                ["tree", "features", "values"],
            )
            folder.publish_table(f"trees-{n_earlier:06}.parquet", table)
            n_earlier += len(chunk)

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, tree_slice: slice) -> "Forest":
        start, end, _ = tree_slice.indices(len(self))
        node_slice = slice(self.bounds[start], self.bounds[end])
        return Forest(
            self.sizes[start:end], self.features[node_slice], self.values[node_slice]
        )

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Forest) and all(
            map(np.array_equal, self.arrays, other.arrays)
        )

    @property
    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.sizes, self.features, self.values

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start offset of each tree, followed by the total node count."""
        return np.append(0, np.cumsum(self.sizes))

    @property
    def n_leaves(self) -> np.ndarray:
        return (self.sizes + 1) // 2

    def parts(self, n_nodes: int) -> list["Forest"]:
        """Split into chunks of whole trees. A chunk may exceed ``n_nodes`` by less than the size of its last tree."""
        _, starts = np.unique(self.bounds[:-1] // n_nodes, return_index=True)
        return [self[start:end] for start, end in pairwise([*starts, len(self)])]

    def node_numbers(self) -> np.ndarray:
        """Return the id of each node, in the numbering that ``from_nodes`` expects."""
        is_split = self.features != LEAF
        n_splits_before = np.cumsum(is_split) - is_split
        node_ids = np.ones(len(is_split), np.int32)
        level = roots = self.bounds[:-1]
        while len(level):
            parents, roots = (
                np.repeat(nodes[is_split[level]], 2) for nodes in (level, roots)
            )
            side = np.arange(len(parents)) % 2
            level = (
                roots
                + 2 * (n_splits_before[parents] - n_splits_before[roots])
                + 1
                + side
            )
            node_ids[level] = 2 * node_ids[parents] + side
        return node_ids

    def leaf_values(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Return an iterator with one array per tree, holding the leaf value for each row."""
        if len(matrix) >= MIN_BITMAP_ROWS and len(
            self.features
        ) <= MAX_BITMAP_NODES * len(self):
            n_predicates = len(self._tests[0])
            n_bytes = (
                (n_predicates + self.sizes.max(initial=0).item()) * len(matrix) // 8
            )
            if (
                n_predicates <= MAX_BITMAP_TESTS * len(self)
                and n_bytes <= MAX_BITMAP_BYTES
            ):
                return self._by_bitmaps(matrix)
        return self._by_descent(matrix)

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return sum(self.leaf_values(matrix), np.zeros(len(matrix)))

    @cached_property
    def _tests(self) -> tuple[list[tuple[int, float]], np.ndarray]:
        """The distinct ``(feature, threshold)`` split predicates, and each node's index into that list."""
        predicates = []
        predicate_ids = np.zeros(len(self.features), np.int32)
        for feature in np.flatnonzero(
            np.bincount(self.features[self.features != LEAF])
        ).tolist():
            (nodes,) = (self.features == feature).nonzero()
            thresholds, inverse = np.unique(
                self.values[nodes].astype(float), return_inverse=True
            )
            predicate_ids[nodes] = len(predicates) + inverse
            predicates += [(feature, threshold) for threshold in thresholds.tolist()]
        return predicates, predicate_ids

    def _by_bitmaps(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Score with a row bitmap per node. Predicates are evaluated once for all trees, and each split is one AND."""
        (predicates, predicate_ids), n_rows = self._tests, len(matrix)
        columns = {
            feature: matrix[:, feature].astype(float) for feature in dict(predicates)
        }
        predicate_bitmaps = np.zeros((len(predicates), (n_rows + 63) // 64), np.int64)
        for bitmap, (feature, threshold) in zip(
            predicate_bitmaps.view(np.uint8), predicates
        ):
            bitmap[: (n_rows + 7) // 8] = np.packbits(columns[feature] <= threshold)
        node_bitmaps = np.full(
            (self.sizes.max(initial=1), predicate_bitmaps.shape[1]), ~0, np.int64
        )
        for start, end in pairwise(self.bounds.tolist()):
            is_leaf = self.features[start:end] == LEAF
            splits = np.flatnonzero(~is_leaf)
            leaves = np.flatnonzero(is_leaf)
            n_processed = 0
            while len(
                level := splits[n_processed : splits.searchsorted(2 * n_processed + 1)]
            ):
                parents = node_bitmaps.take(level, 0)
                children = node_bitmaps[2 * n_processed + 1 :][: 2 * len(level)]
                left_bitmaps = predicate_bitmaps.take(
                    predicate_ids.take(start + level), 0
                )
                left_bitmaps &= parents
                children[::2], children[1::2] = left_bitmaps, np.bitwise_xor(
                    parents, left_bitmaps, out=parents
                )
                n_processed += len(level)
            yield self.values.take(start + leaves).take(
                _decode_bitmap_indices(node_bitmaps.take(leaves, 0), n_rows)
            )

    def _by_descent(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Score by vectorised tree traversal, advancing all rows one level at a time."""
        n_rows = len(matrix)
        data = matrix.T.astype(float, order="C").ravel()
        for start, end in pairwise(self.bounds.tolist()):
            features = self.features[start:end].astype(np.intp)
            values = self.values[start:end]
            is_split = features != LEAF
            # Comparing <= NaN is always false and a leaf is its own right child, so rows stay at their leaf.
            thresholds = np.where(is_split, values, np.nan)
            offsets = is_split * features * n_rows
            right_child = np.where(
                is_split, 2 * np.cumsum(is_split), np.arange(end - start)
            )
            rows = np.arange(n_rows)
            nodes = np.zeros(n_rows, np.intp)
            leaf_indices = np.empty(n_rows, np.intp)
            while len(rows):
                for _ in range(LEVELS_PER_PASS):
                    nodes = right_child.take(nodes) - (
                        data.take(offsets.take(nodes) + rows) <= thresholds.take(nodes)
                    )
                leaf_indices[rows] = nodes
                (active,) = is_split.take(nodes).nonzero()
                rows = rows.take(active)
                nodes = nodes.take(active)
            yield values.take(leaf_indices)


def _decode_bitmap_indices(bitmaps: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the index of the one bitmap containing each row, decoded bit by bit. Modifies ``bitmaps`` in place."""
    indices = np.zeros(n_rows, np.min_scalar_type(len(bitmaps)))
    for bit in reversed(range((len(bitmaps) - 1).bit_length())):
        bitmaps, upper = bitmaps[: 1 << bit], bitmaps[1 << bit :]
        indices += indices
        indices += np.unpackbits(
            np.bitwise_or.reduce(upper).view(np.uint8), count=n_rows
        )
        bitmaps[: len(upper)] |= upper
    return indices
