"""Tests for bitmap-based scoring of large batches with many small trees."""

import numpy as np
import pytest

from panelcast.boosting.forest import LEAF, Forest


def make_synthetic_forest(leaf_counts: list[int], thresholds: list[float]) -> Forest:
    rng, nodes = np.random.default_rng(0), []
    for tree, n_leaves in enumerate(leaf_counts):
        leaves = [1]
        while len(leaves) < n_leaves:
            node_id = leaves.pop(rng.integers(len(leaves)))
            nodes.append((tree, node_id, rng.integers(12), rng.choice(thresholds)))
            leaves += [2 * node_id, 2 * node_id + 1]
        nodes += [(tree, node_id, LEAF, rng.normal()) for node_id in leaves]
    return Forest.from_nodes(*map(np.array, zip(*nodes)))


@pytest.mark.parametrize(
    "values",
    [np.uint16([0, 1, 2, 3]), np.array([-np.inf, -0.0, 0.5, 1, 2, np.inf, np.nan])],
)
def test_bitmap_scoring_matches_tree_traversal(monkeypatch, values):
    forest = make_synthetic_forest(
        [1, 2, 3, 31, 255, 256, 257, 511], [0, 0.5, 1, 2, np.inf, np.nan]
    )
    rows = np.random.default_rng(1).choice(values, (3003, 12))
    expected = np.hstack(
        [list(forest.leaf_values(small_batch)) for small_batch in np.split(rows, 7)]
    )
    monkeypatch.delattr(Forest, "_by_descent")
    np.testing.assert_array_equal(list(forest.leaf_values(rows)), expected)
    assert not forest[:0].predict(rows).any()
