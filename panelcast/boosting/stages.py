"""Boosting stages: consecutive trees that share their top splits (the trunk) and differ in the subtrees below.

The trunk is fitted on all rows using the residuals at the start of the stage, and its leaves define the regions. Each
tree grows one subtree per region, best-first, from its own residuals and row and feature samples. If each region fits
in a task, one job grows the subtrees of many trees. Trees with too few leaves for that many regions need a job per level.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.boosting.bins import to_feature_matrix
from panelcast.boosting.blocks import (
    BLOCK_COLUMNS,
    BLOCK_SCHEMA,
    packed,
    slice_batch,
    unpack_blocks,
)
from panelcast.boosting.forest import LEAF, Forest
from panelcast.boosting.levels import grow_by_levels, make_leaf_router
from panelcast.boosting.regions import Region, sort_by_id_features
from panelcast.boosting.settings import BoostedTrees
from panelcast.boosting.splits import (
    HistogramLayout,
    Node,
    SparseHistogramLayout,
    SplitSearch,
    Subtree,
)
from panelcast.sources.folders import WorkingTable

# Residuals change fastest early in training, so stages start short and then double in length every two stages.
FIRST_STAGE_TREES = 25
MAX_STAGE_TREES = 800
# Minimum fraction of a trunk node's rows on each side of its split.
TRUNK_BALANCE = 0.25
# Each row in a region uses about 250 bytes of task memory.
MAX_REGION_ROWS = 2_000_000
# Deepen the trunk until each region fits in a task, provided a tree has at least this many leaves per full task.
MIN_LEAVES_PER_TASK = 8
# A deepened trunk needs more balanced splits so that it uses less of the tree's depth.
DEEP_TRUNK_BALANCE = 0.4
# Maximum number of nodes that one job may return to the driver.
MAX_NODES_PER_STEP = 1_000_000
# Batch size for routing rows to regions, large enough to fill blocks even with a thousand regions.
ROWS_PER_SHUFFLE_BATCH = 1 << 16

_PARTITIONED_SCHEMA = f"{BLOCK_SCHEMA}, task int"
# The first block of each region also holds the region's nodes, serialized as a ``_NODE_DTYPE`` array.
_GROWTH_RESULT_SCHEMA = f"{BLOCK_SCHEMA}, region int, nodes binary"
_NODE_DTYPE = np.dtype(
    [
        *((name, "i4") for name in ("tree", "region", "number", "cell")),
        ("value", "f8"),
        ("has_gain", "?"),
    ]
)


def stage_end(n_trees: int) -> int:
    """Return the total tree count at the end of the stage that contains the next tree."""
    stage_size = FIRST_STAGE_TREES
    while 4 * stage_size <= n_trees and stage_size < MAX_STAGE_TREES:
        stage_size *= 2
    return n_trees - n_trees % stage_size + stage_size


@dataclass(frozen=True)
class Stage:
    """A trunk and its ``regions``, largest first. Leaf values and residuals are quantized to multiples of ``unit``."""

    cells: HistogramLayout
    settings: BoostedTrees
    unit: float
    trunk: list[Node]
    regions: list[Node]
    max_region_rows: int

    @classmethod
    def begin(
        cls,
        blocks_df: DataFrame,
        n_rows: int,
        search: SplitSearch,
        unit: float,
        max_region_rows: int,
    ) -> "Stage":
        """Fit the trunk on the features sampled by ``search``, the split finder of the stage's first tree.

        If the configured regions would be too large for a task, scale their number with the data instead of their size.
        """
        settings = search.settings
        trunk_settings = replace(settings, row_fraction=1)
        region_rows = n_rows * settings.region_share
        trunk_search = replace(
            search,
            settings=trunk_settings,
            small_enough=region_rows,
            min_share=TRUNK_BALANCE,
        )
        if (
            max_region_rows
            < region_rows
            < n_rows
            <= max_region_rows * settings.leaf_budget / MIN_LEAVES_PER_TASK
        ):
            trunk_search = replace(
                trunk_search, small_enough=max_region_rows, min_share=DEEP_TRUNK_BALANCE
            )
        trunk = Subtree([], [Node(1, (0, n_rows))])
        if trunk_search.may_split(trunk.leaves[0]):
            (trunk,) = grow_by_levels(
                blocks_df, trunk_search, [], {1: settings.leaf_budget}
            )
        regions = sorted(trunk.leaves, key=lambda node: (-node.n_rows, node.number))
        return cls(search.cells, settings, unit, trunk.splits, regions, max_region_rows)

    @property
    def fits_in_tasks(self) -> bool:
        """Whether each region fits in a task. False for a single region, which would put all rows in one task."""
        return len(self.regions) > 1 and self.regions[0].n_rows <= self.max_region_rows

    @property
    def trees_per_step(self) -> int:
        """Maximum number of trees that ``grow`` can build before the stored residuals must be updated."""
        max_leaves = min(
            self.settings.leaf_budget,
            sum(int(region.n_rows) for region in self.regions),
        )
        return (
            max(MAX_NODES_PER_STEP // (2 * max_leaves), 1) if self.fits_in_tasks else 1
        )

    def grow(self, table: WorkingTable, tree_ids: range) -> Forest:
        """Grow the given trees, which split on bin indices, from blocks holding the residuals before the first one.

        The leaf budget is allocated to regions by row count. If a region runs out of useful splits, its unused budget
        goes to the largest one that still has some, which keeps its splits, adds more and recomputes its leaf values.

        If ``fits_in_tasks`` is true, this also updates the residuals in ``table``, since the tasks already have them.
        """
        budgets = np.tile(self._leaf_shares(), (len(tree_ids), 1))
        nodes, active_regions = np.zeros(0, _NODE_DTYPE), np.arange(len(self.regions))
        staged_dfs = []
        while len(active_regions):
            is_active = np.isin(nodes["region"], active_regions)
            fixed_splits = nodes[is_active & (nodes["cell"] != LEAF)]
            if self.fits_in_tasks:
                new_nodes, staged_df = self._crowns_in_tasks(
                    table, tree_ids, active_regions.tolist(), budgets, fixed_splits
                )
                staged_dfs = [
                    *(
                        df.filter(~col("region").isin(active_regions.tolist()))
                        for df in staged_dfs
                    ),
                    staged_df,
                ]
            else:
                new_nodes = self._crowns_by_levels(
                    table.rows, tree_ids, active_regions.tolist(), budgets, fixed_splits
                )
            nodes = np.append(nodes[~is_active], new_nodes)
            budgets, active_regions = self._with_leftover_leaves(
                nodes[nodes["cell"] == LEAF], tree_ids
            )
        if staged_dfs:
            table.adopt(reduce(DataFrame.union, staged_dfs).select(BLOCK_COLUMNS))
        trunk_records = [
            (tree, 0, node.number, node.cell, 0, True)
            for tree in tree_ids
            for node in self.trunk
        ]
        nodes = np.append(nodes, np.array(trunk_records, _NODE_DTYPE))
        cell = nodes["cell"]
        features = np.where(cell == LEAF, LEAF, self.cells.features[cell])
        values = np.where(cell == LEAF, nodes["value"], self.cells.bins[cell])
        return Forest.from_nodes(nodes["tree"], nodes["number"], features, values)

    def _leaf_shares(self) -> np.ndarray:
        budget = self.settings.leaf_budget
        sizes = np.array([region.n_rows for region in self.regions])
        if self.settings.max_leaves is None:
            return np.full(len(sizes), budget)
        return 1 + np.diff(
            np.round(np.cumsum(sizes) / sizes.sum() * (budget - len(sizes))), prepend=0
        ).astype(int)

    def _with_leftover_leaves(
        self, leaves: np.ndarray, tree_ids: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reallocate unused leaves and return the new budgets per tree and region, plus the regions to grow further."""
        budgets, has_gain = np.zeros((2, len(tree_ids), len(self.regions)), int)
        subtree_indices = leaves["tree"] - tree_ids.start, leaves["region"]
        np.add.at(budgets, subtree_indices, 1)
        np.maximum.at(has_gain, subtree_indices, leaves["has_gain"])
        unused_budget = (
            self.settings.leaf_budget - budgets.sum(axis=1)
        ) * has_gain.max(axis=1)
        target_regions = has_gain.argmax(axis=1)
        budgets[np.arange(len(tree_ids)), target_regions] += unused_budget
        return budgets, np.unique(target_regions[unused_budget > 0])

    def _crowns_by_levels(
        self,
        blocks_df: DataFrame,
        tree_ids: range,
        regions: list[int],
        budgets: np.ndarray,
        fixed_splits: np.ndarray,
    ) -> np.ndarray:
        (search,) = self._searches(self.cells, tree_ids, fixed_splits)
        root_budgets = {
            self.regions[region].number: budgets[0, region] for region in regions
        }
        subtrees = zip(
            regions,
            grow_by_levels(blocks_df, search, self.trunk, root_budgets),
            strict=True,
        )
        return np.array(
            [
                node
                for region, subtree in subtrees
                for node in self._records(search.tree, region, subtree)
            ],
            _NODE_DTYPE,
        )

    def _crowns_in_tasks(
        self,
        table: WorkingTable,
        tree_ids: range,
        regions: list[int],
        budgets: np.ndarray,
        fixed_splits: np.ndarray,
    ) -> tuple[np.ndarray, DataFrame]:
        """Grow subtrees in one task per region and return their nodes and staged blocks with updated residuals."""
        route = make_leaf_router(
            self.cells, self.trunk, [self.regions[region] for region in regions]
        )

        def assign_partitions(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in unpack_blocks(blocks, ROWS_PER_SHUFFLE_BATCH):
                partition_ids = route(to_feature_matrix(batch["bins"]))
                order = np.argsort(partition_ids, kind="stable")
                for indices in np.split(
                    order, np.flatnonzero(np.diff(partition_ids[order])) + 1
                ):
                    if (partition_id := partition_ids[indices[0]]) >= 0:
                        yield _with_constant_columns(
                            packed(batch.take(indices)),
                            task=pa.scalar(partition_id, pa.int32()),
                        )

        def grow_region(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch = sort_by_id_features(
                pa.concat_batches(list(unpack_blocks(blocks))), self.cells
            )
            bins = to_feature_matrix(batch["bins"])
            region = regions[route(bins[:1])[0]]
            cells = SparseHistogramLayout(self.cells, bins)
            region_data = Region(batch, cells)
            region_splits = fixed_splits[fixed_splits["region"] == region]
            records = []
            region_splits["cell"] = np.searchsorted(
                cells.origins, region_splits["cell"]
            )
            for search, n_leaves in zip(
                self._searches(cells, tree_ids, region_splits),
                budgets[:, region].tolist(),
                strict=True,
            ):
                subtree = region_data.grow(
                    search, self.regions[region].number, n_leaves, self._leaf_value
                )
                records += self._records(search.tree, region, subtree)
            nodes = np.array(records, _NODE_DTYPE)
            nodes["cell"] = np.where(
                nodes["cell"] == LEAF, LEAF, cells.origins[nodes["cell"]]
            )
            region_scalar = pa.scalar(region, pa.int32())
            updated_batch = region_data.rows()
            yield _with_constant_columns(
                packed(updated_batch[:1]),
                region=region_scalar,
                nodes=pa.scalar(nodes.tobytes()),
            )
            for chunk in slice_batch(updated_batch[1:]):
                yield _with_constant_columns(
                    packed(chunk),
                    region=region_scalar,
                    nodes=pa.scalar(None, pa.binary()),
                )

        partitioned_df = table.rows.mapInArrow(
            assign_partitions, _PARTITIONED_SCHEMA
        ).repartitionById(len(regions), "task")
        staged_df = table.draft(
            partitioned_df.mapInArrow(grow_region, _GROWTH_RESULT_SCHEMA)
        )
        return (
            np.frombuffer(
                b"".join(
                    blob for (blob,) in staged_df.select("nodes").dropna().collect()
                ),
                _NODE_DTYPE,
            ),
            staged_df,
        )

    def _searches(
        self, cells: HistogramLayout, tree_ids: range, fixed_splits: np.ndarray
    ) -> Iterator[SplitSearch]:
        trunk_features = [self.cells.features[node.cell] for node in self.trunk]
        splits_by_tree = defaultdict(dict)
        for tree, node_id, cell in fixed_splits[["tree", "number", "cell"]].tolist():
            splits_by_tree[tree][node_id] = cell
        return (
            SplitSearch(
                cells, self.settings, tree, trunk_features, splits_by_tree[tree]
            )
            for tree in tree_ids
        )

    def _leaf_value(self, leaf: Node) -> float:
        return round(self.settings.learning_rate * leaf.mean / self.unit) * self.unit

    def _records(self, tree: int, region: int, subtree: Subtree) -> list[tuple]:
        splits = [
            (tree, region, node.number, node.cell, 0, True) for node in subtree.splits
        ]
        leaves = [
            (tree, region, node.number, LEAF, self._leaf_value(node), node.gain > 0)
            for node in subtree.leaves
        ]
        return splits + leaves


def _with_constant_columns(
    blocks: pa.RecordBatch, **labels: pa.Scalar
) -> pa.RecordBatch:
    constants = [pa.repeat(label, len(blocks)) for label in labels.values()]
    return pa.record_batch(
        [*blocks.columns, *constants], [*blocks.column_names, *labels]
    )
