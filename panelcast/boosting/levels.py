"""Distributed level-wise tree growth for data of any size. Each Spark job aggregates one level's histograms."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.boosting.bins import to_feature_matrix
from panelcast.boosting.blocks import unpack_blocks
from panelcast.boosting.forest import LEAF, Forest
from panelcast.boosting.histograms import scatter_add_runs
from panelcast.boosting.splits import (
    HistogramLayout,
    Node,
    SplitSearch,
    Subtree,
    grow_best_first,
)
from panelcast.session import ddl_to_arrow_schema

# Maximum histogram cells per task in one pass, at up to 24 bytes each. Wider levels are split across several jobs.
MAX_CELLS_PER_PASS = 1 << 23
# Maximum cells per output batch. Each batch is copied several times in transit, all in off-heap memory.
CELLS_PER_BATCH = 1 << 16
_BEST_SPLIT_SCHEMA = "slot bigint, totals array<double>, cell bigint, gain double, left_totals array<double>"


def grow_by_levels(
    df: DataFrame,
    search: SplitSearch,
    ancestor_splits: Sequence[Node],
    leaf_budgets: Mapping[int, int],
) -> list[Subtree]:
    """Grow a best-first subtree, within its leaf budget, from each node in ``leaf_budgets`` below ``ancestor_splits``.

    Each pass evaluates the children of every split still within budget. Better splits found deeper may later displace
    some of them, but an excluded split can never re-enter. The result is therefore exact, and needs one pass per level
    rather than one per leaf.
    """
    roots = [Node(node_id) for node_id in leaf_budgets]
    frontier, splits, evaluated = roots, [], set()
    nodes_per_pass = max(MAX_CELLS_PER_PASS // search.cells.count, 1)
    while True:
        for start in range(0, len(frontier), nodes_per_pass):
            _find_best_splits(
                df,
                search,
                [*ancestor_splits, *splits],
                frontier[start : start + nodes_per_pass],
            )
        evaluated.update(frontier)
        subtrees = [grow_best_first(root, leaf_budgets[root.number]) for root in roots]
        splits = [node for subtree in subtrees for node in subtree.splits]
        leaves = (node for subtree in subtrees for node in subtree.leaves)
        if not (
            frontier := [
                node
                for node in leaves
                if node not in evaluated and search.may_split(node)
            ]
        ):
            return subtrees


def make_leaf_router(
    cells: HistogramLayout, splits: Sequence[Node], targets: Sequence[Node]
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps each binned row to the index of its leaf in ``targets``, or -1 for other leaves."""
    target_indices = {node.number: index for index, node in enumerate(targets)}
    node_ids = [1, *(child.number for node in splits for child in node.children)]
    nodes = {node_id: (LEAF, target_indices.get(node_id, -1)) for node_id in node_ids}
    nodes |= {
        node.number: (cells.features[node.cell], cells.bins[node.cell])
        for node in splits
    }
    tree = Forest.from_nodes(
        np.zeros(len(nodes), int),
        np.array(list(nodes)),
        *np.array(list(nodes.values())).T,
    )
    return lambda bins: next(tree.leaf_values(bins))


def _find_best_splits(
    df: DataFrame, search: SplitSearch, splits: Sequence[Node], nodes: Sequence[Node]
) -> None:
    """Build per-partition histograms, merge them by cell, and collect only each node's best split to the driver."""
    cells = search.cells
    stat_cols = ["residual", "weight", "n_rows"][: cells.n_lines]
    schema = ", ".join(
        ["slot bigint, cell bigint", *(f"{name} double" for name in stat_cols)]
    )
    split_schema = ddl_to_arrow_schema(_BEST_SPLIT_SCHEMA)
    route = make_leaf_router(cells, splits, nodes)
    n_slots = len(nodes)

    def select_best_split(group: pa.Table) -> pa.Table:
        slot = group["slot"][0].as_py()
        histogram = np.zeros((len(stat_cols), cells.count))
        histogram[:, group["cell"].to_numpy()] = [
            group[name].to_numpy() for name in stat_cols
        ]
        node = search.examined_root(nodes[slot].number, cells.accumulate(histogram))
        best_split = (
            slot,
            node.totals,
            node.cell,
            node.gain,
            node.children[0].totals if node.children else None,
        )
        return pa.table([[value] for value in best_split], schema=split_schema)

    partials_df = df.mapInArrow(
        lambda blocks: _histograms(
            search, route, n_slots, stat_cols, unpack_blocks(blocks)
        ),
        schema,
    )
    histograms_df = partials_df.groupBy("slot", "cell").agg(
        *(F.sum(name).alias(name) for name in stat_cols)
    )
    for best_split in (
        histograms_df.groupBy("slot")
        .applyInArrow(select_best_split, _BEST_SPLIT_SCHEMA)
        .collect()
    ):
        nodes[best_split.slot].totals = best_split.totals
        if best_split.left_totals:
            nodes[best_split.slot].propose(
                best_split.cell, best_split.gain, best_split.left_totals
            )


def _histograms(
    search: SplitSearch,
    route: Callable,
    n_slots: int,
    stat_cols: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cells = search.cells
    # Pack weighted residuals and weights into complex numbers to sum both in one pass.
    packed_sums = np.zeros(n_slots * cells.count, complex)
    counts = np.zeros((len(stat_cols) - 2, n_slots * cells.count))
    for batch in filter(len, batches):
        slots = route(bins := to_feature_matrix(batch["bins"]))
        sampled_rows = np.flatnonzero(
            (slots >= 0) & search.draws(batch["ticket"].to_numpy())
        )
        residuals, weights = (
            batch[name].to_numpy().take(sampled_rows) for name in ("residual", "weight")
        )
        amounts = (residuals + 1j) * weights
        slot_offsets = cells.count * slots.take(sampled_rows)
        for start, column in zip(
            cells.starts, bins.take(sampled_rows, 0).T, strict=True
        ):
            scatter_add_runs(
                packed_sums[start:], indices := slot_offsets + column, amounts
            )
            for cell_counts in counts:
                scatter_add_runs(cell_counts[start:], indices, np.ones(len(indices)))
    sums = [packed_sums.real, packed_sums.imag, *counts]
    names = ["slot", "cell", *stat_cols]
    for start in range(0, len(packed_sums), CELLS_PER_BATCH):
        nonempty = start + np.flatnonzero(sums[-1][start : start + CELLS_PER_BATCH])
        yield pa.record_batch(
            [*np.divmod(nonempty, cells.count), *(stat[nonempty] for stat in sums)],
            names,
        )
