"""Near-duplicate detection for embeddings using an exact epsilon grid order join (Boehm et al., 2001).

Unit vectors with high cosine similarity lie within a distance epsilon of each other, as do their projections onto any
orthonormal axes. Vectors are sorted by their cell in a grid of width epsilon over the top principal axes. The sorted
sequence is then self-joined recursively: a pair of intervals is split further only if their bounding boxes are within
epsilon. Spark runs the upper levels of the recursion, down to block pairs, and the rest runs locally in each task.

Performance depends on how much variance the top axes capture. If vectors are spread evenly over many dimensions, few
interval pairs can be pruned and the cost approaches one dot product per pair, distributed in blocks across all tasks.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.components import (
    TILE_LINKS_SCHEMA,
    TileLinkAccumulator,
    copy_classes,
    with_components,
)
from panelcast.llm.partitioning import Columns, map_groups
from panelcast.llm.storage import materialize
from panelcast.operators.ordering import with_cumulative_offset
from panelcast.session import create_small_dataframe

# Branching factor for splitting intervals of blocks in Spark, and the interval length at which a task stops recursing.
FANOUT = 8
LEAF_ROWS = 512
# Maximum vector elements per block, and the row count below which a block is not split just to increase parallelism.
BLOCK_VALUES = 4 << 20
SMALL_BLOCK_ROWS = 4096
# Maximum width of the moment matrix. Longer vectors have adjacent dimensions pooled before their axes are computed.
MOMENT_WIDTH = 2048


def embedding_duplicates(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.95,
    n_axes: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least ``min_cosine``.

    Reads ``vec_id`` and ``embedding`` and ignores other columns. For each row, returns ``vec_id``, ``n_links`` (number
    of directly linked rows), ``component_id`` (smallest id in its connected component) and ``kept`` (whether the row
    has that id). ``n_axes`` and ``block_rows`` (derived from the input size by default) only affect performance.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions never link. Identical vectors always link, and duplicate rows are counted and returned separately. Long
    vectors are not truncated. Rows with a null id are dropped, and empty input produces empty output.
    """
    if not -1 < min_cosine <= 1:
        raise ValueError("min_cosine must lie in (-1, 1].")
    embedding = col("embedding")
    is_valid = forall(embedding, lambda value: F.abs(value) < math.inf) & exists(
        embedding, lambda value: value != 0
    )
    digest = struct(
        xxhash64(embedding).alias("high"),
        xxhash64(size(embedding), embedding).alias("low"),
    )
    rows = vectors.select(
        col("vec_id").cast("bigint"), embedding, when(is_valid, digest).alias("content")
    )
    rows = rows.filter(col("vec_id").isNotNull())
    digests = materialize(rows.drop("embedding"), "vector-digests")
    duplicate_groups = copy_classes(digests, "vec_id")
    representatives = rows.withColumnRenamed("vec_id", "node").join(
        duplicate_groups, ["node", "content"]
    )
    distinct_vectors = materialize(
        representatives.dropDuplicates(["node", "content"]), "distinct-vectors"
    )

    dim_counts, links = _link_rare_dimensions(distinct_vectors, n_axes, min_cosine)
    for dim, count in dim_counts:
        dim_vectors = distinct_vectors.filter(size(embedding) == dim)
        axes = _principal_axes(dim_vectors, dim, n_axes)
        n_rows = block_rows or rows_per_block(
            count, dim, vectors.sparkSession.sparkContext.defaultParallelism
        )
        points = _with_grid_order(dim_vectors, axes, _cosine_to_epsilon(min_cosine))
        blocks = materialize(
            points.withColumn("block", expr(f"position div {n_rows}")), "grid-order"
        )
        links = links.union(
            _join_blocks(blocks, math.ceil(count / n_rows), axes, min_cosine)
        )
    linked = with_components(digests, "vec_id", duplicate_groups, links)
    return linked.select(
        "vec_id",
        "n_links",
        "component_id",
        (col("vec_id") == col("component_id")).alias("kept"),
    )


def rows_per_block(n_vectors: int, dim: int, n_cores: int) -> int:
    """Return the largest block size that fits in memory and still yields about two block pairs per core.

    Larger blocks are preferred because each block is replicated once per neighbouring block.
    """
    target_rows = math.ceil(n_vectors / math.ceil(2 * math.sqrt(n_cores)))
    return min(max(target_rows, SMALL_BLOCK_ROWS), math.ceil(BLOCK_VALUES / dim))


def find_candidate_intervals(
    left: np.ndarray,
    right: np.ndarray | None,
    epsilon: float,
    leaf_rows: int = LEAF_ROWS,
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals that may contain points within ``epsilon``. Self-joins if ``right`` is None."""
    sequences = (left, left if right is None else right)

    @cache
    def bounding_box(side: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        return sequences[side][start:end].min(axis=0), sequences[side][start:end].max(
            axis=0
        )

    def split_interval(start: int, end: int) -> list[tuple[int, int]]:
        return (
            [(start, end)]
            if end - start <= leaf_rows
            else [(start, (start + end) // 2), ((start + end) // 2, end)]
        )

    def search(
        left_span: tuple[int, int], right_span: tuple[int, int]
    ) -> Iterator[tuple[slice, slice]]:
        (left_low, left_high), (right_low, right_high) = bounding_box(
            0, *left_span
        ), bounding_box(1, *right_span)
        gaps = np.maximum(0, np.maximum(left_low - right_high, right_low - left_high))
        if gaps @ gaps > epsilon**2 or (right is None and left_span > right_span):
            return
        if max(left_span[1] - left_span[0], right_span[1] - right_span[0]) <= leaf_rows:
            yield slice(*left_span), slice(*right_span)
        else:
            for pair in product(
                split_interval(*left_span), split_interval(*right_span)
            ):
                yield from search(*pair)

    return search((0, len(sequences[0])), (0, len(sequences[1])))


def _cosine_to_epsilon(min_cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors, plus a rounding tolerance."""
    return math.sqrt(2 - 2 * min_cosine) + 1e-6


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Scaling by the largest absolute value first prevents overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _link_rare_dimensions(
    vectors: DataFrame, n_axes: int, min_cosine: float
) -> tuple[list[Row], DataFrame]:
    """Return the dimensions that need their own grid order join, with counts, and the links for all other dimensions.

    The most common dimension needs its own join, as does any that exceeds a small block. All the rest share one job.
    """
    dim = size("embedding").alias("length")
    count = col("count")
    counts = materialize(
        vectors.groupBy(dim).count().filter(count > 1), "vector-lengths"
    )
    top_dims = counts.orderBy(count.desc(), "length").take(2)
    if len(top_dims) < 2:
        return top_dims, create_small_dataframe(
            vectors.sparkSession, [], TILE_LINKS_SCHEMA
        )
    fits_block = (count <= SMALL_BLOCK_ROWS) & (count * col("length") <= BLOCK_VALUES)
    is_rare = fits_block & (col("length") != top_dims[0]["length"])
    rare_vectors = vectors.select(dim, "node", "copies", "embedding").join(
        counts.filter(is_rare), "length", "left_semi"
    )
    links = map_groups(
        rare_vectors,
        ["length"],
        partial(_link_block, n_axes, min_cosine),
        TILE_LINKS_SCHEMA,
    )
    return counts.filter(~is_rare).collect(), links


def _principal_axes(vectors: DataFrame, dim: int, n_axes: int) -> np.ndarray:
    """Return the top principal axes of the normalized vectors as columns. Only the second-moment matrix is collected.

    Axes computed from pooled dimensions are still orthonormal, so pooling may slow the join but never misses a link.
    """
    width = min(dim, MOMENT_WIDTH)
    starts = np.arange(width) * dim // width
    sizes = np.diff(starts, append=dim)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            pooled = np.add.reduceat(
                _normalize_rows(_to_matrix(batch["embedding"])), starts, axis=1
            ) / np.sqrt(sizes)
            padded = np.column_stack([pooled, np.ones(batch.num_rows)])
            total += padded.T @ padded
        if total[-1, -1]:
            yield pa.record_batch(
                {"cell": np.arange(total.size), "moment": total.ravel()}
            )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_moments, "cell bigint, moment double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    total = cells["moment"].to_numpy().reshape(width + 1, -1)
    mean = total[-1, :-1] / total[-1, -1]
    axes = np.linalg.eigh(
        total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)
    ).eigenvectors[:, ::-1][:, :n_axes]
    return np.repeat(axes / np.sqrt(sizes)[:, None], sizes, axis=0)


def _with_grid_order(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Add each vector's projection onto ``axes`` (``shadow``) and its ``position`` when sorted by grid cell."""

    def project(embeddings: pa.Array) -> pa.Array:
        projections = _normalize_rows(_to_matrix(embeddings)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(projections) + 1) * projections.shape[1], projections.ravel()
        )

    projected = vectors.withColumn(
        "shadow", arrow_udf(project, "array<double>")("embedding")
    )
    cells = transform("shadow", lambda coordinate: floor(coordinate / epsilon))
    binned = projected.withColumns({"cells": cells, "one": lit(1)})
    ranked = with_cumulative_offset(
        binned, ["cells", "node", "content"], "one", "position"
    )
    return ranked.select("position", "node", "copies", "shadow", "embedding")


def _find_candidate_block_pairs(
    points: DataFrame, n_blocks: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Find block pairs (``left <= right``) that may contain points within ``epsilon``, pruning top-down."""

    def merge_boxes(boxes: DataFrame, group_size: int) -> DataFrame:
        corners = [
            array(*(agg_func(col(corner)[axis]) for axis in range(n_axes))).alias(
                corner
            )
            for corner, agg_func in (("low", F.min), ("high", F.max))
        ]
        return boxes.groupBy(expr(f"span div {group_size}").alias("span")).agg(*corners)

    def expand_children(pairs: DataFrame, side: str, boxes: DataFrame) -> DataFrame:
        children = explode(
            sequence(col(side) * FANOUT, col(side) * FANOUT + FANOUT - 1)
        )
        return pairs.withColumn(side, children).join(
            boxes.toDF(side, f"{side}_low", f"{side}_high"), side
        )

    def axis_gap(axis: int) -> Column:
        low, high = (
            [col(f"{side}_{corner}")[axis] for side in ("left", "right")]
            for corner in ("low", "high")
        )
        return greatest(lit(0.0), low[0] - high[1], low[1] - high[0])

    levels = [
        materialize(
            merge_boxes(
                points.select("block", "shadow", "shadow").toDF("span", "low", "high"),
                1,
            ),
            "boxes",
        )
    ]
    while FANOUT ** len(levels) < n_blocks:
        levels.append(merge_boxes(levels[-1], FANOUT))
    within_epsilon = sum(axis_gap(axis) ** 2 for axis in range(n_axes)) <= epsilon**2
    pairs = create_small_dataframe(
        points.sparkSession, [(0, 0)], "left bigint, right bigint"
    )
    for boxes in reversed(levels):
        child_pairs = expand_children(
            expand_children(pairs, "left", boxes), "right", boxes
        )
        candidates = child_pairs.filter((col("left") <= col("right")) & within_epsilon)
        pairs = candidates.select("left", "right").repartition("left", "right")
    return pairs


def _join_blocks(
    points: DataFrame, n_blocks: int, axes: np.ndarray, min_cosine: float
) -> DataFrame:
    """Compute the links for every candidate block pair.

    Each block is shuffled to its pairs as a few serialized rows. Projections are cheaper to recompute than to shuffle.
    """
    packed = map_groups(
        points.drop("shadow"),
        ["block"],
        _pack_block,
        "block bigint, start bigint, points binary",
        n_blocks,
    )
    pairs = materialize(
        _find_candidate_block_pairs(
            points, n_blocks, axes.shape[1], _cosine_to_epsilon(min_cosine)
        ),
        "near-blocks",
    )
    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    tiles = pair_blocks.join(packed.hint("merge"), "block")
    return map_groups(
        tiles,
        ["left", "right"],
        partial(_link_block_pair, axes, min_cosine),
        TILE_LINKS_SCHEMA,
        pairs.count(),
    )


def _pack_block(block: pa.Table) -> Columns:
    points = block.sort_by("position").select(["node", "copies", "embedding"])
    starts = range(0, points.num_rows, LEAF_ROWS)
    chunks = []
    for start in starts:
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), points.schema
        ) as writer:
            writer.write_table(points.slice(start, LEAF_ROWS))
        chunks.append(sink.getvalue().to_pybytes())
    return {"block": block["block"][: len(starts)], "start": starts, "points": chunks}


def _link_block_pair(axes: np.ndarray, min_cosine: float, pair: pa.Table) -> Columns:
    pair = pair.sort_by([("block", "ascending"), ("start", "ascending")])
    chunks = [
        pa.ipc.open_stream(packed).read_all() for packed in pair["points"].to_pylist()
    ]
    points = pa.concat_tables(chunks)
    blocks = pair["block"].to_pylist()
    offset = sum(chunk.num_rows for chunk in chunks[: blocks.index(blocks[-1])])
    return _link_sequences(points, offset, axes, min_cosine)


def _link_block(n_axes: int, min_cosine: float, points: pa.Table) -> Columns:
    """Run the full join locally for vectors of one dimension that fit in a single block."""
    unit_vectors = _normalize_rows(_to_matrix(points["embedding"]))
    axes = (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:n_axes]
        .T
    )
    cells = np.floor(unit_vectors @ axes / _cosine_to_epsilon(min_cosine))
    return _link_sequences(points.take(np.lexsort(cells.T[::-1])), 0, axes, min_cosine)


def _link_sequences(
    points: pa.Table, offset: int, axes: np.ndarray, min_cosine: float
) -> Columns:
    """Join ``points[:offset]`` with ``points[offset:]``, or self-join all points if ``offset`` is 0.

    A float32 prefilter with a rounding tolerance prunes most rows; the remaining candidates are verified in float64.
    """
    unit_vectors = _normalize_rows(_to_matrix(points["embedding"]))
    projections = unit_vectors @ axes
    unit_f32 = unit_vectors.astype(np.float32)
    min_cosine_f32 = min_cosine - (unit_vectors.shape[1] + 4) * np.finfo(np.float32).eps
    sequences = (
        (projections[:offset], projections[offset:]) if offset else (projections, None)
    )
    links = TileLinkAccumulator(points["node"].to_numpy(), points["copies"].to_numpy())
    for left_span, right_span in find_candidate_intervals(
        *sequences, _cosine_to_epsilon(min_cosine)
    ):
        candidates = left_span.start + np.flatnonzero(
            (unit_f32[left_span] @ unit_f32[offset:][right_span].T).max(axis=1)
            >= min_cosine_f32
        )
        left, right = np.nonzero(
            unit_vectors[candidates] @ unit_vectors[offset:][right_span].T >= min_cosine
        )
        left = candidates[left]
        right = right + right_span.start + offset
        links.add(left[left < right], right[left < right])
    return links.columns()
