"""Compute connected components of the near-duplicate graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from panelcast.llm.partitioning import Columns, salted_join
from panelcast.llm.storage import materialize

# One row per linked node in a tile: the smallest id in its local component and the number of rows it links to there.
TILE_LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"


class TileLinkAccumulator:
    """Union-find that reduces one task's links to a single row per node, regardless of the number of pairs."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._roots = np.arange(len(ids))
        self._n_links = np.zeros(len(ids), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links between nodes, given as indices into ``ids``. Each link must be added only once."""
        np.add.at(self._n_links, left, self._copies[right])
        np.add.at(self._n_links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def columns(self) -> Columns:
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        is_linked = self._n_links > 0
        return {
            "node": self._ids[is_linked],
            "root": min_ids[self._roots][is_linked],
            "n_links": self._n_links[is_linked],
        }


def copy_classes(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per non-null ``content`` digest, with its smallest id as ``node`` and row count as ``copies``."""
    grouped = df.filter(col("content").isNotNull()).groupBy("content")
    return materialize(
        grouped.agg(F.min(id_column).alias("node"), count("*").alias("copies")),
        "copy-classes",
    )


def with_components(
    df: DataFrame, id_column: str, duplicate_groups: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Replace ``content`` with ``component_id`` and ``n_links``. Exact duplicates are linked; null content is not."""
    links = materialize(tile_links, "tile-links")
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = (
        duplicate_groups.join(degrees, "node", "left")
        .join(connected_components(links.select("node", "root")), "node", "left")
        .select(
            "content",
            coalesce("root", "node").alias("component_id"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    defaults = {
        "component_id": coalesce("component_id", id_column),
        "n_links": coalesce("n_links", lit(0)),
    }
    return (
        salted_join(df, components, ["content"], id_column)
        .withColumns(defaults)
        .drop("content")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star forest. The number of
    iterations is roughly logarithmic in the longest chain. Each iteration is materialized to shared storage.
    """
    pairs = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    while not _is_star_forest(edges := materialize(edges.distinct(), "edges")):
        edges = _small_star(materialize(_large_star(edges), "edges"))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return salted_join(edges, min_neighbours, ["root"], "node").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return salted_join(edges, min_neighbours, ["node"], "root").select(
        source.alias("node"), col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_larger", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("n_edges")
    )
    return degrees.filter((col("is_larger") == 1) & (col("n_edges") > 1)).isEmpty()
