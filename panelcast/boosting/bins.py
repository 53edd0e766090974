"""Feature binning: compute candidate split thresholds and encode rows as bin indices."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, get, lit, posexplode

from panelcast.boosting.forest import LEAF, Forest
from panelcast.boosting.settings import BoostedTrees
from panelcast.models.batches import make_arrow_udf, to_matrix
from panelcast.operators.ordering import with_cumulative_offset

BIN_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class Bins:
    """Ascending bin ``edges`` for each feature, taken from the training values.

    Edge ``k`` is the inclusive upper bound of bin ``k``, and the last bin is unbounded. Since ``value <= edge[k]``
    exactly when ``bin <= k``, rows follow the same path when training on bins as when predicting from raw values.
    """

    edges: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features_col: str,
        settings: BoostedTrees,
        id_features: Sequence[int],
    ) -> "Bins":
        """Fit edges from exact value counts: one bin per distinct value, or quantile bins if there are too many."""
        counts = (
            df.select(posexplode(features_col).alias("feature", "value"))
            .groupBy("feature", "value")
            .count()
        )
        ranked = with_cumulative_offset(
            counts, ["feature", "value"], "count", "n_before"
        )
        stats = sorted(
            ranked.groupBy("feature").agg(count("*"), F.sum("count")).collect()
        )
        if not stats:
            raise ValueError("There are no observations to train the trees on.")
        n_rows = stats[0][-1]
        max_bins = [
            settings.max_id_bins if feature in id_features else settings.max_bins
            for feature, _, _ in stats
        ]
        keep_all = get(
            lit([n_distinct <= max_bins[feature] for feature, n_distinct, _ in stats]),
            "feature",
        )
        start, end = (col("n_before") % n_rows + offset for offset in (0, col("count")))
        start_bin, end_bin = (
            floor(rank * get(lit(max_bins), "feature") / n_rows)
            for rank in (start, end)
        )
        edges = (
            ranked.filter((keep_all | (start_bin < end_bin)) & (end < n_rows))
            .select("feature", "value")
            .toArrow()
        )
        feature_indices, values = (
            column.to_numpy() for column in edges.sort_by("value").columns
        )
        return cls(
            [values[feature_indices == feature] for feature in range(len(stats))]
        )

    @property
    def counts(self) -> list[int]:
        return [len(edges) + 1 for edges in self.edges]

    def encoded(self, features_col: Column | str) -> Column:
        """Encode a feature array column as binary, using two bytes per bin index."""

        def encode(vectors: pa.Array) -> pa.Array:
            columns = zip(self.edges, to_matrix(vectors).T, strict=True)
            bins = np.column_stack(
                [np.searchsorted(edges, values) for edges, values in columns]
            ).astype(BIN_TYPE)
            rows = pa.Array.from_buffers(
                pa.binary(bins[0].nbytes),
                len(bins),
                [None, pa.py_buffer(bins.tobytes())],
            )
            return rows.cast(pa.binary())

        return make_arrow_udf(encode, "binary")(features_col)

    def with_thresholds(self, forest: Forest) -> Forest:
        """Return the forest with its split thresholds converted from bin indices to raw feature values."""
        is_split = forest.features != LEAF
        values = forest.values.copy()
        edge_offsets = np.cumsum([0, *map(len, self.edges)])[forest.features[is_split]]
        values[is_split] = np.concatenate(self.edges)[
            edge_offsets + values[is_split].astype(int)
        ]
        return replace(forest, values=values)


def to_feature_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of feature arrays or encoded bins to an ``(n_rows, n_features)`` matrix."""
    if pa.types.is_nested(column.type):
        return to_matrix(column)
    width = len(column[0].as_py())
    fixed_binary = column.cast(pa.binary(width))
    data = fixed_binary.buffers()[1].slice(
        fixed_binary.offset * width, len(fixed_binary) * width
    )
    return np.frombuffer(data, BIN_TYPE).reshape(len(fixed_binary), -1)
