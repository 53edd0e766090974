"""Distributed scoring of DataFrames with a broadcast forest."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from panelcast.boosting.bins import to_feature_matrix
from panelcast.boosting.blocks import (
    BLOCK_SCHEMA,
    packed,
    unpack_blocks,
    with_residuals,
)
from panelcast.boosting.forest import Forest
from panelcast.functions.metrics import round_for_ranking
from panelcast.session import checkpoint_dataframe

# At 10 bytes per node, this limits each task to about 50 MB of forest data.
MAX_BROADCAST_NODES = 5_000_000


class BroadcastForest:
    """A forest broadcast to executors. Above ``max_nodes``, it is applied in parts with checkpoints between them."""

    def __init__(
        self, spark: SparkSession, forest: Forest, max_nodes: int = MAX_BROADCAST_NODES
    ):
        self._parts = [
            spark.sparkContext.broadcast(part.arrays)
            for part in forest.parts(max_nodes)
        ]

    def add_to(
        self, df: DataFrame, total_col: str, features: Column | str, sign: int = 1
    ) -> DataFrame:
        """Add the predictions for ``features`` to ``total_col``, or subtract them if ``sign`` is -1."""
        for i, part in enumerate(self._parts):
            df = checkpoint_dataframe(df) if i else df
            df = df.withColumn(
                total_col, col(total_col) + sign * _predict_column(part, features)
            )
        return df

    def subtract_from(self, blocks: DataFrame) -> DataFrame:
        """Subtract the predictions from the residuals in packed training blocks."""
        for i, part in enumerate(self._parts):
            blocks = (checkpoint_dataframe(blocks) if i else blocks).mapInArrow(
                partial(_update_residuals, part), BLOCK_SCHEMA
            )
        return blocks

    def error_curve(
        self, df: DataFrame, features: Column | str, residual: Column, weight: Column
    ) -> list[float]:
        """Return the weighted mean absolute residual after each tree, or an empty list if ``df`` is empty.

        Each task updates its residuals incrementally, so the whole curve takes a single scoring pass.
        """
        df = df.select(features, residual, weight).toDF("inputs", "residual", "weight")
        curve = []
        for part in self._parts:
            partial_sums_df = df.mapInArrow(
                partial(_errors_by_tree, part),
                "tree bigint, error double, weight double",
            )
            errors_df = partial_sums_df.groupBy("tree").agg(
                round_for_ranking(F.sum("error") / F.sum("weight"))
            )
            curve += [error for _, error in sorted(errors_df.collect())]
            if part is not self._parts[-1]:
                df = checkpoint_dataframe(
                    df.withColumn(
                        "residual", col("residual") - _predict_column(part, "inputs")
                    )
                )
        return curve

    def close(self) -> None:
        """Destroy the broadcasts. Call only after every DataFrame that uses them has been written."""
        for part in self._parts:
            part.destroy()


def _predict_column(part: Broadcast, features: Column | str) -> Column:
    forest = None

    def predict(batch: pa.Array) -> pa.Array:
        nonlocal forest
        forest = forest or Forest(*part.value)
        return pa.array(forest.predict(to_feature_matrix(batch)))

    # The UDF is deterministic, so Spark scores several forests on the same features in one Python round trip.
    return arrow_udf(predict, "double")(features)


def _update_residuals(
    part: Broadcast, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = Forest(*part.value)
    for batch in unpack_blocks(blocks):
        yield packed(
            with_residuals(
                batch,
                batch["residual"].to_numpy()
                - forest.predict(to_feature_matrix(batch["bins"])),
            )
        )


def _errors_by_tree(
    part: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = Forest(*part.value)
    errors = np.zeros(len(forest))
    total_weight = np.zeros(len(forest))
    for batch in filter(len, batches):
        residuals, weights = (
            batch[name].to_numpy().astype(float) for name in ("residual", "weight")
        )
        for tree, predictions in enumerate(
            forest.leaf_values(to_feature_matrix(batch["inputs"]))
        ):
            residuals -= predictions
            errors[tree] += (np.abs(residuals) * weights).sum()
        total_weight += weights.sum()
    if total_weight.any():
        yield pa.record_batch(
            [np.arange(len(forest)), errors, total_weight], ["tree", "error", "weight"]
        )
