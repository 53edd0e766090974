"""The boosting loop: grow a batch of trees, checkpoint them, update the stored residuals and check for early stopping.

Residuals and leaf values are quantized to multiples of a power of two, about 10^-15 of the total residual magnitude.
With integer weights, all their sums are exact. The trees are therefore independent of partitioning, task completion
order and retries, and a run interrupted between stages produces an identical model when resumed.
"""

import logging
import math
from contextlib import ExitStack, closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rint, sqrt, xxhash64

from panelcast.boosting.blocks import pack_blocks
from panelcast.boosting.forest import Forest
from panelcast.boosting.scoring import BroadcastForest
from panelcast.boosting.settings import BoostedTrees
from panelcast.boosting.splits import HistogramLayout, SplitSearch
from panelcast.boosting.stages import MAX_REGION_ROWS, Stage, stage_end
from panelcast.sources.folders import Folder, WorkingTable
from panelcast.sources.trials import fingerprint, trial_key

# Residual sums use this many of a double's 53 significand bits. The rest is headroom in case they grow.
SUM_BITS = 50

log = logging.getLogger(__name__)


class BoostingResult(NamedTuple):
    """A forest that splits on bin indices, and the weighted MAE on the validation set, if any, after each tree."""

    forest: Forest
    curve: list[float]


@dataclass(frozen=True)
class Booster:
    """Trains on a DataFrame with encoded ``bins``, a target ``residual``, a positive ``weight`` and ``is_validation``.

    If a ``state`` folder is set, trees are checkpointed there, keyed by the data fingerprint and settings. A later run
    with the same key resumes from the checkpoint. ``stop_after`` pauses training at that many trees.
    """

    cells: HistogramLayout
    settings: BoostedTrees
    state: Folder | None = None
    stop_after: int | None = None
    max_region_rows: int = MAX_REGION_ROWS

    def run(self, df: DataFrame) -> BoostingResult:
        is_training = ~col("is_validation")
        with ExitStack() as stack:
            training = stack.enter_context(closing(WorkingTable(df)))
            n_rows, unit = _count_and_quantization_unit(
                training.rows.filter(is_training)
            )
            quantized_df = training.rows.withColumn(
                "residual", rint(col("residual") / unit) * unit
            )
            checkpoint_dir = self.state and self.state / trial_key(
                fingerprint(quantized_df), self.settings
            )
            validation_df = quantized_df.filter(~is_training)
            validation = (
                None
                if validation_df.isEmpty()
                else stack.enter_context(closing(WorkingTable(validation_df)))
            )
            row_hash = xxhash64("bins", "residual").alias("ticket")
            training.replace(
                pack_blocks(
                    quantized_df.filter(is_training).select(
                        "bins", "residual", "weight", row_hash
                    )
                )
            )

            progress = _TrainingState(
                training, validation, self.settings.up_to(self.stop_after)
            )
            if checkpoint_dir and len(
                saved_trees := Forest.load(checkpoint_dir)[: progress.limit]
            ):
                progress.add(saved_trees)
            while not progress.has_ended:
                first_search = SplitSearch(self.cells, self.settings, progress.n_trees)
                stage = Stage.begin(
                    training.rows, n_rows, first_search, unit, self.max_region_rows
                )
                while not progress.has_ended and (
                    start := progress.n_trees
                ) < stage_end(first_search.tree):
                    end = min(
                        stage_end(start),
                        start + stage.trees_per_step,
                        progress.next_check,
                    )
                    trees = stage.grow(training, range(start, end))
                    if checkpoint_dir:
                        trees.save(checkpoint_dir, start)
                    progress.add(trees, is_subtracted=stage.fits_in_tasks)
            return progress.result()


class _TrainingState:
    """Tracks the trees built so far, the current residuals and the best iteration for early stopping."""

    def __init__(
        self,
        training: WorkingTable,
        validation: WorkingTable | None,
        settings: BoostedTrees,
    ):
        self._training = training
        self._validation = validation
        self.limit = settings.max_trees
        self._patience = settings.patience or settings.max_trees
        self._parts: list[Forest] = []
        self._curve: list[float] = []
        self.n_trees = 0
        self._best_size = 0
        self._best_error = math.inf

    @property
    def has_ended(self) -> bool:
        return self.n_trees >= min(self.limit, self._best_size + self._patience)

    @property
    def next_check(self) -> int:
        """Tree count at which to evaluate next. Validation runs often enough to waste few trees past an early stop."""
        return (
            min(self.limit, self.n_trees + self._patience)
            if self._validation
            else self.limit
        )

    def add(self, trees: Forest, is_subtracted: bool = False) -> None:
        """Append trees and subtract their predictions from the training residuals, unless ``is_subtracted`` is set."""
        self._parts.append(trees)
        with closing(
            BroadcastForest(self._training.rows.sparkSession, trees)
        ) as broadcast_forest:
            if not is_subtracted and self.n_trees + len(trees) < self.limit:
                self._training.replace(
                    broadcast_forest.subtract_from(self._training.rows)
                )
            if self._validation:
                self._follow_validation(broadcast_forest)
            else:
                self._follow_training(len(trees))
        log.info(
            "%d trees; the lowest error, %.7g, came after %d",
            self.n_trees,
            self._best_error,
            self._best_size,
        )

    def result(self) -> BoostingResult:
        return BoostingResult(Forest.joined(self._parts)[: self.n_trees], self._curve)

    def _follow_validation(self, forest: BroadcastForest) -> None:
        for error in forest.error_curve(
            self._validation.rows, "bins", col("residual"), col("weight")
        ):
            self._curve.append(error)
            self.n_trees += 1
            self._note(error)
            if self.has_ended:
                return
        self._validation.replace(
            forest.add_to(self._validation.rows, "residual", "bins", sign=-1)
        )

    def _follow_training(self, n_added: int) -> None:
        self.n_trees += n_added
        if self.n_trees < self.limit:
            # Round to float32 so that noise from the summation order is not mistaken for an improvement.
            self._note(
                float(
                    np.float32(
                        self._training.rows.agg(F.sum("squared_error")).first()[0]
                    )
                )
            )

    def _note(self, error: float) -> None:
        if error < self._best_error:
            self._best_size, self._best_error = self.n_trees, error


def _squared_error() -> Column:
    return F.sum(col("weight") * col("residual") * col("residual"))


def _count_and_quantization_unit(df: DataFrame) -> tuple[int, float]:
    """Validate the rows and return their count and the quantization unit for residuals.

    Any sum of weighted residuals is bounded by sqrt(total weight * squared error), and boosting reduces that error.
    """
    is_valid = (col("weight") > 0) & (F.abs("residual") < math.inf)
    agg_exprs = count("*"), count_if(is_valid), sqrt(F.sum("weight") * _squared_error())
    n_rows, n_valid, sum_bound = df.agg(*agg_exprs).first()
    if n_valid < n_rows:
        raise ValueError("Trees need finite labels and positive weights.")
    return n_rows, math.ldexp(1, math.frexp(sum_bound)[1] - SUM_BITS)
