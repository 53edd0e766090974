"""Shared backtesting utilities for writing predictions, scoring them and logging runs."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit

from panelcast.columns import SERIES_WEEK_KEYS
from panelcast.functions.metrics import matched_wmae
from panelcast.operators.history import actuals, observations, temporal_split
from panelcast.operators.panel import summarise_series
from panelcast.operators.profiling import compute_panel_totals
from panelcast.operators.quantiles import exact_medians
from panelcast.sources.tables import Source, Tables
from panelcast.sources.workspace import Workspace


class Backtest:
    """A single job run that trains on data before a cutoff and is evaluated on data from the cutoff onwards."""

    def __init__(
        self,
        job: str,
        spark: SparkSession,
        source: Source,
        cutoff: date,
        output: str | None,
    ):
        self.job = job
        self.spark = spark
        self.cutoff = cutoff
        self.tables = Tables(spark, source)
        self.workspace = Workspace(spark, output)

    @cached_property
    def panel(self) -> Row:
        """The panel's series count, horizon and row counts, logged on first access."""
        totals = compute_panel_totals(
            summarise_series(self.tables.sales, self.cutoff), self.cutoff
        ).first()
        self.record(metrics=totals.asDict(), run_name="panel")
        return totals

    @property
    def horizon(self) -> int:
        """The number of steps needed to cover every validation Friday; at least 1, so a model can always be built."""
        return max(self.panel.horizon, 1)

    def median_sales(self) -> float | None:
        """Return the median of the training sales, which is the best constant forecast."""
        training, _ = temporal_split(observations(self.tables.sales), self.cutoff)
        return exact_medians(training, ["weekly_sales"])["weekly_sales"]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the table ``<job>_<name>``, so that scoring and later reads do not recompute predictions."""
        return self.workspace.write(f"{self.job}_{name}", df)

    def record(
        self,
        *settings: Any,
        metrics: Mapping[str, float | None],
        run_name: str | None = None,
    ) -> None:
        self.workspace.log_run(
            self.job,
            {"cutoff": self.cutoff},
            *settings,
            metrics=metrics,
            run_name=run_name,
        )

    def scored(
        self, predictions: DataFrame, *settings: Any, **counts: float
    ) -> DataFrame:
        """Log the WMAE of stored predictions (``y`` and ``yhat``) and return them with a ``wmae`` column."""
        score = predictions.agg(
            matched_wmae().alias("wmae"), count("yhat").alias("n_scored")
        ).first()
        self.record(*settings, metrics={**score.asDict(), **counts})
        return predictions.withColumn("wmae", score_column(score.wmae))

    def report_unforecast(self, predictions: DataFrame) -> None:
        """Write and count the validation observations that have no forecast and are excluded from the score."""
        unmatched = actuals(self.tables.sales, self.cutoff).join(
            predictions, SERIES_WEEK_KEYS, "left_anti"
        )
        self.record(
            metrics={"n_unforecast": self.store("unforecast", unmatched).count()},
            run_name="coverage",
        )


def score_column(score: float | None) -> Column:
    return lit(score).cast("double")


def lowest(scores: Sequence[float | None]) -> int:
    """Return the zero-based index of the lowest score, taking the first on a tie and treating None as infinity."""
    return min(
        range(len(scores)), key=lambda i: math.inf if scores[i] is None else scores[i]
    )
