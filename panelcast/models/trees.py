"""Global boosted tree models of sales, each trained on all series and bundled with its fitted preprocessing."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelcast.boosting.estimator import BoostedTreeModel, BoostedTreeRegressor
from panelcast.boosting.settings import BoostedTrees
from panelcast.columns import NUMERIC_FEATURES, SERIES_KEYS, SERIES_WEEK_KEYS
from panelcast.functions.forecasts import blended, clip_at_zero
from panelcast.functions.metrics import holiday_weight
from panelcast.operators.preparation import (
    FEATURE_VALUES,
    FeatureStatistics,
    fit_preprocessor,
    build_preprocessing_stages,
)
from panelcast.session import cached, run_concurrently
from panelcast.sources.folders import Folder

MAX_ROWS_PER_PARTITION = 2_000_000
MIN_ROWS_PER_PARTITION = 50_000


def build_sales_regressor(
    settings: BoostedTrees,
    state: Folder | None = None,
    features: Sequence[str] = NUMERIC_FEATURES,
    **params: Any,
) -> BoostedTreeRegressor:
    """Build a regressor that predicts ``weekly_sales`` from ``feature_values``, which must start with ``features``."""
    return BoostedTreeRegressor(
        settings,
        featuresCol=FEATURE_VALUES,
        labelCol="weekly_sales",
        idFeatures=[features.index(name) for name in SERIES_KEYS],
        stateDir=state and state.path,
        **params,
    )


def build_tree_pipeline(
    settings: BoostedTrees, state: Folder | None = None, **params: Any
) -> Pipeline:
    """Build a preprocessing and regression pipeline that trains on labelled tree features and adds ``prediction``."""
    return Pipeline(
        stages=[
            *build_preprocessing_stages(),
            build_sales_regressor(settings, state, **params),
        ]
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted pipeline from ``build_tree_pipeline``."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        settings: BoostedTrees,
        state: Folder | None = None,
        **params: Any,
    ) -> "TreeModel":
        with laid_out(rows) as train_df:
            return cls(build_tree_pipeline(settings, state, **params).fit(train_df))

    @property
    def statistics(self) -> list[FeatureStatistics]:
        return self.pipeline.stages[0].getStatistics()

    @property
    def store_types(self) -> list[str]:
        return self.pipeline.stages[1].getCategories()

    @property
    def trees(self) -> BoostedTreeModel:
        return self.pipeline.stages[-1]

    @property
    def settings(self) -> BoostedTrees:
        return self.trees.getSettings()

    @property
    def n_trees(self) -> int:
        return len(self.trees.forest)

    def sizes(self) -> dict[str, float]:
        """Return the fitted model's tree count and min/max leaf counts, for run logging."""
        n_leaves = self.trees.forest.n_leaves
        return {
            "n_trees": self.n_trees,
            "fewest_leaves": int(n_leaves.min()),
            "most_leaves": int(n_leaves.max()),
        }

    def first(self, n_trees: int) -> "TreeModel":
        return TreeModel(
            PipelineModel([*self.pipeline.stages[:-1], self.trees.first(n_trees)])
        )

    def predict(self, rows: DataFrame, output_col: str = "yhat") -> DataFrame:
        """Preprocess raw tree features and add the unclipped prediction."""
        return (
            self.pipeline.transform(rows)
            .withColumnRenamed(self.trees.getPredictionCol(), output_col)
            .drop(FEATURE_VALUES)
        )

    def save(self, folder: Folder) -> None:
        self.pipeline.save((folder / "pipeline").path)

    @classmethod
    def load(cls, folder: Folder) -> "TreeModel":
        return cls(PipelineModel.load((folder / "pipeline").path))


@dataclass(frozen=True)
class TreeBlend:
    """A weighted blend of a depth-limited and a leaf-limited model; ``weight`` applies to the depth-limited one."""

    depth: TreeModel
    leaf: TreeModel
    weight: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        depth_settings: BoostedTrees,
        leaf_settings: BoostedTrees,
        weight: float,
        state: Folder | None = None,
    ) -> "TreeBlend":
        with training_set(rows, state) as training:
            return cls(*training.fit_each([depth_settings, leaf_settings]), weight)

    @property
    def members(self) -> dict[str, tuple[TreeModel, float]]:
        return {
            "depth": (self.depth, self.weight),
            "leaf": (self.leaf, 1 - self.weight),
        }

    def predict(self, rows: DataFrame, output_col: str = "yhat") -> DataFrame:
        """Add both models' predictions clipped at 0, ``depth_yhat`` and ``leaf_yhat``, and their blend."""
        weights = {"depth_yhat": self.weight, "leaf_yhat": 1 - self.weight}
        predictions = self.leaf.predict(
            self.depth.predict(rows.drop(*weights), "depth_yhat"), "leaf_yhat"
        )
        return predictions.withColumns(
            {name: clip_at_zero(name) for name in weights}
        ).withColumn(output_col, blended(weights))

    def described(self) -> dict[str, object]:
        """Return both models' weights, sizes and settings, for run logging."""
        return {
            f"{member}_{name}": value
            for member, (model, weight) in self.members.items()
            for name, value in {
                "weight": weight,
                **model.sizes(),
                **asdict(model.settings),
            }.items()
        }

    def save(self, folder: Folder) -> None:
        folder.write_json("blend.json", {"weight": self.weight})
        run_concurrently(
            folder.spark,
            lambda: self.depth.save(folder / "depth"),
            lambda: self.leaf.save(folder / "leaf"),
        )

    @classmethod
    def load(cls, folder: Folder) -> "TreeBlend":
        members = run_concurrently(
            folder.spark,
            lambda: TreeModel.load(folder / "depth"),
            lambda: TreeModel.load(folder / "leaf"),
        )
        return cls(*members, **folder.read_json("blend.json"))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with a preprocessor that is fitted once and shared across models."""

    preparation: PipelineModel
    rows: DataFrame
    state: Folder | None
    _fitted: dict[BoostedTrees, TreeModel] = field(default_factory=dict)

    def fit(self, settings: BoostedTrees) -> TreeModel:
        if settings not in self._fitted:
            self._fitted[settings] = self._fit(self.rows, settings)
        return self._fitted[settings]

    def fit_each(self, candidates: Sequence[BoostedTrees]) -> list[TreeModel]:
        """Fit the candidates concurrently to use the idle time between each fit's Spark jobs."""
        return run_concurrently(
            self.rows.sparkSession,
            *[partial(self.fit, settings) for settings in candidates],
        )

    def fit_with_early_stopping(
        self, settings: BoostedTrees, validation: DataFrame
    ) -> TreeModel:
        """Fit with holiday weights, stopping early on the weighted ``validation`` error with the configured patience."""
        holdout = validation.select(self.rows.columns).withColumn(
            "is_validation", lit(True)
        )
        combined = self.rows.withColumn("is_validation", lit(False)).union(holdout)
        weighted = combined.withColumn("sample_weight", holiday_weight())
        return self._fit(
            weighted,
            settings,
            weightCol="sample_weight",
            validationIndicatorCol="is_validation",
        )

    def _fit(self, rows: DataFrame, settings: BoostedTrees, **params: Any) -> TreeModel:
        trees = build_sales_regressor(settings, self.state, **params).fit(
            self.preparation.transform(rows)
        )
        return TreeModel(PipelineModel([*self.preparation.stages, trees]))


@contextmanager
def training_set(rows: DataFrame, state: Folder | None = None) -> Iterator[TrainingSet]:
    """Fit the preprocessor on labelled tree features and keep the rows cached until the context exits."""
    with laid_out(rows) as train_df:
        yield TrainingSet(fit_preprocessor(train_df), train_df, state)


@contextmanager
def laid_out(rows: DataFrame) -> Iterator[DataFrame]:
    """Repartition, sort and cache labelled rows so that their statistics do not depend on the input file layout."""
    n_rows = rows.count()
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not n_rows:
        raise ValueError("There are no observations to train the trees on.")
    n_partitions = max(
        math.ceil(n_rows / MAX_ROWS_PER_PARTITION),
        min(n_rows // MIN_ROWS_PER_PARTITION + 2, n_cores),
    )
    with cached(
        rows.repartition(n_partitions, *SERIES_KEYS).sortWithinPartitions(
            SERIES_WEEK_KEYS
        )
    ) as repartitioned:
        yield repartitioned
