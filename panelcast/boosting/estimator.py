"""Gradient-boosted tree estimator and model for ``pyspark.ml`` pipelines."""

from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasValidationIndicatorCol,
    HasWeightCol,
)
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelcast.boosting.bins import Bins
from panelcast.boosting.forest import Forest
from panelcast.boosting.scoring import BroadcastForest
from panelcast.boosting.settings import BoostedTrees
from panelcast.boosting.splits import HistogramLayout
from panelcast.boosting.stages import MAX_REGION_ROWS
from panelcast.boosting.training import Booster
from panelcast.operators.preparation import StageParamsWriter, PersistableStage
from panelcast.sources.folders import Folder


class _TreeParams(HasFeaturesCol, HasPredictionCol):
    settings = Param(Params._dummy(), "settings", "the fields of a BoostedTrees")
    offsetCol = Param(
        Params._dummy(),
        "offsetCol",
        "an earlier model's prediction, which the trees add to",
    )

    def getSettings(self) -> BoostedTrees:
        return BoostedTrees(**self.getOrDefault(self.settings))

    def _column(self, param: Param, default: Any) -> Column:
        return col(self.getOrDefault(param)) if self.isSet(param) else lit(default)


class BoostedTreeRegressor(
    PersistableStage,
    Estimator,
    _TreeParams,
    HasLabelCol,
    HasWeightCol,
    HasValidationIndicatorCol,
):
    """Fits boosted trees to predict ``labelCol`` from ``featuresCol``, an array of doubles. Neither may contain nulls.

    The initial prediction is ``offsetCol`` if set, otherwise the weighted mean label. Every tree is scaled by the
    learning rate. Rows flagged by ``validationIndicatorCol`` are held out from training, and their error is evaluated
    after each tree for early stopping.
    """

    idFeatures = Param(
        Params._dummy(), "idFeatures", "the places of the ids among the features"
    )
    stateDir = Param(
        Params._dummy(),
        "stateDir",
        "a folder in which a stopped fit finds the trees that it has grown",
    )
    stopAfter = Param(
        Params._dummy(),
        "stopAfter",
        "the number of trees at which to pause",
        TypeConverters.toInt,
    )
    maxRegionRows = Param(
        Params._dummy(), "maxRegionRows", "the most rows that a task may hold at once"
    )

    def __init__(self, settings: BoostedTrees | None = None, **params: Any):
        super().__init__(settings=settings and asdict(settings), **params)
        self._setDefault(
            idFeatures=[], stateDir=None, stopAfter=None, maxRegionRows=MAX_REGION_ROWS
        )

    def _fit(self, dataset: DataFrame) -> "BoostedTreeModel":
        settings = self.getSettings()
        get_param = self.getOrDefault
        df = dataset.select(
            col(self.getFeaturesCol()).alias("features"),
            (col(self.getLabelCol()) - self._column(self.offsetCol, 0.0)).alias(
                "residual"
            ),
            self._column(self.weightCol, 1).cast("double").alias("weight"),
            self._column(self.validationIndicatorCol, False).alias("is_validation"),
        )
        train_df = df.filter(~col("is_validation"))
        bins = Bins.fit(train_df, "features", settings, get_param(self.idFeatures))
        base_value = 0.0 if self.isSet(self.offsetCol) else _mean_residual(train_df)
        state_dir = get_param(self.stateDir) and Folder(
            dataset.sparkSession, get_param(self.stateDir)
        )
        layout = HistogramLayout(
            bins.counts,
            is_weighted=self.isSet(self.weightCol),
            ids=get_param(self.idFeatures),
        )
        booster = Booster(
            layout,
            settings,
            state_dir,
            get_param(self.stopAfter),
            get_param(self.maxRegionRows),
        )
        encoded_cols = {
            "bins": bins.encoded("features"),
            "residual": col("residual") - base_value,
        }
        forest, validation_curve = booster.run(
            df.withColumns(encoded_cols).drop("features")
        )
        model = BoostedTreeModel(
            bins.with_thresholds(forest),
            baseValue=base_value,
            validationCurve=validation_curve,
        )
        return self._copyValues(model)


class BoostedTreeModel(PersistableStage, Model, _TreeParams):
    """Predicts the sum of ``baseValue``, the optional offset and one leaf value from each tree in ``forest``."""

    baseValue = Param(
        Params._dummy(),
        "baseValue",
        "the prediction before any tree",
        TypeConverters.toFloat,
    )
    validationCurve = Param(
        Params._dummy(), "validationCurve", "the validation rows' error after each tree"
    )

    def __init__(self, forest: Forest | None = None, **params: Any):
        super().__init__(**params)
        self.forest = forest

    def getBaseValue(self) -> float:
        return self.getOrDefault(self.baseValue)

    def getValidationCurve(self) -> list[float]:
        return self.getOrDefault(self.validationCurve)[: len(self.forest)]

    def first(self, n_trees: int) -> "BoostedTreeModel":
        """Return a copy of the model truncated to its first ``n_trees`` trees."""
        truncated = self.copy()
        truncated.forest = self.forest[:n_trees]
        return truncated

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base_df = dataset.withColumn(
            self.getPredictionCol(),
            self._column(self.offsetCol, 0.0) + self.getBaseValue(),
        )
        broadcast_forest = BroadcastForest(dataset.sparkSession, self.forest)
        return broadcast_forest.add_to(
            base_df, self.getPredictionCol(), self.getFeaturesCol()
        )

    def write(self) -> StageParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(StageParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.stage.forest.save(Folder(self.sparkSession, path) / "trees")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreeModel:
        model = super().load(path)
        model.forest = Forest.load(Folder(self.sparkSession, path) / "trees")
        return model


def _mean_residual(df: DataFrame) -> float:
    """Return the weighted mean residual, summing as decimals so the result is independent of row order."""
    terms = (col("weight") * col("residual"), col("weight"))
    weighted_sum, total_weight = df.agg(
        *(F.sum(term.cast("decimal(38, 12)")) for term in terms)
    ).first()
    return float(weighted_sum / total_weight)
