"""``pyspark.ml`` preprocessing stages, fitted once and reused, that convert tree features to numeric vectors."""

import math
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit

from panelcast.columns import NUMERIC_FEATURES
from panelcast.functions.keys import MISSING_TYPE
from panelcast.operators.quantiles import Distribution, distributions
from panelcast.session import cached_unless_parquet
from panelcast.sources.folders import Folder

MAX_CATEGORIES = 10_000
FEATURE_VALUES = "feature_values"


class StageParamsWriter(MLWriter):
    """Saves a stage's params in MLlib's metadata layout, avoiding the Spark job that the default writer runs."""

    def __init__(self, stage: Params):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self.stage
        metadata = {
            "class": f"{stage.__module__}.{type(stage).__name__}",
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": {
                param.name: stage.getOrDefault(param)
                for param in stage.params
                if stage.isSet(param)
            },
            "defaultParamMap": {},
        }
        (Folder(self.sparkSession, path) / "metadata").write_json(
            "part-00000", metadata
        )


class PersistableStage(DefaultParamsReadable, MLWritable):
    """A pipeline stage that accepts params as keyword arguments and supports saving and loading them."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(
            **{name: value for name, value in params.items() if value is not None}
        )

    def write(self) -> StageParamsWriter:
        return StageParamsWriter(self)


@dataclass(frozen=True)
class FeatureStatistics:
    """A feature's median, used to impute nulls, and its mean and scale after imputation."""

    feature: str
    n_missing: int
    fill_value: float
    mean_value: float
    scale_value: float

    @classmethod
    def of(
        cls, feature: str, distribution: Distribution, n_rows: int
    ) -> "FeatureStatistics":
        """Derive the statistics after median imputation from the distribution of the non-null values."""
        median = distribution.quantiles[0] or 0.0
        n_missing = n_rows - distribution.n_values
        null_fraction = n_missing / max(n_rows, 1)
        delta = median - distribution.mean
        variance = (1 - null_fraction) * (
            distribution.variance + null_fraction * delta**2
        )
        return cls(
            feature,
            n_missing,
            median,
            distribution.mean + null_fraction * delta,
            math.sqrt(variance) or 1.0,
        )

    def standardised(self) -> Column:
        imputed = coalesce(col(self.feature).cast("double"), lit(self.fill_value))
        return (imputed - self.mean_value) / self.scale_value


class MedianScaler(PersistableStage, Estimator, HasInputCols, HasOutputCol):
    """Fits a model that imputes nulls in numeric columns with the median and then standardises the columns.

    MLlib's ``Imputer`` and ``StandardScaler`` are unsuitable because they use an approximate median and the sample
    rather than the population standard deviation.
    """

    def _fit(self, dataset: DataFrame) -> "MedianScalerModel":
        with cached_unless_parquet(dataset) as df:
            n_rows = df.count()
            column_distributions = distributions(df, self.getInputCols(), [0.5])
        statistics = [
            asdict(FeatureStatistics.of(name, dist, n_rows))
            for name, dist in column_distributions.items()
        ]
        return self._copyValues(MedianScalerModel(statistics=statistics))


class MedianScalerModel(PersistableStage, Model, HasOutputCol):
    statistics = Param(
        Params._dummy(),
        "statistics",
        "the fields of a FeatureStatistics for each column",
    )

    def getStatistics(self) -> list[FeatureStatistics]:
        return [
            FeatureStatistics(**fields) for fields in self.getOrDefault(self.statistics)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(),
            array(*(stat.standardised() for stat in self.getStatistics())),
        )


class CategoryEncoder(PersistableStage, Estimator, HasInputCol, HasOutputCol):
    """Fits a one-hot encoding of a string column, with categories in code point order. Null counts as ``missing``."""

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        column = self.getInputCol()
        category_rows = (
            dataset.select(_fill_missing_category(column))
            .distinct()
            .take(MAX_CATEGORIES + 1)
        )
        if len(category_rows) > MAX_CATEGORIES:
            raise ValueError(
                f"{column} has over {MAX_CATEGORIES} values, too many for one indicator each."
            )
        return self._copyValues(
            CategoryEncoderModel(categories=sorted(name for (name,) in category_rows))
        )


class CategoryEncoderModel(PersistableStage, Model, HasInputCol, HasOutputCol):
    """One-hot encodes a string column. Categories not seen during training are encoded as all zeros."""

    categories = Param(
        Params._dummy(), "categories", "the values that have an indicator"
    )

    def getCategories(self) -> list[str]:
        return self.getOrDefault(self.categories)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicators = array(
            *(
                _fill_missing_category(self.getInputCol()) == name
                for name in self.getCategories()
            )
        )
        return dataset.withColumn(self.getOutputCol(), indicators.cast("array<double>"))


class ArrayAssembler(PersistableStage, Transformer, HasInputCols, HasOutputCol):
    """Concatenates array columns into a single output column and drops the inputs."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), concat(*self.getInputCols())
        ).drop(*self.getInputCols())


def build_preprocessing_stages() -> list[Estimator | Transformer]:
    """Build the stages that produce ``feature_values``: standardised numeric features, then the one-hot store type."""
    return [
        MedianScaler(inputCols=NUMERIC_FEATURES, outputCol="scaled_numbers"),
        CategoryEncoder(inputCol="store_type", outputCol="type_indicators"),
        ArrayAssembler(
            inputCols=["scaled_numbers", "type_indicators"], outputCol=FEATURE_VALUES
        ),
    ]


def fit_preprocessor(df: DataFrame) -> PipelineModel:
    with cached_unless_parquet(df) as training_df:
        return Pipeline(stages=build_preprocessing_stages()).fit(training_df)


def _fill_missing_category(column: str) -> Column:
    return coalesce(column, lit(MISSING_TYPE))
