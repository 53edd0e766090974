"""Feature engineering jobs for the tree models, with one row per observation or request."""

from dataclasses import astuple
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    COVARIATES,
    SERIES_WEEK_KEYS,
    STORE_ATTRIBUTES,
    TREE_FEATURES,
)
from panelcast.defaults import CUTOFF
from panelcast.functions.dates import is_before
from panelcast.functions.metrics import holiday_weight
from panelcast.operators.enrich import join_sources
from panelcast.operators.history import deduplicate_sales
from panelcast.operators.preparation import FEATURE_VALUES, fit_preprocessor
from panelcast.operators.requests import first_requests
from panelcast.operators.tabular import (
    build_batch_request_features,
    build_training_features,
)
from panelcast.session import create_small_dataframe
from panelcast.sources.tables import Source, Tables
from panelcast.sources.workspace import Workspace


def merge_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Join the deduplicated sales to store attributes and to the covariates for the same week and holiday flag."""
    tables = Tables(spark, source)
    merged = join_sources(
        deduplicate_sales(tables.sales), tables.stores, tables.features
    )
    return merged.select(
        *SERIES_WEEK_KEYS, "weekly_sales", "is_holiday", *STORE_ATTRIBUTES, *COVARIATES
    )


def tabular_features(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Build the 17 tree features for every observation and write the training and validation splits separately."""
    tables = Tables(spark, source)
    features = build_training_features(tables.sales, tables.stores, tables.features)
    return Workspace(spark, output).write_split(
        "tabular_features", features.withColumn("is_train", is_before(cutoff))
    )


def request_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the tree features for every requested series and week, continuing from the sales history."""
    tables = Tables(spark, source)
    requests = first_requests(tables.requests).drop("lanes")
    return build_batch_request_features(
        requests, tables.sales, tables.stores, tables.features
    )


def preprocessor_statistics(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Fit each numeric feature's imputation value, mean and scale on training data and save them as ``preparation``."""
    tables = Tables(spark, source)
    # Features depend only on past data, so sales from the cutoff onwards do not need to be read.
    training = build_training_features(
        tables.sales.filter(is_before(cutoff)), tables.stores, tables.features
    )
    scaler, *_ = _fit_and_save_preprocessor(Workspace(spark, output), training).stages
    schema = "feature string, n_missing bigint, fill_value double, mean_value double, scale_value double"
    return create_small_dataframe(spark, map(astuple, scaler.getStatistics()), schema)


def feature_matrix(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Build a feature vector, label and sample weight for every observation, using training statistics only."""
    workspace = Workspace(spark, output)
    features = tabular_features(
        spark, source, cutoff=cutoff, output=workspace.folder.path
    )
    preprocessed = _fit_and_save_preprocessor(
        workspace, features.filter("is_train")
    ).transform(features)
    weight = holiday_weight().cast("double").alias("sample_weight")
    return preprocessed.select(
        *SERIES_WEEK_KEYS, "is_train", FEATURE_VALUES, "weekly_sales", weight
    )


def _fit_and_save_preprocessor(
    workspace: Workspace, training: DataFrame
) -> PipelineModel:
    """Fit the preprocessing pipeline, save it as a new version and return the reloaded model."""
    with workspace.model_versions("preparation").add() as version:
        fit_preprocessor(training.select(TREE_FEATURES)).save(
            path := (version / "pipeline").path
        )
    return PipelineModel.load(path)
