"""End-to-end job that generates submissions from a folder of raw CSV exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct

from panelcast.columns import SERIES_WEEK_KEYS
from panelcast.functions.forecasts import audit_counts
from panelcast.models.stored_trees import StoredBlend
from panelcast.operators.requests import answer_requests, first_requests
from panelcast.operators.tabular import build_batch_request_features
from panelcast.plans.inference import TREE_MODEL_NAME
from panelcast.plans.ingest import store_parsed
from panelcast.session import run_concurrently
from panelcast.sources import csv_files
from panelcast.sources.csv_files import (
    FEATURES,
    FILE_KINDS,
    REQUESTS,
    SALES,
    STORES,
    FileKind,
)
from panelcast.sources.submission import export_submission
from panelcast.sources.tables import Tables
from panelcast.sources.workspace import Workspace


def csv_folder_submission(
    spark: SparkSession,
    source: str,
    *,
    registry: str,
    model_name: str = TREE_MODEL_NAME,
    output: str | None = None
) -> DataFrame:
    """Predict the requests of every export under ``source`` using the latest tree blend in the ``registry`` folder.

    An export is a subfolder with up to four files: train.csv, stores.csv, features.csv and test.csv. Exports are
    independent even if they share store IDs, and a missing file is treated as an empty table. Duplicate keys resolve to
    the first line. The result has one row per accepted line of test.csv, keyed by ``export`` and ``line_no``.

    All exports are processed in one batch, regardless of number or size. The job writes ``submission`` (one subfolder
    per export), ``submission_report`` (counts of rows and invalid predictions) and ``quarantine`` (rejected lines) to
    ``output``.
    """
    model = StoredBlend.latest(Tables(spark, registry).registry, model_name)
    workspace = Workspace(spark, output)
    raw_lines = csv_files.read_lines(spark, source).withColumn(
        "export", csv_files.relative_folder_column(spark, source)
    )
    lines = workspace.write("folder_lines", raw_lines)
    parsed = run_concurrently(
        spark, *[partial(store_parsed, workspace, lines, kind) for kind in FILE_KINDS]
    )
    accepted = {
        kind.name: _nest_export_in_store_key(df.filter("accepted"))
        for kind, df in zip(FILE_KINDS, parsed, strict=True)
    }

    requests = accepted[REQUESTS.name].select(
        col("line_no").alias("request_id"), *REQUESTS.fields
    )
    inputs = (
        _deduplicate_by_first_line(accepted[kind.name], kind)
        for kind in (SALES, STORES, FEATURES)
    )
    features = _unnest_export_from_store_key(
        build_batch_request_features(first_requests(requests), *inputs)
    )
    predictions = features.transform(model.predictor(spark, "weekly_sales")).withColumn(
        "model_version", lit(model.version)
    )
    results = answer_requests(
        _unnest_export_from_store_key(requests),
        predictions,
        ["model_version", "weekly_sales"],
        scope=["export"],
    )
    stored_results = workspace.write("predictions", results)

    audit = stored_results.groupBy("export").agg(*audit_counts("weekly_sales"))
    report = lines.select("export").distinct().join(audit, "export", "left").fillna(0)
    run_concurrently(
        spark,
        partial(export_submission, workspace, stored_results, scope=["export"]),
        partial(workspace.write, "submission_report", report),
        partial(
            workspace.write,
            "quarantine",
            reduce(DataFrame.union, map(csv_files.rejected_lines, parsed)),
        ),
    )
    return stored_results.withColumnRenamed("request_id", "line_no")


def _nest_export_in_store_key(df: DataFrame) -> DataFrame:
    """Nest ``export`` in the ``store`` key. Every join and window is keyed by store, so this isolates the exports."""
    return df.withColumn("store", struct("export", "store"))


def _unnest_export_from_store_key(df: DataFrame) -> DataFrame:
    return df.withColumns({"export": col("store.export"), "store": col("store.store")})


def _deduplicate_by_first_line(df: DataFrame, kind: FileKind) -> DataFrame:
    """Deduplicate by key, keeping the values from each key's first line, including nulls."""
    keys = [name for name in SERIES_WEEK_KEYS if name in kind.fields]
    return df.groupBy(keys).agg(
        *(
            min_by(name, "line_no").alias(name)
            for name in kind.fields
            if name not in keys
        )
    )
