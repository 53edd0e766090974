"""Ingestion jobs: loading CSV files, validating the source tables and snapshotting them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from panelcast.columns import SERIES_WEEK_KEYS
from panelcast.operators import quality
from panelcast.operators.profiling import profile_table_by_store
from panelcast.session import run_concurrently
from panelcast.sources import csv_files
from panelcast.sources.csv_files import FileKind
from panelcast.sources.snapshot import SNAPSHOT_TABLES, write_snapshot
from panelcast.sources.tables import Source, Tables
from panelcast.sources.workspace import Workspace


def load_sales_csv(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Parse raw sales lines into typed columns and flag schema violations.

    Accepted rows are written to ``sales_history``, rejected lines to ``sales_history_quarantine``.
    """
    return _load_one_kind(spark, source, csv_files.SALES, output)


def load_features_csv(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Parse raw covariate lines into typed columns, reading NA as null, and flag schema violations.

    Accepted rows are written to ``store_features``, rejected lines to ``store_features_quarantine``.
    """
    return _load_one_kind(spark, source, csv_files.FEATURES, output)


def load_csv_sources(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load all four kinds of raw file into typed tables and count accepted, rejected and skipped lines per file.

    Lines that violate their schema or have an unknown file kind are written to the ``quarantine`` table. Afterwards
    ``output`` can be used as the source for other jobs.
    """
    return _build_file_report(
        _load_all_kinds(
            Workspace(spark, output), Tables(spark, source).read("csv_lines")
        )
    )


def load_csv_folder(
    spark: SparkSession,
    source: str,
    *,
    pattern: str = csv_files.EXACT_NAMES_GLOB,
    output: str | None = None,
) -> DataFrame:
    """Load a folder of train, test, stores and features CSV files with headers, and return each line's outcome.

    Writes the same tables as ``load_csv_sources``, plus its per-file counts as ``file_report``. Files of any size are
    read in parallel, including those in subfolders. A ``pattern`` such as ``*.csv`` also matches longer file names.
    """
    workspace = Workspace(spark, output)
    outcomes = _load_all_kinds(
        workspace,
        workspace.write("folder_lines", csv_files.read_lines(spark, source, pattern)),
    )
    workspace.write("file_report", _build_file_report(outcomes))
    accepted = col("accepted")
    return outcomes.select(
        "file_name",
        "line_no",
        when(accepted, "accepted")
        .when(~accepted, "rejected")
        .otherwise("skipped")
        .alias("outcome"),
        *SERIES_WEEK_KEYS,
        when(~accepted, col("line_text")).alias("rejected_text"),
    )


def validate_sources(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Count the rows that would break gap filling, lookups or type encoding, per input table and data quality check.

    The job fails if an input has a missing or mistyped column. Invalid rows are written to ``<input>_faults``.
    """
    tables = Tables(spark, source)
    workspace = Workspace(spark, output)
    run_concurrently(spark, *[partial(tables.check, name) for name in quality.CHECKS])
    violations = {
        "sales_history": quality.find_sales_violations(
            tables.sales, tables.stores, tables.features
        ),
        "forecast_requests": quality.find_request_violations(
            tables.requests, tables.stores, tables.features
        ),
        "store_features": quality.find_feature_violations(
            tables.features, tables.stores
        ),
        "stores": quality.find_store_violations(tables.stores),
    }

    def report_violations(name: str) -> DataFrame:
        stored_violations = workspace.write(f"{name}_faults", violations[name])
        return quality.count_violations(name, tables.read(name), stored_violations)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(report_violations, name) for name in violations]
        ),
    )


def snapshot_sources(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Copy the sales history, stores and covariates unchanged into a ``snapshot`` and profile it per store.

    The snapshot is bucketed and sorted, so jobs that read from it can build features without shuffling by series.
    """
    with Workspace(spark, output).table_versions("snapshot").add() as version:
        snapshot = write_snapshot(Tables(spark, source), version)
    return reduce(
        DataFrame.union,
        [profile_table_by_store(name, snapshot.read(name)) for name in SNAPSHOT_TABLES],
    )


def _load_all_kinds(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Write the typed and quarantine tables. Return every line with its keys and ``accepted`` (null if skipped)."""

    def load_kind(kind: FileKind) -> DataFrame:
        parsed = store_parsed(workspace, lines, kind)
        workspace.write(kind.table, csv_files.select_accepted_rows(parsed, kind))
        n_nulls = sum(isnull(name).cast("int") for name in kind.fields)
        keys = [name for name in SERIES_WEEK_KEYS if name in kind.fields]
        return parsed.select(
            *lines.columns, *keys, "accepted", n_nulls.alias("n_nulls")
        )

    is_known_kind = col("file_kind").isin([kind.name for kind in csv_files.FILE_KINDS])
    unparsed = lines.filter(csv_files.is_header_or_blank() | ~is_known_kind)
    loaded = run_concurrently(
        workspace.spark, *[partial(load_kind, kind) for kind in csv_files.FILE_KINDS]
    )
    loaded.append(
        unparsed.withColumn("accepted", when(~csv_files.is_header_or_blank(), False))
    )
    outcomes = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), loaded
    )
    workspace.write("quarantine", csv_files.rejected_lines(outcomes))
    return outcomes


def _build_file_report(outcomes: DataFrame) -> DataFrame:
    accepted = col("accepted")
    return outcomes.groupBy("file_name", "file_kind").agg(
        count_if(accepted).alias("n_accepted"),
        count_if(~accepted).alias("n_rejected"),
        count_if(accepted.isNull()).alias("n_skipped"),
        F.sum(when(accepted, col("n_nulls")).otherwise(0)).alias("n_null_fields"),
    )


def store_parsed(workspace: Workspace, lines: DataFrame, kind: FileKind) -> DataFrame:
    """Parse the lines once and write the result for all outputs to reuse. Raw text is kept only for rejected lines."""
    parsed = csv_files.parse_lines(lines, kind)
    rejected_text = when(~col("accepted"), col("line_text"))
    return workspace.write(
        f"{kind.table}_lines", parsed.withColumn("line_text", rejected_text)
    )


def _load_one_kind(
    spark: SparkSession, source: Source, kind: FileKind, output: str | None
) -> DataFrame:
    workspace = Workspace(spark, output)
    parsed = store_parsed(workspace, Tables(spark, source).read("csv_lines"), kind)
    run_concurrently(
        spark,
        partial(
            workspace.write, kind.table, csv_files.select_accepted_rows(parsed, kind)
        ),
        partial(
            workspace.write,
            f"{kind.table}_quarantine",
            csv_files.rejected_lines(parsed),
        ),
    )
    return parsed.select("line_id", "accepted", *kind.fields)
