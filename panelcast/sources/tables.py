"""Readers for a job's input tables."""

import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.buckets import is_bucketed, read_bucketed
from panelcast.sources.folders import Folder
from panelcast.sources.schemas import SCHEMAS, validate_schema
from panelcast.sources.workspace import Workspace

# A job's input location: a folder containing ``<table>.parquet``, the output folder of an upstream job, or a
# mapping from table name to path or DataFrame.
Source = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]


class Tables:
    """Reads a source's tables lazily, each with its declared schema."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source

    @property
    def sales(self) -> DataFrame:
        return self.read("sales_history")

    @property
    def stores(self) -> DataFrame:
        return self.read("stores")

    @property
    def features(self) -> DataFrame:
        return self.read("store_features")

    @property
    def requests(self) -> DataFrame:
        return self.read("forecast_requests")

    @property
    def updates(self) -> DataFrame:
        return self.read("sales_updates")

    @property
    def forecasts(self) -> DataFrame:
        return self.read("outside_forecasts")

    @property
    def paths(self) -> DataFrame:
        return self.read("forecast_paths")

    @property
    def registry(self) -> DataFrame:
        return self.read("model_registry")

    def read(self, name: str) -> DataFrame:
        path_or_df = self.locate(name)
        if isinstance(path_or_df, DataFrame):
            validate_schema(name, path_or_df.schema)
            return path_or_df
        if is_bucketed(folder := Folder(self.spark, path_or_df)):
            return read_bucketed(folder, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path_or_df)

    def check(self, name: str) -> None:
        """Validate a table's stored schema against its declared schema."""
        path_or_df = self.locate(name)
        validate_schema(
            name,
            (
                path_or_df
                if isinstance(path_or_df, DataFrame)
                else self.spark.read.parquet(path_or_df)
            ).schema,
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream. A streaming DataFrame supplied in the source is returned unchanged."""
        path_or_df = self.locate(name)
        if isinstance(path_or_df, DataFrame):
            return self.read(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a plain path to a single file, but accepts a glob that matches only that file.
        return reader.parquet(re.sub(r"(\w)$", r"[\1]", path_or_df))

    def locate(self, name: str) -> str | DataFrame:
        """Resolve a table name to its path, or to the DataFrame supplied for it."""
        if not isinstance(self._source, Mapping):
            workspace = Workspace(self.spark, os.fspath(self._source))
            if workspace.folder.has(f"{name}.parquet") or not workspace.has(name):
                return f"{workspace.folder.path}/{name}.parquet"
            return workspace.table_versions(name).latest().path
        if name not in self._source:
            raise KeyError(
                f"This job needs the table {name}; the source has {sorted(self._source)}."
            )
        path_or_df = self._source[name]
        return (
            path_or_df if isinstance(path_or_df, DataFrame) else os.fspath(path_or_df)
        )
