"""Storage for job outputs: tables, models and run logs."""

import dataclasses
import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelcast.session import ensure_checkpoint_dir
from panelcast.sources.folders import Folder, VersionedFolder
from panelcast.sources.keyed_table import KeyedTable, read_current_rows, is_keyed
from panelcast.sources.trials import TrialStore

OUTPUT_SETTING = "spark.panelcast.output"
RUN_SCHEMA = """
    job string, run_name string, logged_at timestamp_ltz,
    settings map<string, string>, metrics map<string, double>"""

log = logging.getLogger(__name__)


class Saveable(Protocol):
    def save(self, folder: Folder) -> None: ...


class Workspace:
    """An output folder with ``tables/<name>/v<n>``, ``models/<name>/v<n>``, ``runs``, ``trials`` and ``checkpoints``.

    ``path`` defaults to the session's ``spark.panelcast.output`` setting or, if that is unset, to a new folder in the
    session's checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        path = path or spark.conf.get(OUTPUT_SETTING, None)
        self.folder = Folder(
            spark,
            path or f"{ensure_checkpoint_dir(spark)}/panelcast-{uuid.uuid4().hex}",
        )

    @property
    def trials(self) -> TrialStore:
        return TrialStore(self.folder / "trials")

    @property
    def tree_state(self) -> Folder:
        """The checkpoint folder for tree models, which lets a rerun resume training instead of starting over."""
        return self.folder / "checkpoints/trees"

    def table_versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.folder / f"tables/{name}")

    def model_versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.folder / f"models/{name}")

    def keyed_table(
        self, name: str, key: list[str], bucket_by: list[str] | None = None
    ) -> KeyedTable:
        return KeyedTable(self.table_versions(name), key, bucket_by)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a new table version and read it back, truncating the lineage."""
        with self.table_versions(name).add() as version:
            df.write.parquet(version.path, mode="append", partitionBy=partition_by)
        log.info("Wrote %s", version.path)
        return (
            self.spark.read.schema(df.schema).parquet(version.path).select(*df.columns)
        )

    def write_split(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows to the ``split=train`` and ``split=valid`` partitions based on ``is_train``, in one pass."""
        split_label = when(col("is_train"), "train").otherwise("valid")
        return self.write(
            name, df.withColumn("split", split_label), partition_by="split"
        ).drop("split")

    def has(self, name: str) -> bool:
        return self.table_versions(name).latest_number() is not None

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows."""
        version = self.table_versions(name).latest()
        return (
            read_current_rows(version)
            if is_keyed(version)
            else self.spark.read.parquet(version.path)
        )

    def save_model(self, name: str, model: Saveable) -> Folder:
        """Save a new model version, which becomes the latest for all readers."""
        with self.model_versions(name).add() as version:
            model.save(version)
        log.info("Saved %s", version.path)
        return version

    def log_run(
        self,
        job: str,
        *settings: Any,
        metrics: Mapping[str, float | None],
        run_name: str | None = None,
    ) -> None:
        """Log a run. Each item in ``settings`` is a mapping or a dataclass; later values override earlier ones."""
        merged_settings = {}
        for config in settings:
            merged_settings |= (
                dataclasses.asdict(config)
                if dataclasses.is_dataclass(config)
                else config
            )
        run = {
            "job": job,
            "run_name": run_name or job,
            "logged_at": datetime.now(UTC).isoformat(),
            "settings": {name: str(value) for name, value in merged_settings.items()},
            "metrics": {
                name: None if value is None else float(value)
                for name, value in metrics.items()
            },
        }
        (self.folder / "runs").write_json(f"{uuid.uuid4().hex}.json", run)
        log.info("%s: %s", run["run_name"], run["metrics"])

    def runs(self) -> DataFrame:
        """Return one row per run logged in this workspace."""
        return self.spark.read.schema(RUN_SCHEMA).json((self.folder / "runs").path)
