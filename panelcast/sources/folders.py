"""Small-file I/O and versioned directories on any Hadoop-compatible file system."""

import json
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelcast.session import ensure_checkpoint_dir

CLAIM_MARKER = "_CLAIMED"
COMPLETE_MARKER = "_COMPLETE"
# Chunk size for sending file content to the JVM.
WRITE_BYTES = 8 << 20
# Small row groups allow many tasks to read in parallel even when only a few tasks wrote the data.
WORKING_ROW_GROUP_BYTES = 4 << 20

_claim_lock = threading.Lock()


class Folder:
    """A directory for marker files, settings and model weights, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self) -> list[str]:
        dir_path = self._hadoop_path(self.path)
        if not self._files.exists(dir_path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        ]

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path, name))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(
            self._files.create(self._hadoop_path(self.path, name), False)
        ) as stream:
            for offset in range(0, len(content), WRITE_BYTES):
                stream.write(content[offset : offset + WRITE_BYTES])

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write to a temporary file that Spark readers ignore, then rename it to ``name`` once complete."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, content)
        renamed = self._files.rename(
            self._hadoop_path(self.path, temp_name), self._hadoop_path(self.path, name)
        )
        if not renamed and not self.has(name):
            raise OSError(f"Could not publish {self.path}/{name}.")

    def publish_table(self, name: str, table: pa.Table) -> None:
        """Publish an Arrow table of model data as a Parquet file without converting it to a Spark DataFrame."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, compression="zstd")
        self.publish_bytes(name, buffer.getvalue().to_pybytes())

    def copy_in(self, name: str, source: str) -> None:
        """Stream a file from any file system to a new file in this directory."""
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        source_path = self._hadoop_path(str(source))
        with closing(
            source_path.getFileSystem(hadoop_conf).open(source_path)
        ) as reader:
            with closing(
                self._files.create(self._hadoop_path(self.path, name), False)
            ) as writer:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    reader, writer, hadoop_conf, False
                )

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._hadoop_path(self.path, name))) as stream:
            return bytes(stream.readAllBytes())

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content, default=str).encode())

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))


class VersionedFolder:
    """Immutable version directories (``v1``, ``v2``, ...), where the highest committed version is current.

    Overwriting an output adds a new version, so readers see either the old or the new data, never a mix.
    Interrupted runs are safe to retry, and nothing is ever deleted.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def __getitem__(self, version: int) -> Folder:
        return self.folder / f"v{version}"

    def newest_first(self) -> Iterator[int]:
        """Iterate over committed version numbers in descending order."""
        return (
            version
            for version in sorted(self._claimed(), reverse=True)
            if self[version].has(COMPLETE_MARKER)
        )

    def latest_number(self) -> int | None:
        return next(self.newest_first(), None)

    def latest(self) -> Folder:
        version = self.latest_number()
        if version is None:
            raise FileNotFoundError(f"{self.folder.path} holds no complete version.")
        return self[version]

    @contextmanager
    def add(self) -> Iterator[Folder]:
        """Reserve the next version and yield its directory, committing it only if the block exits without error.

        A lock serialises reservations across threads. If two applications race for a version, the second fails here.
        """
        with _claim_lock:
            version_dir = self[max(self._claimed(), default=0) + 1]
            version_dir.write_bytes(CLAIM_MARKER, b"")
        yield version_dir
        version_dir.write_bytes(COMPLETE_MARKER, b"")

    def _claimed(self) -> list[int]:
        return [
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch(r"v[0-9]+", name)
        ]


class WorkingTable:
    """A temporary table for an iterative job, stored in its own subdirectory of the checkpoint directory.

    Each snapshot is written to disk, which truncates lineage and protects against executor loss. Committing a snapshot
    deletes the previous one, and closing the table deletes the last.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._folder = Folder(
            spark, f"{ensure_checkpoint_dir(spark)}/working-{uuid.uuid4().hex}"
        )
        self._n_written = 0
        self.replace(df)

    def replace(self, df: DataFrame) -> None:
        self.adopt(self.draft(df))

    def draft(self, df: DataFrame) -> DataFrame:
        """Stage data for the next snapshot and read it back, leaving the current snapshot unchanged."""
        staging_dir = self._folder / str(self._n_written + 1) / uuid.uuid4().hex
        df.write.option("parquet.block.size", WORKING_ROW_GROUP_BYTES).parquet(
            staging_dir.path
        )
        return staging_dir.spark.read.schema(df.schema).parquet(staging_dir.path)

    def adopt(self, df: DataFrame) -> None:
        """Commit ``df`` as the next snapshot and delete the previous one. ``df`` must read only from staged data."""
        self.rows = df
        self._remove(self._folder / str(self._n_written))
        self._n_written += 1

    def close(self) -> None:
        self._remove(self._folder)

    @staticmethod
    def _remove(folder: Folder) -> None:
        folder._files.delete(folder._hadoop_path(folder.path), True)
