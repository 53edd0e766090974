"""Materialize intermediate tables in a directory shared by all executors."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import ensure_checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _WriteState:
    """Tracks each thread's active scratch directory and the number of in-flight writes per session."""

    def __init__(self):
        self.scratch = ContextVar("scratch", default=None)
        self.lock = threading.Lock()
        self.n_running = Counter()

    def __reduce__(self) -> tuple:
        """Pickle as a fresh instance when sent to executors, since locks cannot be pickled."""
        return type(self), ()


_write_state = _WriteState()


class Scratch:
    """A temporary directory for intermediate tables that are deleted together.

    As a context manager, it holds everything that operators materialize in this thread and is deleted on exit, even
    after an error. An operator's result may read those tables lazily, so write or collect it inside the ``with`` block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        self._outer = _write_state.scratch.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _write_state.scratch.reset(self._outer)
        self.release()

    def path(self, name: str) -> str:
        return _unique_path(self._folder, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``materialize``, but write to this directory regardless of which ``Scratch`` is active."""
        return _write_and_reload(df, self.path(name))

    def release(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, within the innermost open ``Scratch`` if there is one."""
    scratch = _write_state.scratch.get()
    return (
        scratch.path(name)
        if scratch
        else _unique_path(f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus", name)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark would resolve it, so that tasks use the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, so that no later step depends on the executors that computed it."""
    return _write_and_reload(df, scratch_path(df.sparkSession, name))


def _unique_path(directory: str, name: str) -> str:
    return f"{directory}/{name}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes, instead of waiting for garbage collection.

    The setting is session-wide, so it is reference-counted: it stays enabled from the start of the first concurrent
    write to the end of the last. Sessions that set it explicitly, to either value, are left unchanged.
    """
    with _write_state.lock:
        manages_config = (
            spark in _write_state.n_running
            or spark.conf.get(SHUFFLE_CLEANUP, None) is None
        )
        if manages_config:
            spark.conf.set(SHUFFLE_CLEANUP, "true")
            _write_state.n_running[spark] += 1
    try:
        yield
    finally:
        if manages_config:
            with _write_state.lock:
                _write_state.n_running[spark] -= 1
                if not _write_state.n_running[spark]:
                    del _write_state.n_running[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP)
