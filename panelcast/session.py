"""Spark session utilities: configuration, checkpointing, caching and concurrent jobs."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8
# Maximum IN-list size pushed down to Parquet as individual values. Filter nesting depth grows with list length.
MAX_PUSHDOWN_VALUES = 400
POOL_PROPERTY = "spark.scheduler.pool"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep short jobs from one model fit from queuing behind long jobs from another.
    "spark.scheduler.mode": "FAIR",
    # Joins on store and week rely on adaptive query execution (AQE) to handle skewed store keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid sorting the sales data when joining covariates or writing the training and validation splits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Above this threshold, only the IN list's min/max range is pushed down to Parquet.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_VALUES),
}

# DataFrames held by active ``cached`` contexts, used for reference counting.
_cached_frames: list[DataFrame] = []
_cached_frames_lock = threading.Lock()


def build_session(
    app_name: str = "panelcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with project defaults plus ``settings``. Cluster sizing is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    It also becomes the context's checkpoint folder if there is none yet. Only a single-machine session may
    leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block, leaving any caller-managed cache untouched.

    Spark shares one cache entry across equivalent plans, so only the last concurrent context to exit unpersists it.
    """
    with _cached_frames_lock:
        needs_persist = frame.storageLevel == StorageLevel.NONE
        is_managed = needs_persist or _is_cached(frame)
        if needs_persist:
            frame.persist()
        if is_managed:
            _cached_frames.append(frame)
    try:
        yield frame
    finally:
        if is_managed:
            with _cached_frames_lock:
                _cached_frames.remove(frame)
                if not _is_cached(frame):
                    frame.unpersist()


def _is_cached(frame: DataFrame) -> bool:
    return any(frame.sameSemantics(other) for other in _cached_frames)


def cached_unless_parquet(frame: DataFrame) -> AbstractContextManager[DataFrame]:
    """Like ``cached``, but skip caching for plain Parquet scans, whose cache would be much larger than the files."""
    plan = frame._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    is_parquet_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return nullcontext(frame) if is_parquet_scan else cached(frame)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Each action gets its own fair scheduler pool, and thus its own share of cores, unless the caller has set a pool.
    """

    def run_in_pool(pool_index: int, task: Callable[[], Any]) -> Any:
        if spark.sparkContext.getLocalProperty(POOL_PROPERTY) is None:
            spark.sparkContext.setLocalProperty(
                POOL_PROPERTY, f"panelcast-{pool_index}"
            )
        return task()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(run_in_pool), *args)
            for args in enumerate(tasks)
        ]
        return [future.result() for future in futures]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or metrics, using Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
