"""Shared streaming utilities: query execution, deduplication and stream-static joins."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.session import cached
from panelcast.sources.tables import Tables
from panelcast.sources.workspace import Workspace

# State never expires and would outgrow the heap, so store it in RocksDB and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available files in one batch and stops. With ``poll_seconds`` it polls for
    new files until the query is stopped.
    """

    files_per_batch: int | None = None
    poll_seconds: float | None = None


DEFAULT_TRIGGER = TriggerConfig()


@dataclass(frozen=True)
class StreamRunner:
    """Runs a job's streaming query with its input tables, checkpoint location and trigger settings."""

    job: str
    tables: Tables
    workspace: Workspace
    pace: TriggerConfig

    def rows(self, table_name: str) -> DataFrame:
        return self.tables.stream(table_name, self.pace.files_per_batch)

    def run(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Call ``on_batch`` on each uncommitted micro-batch, cached for repeated reads.

        An interrupted batch is replayed, so ``on_batch`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with cached(batch_df) as cached_df:
                on_batch(cached_df)

        poll_seconds = self.pace.poll_seconds
        trigger = (
            {"availableNow": True}
            if poll_seconds is None
            else {"processingTime": f"{poll_seconds} seconds"}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        checkpoint = self.workspace.folder / f"checkpoints/{self.job}"
        with _session_defaults(self.workspace.spark, STATE_STORE_SETTINGS):
            query = writer.start(outputMode=mode, checkpointLocation=checkpoint.path)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the first row to arrive for each key, assuming rows with the same key are exact duplicates.

    Streaming ``dropDuplicates`` has no map-side aggregation and would shuffle every duplicate of a row to one task, so
    each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key
    )


@contextmanager
def static_side(table: DataFrame, key: list[str]) -> Iterator[DataFrame]:
    """Cache a table partitioned and sorted by join key, so a stream-static join does not reshuffle it every batch."""
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with cached(
        table.repartition(n_partitions, *key).sortWithinPartitions(key)
    ) as partitioned_df:
        # The planner only sees a cache's partitioning and ordering once it is materialized.
        partitioned_df.count()
        yield partitioned_df


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
