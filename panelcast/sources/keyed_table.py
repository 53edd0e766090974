"""A Parquet-backed table that supports upserts and deletes without a full rewrite or full scan on every write."""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    min_by,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelcast.session import MAX_PUSHDOWN_VALUES
from panelcast.sources.buckets import BUCKET_BYTES, estimate_bucket_count
from panelcast.sources.folders import Folder, VersionedFolder
from panelcast.sources.sizing import estimate_partition_count

LAYOUT_FILE = "_layout.json"
CHANGES_FOLDER = "_changes"
MERGED_MARKER = "_MERGED"
BUCKET_COLUMN = "key_bucket"
# Parquet skips pages whose min/max key range does not match a lookup, so small pages make lookups cheap.
PAGE_ROWS = 2_000
# Maximum number of (value, bucket) pairs for a page-level lookup. Larger lookups scan their buckets in full.
MAX_LOOKUPS = 32 * MAX_PUSHDOWN_VALUES
# Maximum size of the lookup key Bloom filter, in 64-bit words. More keys only raise the false positive rate.
BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class _KeyLookup:
    """Predicates for a key lookup: ``buckets`` prunes buckets, and the disjoint ``scans`` narrow the rows further."""

    buckets: Column
    scans: list[Column]
    is_by_page: bool = True


@dataclass(frozen=True)
class _Layout:
    schema: StructType
    key: list[str]
    bucket_by: list[str]
    n_buckets: int
    # SQL expressions over ``bucket_by`` that the initial data was already partitioned by. Each partition is a bucket.
    partitioned_by: list[str] | None = None

    @classmethod
    def of(cls, snapshot: Folder) -> "_Layout":
        metadata = snapshot.read_json(LAYOUT_FILE)
        return cls(**metadata | {"schema": StructType.fromJson(metadata["schema"])})

    def save(self, snapshot: Folder) -> None:
        snapshot.write_json(
            LAYOUT_FILE, vars(self) | {"schema": self.schema.jsonValue()}
        )

    def bucket(self) -> Column:
        if self.partitioned_by:
            return pmod(
                F.hash(*map(expr, self.partitioned_by)), lit(self.n_buckets)
            ).alias(BUCKET_COLUMN)
        typed_cols = [
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        ]
        return (
            pmod(xxhash64(*typed_cols), lit(self.n_buckets))
            .cast("int")
            .alias(BUCKET_COLUMN)
        )

    def write(self, df: DataFrame, folder: Folder, is_dealt: bool = False) -> None:
        """Write Parquet files partitioned by bucket and sorted by key, splitting large buckets across tasks."""
        bucketed_df = df.select("*", self.bucket())
        if not is_dealt:
            files_per_bucket = math.ceil(
                (estimate_partition_count(df) or 1) / self.n_buckets
            )
            file_index = pmod(F.hash(*self.bucket_by), lit(files_per_bucket))
            bucketed_df = bucketed_df.repartitionById(
                self.n_buckets * files_per_bucket,
                col(BUCKET_COLUMN) * files_per_bucket + file_index,
            )
        writer = bucketed_df.sortWithinPartitions(
            BUCKET_COLUMN, *self.key
        ).write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.parquet(folder.path, mode="append", partitionBy=BUCKET_COLUMN)

    def locate(self, lookup_df: DataFrame) -> _KeyLookup:
        """Batch lookup values to fit Parquet's pushdown limit and build a bucket-pruned scan predicate per batch."""
        leading_col = self.bucket_by[0]
        buckets_by_value = defaultdict(set)
        pairs = (
            lookup_df.select(leading_col, self.bucket())
            .dropna()
            .distinct()
            .limit(MAX_LOOKUPS + 1)
            .collect()
        )
        if len(pairs) > MAX_LOOKUPS:
            bucket_filter = _isin(
                BUCKET_COLUMN,
                [
                    bucket
                    for (bucket,) in lookup_df.select(self.bucket())
                    .distinct()
                    .collect()
                ],
            )
            return _KeyLookup(bucket_filter, [bucket_filter], is_by_page=False)
        for value, bucket in pairs:
            buckets_by_value[value].add(bucket)

        def build_bucket_filter(values: list) -> Column:
            return _isin(
                BUCKET_COLUMN,
                sorted(
                    {bucket for value in values for bucket in buckets_by_value[value]}
                ),
            )

        values = sorted(buckets_by_value)
        batches = [
            values[start : start + MAX_PUSHDOWN_VALUES]
            for start in range(0, max(len(values), 1), MAX_PUSHDOWN_VALUES)
        ]
        return _KeyLookup(
            build_bucket_filter(values),
            [
                build_bucket_filter(batch) & _isin(leading_col, batch)
                for batch in batches
            ],
        )

    def read(self, folder: Folder, lookup: _KeyLookup | None = None) -> DataFrame:
        """Read a snapshot or change set, including the ``deleted`` flag."""
        storage_schema = (
            StructType(list(self.schema))
            .add("deleted", "boolean")
            .add(BUCKET_COLUMN, "integer")
        )
        df = folder.spark.read.schema(storage_schema).parquet(folder.path)
        if lookup is not None:
            is_sorted = is_keyed(folder) or folder.has(MERGED_MARKER)
            df = (
                reduce(DataFrame.union, map(df.where, lookup.scans))
                if is_sorted
                else df.filter(lookup.buckets)
            )
        return df.drop(BUCKET_COLUMN)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a Parquet snapshot plus subsequent change sets.

    Snapshots are hash-partitioned on ``bucket_by`` into buckets of about ``bucket_bytes``, so buckets grow in number
    rather than size. A change set writes only the changed rows. Commits are atomic and idempotent, so retrying a job
    or micro-batch is safe. Once ``max_change_sets`` are pending, they are merged into one, and are compacted into a
    new snapshot only if they reach ``max_changed_share`` of its row count. Concurrent writers are not supported.
    """

    def __init__(
        self,
        versions: VersionedFolder,
        key: list[str],
        bucket_by: list[str] | None = None,
        max_change_sets: int = 20,
        max_changed_share: float = 0.2,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self._snapshots = versions
        self._key = key
        self._bucket_by = bucket_by or key
        self._bucket_bytes = bucket_bytes
        self._max_change_sets = max_change_sets
        self._max_changed_share = max_changed_share

    def exists(self) -> bool:
        return self._snapshots.latest_number() is not None

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            with self._snapshots.add() as snapshot:
                _Layout(table_schema, self._key, self._bucket_by, n_buckets=1).save(
                    snapshot
                )

    def replace(self, df: DataFrame) -> None:
        layout = _Layout(
            df.schema,
            self._key,
            self._bucket_by,
            estimate_bucket_count(df, self._bucket_bytes),
        )
        with self._snapshots.add() as snapshot:
            layout.write(df, snapshot)
            layout.save(snapshot)

    def replace_partitioned(
        self, df: DataFrame, n_partitions: int, partitioned_by: list[str]
    ) -> None:
        """Like ``replace``, but skip the shuffle for data already repartitioned by SQL expressions over ``bucket_by``.

        Data that is partitioned differently is still stored correctly, but produces many more files.
        """
        layout = _Layout(
            df.schema, self._key, self._bucket_by, n_partitions, partitioned_by
        )
        with self._snapshots.add() as snapshot:
            layout.write(df, snapshot, is_dealt=True)
            layout.save(snapshot)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows, which must be unique by key."""
        self.apply(df.withColumn("deleted", lit(False)))

    def apply(self, changes_df: DataFrame) -> None:
        """Commit a change set, deleting rows flagged ``deleted`` and upserting the rest. Rows must be unique by key."""
        snapshot = self._snapshots.latest()
        layout = _Layout.of(snapshot)
        change_sets = VersionedFolder(snapshot / CHANGES_FOLDER)
        with change_sets.add() as change_set:
            changes_df.select(
                *layout.schema.names, "deleted", layout.bucket()
            ).write.parquet(change_set.path, mode="append")
        if len(pending_change_sets := _pending(snapshot)) < self._max_change_sets:
            return
        merged_df = _read_latest_changes(layout, pending_change_sets)
        if merged_df.count() >= self._max_changed_share * layout.read(snapshot).count():
            self.replace(self.read())
        else:
            with change_sets.add() as change_set:
                layout.write(merged_df, change_set)
                change_set.write_bytes(MERGED_MARKER, b"")

    def read(self) -> DataFrame:
        return read_current_rows(self._snapshots.latest())

    def read_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_df`` on the ``bucket_by`` columns.

        Other buckets are pruned. Up to ``MAX_LOOKUPS``, values of the first ``bucket_by`` column are also pushed down
        to the scan, which reads only the matching pages of the sorted files under the ``build_session`` settings.
        """
        snapshot = self._snapshots.latest()
        layout = _Layout.of(snapshot)
        lookup = layout.locate(lookup_df)
        df = read_current_rows(snapshot, lookup)
        keys = lookup_df.select(layout.bucket_by).distinct()
        return df.join(
            _repartition_keys_for_join(df, keys, lookup), layout.bucket_by, "left_semi"
        ).select(layout.schema.names)

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_df`` on the full key. Large tables are prefiltered to reduce shuffle."""
        snapshot = self._snapshots.latest()
        layout = _Layout.of(snapshot)
        keys = lookup_df.select(
            *(col(name).cast(layout.schema[name].dataType) for name in layout.key)
        )
        df = read_current_rows(snapshot, layout.locate(keys), keys)
        return df.join(keys, layout.key, "left_semi").select(layout.schema.names)


def is_keyed(version: Folder) -> bool:
    return version.has(LAYOUT_FILE)


def read_current_rows(
    snapshot: Folder, lookup: _KeyLookup | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """Read a snapshot with its change sets applied. Only the changes are aggregated; the snapshot is just filtered.

    Rows that do not match ``lookup`` or ``keys`` may be omitted.
    """
    layout = _Layout.of(snapshot)
    snapshot_df = layout.read(snapshot, lookup)
    columns = layout.schema.names
    if keys is not None and estimate_partition_count(snapshot_df):
        snapshot_df = _apply_bloom_filter(snapshot_df, keys)
    if not (pending_change_sets := _pending(snapshot)):
        return snapshot_df.select(columns)
    changes_df = _read_latest_changes(layout, pending_change_sets, lookup)
    unchanged_df = snapshot_df.join(
        _repartition_keys_for_join(snapshot_df, changes_df.select(layout.key), lookup),
        layout.key,
        "left_anti",
    )
    return unchanged_df.select(columns).union(
        changes_df.filter(~col("deleted")).select(columns)
    )


def _repartition_keys_for_join(
    df: DataFrame, keys: DataFrame, lookup: _KeyLookup | None
) -> DataFrame:
    """Repartition ``keys`` to bound the sort size per task when joining against full buckets of a large table.

    Spark shuffles ``df`` to match the partitioning of ``keys``, unless it can broadcast them. Repartitioning ``df``
    directly would not work, because the optimizer pushes semi and anti joins below the repartition.
    """
    n_partitions = (
        None if lookup and lookup.is_by_page else estimate_partition_count(df)
    )
    return keys.repartition(n_partitions, *keys.columns) if n_partitions else keys


def _apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter by a broadcast Bloom filter of ``keys`` (three bits in one word per key). False positives may remain."""
    word_index = pmod(xxhash64(*keys.columns), lit(BLOOM_FILTER_WORDS))
    bit_positions = [
        pmod(xxhash64(*keys.columns, lit(seed)), lit(64)).cast("int")
        for seed in range(3)
    ]
    mask = reduce(
        lambda left, right: left.bitwiseOR(right), map(_bit_mask, bit_positions)
    )
    bloom_filter_df = keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter_df), might_contain, "left_semi")


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), place)


def _isin(col_name: str, values: list) -> Column:
    """Like ``Column.isin``, but send integers to the JVM as one SQL string to avoid a Py4J call per value."""
    if values and all(type(value) is int for value in values):
        return expr(f"`{col_name}` IN ({', '.join(map(str, values))})")
    return col(col_name).isin(values)


def _pending(snapshot: Folder) -> list[Folder]:
    """List the pending change sets, newest first. A merged change set supersedes all earlier ones."""
    change_sets = VersionedFolder(snapshot / CHANGES_FOLDER)
    pending_change_sets = []
    for version in change_sets.newest_first():
        pending_change_sets.append(change_sets[version])
        if pending_change_sets[-1].has(MERGED_MARKER):
            break
    return pending_change_sets


def _read_latest_changes(
    layout: _Layout, pending_change_sets: list[Folder], lookup: _KeyLookup | None = None
) -> DataFrame:
    if len(pending_change_sets) == 1:
        return layout.read(pending_change_sets[0], lookup)
    change_dfs = [
        layout.read(folder, lookup).withColumn("age", lit(age))
        for age, folder in enumerate(pending_change_sets)
    ]
    value_cols = [
        name for name in [*layout.schema.names, "deleted"] if name not in layout.key
    ]
    latest_value_exprs = [min_by(name, "age").alias(name) for name in value_cols]
    return (
        reduce(DataFrame.union, change_dfs).groupBy(layout.key).agg(*latest_value_exprs)
    )
