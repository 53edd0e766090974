"""Split a corpus into shards of a few megabytes and compute global aggregates for the keys in each shard.

A naive corpus-wide count for every word or n-gram would shuffle one row for each, twice. Instead, each shard
pre-aggregates its keys and sends one compressed block per key range; the global aggregates are returned the same way.
Even a hot key is therefore shuffled only once per shard, and no task holds more than one shard's worth of data.

There are as many key ranges as shards, so as the corpus grows, blocks would shrink to single keys and their number
would grow quadratically. Fan-out is therefore capped at a few thousand blocks per shard. Above that, blocks cover wider
ranges and pass through relays: intermediate tasks that each aggregate one range for a group of adjacent shards and
split it into subranges.
"""

import math
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from panelcast.llm.arrays import sizes_to_offsets, run_starts
from panelcast.llm.partitioning import (
    Columns,
    arrow_schema,
    map_groups,
    shuffle_partitions,
)
from panelcast.llm.storage import materialize
from panelcast.llm.text import utf8

SHARD_BYTES = 8 << 20
# Per-row memory overhead in a task, excluding the text.
ROW_BYTES = 64
# Maximum number of blocks a shard or relay writes or reads. One relay level then supports 16 million shards.
MAX_FAN_OUT = 4096
RELAY_KEYS = ["relay", "key_range"]
BLOCK_SCHEMA = "shard bigint, key_range bigint, block binary"


class Shard:
    """The rows of one shard, sorted so that their order is deterministic across passes and task retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number: int = rows["shard"][0].as_py()

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()

    @cached_property
    def texts(self) -> list[bytes]:
        return self.rows["text"].to_pylist()


@dataclass(frozen=True)
class Shards:
    """Rows of ``shard``, ``doc_id`` and binary ``text``, hash-partitioned by id so that duplicate texts spread out.

    Skewed ids whose rows would overflow a shard are listed in ``heavy_ids`` and salted over ``n_lanes`` adjacent shards.
    """

    rows: DataFrame
    count: int
    n_bytes: int
    heavy_ids: DataFrame | None = None

    @classmethod
    def of(
        cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES, carry: Sequence[str] = ()
    ) -> "Shards":
        """Shard the documents that have a non-null id, deriving the shard count from their total size."""
        docs = docs.filter(col("doc_id").isNotNull())
        size = F.sum(coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_BYTES)
        n_salts = least(ceil(size / shard_bytes), F.count("*"))
        id_stats = docs.groupBy("doc_id").agg(
            size.alias("size"), n_salts.alias("n_lanes")
        )
        n_bytes, max_salts = (
            value or 1
            for value in id_stats.agg(F.sum("size"), F.max("n_lanes")).first()
        )
        df = docs.select("doc_id", utf8("text").alias("text"), *carry)
        n_shards = math.ceil(n_bytes / shard_bytes)
        if max_salts == 1:
            return cls(_assign_shards(df, n_shards), n_shards, n_bytes)
        heavy_ids = materialize(
            id_stats.filter(col("n_lanes") > 1).drop("size"), "heavy-ids"
        )
        # Identical rows can only be salted by position, which may change between passes, so materialize the assignment.
        salt = pmod(
            xxhash64(monotonically_increasing_id()), coalesce("n_lanes", lit(1))
        )
        sharded_df = _assign_shards(
            df.join(heavy_ids, "doc_id", "left"), n_shards, salt
        ).drop("n_lanes")
        return cls(materialize(sharded_df, "shards"), n_shards, n_bytes, heavy_ids)

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign rows to shards by ``doc_id``, replicating each to every shard that may hold rows of its document."""
        if self.heavy_ids is None:
            return _assign_shards(df, self.count)
        salts = explode(sequence(lit(0), coalesce("n_lanes", lit(1)) - 1))
        replicated_df = df.join(self.heavy_ids, "doc_id", "left").withColumn(
            "lane", salts
        )
        return _assign_shards(replicated_df, self.count, col("lane")).drop(
            "n_lanes", "lane"
        )

    def map(
        self, func: Callable[..., Columns], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each ``Shard`` and one Arrow table per side input, holding that shard's rows."""
        # Use a new DataFrame to avoid self-join ambiguity, since the side inputs may derive from the same rows.
        df = self.rows.select("*")
        if not side_inputs:
            return map_groups(
                df, ["shard"], lambda group: func(Shard(group)), schema, self.count
            )
        output_schema = arrow_schema(schema)
        n_side_inputs = len(side_inputs)

        def apply_with_side_inputs(group: pa.Table, side_rows: pa.Table) -> pa.Table:
            if not group.num_rows:
                return output_schema.empty_table()
            side_ids = side_rows["side"].to_numpy()
            side_tables = [
                side_rows.filter(side_ids == side_id)
                for side_id in range(n_side_inputs)
            ]
            return pa.table(func(Shard(group), *side_tables), output_schema)

        tagged_dfs = [
            side_df.withColumn("side", lit(side_id))
            for side_id, side_df in enumerate(side_inputs)
        ]
        side_union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        n_partitions = shuffle_partitions(df, self.count)
        shard_groups, side_groups = (
            input_df.repartition(n_partitions, "shard").groupBy("shard")
            for input_df in (df, side_union_df)
        )
        return shard_groups.cogroup(side_groups).applyInArrow(
            apply_with_side_inputs, schema
        )


@dataclass(frozen=True)
class Census:
    """Aggregates values by hashed key across all shards. ``folds`` has one reducer per non-negative integer column.

    Only the top ``key_bits`` of a hash are compared. Fewer bits give smaller blocks but more collisions, and colliding
    keys share their aggregates. ``max_fan_out`` affects only block sizes, not results.
    """

    n_shards: int
    folds: Sequence[np.ufunc]
    key_bits: int = 63
    max_fan_out: int = MAX_FAN_OUT

    @classmethod
    def sieve(cls, shards: Shards, *reducers: np.ufunc) -> "Census":
        """Create an approximate ``Census`` for uses that tolerate collisions, which affect at most 0.1% of keys."""
        return cls(shards.count, reducers, min(63, shards.n_bytes.bit_length() + 9))

    def take(
        self,
        shards: Shards,
        extract: Callable[..., Sequence[np.ndarray]],
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Compute partial aggregates per shard. ``extract`` returns a shard's hashes, then a value array per reducer."""

        def aggregate_shard(shard: Shard, *side_tables: pa.Table) -> Columns:
            hashes, *values = extract(shard, *side_tables)
            keys, aggregates, _ = self._fold(hashes >> (64 - self.key_bits), values)
            return self._blocks(shard.number, keys, aggregates, self._n_relays)

        return shards.map(aggregate_shard, BLOCK_SCHEMA, *side_inputs)

    def summarise(
        self, partials: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Merge the partial aggregates and apply ``func`` to the keys and global aggregates of each key range."""

        def summarise_range(blocks: pa.Table) -> Columns:
            keys, aggregates, _, _ = self._gather(blocks)
            return func(keys, *aggregates)

        return map_groups(
            self._legs(partials)[-1],
            ["key_range"],
            summarise_range,
            schema,
            self.n_shards,
        )

    def answer(
        self, partials: DataFrame, finalize: Callable[..., Sequence[np.ndarray]]
    ) -> DataFrame:
        """Apply ``finalize`` to the global aggregates and send each shard its keys' results, to be read by ``look_up``."""
        *relay_inputs, final_input = self._legs(partials)
        results = map_groups(
            final_input,
            ["key_range"],
            partial(self._reply, finalize),
            BLOCK_SCHEMA,
            self.n_shards,
        )
        for requests in reversed(relay_inputs):
            responses = results.select(
                "shard", expr(f"key_range div {self._fan_out}"), "key_range", "block"
            )
            combined = requests.unionByName(
                responses.toDF(*RELAY_KEYS, "subrange", "block"),
                allowMissingColumns=True,
            )
            results = map_groups(
                combined, RELAY_KEYS, self._pass_back, BLOCK_SCHEMA, self.n_shards
            )
        return results

    def look_up(
        self, results: pa.Table, hashes: np.ndarray, n_columns: int = 1
    ) -> list[np.ndarray]:
        """Return the result columns aligned with ``hashes``.

        Results arrive in key order without their keys, so ``hashes`` must be exactly those the shard emitted in ``take``.
        """
        if not len(hashes):
            return [np.zeros(0, np.uint64)] * n_columns
        _, _, inverse = self._fold(hashes >> (64 - self.key_bits), [])
        return [
            column[inverse] for column in _concat_blocks(results.sort_by("key_range"))
        ]

    @property
    def _n_relays(self) -> int:
        """The number of relay levels between a shard and the final aggregation of a key range."""
        n_relays = 0
        while self.max_fan_out ** (n_relays + 1) < self.n_shards:
            n_relays += 1
        return n_relays

    @property
    def _fan_out(self) -> int:
        return min(
            math.ceil(self.n_shards ** (1 / (self._n_relays + 1))), self.max_fan_out
        )

    def _blocks(
        self,
        source_id: int,
        keys: np.ndarray,
        aggregates: list[np.ndarray],
        remaining_levels: int,
    ) -> Columns:
        """Encode sorted keys and their aggregates as one block per key range. Later relays subdivide the ranges."""
        key_ranges = (
            keys
            // ((2**self.key_bits - 1) // self.n_shards + 1)
            // self._fan_out**remaining_levels
        )
        starts = run_starts(key_ranges)
        blocks = [
            _encode_block(
                [keys[start:end], *(column[start:end] for column in aggregates)],
                first_is_sorted=True,
            )
            for start, end in pairwise([*starts.tolist(), len(keys)])
        ]
        return {
            "shard": [source_id] * len(blocks),
            "key_range": key_ranges[starts],
            "block": blocks,
        }

    def _legs(self, partials: DataFrame) -> list[DataFrame]:
        """Return each relay level's input, materialized for routing results back, then the final aggregation's input."""
        relay_inputs = []
        for remaining_levels in reversed(range(self._n_relays)):
            relay_inputs.append(
                materialize(
                    partials.withColumn("relay", expr(f"shard div {self._fan_out}")),
                    "census",
                )
            )
            partials = map_groups(
                relay_inputs[-1],
                RELAY_KEYS,
                partial(self._pass_on, remaining_levels),
                BLOCK_SCHEMA,
                self.n_shards,
            )
        return [*relay_inputs, partials]

    def _pass_on(self, remaining_levels: int, blocks: pa.Table) -> Columns:
        keys, aggregates, _, _ = self._gather(blocks)
        return self._blocks(
            blocks["relay"][0].as_py(), keys, aggregates, remaining_levels
        )

    def _pass_back(self, blocks: pa.Table) -> Columns:
        requests = blocks.filter(blocks["subrange"].is_null())
        responses = blocks.filter(blocks["subrange"].is_valid())
        return self._reply(
            lambda *_: _concat_blocks(responses.sort_by("subrange")), requests
        )

    def _reply(
        self, finalize: Callable[..., Sequence[np.ndarray]], blocks: pa.Table
    ) -> Columns:
        """Build one result block per input block, holding the output of ``finalize`` for its keys."""
        _, aggregates, inverse, offsets = self._gather(blocks)
        results = [column[inverse] for column in finalize(*aggregates)]
        encoded = [
            _encode_block([column[start:end] for column in results])
            for start, end in pairwise(offsets)
        ]
        return {
            "shard": blocks["shard"],
            "key_range": blocks["key_range"],
            "block": encoded,
        }

    def _gather(
        self, blocks: pa.Table
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        decoded = [
            _decode_block(block, first_is_sorted=True)
            for block in blocks["block"].to_pylist()
        ]
        keys, *values = (
            np.concatenate(column) for column in zip(*decoded, strict=True)
        )
        return *self._fold(keys, values), sizes_to_offsets(
            [len(block[0]) for block in decoded]
        )

    def _fold(
        self, keys: np.ndarray, values: list[np.ndarray]
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Reduce by key. Return the sorted distinct keys, their aggregates and each input key's index among them."""
        order = np.argsort(keys)
        sorted_keys = keys[order]
        starts = run_starts(sorted_keys)
        inverse = np.empty(len(keys), np.int32)
        inverse[order] = np.repeat(
            np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(keys))
        )
        aggregates = [
            reducer.reduceat(column[order].astype(np.uint64), starts)
            for reducer, column in zip(self.folds, values)
        ]
        return sorted_keys[starts], aggregates, inverse


def _assign_shards(df: DataFrame, n_shards: int, salt: Column | int = 0) -> DataFrame:
    doc_id = col("doc_id").cast("bigint")
    base_shard = pmod(xxhash64(doc_id), lit(n_shards))
    return df.withColumns({"doc_id": doc_id, "shard": (base_shard + salt) % n_shards})


def _concat_blocks(table: pa.Table) -> list[np.ndarray]:
    blocks = map(_decode_block, table["block"].to_pylist())
    return [np.concatenate(column) for column in zip(*blocks, strict=True)]


# Header for each column in a block: row count, minimum value, bytes per value and compressed size.
_COLUMN_HEADER = "<IQBI"


def _encode_block(
    columns: Sequence[np.ndarray], first_is_sorted: bool = False
) -> bytes:
    """Encode integer columns with delta or frame-of-reference encoding, then byte-shuffle and compress them."""
    parts = []
    for idx, column in enumerate(columns):
        column = column.astype("<u8", copy=False)
        min_value = column.min()
        deltas = (
            np.diff(column, prepend=min_value)
            if first_is_sorted and not idx
            else column - min_value
        )
        width = (int(deltas.max()).bit_length() + 7) // 8
        byte_planes = deltas.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        payload = pa.compress(byte_planes, "zstd", asbytes=True) if width else b""
        parts += [
            struct.pack(_COLUMN_HEADER, len(column), min_value, width, len(payload)),
            payload,
        ]
    return b"".join(parts)


def _decode_block(block: bytes, first_is_sorted: bool = False) -> list[np.ndarray]:
    columns, offset = [], 0
    while offset < len(block):
        n_rows, min_value, width, payload_size = struct.unpack_from(
            _COLUMN_HEADER, block, offset
        )
        offset += struct.calcsize(_COLUMN_HEADER) + payload_size
        deltas = np.zeros(n_rows, "<u8")
        if width:
            byte_planes = pa.decompress(
                block[offset - payload_size : offset], n_rows * width, "zstd"
            )
            deltas.view(np.uint8).reshape(-1, 8)[:, :width] = (
                np.frombuffer(byte_planes, np.uint8).reshape(width, -1).T
            )
        columns.append(
            (np.cumsum(deltas) if first_is_sorted and not columns else deltas)
            + np.uint64(min_value)
        )
    return columns
