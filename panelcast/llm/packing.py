"""Pack tokenised documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document first fills as many full sequences as it can. The remainders in a pool of documents then form a multiset
of lengths. Each new sequence takes the longest one left, and a bitset subset-sum search picks the lengths that best
fill the remaining space. Documents are sharded into pools by id, which mixes sources and keeps results deterministic.
"""

import os
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from panelcast.llm.partitioning import Columns, rows_to_columns
from panelcast.llm.shards import Shard, Shards
from panelcast.llm.tokens import Encoder, read_tokenizer_json

POOL_BYTES = 16 << 20
ID_BYTES = 4

_PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
]
_PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"""


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    max_slack: float = 0.02,
    tokenizer_file: str | os.PathLike | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and pack them into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per piece: ``doc_id``, ``start`` and
    ``length`` within the document's ``doc_tokens`` tokens, ``sequence_id``, ``offset`` within that sequence (pieces are
    contiguous), and ``ids`` as little-endian unsigned 32-bit integers. Every token belongs to exactly one piece.

    A remainder is split only if the unused fraction of its best sequence would exceed ``max_slack``. Padding is
    therefore at most that fraction, plus one sequence per pool. With ``max_slack=1``, a document that fits in one
    sequence is never split.

    A null or empty text produces only ``end_id``. Long texts span multiple sequences. Ties in length are broken by
    ascending ``doc_id``. Duplicate rows are packed separately. Rows with a null id are dropped, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_file)
    )
    return Shards.of(docs, pool_bytes).map(
        _PoolPacker(tokenizer_json, capacity, end_id, max_slack), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_sequences(
    lengths: list[int], capacity: int, max_slack: float
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence for documents of the given lengths."""
    remainders = defaultdict(list)
    pieces_to_repack = []
    for doc_idx, length in enumerate(lengths):
        remainder = length % capacity
        yield from (
            [Piece(doc_idx, start, capacity)]
            for start in range(0, length - remainder, capacity)
        )
        if remainder:
            remainders[remainder].append(Piece(doc_idx, length - remainder, remainder))
    queues = {length: iter(pieces) for length, pieces in remainders.items()}
    for bin_lengths in minimum_slack_bins(
        {length: len(pieces) for length, pieces in remainders.items()}, capacity
    ):
        pieces = [next(queues[length]) for length in bin_lengths]
        if capacity - sum(bin_lengths) <= max_slack * capacity:
            yield pieces
        else:
            pieces_to_repack += pieces
    yield from _pack_sequentially(pieces_to_repack, capacity)


def minimum_slack_bins(counts: Mapping[int, int], capacity: int) -> Iterator[list[int]]:
    """Pack a multiset of lengths into bins. Each bin takes the longest remaining length, then minimises its slack."""
    remaining = Counter(counts)
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = tightest_fill(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        # Removing lengths cannot enable a better fill, so the pattern stays optimal until one of its lengths runs out.
        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield from [sorted(pattern.elements(), reverse=True)] * repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)


def tightest_fill(
    lengths: list[int], counts: Mapping[int, int], free_space: int
) -> Counter:
    """Return how many of each length give the largest sum within ``free_space``. ``lengths`` must be ascending.

    Solves bounded subset sum with a bitset in which bit ``s`` is set if the sum ``s`` is reachable. Copies of a length
    are added in batches of 1, 2, 4 and so on, longest first. The search stops at an exact fit, which saves the short
    lengths for later bins.
    """
    mask = (2 << free_space) - 1
    reachable = 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        available = min(counts[length], free_space // length)
        batch_size = 1
        while available:
            n_copies = min(batch_size, available)
            steps.append((length, n_copies, reachable))
            reachable |= (reachable << length * n_copies) & mask
            available = available - n_copies
            batch_size = 2 * batch_size
        if reachable >> free_space:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, n_copies, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += n_copies
            total -= length * n_copies
    return selected


def _pack_sequentially(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    sequence, free_space = [], capacity
    for doc_idx, start, length in pieces:
        while length:
            n_tokens = min(length, free_space)
            sequence.append(Piece(doc_idx, start, n_tokens))
            start = start + n_tokens
            length = length - n_tokens
            free_space = free_space - n_tokens
            if not free_space:
                yield sequence
                sequence, free_space = [], capacity
    if sequence:
        yield sequence


class _PoolPacker:
    """Tokenises and packs pools of documents, loading the tokenizer once per task."""

    def __init__(
        self, definition: Broadcast, capacity: int, end_id: int, max_slack: float
    ):
        self._definition = definition
        self._capacity = capacity
        self._end_id = end_id
        self._max_slack = max_slack
        self._encoder = None

    def __call__(self, pool: Shard) -> Columns:
        self._encoder = self._encoder or Encoder(self._definition.value)
        end_token = self._end_id.to_bytes(ID_BYTES, "little")
        encoded_docs = [
            ids.astype("<u4").tobytes() + end_token
            for ids in self._encoder.encode(pool.texts)
        ]
        doc_ids = pool["doc_id"].tolist()
        lengths = [len(ids) // ID_BYTES for ids in encoded_docs]
        rows = []
        sequences = plan_sequences(lengths, self._capacity, self._max_slack)
        for sequence_id, pieces in enumerate(sequences, start=pool.number << 32):
            offset = 0
            for doc_idx, start, length in pieces:
                piece_ids = encoded_docs[doc_idx][
                    ID_BYTES * start : ID_BYTES * (start + length)
                ]
                rows.append(
                    (
                        doc_ids[doc_idx],
                        start,
                        length,
                        lengths[doc_idx],
                        sequence_id,
                        offset,
                        piece_ids,
                    )
                )
                offset += length
        return rows_to_columns(rows, _PIECE_COLUMNS)
