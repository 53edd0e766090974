"""Deduplicate long passages using a prefix-partitioned, word-level suffix tree (based on Mansour et al., 2011).

A maximal repeat is an internal node of the suffix tree whose suffixes are not all preceded by the same word (Gusfield,
1997). Only nodes at least ``min_words`` deep matter, so two filters prune the suffixes before any tree is built:

1. A suffix whose first ``min_words`` words occur only once is under no such node. The rest form candidate *passages*.
2. A suffix whose first ``min_words`` words are always preceded by the same word only continues an earlier repeat.

Each remaining suffix is extended until the next one begins. Suffixes are partitioned into groups by prefix, with
prefixes lengthened until their suffixes fit in memory, and one task builds the subtrees of each group. The words on the
path to each sufficiently deep internal node are removed from every document under it except the first.

The filters have no false negatives. Words are compared by their 64-bit hashes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64
from xxhash import xxh3_128_digest

from panelcast.llm.arrays import covered, run_starts
from panelcast.llm.partitioning import Columns, rows_to_columns, map_groups, salted_join
from panelcast.llm.shards import SHARD_BYTES, Census, Shard, Shards
from panelcast.llm.storage import materialize
from panelcast.llm.text import VERBATIM_WORDS, TokenizedTexts

GROUP_BYTES = 8 << 20
# A suffix's path is a sequence of 8-byte symbols. Nodes shallower than ``min_words`` are never reported, so the first
# ``min_words`` words are encoded as a two-symbol head: one symbol with a byte for each of the first eight words, and one
# with the hash of the whole window. Each subsequent word is one symbol.
SYMBOL_BYTES = 8
HEAD_SYMBOLS = 2
PATH_WORDS = 512
# Per-leaf memory overhead in a task, excluding the path.
LEAF_BYTES = 64

_PASSAGE_SCHEMA = "shard bigint, doc_id bigint, text binary, start bigint"
_SUFFIX_SCHEMA = (
    "shard bigint, leaf binary, path binary, first_doc bigint, starts array<bigint>"
)
_REPEAT_SCHEMA = (
    "leaf binary, first_doc bigint, leaf_words bigint, borrowed_words bigint"
)
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<first_word: bigint, end_word: bigint>>, kept_text string"""


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    keep_layout: bool = True,
    group_bytes: int = GROUP_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every run of at least ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Reads ``doc_id`` and ``text`` and ignores other columns. Words are split on ASCII whitespace and compared verbatim.
    Returns, for each row, ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open word ranges) and
    ``kept_text``: the text without those ranges or, if ``keep_layout`` is false, the remaining words joined by spaces.
    ``group_bytes`` and ``shard_bytes`` affect only task sizes, not results.

    Duplicates are detected in the original input, not in the text left after removal, and repeats within a single
    document are kept. Null texts are treated as empty, and long texts are not truncated. Rows with the same id are all
    returned and never deduplicated against each other. Rows with a null id are dropped. Empty input produces empty
    output.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word.")
    shards = Shards.of(docs, shard_bytes)
    suffixes = _left_maximal_suffixes(
        _find_candidate_passages(shards, min_words), min_words
    )
    leaves = materialize(
        suffixes.groupBy("path").agg(F.min("first_doc").alias("first_doc")), "leaves"
    )
    groups = prefix_groups(leaves, group_bytes)
    repeats = materialize(
        map_groups(
            groups, ["group"], partial(_find_repeats, min_words), _REPEAT_SCHEMA
        ),
        "repeats",
    )
    occurrences = salted_join(
        suffixes.select("shard", "leaf", "starts"), repeats, ["leaf"], "shard", "inner"
    )
    return shards.map(
        partial(_remove_repeats, keep_layout), _RESULT_SCHEMA, occurrences.drop("leaf")
    )


def prefix_groups(leaves: DataFrame, group_bytes: int) -> DataFrame:
    """Assign each distinct path a ``prefix`` whose subtree fits in ``group_bytes``, and hash the prefix to a ``group``.

    Prefixes start one word long, and those with oversized subtrees are doubled in length. They never extend past the
    head, because a node at least ``min_words`` deep must not be split across groups.
    """
    size = F.sum(F.length("path") + LEAF_BYTES)
    n_groups = math.ceil((leaves.agg(size).first()[0] or 1) / group_bytes)
    assigned, pending, prefix_length = [], leaves, 1
    while prefix_length < HEAD_SYMBOLS * SYMBOL_BYTES:
        prefix = substring("path", 1, prefix_length).alias("prefix")
        prefix_sizes = pending.groupBy(prefix).agg(size.alias("size"))
        heavy_prefixes = materialize(
            prefix_sizes.filter(col("size") > group_bytes).select("prefix"),
            "heavy-prefixes",
        )
        if heavy_prefixes.isEmpty():
            break
        assigned.append(
            pending.select("*", prefix).join(heavy_prefixes, "prefix", "left_anti")
        )
        pending = (
            leaves.select("*", prefix)
            .join(heavy_prefixes, "prefix", "left_semi")
            .drop("prefix")
        )
        prefix_length *= 2
    assigned.append(pending.withColumn("prefix", substring("path", 1, prefix_length)))
    return reduce(DataFrame.unionByName, assigned).withColumn(
        "group", pmod(xxhash64("prefix"), lit(n_groups))
    )


def internal_nodes(
    lcp_array: list[int], min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the depth and half-open leaf range of every internal node at least ``min_depth`` deep, in post-order.

    The tree is represented by the longest common prefix (LCP) length of each sorted leaf with the next (Abouelhoda et
    al., 2004).
    """
    stack: list[tuple[int, int]] = []
    for leaf, depth in enumerate([*lcp_array, 0]):
        first_leaf = leaf
        while stack and stack[-1][0] > depth:
            node_depth, first_leaf = stack.pop()
            yield node_depth, first_leaf, leaf + 1
        if depth >= min_depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first_leaf))


def _find_candidate_passages(shards: Shards, min_words: int) -> Shards:
    """Return the passages in which every window may be a duplicate, each with its starting word offset in its shard."""
    aggregator = Census.sieve(shards, np.add)

    def emit_window_counts(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        _, window_hashes = TokenizedTexts(shard.texts, VERBATIM_WORDS).windows(
            min_words
        )
        return window_hashes, np.ones(len(window_hashes), np.uint8)

    def extract_passages(shard: Shard, repeat_flags: pa.Table) -> Columns:
        words = TokenizedTexts(shard.texts, VERBATIM_WORDS)
        window_starts, window_hashes = words.windows(min_words)
        repeated_starts = window_starts[
            aggregator.look_up(repeat_flags, window_hashes)[0] > 0
        ]
        starts, ends = _runs(words, repeated_starts)
        return {
            "shard": np.full(len(starts), shard.number),
            "doc_id": shard["doc_id"][words.owners[starts]],
            "text": [
                words.joined(start, end + min_words - 1)
                for start, end in zip(starts, ends)
            ],
            "start": starts,
        }

    repeat_flags = aggregator.answer(
        aggregator.take(shards, emit_window_counts), lambda counts: [counts > 1]
    )
    return Shards(
        materialize(
            shards.map(extract_passages, _PASSAGE_SCHEMA, repeat_flags), "passages"
        ),
        shards.count,
        shards.n_bytes,
    )


def _left_maximal_suffixes(passages: Shards, min_words: int) -> DataFrame:
    """Return, per shard, the distinct paths and starting word offsets of the suffixes that can begin a repeat.

    Paths are also split where window frequency changes sharply, and about every ``PATH_WORDS`` windows. These split
    points are content-defined, so all occurrences agree on them. They keep the subtree under each head small and avoid
    skew: a header shared by a third of the corpus does not send all the text that follows it to one task.
    """
    aggregator = Census.sieve(passages, np.minimum, np.maximum, np.add)

    def emit_window_stats(shard: Shard) -> tuple[np.ndarray, ...]:
        words = TokenizedTexts(shard.texts, VERBATIM_WORDS)
        window_starts, window_hashes = words.windows(min_words)
        is_passage_start = window_starts == words.bounds[words.owners[window_starts]]
        prev_hashes = words.hashes[window_starts - 1]
        min_prev = np.where(is_passage_start, 0, prev_hashes)
        max_prev = np.where(is_passage_start, 1, prev_hashes)
        return window_hashes, min_prev, max_prev, np.ones(len(window_hashes), np.uint8)

    def finalize_window_stats(
        min_prev: np.ndarray, max_prev: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return min_prev != max_prev, np.log2(counts).astype(np.uint8) // 4

    def build_suffix_paths(shard: Shard, window_stats: pa.Table) -> Columns:
        words = TokenizedTexts(shard.texts, VERBATIM_WORDS)
        window_starts, window_hashes = words.windows(min_words)
        is_left_maximal, frequency_buckets = aggregator.look_up(
            window_stats, window_hashes, n_columns=2
        )
        is_split_point = (frequency_buckets != np.roll(frequency_buckets, 1)) | (
            window_hashes % PATH_WORDS == 0
        )
        selected = np.flatnonzero(is_left_maximal | is_split_point)
        starts = window_starts[selected]
        tail_lengths = np.diff(selected, append=len(window_starts)) - 1
        prefix_bytes = words.hashes[
            starts[:, None] + np.arange(SYMBOL_BYTES) % min_words
        ].astype(np.uint8)
        heads = np.column_stack([prefix_bytes.view(np.uint64), window_hashes[selected]])
        row_indices = words.owners[starts]
        doc_ids = shard["doc_id"][row_indices]
        offsets = shard["start"][row_indices] + starts - words.bounds[row_indices]
        suffixes_by_path = defaultdict(list)
        for idx, (tail_start, length) in enumerate(
            zip((starts + min_words).tolist(), tail_lengths.tolist())
        ):
            suffixes_by_path[
                heads[idx].tobytes()
                + words.hashes[tail_start : tail_start + length].tobytes()
            ].append(idx)
        rows = [
            (
                shard.number,
                xxh3_128_digest(path),
                path,
                doc_ids[indices[0]],
                offsets[indices],
            )
            for path, indices in suffixes_by_path.items()
        ]
        return rows_to_columns(rows, ["shard", "leaf", "path", "first_doc", "starts"])

    window_stats = aggregator.answer(
        aggregator.take(passages, emit_window_stats), finalize_window_stats
    )
    return materialize(
        passages.map(build_suffix_paths, _SUFFIX_SCHEMA, window_stats), "suffixes"
    )


def _find_repeats(min_words: int, group: pa.Table) -> Columns:
    """Compute each leaf's word count and how many of those words its first document shares with an earlier document."""
    group = group.sort_by("path")
    paths = group["path"].to_pylist()
    first_docs = group["first_doc"].to_numpy()
    shared_lengths = np.zeros(len(paths), np.int64)
    for depth, start, end in internal_nodes(
        list(map(_common_prefix_length, paths, paths[1:])), HEAD_SYMBOLS
    ):
        subtree_docs = first_docs[start:end]
        subtree_lengths = shared_lengths[start:end]
        subtree_lengths[
            (subtree_docs > subtree_docs.min()) & (subtree_lengths == 0)
        ] = (min_words + depth - HEAD_SYMBOLS)
    return {
        "leaf": list(map(xxh3_128_digest, paths)),
        "first_doc": first_docs,
        "leaf_words": [
            min_words + len(path) // SYMBOL_BYTES - HEAD_SYMBOLS for path in paths
        ],
        "borrowed_words": shared_lengths,
    }


def _common_prefix_length(path: bytes, other: bytes) -> int:
    """Return the length in symbols of two paths' common prefix, or 0 if their heads differ."""
    if not other.startswith(path[: HEAD_SYMBOLS * SYMBOL_BYTES]):
        return 0
    length = min(len(path), len(other)) // SYMBOL_BYTES
    mismatches = np.flatnonzero(
        np.frombuffer(path, np.uint64, length)
        != np.frombuffer(other, np.uint64, length)
    )
    return int(mismatches[0]) if len(mismatches) else length


def _remove_repeats(keep_layout: bool, shard: Shard, occurrences: pa.Table) -> Columns:
    words = TokenizedTexts(shard.texts, VERBATIM_WORDS)
    doc_ids = shard["doc_id"]
    start_lists = occurrences["starts"].combine_chunks()
    starts = start_lists.flatten().to_numpy()
    leaves = occurrences.drop_columns("starts").take(start_lists.value_parent_indices())
    is_first_doc = doc_ids[words.owners[starts]] == leaves["first_doc"].to_numpy()
    lengths = np.where(
        is_first_doc,
        leaves["borrowed_words"].to_numpy(),
        leaves["leaf_words"].to_numpy(),
    )
    duplicate_spans = defaultdict(list)
    for first_word, end in zip(
        *_runs(words, np.flatnonzero(covered(len(words), starts, starts + lengths)))
    ):
        duplicate_spans[words.owners[first_word]].append((first_word, end))

    results = []
    for row, text in enumerate(shard.texts):
        doc_start, doc_end = words.bounds[row : row + 2]
        if keep_layout:
            bounds = [
                0,
                *(
                    bound
                    for span in duplicate_spans[row]
                    for bound in words.byte_span(row, *span)
                ),
                len(text),
            ]
            kept_text = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        else:
            bounds = [
                doc_start,
                *(bound for span in duplicate_spans[row] for bound in span),
                doc_end,
            ]
            kept_text = b" ".join(
                words.joined(start, end)
                for start, end in zip(bounds[::2], bounds[1::2])
                if start < end
            )
        removed = [
            (first_word - doc_start, end - doc_start)
            for first_word, end in duplicate_spans[row]
        ]
        results.append(
            (
                doc_ids[row],
                doc_end - doc_start,
                sum(end - first_word for first_word, end in removed),
                removed,
                kept_text,
            )
        )
    return rows_to_columns(
        results, ["doc_id", "n_words", "n_removed", "removed", "kept_text"]
    )


def _runs(
    words: TokenizedTexts, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of consecutive runs in sorted ``word_indices``. Runs never cross text boundaries."""
    run_offsets = run_starts(
        word_indices - np.arange(len(word_indices)), words.owners[word_indices]
    )
    return word_indices[run_offsets], word_indices[run_offsets] + np.diff(
        run_offsets, append=len(word_indices)
    )
