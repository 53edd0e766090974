"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton (Aho and Corasick, 1975).

Documents and benchmark items are normalised the same way: A-Z is lowercased, and each run of non-alphanumeric ASCII
characters becomes one space. The automaton contains every sliding word window of every item. Each document is scanned
once, without a shuffle, and matches are mapped back to word positions and offsets in the original text.

A benchmark too large for one automaton is partitioned instead of being collected and broadcast. One pass over the
corpus selects the candidate documents that share a window with each partition, and its automaton scans only those.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from panelcast.llm.arrays import slice_by_size
from panelcast.llm.partitioning import Columns, map_groups
from panelcast.llm.storage import materialize
from panelcast.llm.text import (
    ALPHANUMERIC_WORDS,
    CHUNK_BYTES,
    TokenizedTexts,
    map_texts,
    utf8,
)
from panelcast.llm.window_routing import BATCH_KEY, WindowRouter

# Budget for the total window characters in one automaton. Each character takes about 50 bytes of memory.
AUTOMATON_CHARACTERS = 4 << 20
EXCERPT_WINDOWS = 256

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_MATCHES_TYPE = (
    f"struct<n_words: bigint, item_ids: array<string>, spans: {_SPANS_TYPE}>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_characters: int = AUTOMATON_CHARACTERS,
) -> DataFrame:
    """Find the spans in each document that match ``window_words`` consecutive words of a benchmark item.

    Reads ``doc_id`` and ``text`` from the documents, and ``item_id`` and ``fields`` (e.g. question and answer) from the
    benchmark; other columns are ignored. For each row, returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``
    (sorted strings) and ``spans``, the matches as half-open ranges of both word and code point offsets.

    A benchmark that exceeds ``automaton_characters`` is partitioned across several automata, with the same result.

    A field shorter than a window counts as one window; a field that is null or has no words yields none. All items that
    share a window are listed, once each; an item with a null id is matched but not listed. Null text has no words. Long
    texts are not truncated. Duplicate rows and rows with a null id are preserved, and empty input returns no rows.
    """
    partitions = _BenchmarkPartitions(
        benchmark, fields, window_words, automaton_characters
    )
    if partitions.count == 1:
        matches = docs.select("doc_id", partitions.scan().alias("matches")).select(
            "doc_id", "matches.*"
        )
    else:
        matches = partitions.routed_matches(docs)
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return matches.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_characters: int = AUTOMATON_CHARACTERS,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, keeping all columns.

    With a partitioned benchmark, only the ids and digests of matching texts are recorded, so the corpus is read twice.
    """
    partitions = _BenchmarkPartitions(
        benchmark, fields, window_words, automaton_characters
    )
    if partitions.count == 1:
        return docs.filter(size(partitions.scan().spans) == 0)
    hits = materialize(
        partitions.routed_matches(docs)
        .filter(size("spans") > 0)
        .select("key")
        .distinct(),
        "contaminated",
    )
    return docs.join(hits, _key() == hits["key"], "left_anti")


class _BenchmarkPartitions:
    """A benchmark split into one partition per automaton. Its size is estimated before any items are collected."""

    def __init__(
        self,
        benchmark: DataFrame,
        fields: Sequence[str],
        window_words: int,
        automaton_characters: int,
    ):
        if window_words < 1:
            raise ValueError("A window needs at least one word.")
        excerpts = materialize(_excerpts(benchmark, fields, window_words), "benchmark")
        self.count = math.ceil(
            (excerpts.agg(F.sum("window_characters")).first()[0] or 1)
            / automaton_characters
        )
        self._excerpts = excerpts.withColumn(
            "part", pmod(xxhash64("item_id", "text"), lit(self.count))
        )
        self._window_words = window_words

    def scan(self) -> Column:
        """Broadcast the benchmark and return a column of its matches in ``text``. For single-partition benchmarks only."""
        items = [(row.item_id, row.text.encode()) for row in self._excerpts.collect()]
        broadcast_items = self._excerpts.sparkSession.sparkContext.broadcast(items)
        return map_texts(
            "text",
            _ContaminationScanner(broadcast_items, self._window_words),
            _MATCHES_TYPE,
        )

    def routed_matches(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and matches across all partitions. Rows with a match also have a ``key``."""
        router = WindowRouter(self._excerpts)
        is_candidate = size("windows") > 0
        prefiltered = docs.select(
            "doc_id", "text", router.sieve().alias("sieved")
        ).select("doc_id", "text", "sieved.*")
        candidate_columns = {
            "key": when(is_candidate, _key()),
            "text": when(is_candidate, utf8("text").cast("string")),
        }
        prefiltered = materialize(prefiltered.withColumns(candidate_columns), "sieved")
        batches, n_batches = router.batches(
            prefiltered.filter(is_candidate).dropDuplicates(["key"])
        )
        scan = partial(_scan_batch, self._window_words)
        matches = map_groups(
            batches, BATCH_KEY, scan, f"key string, matches {_MATCHES_TYPE}", n_batches
        )

        candidates = prefiltered.filter(is_candidate).join(
            _merge_matches(matches).hint("merge"), "key", "left"
        )
        all_docs = candidates.unionByName(
            prefiltered.filter(~is_candidate), allowMissingColumns=True
        )
        array_columns = [
            coalesce(name, array()).alias(name) for name in ("item_ids", "spans")
        ]
        return all_docs.select("doc_id", "key", "n_words", *array_columns)


def _key() -> Column:
    """Build a join key from ``doc_id`` and the text digest. Including the id avoids skew from duplicate texts."""
    return concat_ws(":", col("doc_id").cast("string"), sha2(utf8("text"), 256))


def _excerpts(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Split fields into distinct, overlapping excerpts that preserve all windows, and estimate their window characters.

    This lets a very long item be distributed across automata like many short ones.
    """
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*map(utf8, fields))).alias("text")
    )
    words = col("words")
    tokenized = texts.select(
        "item_id",
        regexp_extract_all(col("text").cast("string"), lit(_WORD), 0).alias("words"),
    )
    starts = sequence(
        lit(1), greatest(size(words) - window_words + 1, lit(1)), lit(EXCERPT_WINDOWS)
    )
    slices = transform(
        starts, lambda start: F.slice(words, start, EXCERPT_WINDOWS + window_words - 1)
    )
    excerpts = tokenized.select("item_id", explode(slices).alias("words")).filter(
        size(words) > 0
    )
    text = array_join(words, " ")
    window_size = least(size(words), lit(window_words))
    characters = (
        (octet_length(text) + 1)
        / size(words)
        * window_size
        * (size(words) - window_size + 1)
    )
    derived_columns = {
        "text": text,
        "window_size": window_size,
        "window_characters": characters,
    }
    return excerpts.withColumns(derived_columns).drop("words").distinct()


class _ContaminationScanner:
    """Scanner that builds its automaton lazily on the executor, since the items are far smaller than the automaton."""

    def __init__(self, items: Broadcast, window_words: int):
        self._items = items
        self._window_words = window_words
        self._automaton = None

    def __call__(self, texts: list[bytes]) -> list[tuple]:
        if self._automaton is None:
            self._automaton = _automaton(self._items.value, self._window_words)
        return _scan_texts(self._automaton, texts)


def _scan_batch(window_words: int, batch: pa.Table) -> Columns:
    excerpts = batch.filter(batch["key"].is_null())
    candidates = batch.filter(batch["key"].is_valid())
    items = [(row["item_id"], row["text"].encode()) for row in excerpts.to_pylist()]
    automaton = _automaton(items, window_words)
    texts = candidates["text"].cast(pa.large_binary())
    chunks = slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
    matches = [
        result
        for chunk in chunks
        for result in _scan_texts(automaton, texts[chunk].to_pylist())
    ]
    return {"key": candidates["key"], "matches": matches}


def _scan_texts(automaton: ahocorasick.Automaton, texts: list[bytes]) -> list[tuple]:
    return list(
        map(
            partial(
                _find_matches, automaton, TokenizedTexts(texts, ALPHANUMERIC_WORDS)
            ),
            range(len(texts)),
            texts,
        )
    )


def _find_matches(
    automaton: ahocorasick.Automaton, words: TokenizedTexts, row: int, text: bytes
) -> tuple:
    row_start, row_end = words.bounds[row : row + 2].tolist()
    offsets = words.offsets[row_start : row_end + 1]
    normalised = words.spaced[offsets[0] : offsets[-1] + 1].decode("latin-1")
    word_spans, item_sets = [], set()
    # Matches are ordered by end offset, so a new match can only merge with the most recent spans.
    for end_offset, (n_words, item_ids) in (
        automaton.iter(normalised) if len(automaton) else ()
    ):
        end = int(offsets.searchsorted(offsets[0] + end_offset))
        start = end - n_words
        while word_spans and word_spans[-1][1] >= start:
            start = min(start, word_spans.pop()[0])
        word_spans.append((start, end))
        item_sets.add(item_ids)
    byte_offsets = [
        offset
        for start, end in word_spans
        for offset in words.byte_span(row, row_start + start, row_start + end)
    ]
    char_offsets = _to_code_point_offsets(text, byte_offsets)
    spans = [
        (*word_span, start, end)
        for word_span, start, end in zip(
            word_spans, char_offsets[::2], char_offsets[1::2]
        )
    ]
    return row_end - row_start, sorted(set().union(*item_sets) - {None}), spans


def _automaton(
    items: list[tuple[str | None, bytes]], window_words: int
) -> ahocorasick.Automaton:
    """Build a byte-level automaton from the items' windows, padding each with spaces to match whole words only."""
    words = TokenizedTexts([text for _, text in items], ALPHANUMERIC_WORDS)
    normalised = words.spaced.decode("latin-1")
    ids_by_window = defaultdict(set)
    for (item_id, _), row_start, count in zip(
        items, words.bounds.tolist(), words.counts.tolist()
    ):
        length = min(count, window_words)
        for start in range(row_start, row_start + count - length + 1) if count else ():
            ids_by_window[
                normalised[words.offsets[start] : words.offsets[start + length] + 1]
            ].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, item_ids in ids_by_window.items():
        automaton.add_word(window, (window.count(" ") - 1, frozenset(item_ids)))
    automaton.make_automaton()
    return automaton


def _to_code_point_offsets(text: bytes, byte_offsets: list[int]) -> list[int]:
    """Convert ascending byte offsets to code point offsets."""
    lengths = [
        len(text[start:end].decode())
        for start, end in zip([0, *byte_offsets], byte_offsets)
    ]
    return np.cumsum(lengths).tolist() if lengths else []


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Combine each key's matches across automata, deduplicating item ids and merging overlapping or adjacent spans."""
    aggregated = matches.groupBy("key").agg(
        array_sort(array_distinct(flatten(collect_set("matches.item_ids")))).alias(
            "item_ids"
        ),
        array_sort(flatten(collect_set("matches.spans"))).alias("spans"),
    )

    def merge_span(spans: Column, span: Column) -> Column:
        previous = try_element_at(spans, lit(-1))
        extended = previous.withField(
            "end_word", greatest(previous.end_word, span.end_word)
        )
        extended = extended.withField("end", greatest(previous.end, span.end))
        merged = array_append(F.slice(spans, 1, size(spans) - 1), extended)
        return when(previous.end_word >= span.first_word, merged).otherwise(
            array_append(spans, span)
        )

    return aggregated.withColumn(
        "spans", aggregate("spans", array().cast(_SPANS_TYPE), merge_span)
    )
