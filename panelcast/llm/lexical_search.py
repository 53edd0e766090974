"""Exact BM25 search in integer arithmetic over an index of k2-treaps.

The corpus is indexed per partition, in segments of a few megabytes. Each segment is one index row holding its terms,
its document ids and a treap of term-document impacts. A search scans each segment once per query block and shuffles
only each task's top documents. Documents are never grouped by term or content, so common terms and duplicates cause no
skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from panelcast.llm.k2_treap import STORED_SCHEMA, K2Treap, compress
from panelcast.llm.partitioning import arrow_schema
from panelcast.llm.segments import SEGMENT_BYTES, iter_segments, repartition_if_small
from panelcast.llm.storage import materialize
from panelcast.llm.text import (
    ALPHANUMERIC_WORDS,
    TokenizedTexts,
    map_texts,
    split_at_offsets,
    utf8,
)

INDEX_SCHEMA = (
    f"doc_ids array<bigint>, terms array<binary>, n_holders array<int>, {STORED_SCHEMA}"
)
# Target size of each broadcast query block, and the per-term overhead on top of the term's own bytes.
QUERY_BLOCK_BYTES = 16 << 20
TERM_BYTES = 16


@dataclass(frozen=True)
class Bm25:
    """BM25's ``k1`` in tenths and ``b`` in percent. An impact is ``tf / (tf + k1 * length factor)`` in millionths."""

    k1_tenths: int = 8
    b_percent: int = 90

    def length_factors(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length normalisation factors in percent. Uses Python ints to avoid int64 overflow on large corpora."""
        scaled_lengths = [
            self.b_percent * length * n_documents // n_terms
            for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def impacts(self, term_freqs: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def build_index(
    docs: DataFrame, scorer: Bm25 = Bm25(), *, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every term of every document. Returns a materialised table that can be copied and searched later.

    Reads ``doc_id`` and ``text`` and ignores other columns. Terms are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Long texts are not truncated. Rows with a null id or no terms, such as null and
    empty texts, are excluded from the index and its statistics. Duplicate rows are indexed separately and can each be
    returned. Empty input produces an empty index.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        isnotnull("doc_id")
    )
    sizes = texts.select(
        map_texts("text", _count_terms, "bigint").alias("n"),
        octet_length("text").alias("bytes"),
    )
    n_documents, n_terms, n_bytes = sizes.agg(
        count_if(col("n") > 0), F.sum("n"), F.sum("bytes")
    ).first()
    output_schema = arrow_schema(INDEX_SCHEMA)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in iter_segments(batches, segment_bytes):
            words = TokenizedTexts(segment["text"].to_pylist(), ALPHANUMERIC_WORDS)
            if len(words):
                row = _index_segment(
                    segment["doc_id"].to_numpy(), words, scorer, n_documents, n_terms
                )
                yield pa.record_batch(
                    {name: _singleton_array(val) for name, val in row.items()}
                ).cast(output_schema)

    partitioned = repartition_if_small(
        texts.select("doc_id", utf8("text").alias("text")), n_bytes or 0
    )
    return materialize(
        partitioned.mapInArrow(index_partition, INDEX_SCHEMA), "search-index"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Reads ``item_id`` and ``text`` from ``queries`` and ignores other columns. The score is the sum, over the query's
    distinct terms, of impact times inverse document frequency in thousandths. Ties are broken by ascending ``doc_id``.
    Rows sharing an ``item_id``, including null, are merged into one query. A query with no indexed terms, such as a
    null or empty one, returns no rows. Long queries are not truncated.
    """
    if k < 1:
        raise ValueError("A search needs a k of 1 or more.")
    weighted = materialize(_weight_query_terms(index, queries), "search-queries")
    query_bytes = aggregate(
        "terms",
        lit(0).cast("bigint"),
        lambda acc, term: acc + F.length(term) + TERM_BYTES,
    )
    n_blocks = math.ceil(
        (weighted.agg(F.sum(query_bytes)).first()[0] or 1) / block_bytes
    )
    blocks = (
        weighted.filter(pmod(xxhash64("item_id"), lit(n_blocks)) == i)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, [_search_block(index, block, k) for block in blocks])


def _count_terms(texts: list[bytes]) -> list[int]:
    translation_table = bytes(
        byte if byte == ord(" ") else ord("x") for byte in ALPHANUMERIC_WORDS
    )
    return [(b" " + text).translate(translation_table).count(b" x") for text in texts]


def _distinct_terms(texts: list[bytes]) -> list[list[bytes]]:
    return [sorted(set(text.translate(ALPHANUMERIC_WORDS).split())) for text in texts]


def _singleton_array(value: object) -> pa.Array:
    """Wrap a value in a single-element Arrow array."""
    if isinstance(value, np.ndarray | pa.Array):
        return pa.ListArray.from_arrays([0, len(value)], pa.array(value))
    return pa.array([value])


def _index_segment(
    doc_ids: np.ndarray,
    words: TokenizedTexts,
    scorer: Bm25,
    n_documents: int,
    n_terms: int,
) -> dict:
    """Build a segment's index row. Common terms and long documents come first, which leaves most of the grid empty."""
    encoded = split_at_offsets(words.spaced, words.offsets).dictionary_encode()
    pairs, term_freqs = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | words.owners,
        return_counts=True,
    )
    term_ids = pairs >> 32
    doc_indices = pairs.astype(np.int32)
    impacts = scorer.impacts(
        term_freqs,
        scorer.length_factors(words.counts, n_documents, n_terms)[doc_indices],
    )
    doc_freqs = np.bincount(term_ids)
    term_order = np.argsort(-doc_freqs)
    doc_order = np.argsort(-words.counts)
    return {
        "doc_ids": doc_ids[doc_order[: np.count_nonzero(words.counts)]],
        "terms": pc.binary_replace_slice(
            encoded.dictionary.take(term_order), 0, 1, b""
        ),
        "n_holders": doc_freqs[term_order],
        **compress(
            np.argsort(term_order)[term_ids],
            np.argsort(doc_order)[doc_indices],
            impacts,
        ),
    }


def _weight_query_terms(index: DataFrame, queries: DataFrame) -> DataFrame:
    """For each ``item_id``, return the ``terms`` that can contribute to a score and their IDF ``weights``."""
    n_documents = index.agg(F.sum(size("doc_ids"))).first()[0] or 0
    tokenized = queries.select(
        "item_id", map_texts("text", _distinct_terms, "array<binary>").alias("terms")
    )
    terms = materialize(
        tokenized.select("item_id", explode("terms").alias("term")).distinct(),
        "search-terms",
    )
    segment_doc_freqs = index.select(inline(arrays_zip("terms", "n_holders"))).toDF(
        "term", "n_holders"
    )
    weights = (
        segment_doc_freqs.join(terms.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(
            _inverse_document_frequency(F.sum("n_holders"), n_documents).alias("weight")
        )
        .filter(col("weight") > 0)
    )
    pairs = (
        terms.join(weights, "term")
        .groupBy("item_id")
        .agg(collect_list(struct("term", "weight")).alias("all"))
    )
    return pairs.select(
        "item_id", col("all.term").alias("terms"), col("all.weight").alias("weights")
    )


def _inverse_document_frequency(doc_freq: Column, n_documents: int) -> Column:
    return floor(1000 * log(lit(2.0 * n_documents + 2) / (2 * doc_freq + 1)))


def _search_block(index: DataFrame, block: DataFrame, k: int) -> DataFrame:
    broadcast_block = index.sparkSession.sparkContext.broadcast(
        block.toArrow().combine_chunks()
    )
    schema = f"item_id {block.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
    hits = index.drop("n_holders").mapInArrow(
        partial(_search_partition, broadcast_block, k), schema
    )
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    top_k = materialize(
        hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
            col("rank") <= k
        ),
        "hits",
    )
    broadcast_block.destroy()
    return top_k


def _search_partition(
    block: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` documents in a partition. The score threshold carries over between segments."""
    queries = block.value
    if not queries.num_rows:
        return
    term_lists = queries["terms"].combine_chunks()
    terms = term_lists.flatten().dictionary_encode()
    offsets = term_lists.offsets.to_numpy()
    weights = queries["weights"].combine_chunks().flatten().to_numpy()
    top_k = [np.zeros((2, 0), np.int64)] * queries.num_rows
    for segment in (
        batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
    ):
        treap = K2Treap.open(
            **segment.drop_columns(["doc_ids", "terms"]).to_pylist()[0]
        )
        doc_ids = segment["doc_ids"].flatten().to_numpy()
        rows = (
            pc.index_in(terms.dictionary, segment["terms"].flatten())
            .fill_null(-1)
            .take(terms.indices)
            .to_numpy()
        )
        for query_idx, hits in enumerate(top_k):
            matched = offsets[query_idx] + np.flatnonzero(
                rows[offsets[query_idx] : offsets[query_idx + 1]] >= 0
            )
            if len(matched):
                min_score = hits[1, -1] if hits.shape[1] == k else 1
                columns, scores = treap.best_columns(
                    rows[matched], weights[matched], k, min_score
                )
                candidates = np.hstack([hits, [doc_ids[columns], scores]])
                top_k[query_idx] = candidates[
                    :, np.lexsort([candidates[0], -candidates[1]])[:k]
                ]
    item_ids = (
        queries["item_id"]
        .combine_chunks()
        .take(np.repeat(np.arange(len(top_k)), [x.shape[1] for x in top_k]))
    )
    yield pa.record_batch([item_ids, *np.hstack(top_k)], ["item_id", "doc_id", "score"])
