"""Quality filtering with heuristic rules followed by a likelihood ratio of hashed n-grams (Xie et al., 2023).

Two multinomials are fitted over the same hash buckets, one on trusted texts and one on the full raw corpus. A text's
score is the mean log ratio over its n-grams. The threshold is set so that nearly all trusted texts pass, so there is no
random sampling and a clean corpus is retained almost entirely.

Each task reduces its texts to one count vector, and the model has one weight per bucket. Neither grows with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from panelcast.llm.arrays import combine_hashes, covered
from panelcast.llm.segments import iter_segments
from panelcast.llm.text import (
    CHUNK_BYTES,
    VERBATIM_WORDS,
    WHITE_SPACE,
    TokenizedTexts,
    map_texts,
    utf8,
)
from panelcast.session import run_concurrently
from panelcast.sources.folders import Folder

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# The threshold is quantised to this step, in nats, so it can be computed from a histogram of bounded size.
THRESHOLD_STEP = 1e-4
QUALITY_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_UNCOUNTED_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_METRICS_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in QUALITY_METRICS)}, log_ratio: double>"


@dataclass(frozen=True)
class QualityRules:
    """Settings for the heuristic rules and the n-gram model.

    A text fails the rules if it has fewer than ``min_words`` words, or more than ``max_repeated_percent`` of them in
    repeated trigrams. Other texts are scored on n-grams of up to ``order`` words. Trusted counts are smoothed towards
    the raw distribution with ``prior_weight`` pseudo-counts per bucket, so rare buckets carry little weight. The
    threshold retains the fraction ``trusted_share`` of trusted texts under leave-one-out scoring.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    order: int = 2
    n_buckets: int = 1 << 16
    prior_weight: float = 4.0
    trusted_share: float = 0.98


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios and the minimum mean log ratio required to keep a text."""

    rules: QualityRules
    log_ratios: list[float]
    threshold: float

    def save(self, folder: Folder) -> None:
        folder.write_json("quality.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> "QualityModel":
        saved = folder.read_json("quality.json")
        return cls(**saved | {"rules": QualityRules(**saved["rules"])})


def fit_quality(
    raw: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> QualityModel:
    """Fit the n-gram model and its threshold on the ``text`` column of both tables. ``trusted`` is read twice.

    Other columns are ignored. Null and empty texts contribute nothing, long texts are not truncated, and duplicate rows
    are counted separately. If no trusted text passes the rules, as with empty tables, the model has no threshold and
    only the rules apply.
    """
    if (
        not 0 < rules.trusted_share <= 1
        or rules.prior_weight <= 0
        or min(rules.order, rules.n_buckets) < 1
    ):
        raise ValueError(
            "The rules need a trusted share in (0, 1], and a positive prior weight, order and size."
        )
    spark = raw.sparkSession
    raw_counts, trusted_counts = run_concurrently(
        spark, *(partial(_bucket_counts, df, rules) for df in (raw, trusted))
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + rules.n_buckets)
    smoothed = trusted_counts + rules.prior_weight * rules.n_buckets * raw_probs
    log_ratios = np.log(smoothed / smoothed.sum() / raw_probs)
    return QualityModel(
        rules, log_ratios.tolist(), _fit_threshold(trusted, rules, smoothed, raw_probs)
    )


def evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``QUALITY_METRICS``, ``log_ratio``, ``base_failed`` and ``kept`` for each full ``text``, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words in trigrams that repeat within the text.

    A null or empty text has all-zero metrics and so fails the minimum word count. The threshold is inclusive. Identical
    texts and duplicate rows get identical results. Other columns pass through, unless an added column of the same name
    overwrites them. Empty input produces empty output.
    """
    rules = model.rules
    weights = docs.sparkSession.sparkContext.broadcast(np.array(model.log_ratios))
    # The last added column, "kept", temporarily holds the metrics struct until it is overwritten with its final value.
    with_metrics = docs.withColumn(
        "kept",
        map_texts("text", partial(_compute_metrics, rules, weights), _METRICS_TYPE),
    )
    metrics = {name: col("kept")[name] for name in [*QUALITY_METRICS, "log_ratio"]}
    failed = _fails_rules(rules, metrics["n_words"], metrics["n_repeat_words"])
    flags = {
        "base_failed": failed,
        "kept": ~failed & (metrics["log_ratio"] >= model.threshold),
    }
    return with_metrics.withColumns(metrics | flags)


def _fails_rules(rules: QualityRules, n_words, n_repeat_words):
    """Return whether each text is too short or too repetitive. Accepts Spark columns or NumPy arrays."""
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeated_percent * n_words
    )


def _buckets(
    words: TokenizedTexts, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash bucket of every n-gram."""
    starts, hashes = map(
        np.concatenate,
        zip(*(words.windows(length) for length in range(1, rules.order + 1))),
    )
    return words.owners[starts], ((hashes >> 32) * rules.n_buckets >> 32).view(np.int64)


def _bucket_counts(docs: DataFrame, rules: QualityRules) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(rules.n_buckets, np.int64)
        for segment in iter_segments(batches, CHUNK_BYTES):
            _, buckets = _buckets(
                TokenizedTexts(segment["text"].to_pylist(), VERBATIM_WORDS), rules
            )
            counts += np.bincount(buckets, minlength=rules.n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(utf8("text").alias("text")).mapInArrow(
        count_ngrams, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), rules.n_buckets
    )


def _fit_threshold(
    trusted: DataFrame, rules: QualityRules, smoothed: np.ndarray, raw_probs: np.ndarray
) -> float:
    counts = trusted.sparkSession.sparkContext.broadcast((smoothed, raw_probs))
    score = map_texts("text", partial(_leave_one_out_scores, rules, counts), "double")
    histogram = (
        trusted.select(floor(score / THRESHOLD_STEP).alias("step"))
        .groupBy("step")
        .count()
        .toArrow()
    )
    steps, n_texts = (
        column.to_numpy()
        for column in histogram.drop_null().sort_by([("step", "descending")]).columns
    )
    if not len(steps):
        return -math.inf
    return float(
        steps[np.searchsorted(np.cumsum(n_texts), rules.trusted_share * n_texts.sum())]
        * THRESHOLD_STEP
    )


def _leave_one_out_scores(
    rules: QualityRules, counts: Broadcast, texts: list[bytes]
) -> np.ma.MaskedArray:
    """Score each trusted text with its own n-grams removed from the trusted counts; null if it fails the rules."""
    smoothed, raw_probs = counts.value
    words = TokenizedTexts(texts, VERBATIM_WORDS)
    doc_indices, buckets = _buckets(words, rules)
    lengths = np.bincount(doc_indices, minlength=len(texts))
    pairs, pair_counts = np.unique(
        doc_indices.astype(np.int64) << 32 | buckets, return_counts=True
    )
    doc_indices = pairs >> 32
    buckets = pairs & 0xFFFFFFFF
    log_ratios = np.log(
        (smoothed[buckets] - pair_counts)
        / (smoothed.sum() - lengths[doc_indices])
        / raw_probs[buckets]
    )
    scores = np.bincount(
        doc_indices, pair_counts * log_ratios, len(texts)
    ) / np.maximum(lengths, 1)
    return np.ma.array(
        scores, mask=_fails_rules(rules, words.counts, _count_repeated_words(words))
    )


def _compute_metrics(
    rules: QualityRules, weights: Broadcast, texts: list[bytes]
) -> list[tuple]:
    words = TokenizedTexts(texts, VERBATIM_WORDS)
    doc_indices, buckets = _buckets(words, rules)
    lengths = np.bincount(doc_indices, minlength=len(texts))
    columns = (
        words.counts.tolist(),
        [len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        map(_count_duplicate_lines, texts),
        _count_repeated_words(words).tolist(),
        (
            np.bincount(doc_indices, weights.value[buckets], len(texts))
            / np.maximum(lengths, 1)
        ).tolist(),
    )
    return list(zip(*columns, strict=True))


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    keys = combine_hashes(hashes, words.owners[window_starts].astype(np.uint64))
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = window_starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    return np.bincount(
        words.owners[covered(len(words), starts, starts + REPEAT_WINDOW)],
        minlength=len(words.counts),
    )
