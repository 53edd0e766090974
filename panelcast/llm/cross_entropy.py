"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained with the same order, smoothing and vocabulary: a target model on the target documents and
a background model on all documents. A document's score is its per-token target loss minus its background loss, so a
lower score means it is more similar to the target than to the overall corpus.

Both models stay distributed. Two aggregations, first over words and then over n-grams, give each shard the corpus-wide
counts of only the n-grams it contains.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.arrays import combine_hashes, distinct_per_row
from panelcast.llm.partitioning import Columns
from panelcast.llm.shards import Census, Shard, Shards
from panelcast.llm.text import LOWER_CASE_WORDS, TokenizedTexts

# Sentinel word hashes: out-of-vocabulary word, end of text, start-of-text padding, and the total token count key.
UNKNOWN, END, START, ANY_TOKEN = (np.uint64(i << 32) for i in range(1, 5))

_SCORE_SCHEMA = """
    doc_id bigint, is_target boolean, n_tokens bigint, n_unknown bigint,
    target_loss double, background_loss double, score double"""


@dataclass(frozen=True)
class NgramModel:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains words that occur in at least ``min_documents`` target documents. N-gram counts are smoothed
    with ``prior_weight`` pseudo-counts from the next lower-order model (MacKay and Peto, 1995). Background counts are
    scaled to the target's size, so that neither model is smoothed less just because it has more training data.
    """

    order: int = 2
    min_documents: int = 2
    prior_weight: float = 100.0


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    model: NgramModel = NgramModel(),
    *,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Score each document against the target documents listed in the ``doc_id`` column of ``target_ids``.

    Reads ``doc_id`` and ``text`` and ignores other columns. Text is split on ASCII whitespace, A-Z is lowercased, and
    an end token is appended. Returns ``doc_id``, ``is_target``, ``n_tokens``, ``n_unknown``, both losses in bits per
    token, and their difference ``score`` for each row. Scoring is leave-one-out: a row's own n-grams are subtracted
    from both models, so a target document gains no advantage from being in the training data.

    Null or empty text is scored on its end token alone. Long texts are not truncated. Identical texts with the same
    ``is_target`` get the same score. Duplicate rows are each counted and returned; duplicate, null and unmatched target
    ids have no effect. Without target documents, all words are unknown. Rows with a null id are dropped, and empty
    input returns no rows.
    """
    if model.order < 1 or model.min_documents < 2 or model.prior_weight <= 0:
        raise ValueError(
            "A model needs an order of 1 or more, min_documents of 2 or more and a positive prior weight."
        )
    shards = Shards.of(docs, shard_bytes)
    targets = shards.deal(target_ids.select("doc_id").dropna().distinct())
    words = Census(shards.count, [np.add])
    grams = Census(shards.count, [np.add, np.add])
    vocabulary = words.answer(
        words.take(shards, _target_words, targets),
        lambda doc_freq: [doc_freq >= model.min_documents],
    )
    partial_counts = grams.take(
        shards, partial(_count_ngrams, model, words), targets, vocabulary
    )
    counts = grams.answer(partial_counts, lambda *totals: totals)
    return shards.map(
        partial(_score_shard, model, words, grams),
        _SCORE_SCHEMA,
        targets,
        vocabulary,
        counts,
    )


class _ShardTokens:
    """A shard's tokens, mapped to the vocabulary. ``grams[k]`` holds the hash of the (k + 1)-gram ending at each token."""

    def __init__(
        self,
        model: NgramModel,
        aggregator: Census,
        shard: Shard,
        targets: pa.Table,
        vocabulary: pa.Table,
    ):
        words = TokenizedTexts(shard.texts, LOWER_CASE_WORDS)
        (is_known,) = aggregator.look_up(vocabulary, words.hashes)
        self.tokens = np.insert(
            np.where(is_known, words.hashes, UNKNOWN), words.bounds[1:], END
        )
        self.lengths = words.counts + 1
        self.rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.firsts = words.bounds[:-1] + np.arange(len(self.lengths))
        self.is_target = _is_target(shard, targets)
        self.grams = [self.tokens]
        for _ in range(1, model.order):
            self.grams.append(
                combine_hashes(
                    self.preceding(self.grams[-1], START + np.uint64(len(self.grams))),
                    self.tokens,
                )
            )

    @property
    def keys(self) -> np.ndarray:
        return np.concatenate([*self.grams, [ANY_TOKEN]])

    def preceding(
        self, values: np.ndarray, fill_value: np.ndarray | np.uint64
    ) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted


def _is_target(shard: Shard, targets: pa.Table) -> np.ndarray:
    return np.isin(shard["doc_id"], targets["doc_id"].to_numpy())


def _target_words(shard: Shard, targets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(shard.texts, LOWER_CASE_WORDS)
    row_ids, hashes = distinct_per_row(words.owners, words.hashes)
    return hashes, _is_target(shard, targets)[row_ids]


def _count_ngrams(
    model: NgramModel,
    words: Census,
    shard: Shard,
    targets: pa.Table,
    vocabulary: pa.Table,
) -> tuple[np.ndarray, ...]:
    docs = _ShardTokens(model, words, shard, targets, vocabulary)
    in_target = docs.is_target[docs.rows].astype(np.uint32)
    in_corpus = np.ones_like(in_target)
    return docs.keys, *(
        np.append(np.tile(mask, model.order), np.uint32(mask.sum()))
        for mask in (in_target, in_corpus)
    )


def _score_shard(
    model: NgramModel,
    words: Census,
    grams: Census,
    shard: Shard,
    targets: pa.Table,
    vocabulary: pa.Table,
    counts: pa.Table,
) -> Columns:
    docs = _ShardTokens(model, words, shard, targets, vocabulary)
    target, background = grams.look_up(counts, docs.keys, n_columns=2)
    in_doc_counts = [_count_within_document(docs.rows, hashes) for hashes in docs.grams]
    size_ratio = max(target[-1], 1) / background[-1]
    target_loss = _compute_cross_entropy(
        docs, target, in_doc_counts, docs.is_target, model.prior_weight
    )
    background_loss = _compute_cross_entropy(
        docs,
        background,
        in_doc_counts,
        np.ones_like(docs.is_target),
        model.prior_weight / size_ratio,
    )
    return {
        "doc_id": shard["doc_id"],
        "is_target": docs.is_target,
        "n_tokens": docs.lengths,
        "n_unknown": np.bincount(
            docs.rows[docs.tokens == UNKNOWN], minlength=len(docs.lengths)
        ),
        "target_loss": target_loss,
        "background_loss": background_loss,
        "score": target_loss - background_loss,
    }


def _count_within_document(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(
        combine_hashes(hashes, row_ids.astype(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse]


def _compute_cross_entropy(
    docs: _ShardTokens,
    totals: np.ndarray,
    in_doc_counts: list[np.ndarray],
    is_training_doc: np.ndarray,
    prior_weight: float,
) -> np.ndarray:
    """Return each document's cross-entropy in bits per token, excluding its own contribution to ``totals``."""
    in_training = is_training_doc[docs.rows]
    by_order = totals[:-1].reshape(len(in_doc_counts), -1)
    leave_one_out = [
        total.astype(float) - count * in_training
        for total, count in zip(by_order, in_doc_counts, strict=True)
    ]
    n_tokens = float(totals[-1]) - docs.lengths[docs.rows] * in_training
    # Every vocabulary word occurs in another document, so only UNKNOWN and END need a pseudo-count of one.
    probabilities = (leave_one_out[0] + np.isin(docs.tokens, [UNKNOWN, END])) / (
        n_tokens + 2
    )
    n_docs = leave_one_out[0][docs.firsts + docs.lengths - 1]
    for lower_order, higher_order in zip(leave_one_out, leave_one_out[1:]):
        probabilities = (higher_order + prior_weight * probabilities) / (
            docs.preceding(lower_order, n_docs) + prior_weight
        )
    return np.bincount(docs.rows, -np.log2(probabilities)) / docs.lengths
