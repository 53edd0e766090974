"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates, so rare insults are learned as fast as common
ones. No features are pruned up front; L1 regularization alone keeps almost all weights at exactly zero. The non-zero
weights are broadcast, and scoring is a single pass over the texts without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)

from panelcast.llm.arrays import (
    combine_hashes,
    concat_ranges,
    run_starts,
    slice_by_size,
)
from panelcast.llm.partitioning import Columns
from panelcast.llm.shards import Shard, Shards
from panelcast.llm.storage import materialize
from panelcast.llm.text import (
    ALPHANUMERIC_WORDS,
    CHUNK_BYTES,
    TokenizedTexts,
    map_texts,
)
from panelcast.sources.folders import Folder

# The hash space is large enough that even a very long text is unlikely to collide with a toxic feature.
FEATURE_HASH_BITS = 40
# Index of the feature that is active in every example. It has no L1 penalty and adjusts the bias.
BIAS_INDEX = 0
# Scoring prefilters feature indices by looking up their lowest bits in a table, which rejects almost all of them.
FILTER_BITS = 20
# Maximum number of weights to broadcast, at 16 bytes per weight.
MAX_WEIGHTS = 1 << 22


@dataclass(frozen=True)
class FtrlConfig:
    """Training configuration for the toxicity classifier.

    Each entry of ``shapes`` lists the offsets of a feature's remaining words from its first: ``()`` is a unigram,
    ``(1,)`` a bigram and ``(2,)`` a skip-gram. Each feature is hashed to an index and counted once per text.

    A feature's L1 penalty is ``l1`` times the square root of its document frequency, as if it had been standardized;
    otherwise noise would push every common word over the L1 threshold. Revisiting an example adds no new evidence
    either, so the accumulators of features with zero weight are reset after each epoch.

    Insults tend to co-occur and would split their weight, leaving each too weak on its own. Every step therefore masks
    a ``dropout`` fraction of the example's positively weighted features, but never all of them.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their ids. They are fitted in shards of
    about ``shard_bytes`` of text, and the per-shard weights are averaged.
    """

    shapes: tuple[tuple[int, ...], ...] = ((), (1,), (2,), (3,))
    rate: float = 4.0
    smoothing: float = 1.0
    l1: float = 1.45
    l2: float = 0.01
    dropout: float = 0.35
    epochs: int = 5
    max_examples: int = 50_000
    shard_bytes: int = 12 << 20
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: non-zero ``weights`` and their feature indices, sorted ascending in ``slots``."""

    shapes: tuple[tuple[int, ...], ...]
    bias: float
    slots: list[int]
    weights: list[float]

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. Long texts are not truncated.

        Null and empty texts are scored from the bias alone. The score depends only on the text, so identical texts and
        duplicate rows get equal scores. Empty input produces empty output.
        """
        table = spark.sparkContext.broadcast(
            (np.array(self.slots, np.int64), np.array(self.weights))
        )
        return map_texts(
            text,
            partial(_predict_probabilities, self.shapes, self.bias, table),
            "double",
        )

    def save(self, folder: Folder) -> None:
        folder.write_json("toxicity.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> "ToxicityModel":
        params = folder.read_json("toxicity.json")
        return cls(**params | {"shapes": tuple(map(tuple, params["shapes"]))})


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model to predict ``toxic`` (0 or 1) in ``labels`` from ``text`` in ``docs``, joined on ``doc_id``.

    Other columns, null labels, null ids and unmatched labels are ignored. Null texts are treated as empty, and long
    texts are not truncated. Identical texts are deduplicated into one example, which is toxic if any of their labels
    is. The bias is initialized from the fraction of toxic examples; with no examples the model always predicts 1/3.
    """
    examples = _build_training_examples(docs, labels, config)
    n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    prior_logit = float(np.log((n_toxic + 1) / (n_examples - n_toxic + 2)))

    def fit_shard(shard: Shard) -> Columns:
        vocab, doc_freqs, doc_features = _build_feature_vocabulary(
            shard.texts, config.shapes
        )
        nonzero, weights = _train_ftrl(
            doc_features, shard["toxic"], doc_freqs, prior_logit, config
        )
        return {
            "slot": vocab[nonzero],
            "share": weights * len(doc_features) / n_examples,
        }

    shard_weights = Shards.of(examples, config.shard_bytes, carry=["toxic"]).map(
        fit_shard, "slot bigint, share double"
    )
    weights = dict(
        sorted(
            shard_weights.groupBy("slot")
            .agg(F.round(F.sum("share"), 9))
            .take(MAX_WEIGHTS + 1)
        )
    )
    if len(weights) > MAX_WEIGHTS:
        raise ValueError(
            f"An l1 of {config.l1} leaves over {MAX_WEIGHTS} weights, too many to broadcast."
        )
    bias = prior_logit + weights.pop(BIAS_INDEX, 0.0)
    return ToxicityModel(config.shapes, bias, list(weights), list(weights.values()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores strictly below ``threshold``, preserving all columns.

    Duplicate rows and rows with a null id are filtered like any other. Empty input produces empty output.
    """
    return docs.filter(model.score(docs.sparkSession) < threshold)


def extract_feature_indices(texts: list[bytes], shapes: tuple) -> list[np.ndarray]:
    """Return the sorted, distinct feature indices of each text, starting with ``BIAS_INDEX``."""
    rows, indices = _deduplicate_pairs(
        [
            (np.arange(len(texts)), np.full(len(texts), BIAS_INDEX)),
            *_iter_feature_occurrences(texts, shapes),
        ]
    )
    return np.split(indices, np.searchsorted(rows, np.arange(1, len(texts))))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    sampled = doc_labels.orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id").limit(
        config.max_examples
    )
    labelled = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(bool_or("toxic").alias("toxic"))
    return materialize(
        deduplicated.withColumn("doc_id", xxhash64("text")), "toxicity-examples"
    )


def _iter_feature_occurrences(
    texts: list[bytes], shapes: tuple
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shape, yield the text index and feature index of every feature occurrence."""
    words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
    for shape in shapes:
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - max(shape, default=0), 0)
        )
        hashes = words.hashes[starts]
        for offset in shape:
            hashes = combine_hashes(
                hashes + np.uint64(offset), words.hashes[starts + offset]
            )
        yield words.owners[starts], (hashes >> 64 - FEATURE_HASH_BITS).view(np.int64)


def _deduplicate_pairs(
    pairs: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(
        np.concatenate(
            [
                rows.astype(np.int64) << FEATURE_HASH_BITS | indices
                for rows, indices in pairs
            ]
        )
    )
    return np.divmod(packed[run_starts(packed)], 1 << FEATURE_HASH_BITS)


def _build_feature_vocabulary(
    texts: list[bytes], shapes: tuple
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the feature vocabulary, its document frequencies, and each text's features as vocabulary positions."""
    chunks = slice_by_size([len(text) for text in texts], CHUNK_BYTES)
    features = [
        indices
        for chunk in chunks
        for indices in extract_feature_indices(texts[chunk], shapes)
    ]
    vocab, doc_freqs = np.unique(np.concatenate(features), return_counts=True)
    return (
        vocab,
        doc_freqs.astype(np.int32),
        [np.searchsorted(vocab, indices).astype(np.int32) for indices in features],
    )


def _predict_probabilities(
    shapes: tuple, bias: float, table: Broadcast, texts: list[bytes]
) -> np.ndarray:
    (model_indices, weights), mask = table.value, (1 << FILTER_BITS) - 1
    prefilter, matches = np.zeros(mask + 1, bool), []
    prefilter[model_indices & mask] = True
    for rows, indices in _iter_feature_occurrences(texts, shapes):
        candidates = np.flatnonzero(prefilter[indices & mask])
        positions = np.searchsorted(model_indices, indices[candidates])
        is_match = model_indices.take(positions, mode="clip") == indices[candidates]
        matches.append((rows[candidates[is_match]], positions[is_match]))
    rows, positions = _deduplicate_pairs(matches)
    return _sigmoid(bias + np.bincount(rows, weights[positions], len(texts)))


def _train_ftrl(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    doc_freqs: np.ndarray,
    prior_logit: float,
    config: FtrlConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one FTRL update per example per epoch, and return the positions and values of the non-zero weights.

    As in the paper, ``z`` accumulates the adjusted gradients and ``n`` the squared gradients.
    """
    state = np.zeros((len(doc_freqs), 3))
    z, n, penalty = state.T
    penalty[1:] = config.l1 * np.sqrt(doc_freqs[1:])

    def compute_weights(
        active_z: np.ndarray, active_n: np.ndarray, active_penalty: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = np.sign(active_z) * np.maximum(
            np.abs(active_z) - active_penalty, 0
        )
        return -soft_thresholded / (
            (config.smoothing + np.sqrt(active_n)) / config.rate + config.l2
        )

    rng = np.random.default_rng(config.seed)
    for order in [rng.permutation(len(examples)) for _ in range(config.epochs)]:
        for example_index in order:
            active = examples[example_index]
            active_z, active_n, active_penalty = state.take(active, axis=0).T
            weights = compute_weights(active_z, active_n, active_penalty)
            keep_mask = _sample_dropout_mask(weights, config.dropout, rng)
            gradient = (
                _sigmoid(prior_logit + weights.sum(where=keep_mask))
                - labels[example_index]
            ) * keep_mask
            n[active] = updated_n = active_n + gradient**2
            z[active] = (
                active_z
                + gradient
                - (np.sqrt(updated_n) - np.sqrt(active_n)) / config.rate * weights
            )
        state[:, :2] *= (np.abs(z) > penalty)[:, None]
    nonzero = np.flatnonzero(z)
    return nonzero, compute_weights(*state[nonzero].T)


def _sample_dropout_mask(
    weights: np.ndarray, dropout: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a mask of the features to keep for one example.

    One positively weighted feature is always kept, sampled in proportion to its weight. Otherwise a toxic example
    would have to be explained by its harmless words, which would reduce sparsity.
    """
    keep_mask = np.ones(len(weights), bool)
    positive = 1 + np.flatnonzero(weights[1:] > 0)
    if len(positive) > 1:
        keep_mask[positive] = rng.random(len(positive)) >= dropout
        keep_mask[
            positive[np.argmax(weights[positive] / rng.exponential(size=len(positive)))]
        ] = True
    return keep_mask


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
