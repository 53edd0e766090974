"""Classify URLs by rules, falling back to logistic regression on hashed n-grams of the host and path.

Parsing, features, gradients and scores are all built-in column expressions; no Python runs on the executors.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from panelcast.llm.storage import materialize
from panelcast.sources.folders import Folder

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlTrainingConfig:
    """Training configuration: ``steps`` AdaGrad iterations on at most ``max_examples`` URLs, sampled by hash."""

    gram_lengths: tuple[int, ...] = (3, 4, 5)
    n_slots: int = 1 << 14
    max_examples: int = 5_000
    steps: int = 20
    rate: float = 0.5
    l2: float = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """One weight per n-gram hash bucket. The fixed bucket count keeps the model small enough for a query plan."""

    gram_lengths: tuple[int, ...]
    bias: float
    weights: list[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        return _let(
            _hash_ngrams(host, path, self.gram_lengths, len(self.weights)),
            self.probability_of_slots,
        )

    def probability_of_slots(self, indices: Column) -> Column:
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        weight_sum = aggregate(
            indices, lit(0.0), lambda acc, index: acc + weights[index]
        )
        return 1 / (1 + exp(-self.bias - weight_sum * _feature_value(indices)))

    def save(self, folder: Folder) -> None:
        folder.write_json("url_model.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> "UrlModel":
        params = folder.read_json("url_model.json")
        return cls(**params | {"gram_lengths": tuple(params["gram_lengths"])})


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Allow or block each ``url`` using the longest matching rule, falling back to the model.

    Reads ``page_id`` and ``url`` and ignores other columns. Returns, for each row, ``page_id``, ``host``, ``path``,
    ``rule`` (the matched rule's host and path, or null), ``verdict`` and the model's ``block_probability``.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated. Ties between equally
    long rules go to the first listed, and a probability of exactly 0.5 is allowed. Duplicate rows and rows with a null
    id are preserved. Empty input produces empty output.
    """
    parsed = pages.select("page_id", *parse_host_and_path("url"))
    host, path = col("host"), col("path")
    scored = parsed.withColumns(
        {
            "fit": longest_matching_rule(host, path, rules),
            "chance": model.block_probability(host, path),
        }
    )
    verdict = coalesce(
        "fit.verdict", when(col("chance") > 0.5, "block").otherwise("allow")
    )
    probability = col("chance").alias("block_probability")
    return scored.select(
        *parsed.columns, "fit.rule", verdict.alias("verdict"), probability
    )


def fit_url_model(
    labelled_urls: DataFrame, config: UrlTrainingConfig = UrlTrainingConfig()
) -> UrlModel:
    """Train a model to predict the boolean ``blocked`` from ``url``, ignoring other columns and unlabelled rows.

    URLs are deduplicated by host and path, and their labels are averaged. With no examples all weights are 0.
    """
    deduplicated = (
        labelled_urls.filter(col("blocked").isNotNull())
        .groupBy(*parse_host_and_path("url"))
        .agg(avg(col("blocked").cast("int")).alias("label"))
    )
    sampled = deduplicated.orderBy(xxhash64("host", "path"), "host", "path").limit(
        config.max_examples
    )
    indices = _hash_ngrams(
        col("host"), col("path"), config.gram_lengths, config.n_slots
    )
    examples = materialize(
        sampled.select(indices.alias("slots"), "label"), "url-examples"
    )
    n_examples = examples.count()

    # The bias is stored at the index after the last hash bucket.
    weights = [0.0] * (config.n_slots + 1)
    squared_gradients = [1e-8] * (config.n_slots + 1)
    for _ in range(config.steps if n_examples else 0):
        for index, gradient_sum in _compute_gradient(
            examples, UrlModel(config.gram_lengths, weights[-1], weights[:-1])
        ).collect():
            gradient = gradient_sum / n_examples + config.l2 * weights[index]
            squared_gradients[index] += gradient**2
            weights[index] = round(
                weights[index]
                - config.rate * gradient / math.sqrt(squared_gradients[index]),
                6,
            )
    return UrlModel(config.gram_lengths, weights[-1], weights[:-1])


def label_urls_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the URLs that match a rule, with its verdict as ``blocked``, as training data to generalize the rules."""
    parsed = pages.select("url", *parse_host_and_path("url"))
    verdict = longest_matching_rule(col("host"), col("path"), rules)["verdict"]
    return parsed.select("url", (verdict == "block").alias("blocked")).filter(
        col("blocked").isNotNull()
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract ``host`` (from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased) and ``path``."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"), path.alias(
        "path"
    )


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return a struct of ``rule`` and ``verdict`` for the longest matching rule, or null if none matches."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _hash_ngrams(
    host: Column, path: Column, ngram_lengths: Sequence[int], n_buckets: int
) -> Column:
    """Hash all n-grams of the host and path, each padded with boundary markers, to feature indices.

    Non-ASCII characters are treated as UTF-8 bytes, as in a percent-encoded URL; bytes also slice in constant time.
    """

    def hash_windows(part_id: int, text: Column, length: int) -> Column:
        starts = sequence(lit(1), F.length(text) - length + 1)
        hashes = transform(
            starts,
            lambda start: F.hash(lit(part_id), substring(text, start, lit(length))),
        )
        return when(F.length(text) >= length, hashes).otherwise(array())

    def hash_url_part(part_id: int, text: Column) -> Column:
        padded = concat(lit("^"), text, lit("$")).cast("binary")
        return _let(
            padded,
            lambda value: concat(
                *(hash_windows(part_id, value, length) for length in ngram_lengths)
            ),
        )

    return transform(
        concat(hash_url_part(0, host), hash_url_part(1, path)),
        lambda h: pmod(h, lit(n_buckets)),
    )


def _feature_value(indices: Column) -> Column:
    """Return the value of each n-gram, scaled so that long and short URLs have feature vectors of similar L2 norm."""
    return 1 / sqrt(greatest(size(indices), lit(1)))


def _compute_gradient(examples: DataFrame, model: UrlModel) -> DataFrame:
    """Return the log-loss gradient for each active feature index, summed over the examples."""
    indices = col("slots")
    errors = examples.select(
        indices, (model.probability_of_slots(indices) - col("label")).alias("error")
    )
    indices_with_bias = array_append(indices, len(model.weights)).alias("slots")
    features = errors.select(
        "error", _feature_value(indices).alias("value"), indices_with_bias
    )
    exploded = features.select("error", "value", explode(indices).alias("slot"))
    gradient = col("error") * when(col("slot") == len(model.weights), 1).otherwise(
        col("value")
    )
    return exploded.groupBy("slot").agg(F.sum(gradient))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row instead of on every use inside a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
