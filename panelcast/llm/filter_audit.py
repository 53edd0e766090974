"""Overlap audit for document filters: removal counts for every filter order, and each filter's Shapley value.

A single pass aggregates the corpus into document counts per bitmask of failed filters. These counts determine how many
documents each coalition of filters removes, and any step of any order is the difference between two coalitions. Shapley
values are the solution of a kernel-weighted least-squares problem over the coalitions (Charnes et al., 1988; Lundberg
and Lee, 2017), solved with rational arithmetic so that they are exact at any scale.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    collect_list,
    element_at,
    explode,
    get,
    isnotnull,
    left,
    length,
    lit,
    position,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from panelcast.llm.storage import materialize

# The report has one row per step of every filter order, which is 35,280 rows per part at this limit.
MAX_FILTERS = 7
WORD = r"[^\x20\x09-\x0D]+"
STANDARD_FILTERS = ["A", "B", "C", "D", "E"]


def evaluate_standard_filters(
    docs: DataFrame, part: Column | str = "lang"
) -> DataFrame:
    """Evaluate five common filters on each full ``text``. Returns ``doc_id``, ``part``, ``n_rows`` and failure flags.

    A: fewer than 100 words. B: under 80% of the words are distinct. C: over 10% of the characters are A-Z. D: contains
    any of ``#$%&*|``. E: a document with a smaller id, in any part, has the same text.

    A null text or part is treated as empty. Duplicate rows are collapsed and counted in ``n_rows``; since they share an
    id, they do not trigger E for each other. Rows with a null id neither fail E nor cause other rows to fail it. Other
    columns are ignored.
    """
    text, words = F.col("text"), F.col("words")
    input_columns = (
        coalesce(part, lit("")).alias("part"),
        coalesce("text", lit("")).alias("text"),
    )
    tokenized = docs.select("doc_id", *input_columns).withColumn(
        "words", regexp_extract_all(text, lit(WORD), 0)
    )
    flagged = tokenized.select(
        "doc_id",
        "part",
        unhex(sha2(text, 256)).alias("digest"),
        (F.size(words) < 100).alias("A"),
        (
            _scale_count(100, F.size(array_distinct(words)))
            < _scale_count(80, F.size(words))
        ).alias("B"),
        (
            _scale_count(100, regexp_count(text, lit("[A-Z]")))
            > _scale_count(10, length(text))
        ).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
    )
    deduplicated = materialize(
        flagged.groupBy(*flagged.columns).agg(F.count("*").alias("n_rows")),
        "filter-flags",
    )
    # Include the id in the join key so that a large group of duplicates does not cause skew.
    originals = deduplicated.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(False).alias("E")
    )
    joined = deduplicated.join(originals, ["digest", "doc_id"], "left")
    return joined.withColumn("E", coalesce("E", isnotnull("doc_id"))).drop("digest")


def audit_filters(
    failures: DataFrame,
    filters: Sequence[str],
    losses: Mapping[str, Column] | None = None,
    *,
    part: Column | str = "part",
    n_rows: Column | int = 1,
) -> DataFrame:
    """Return document counts for every ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` are boolean columns with one-letter names, true where a document fails; each row represents ``n_rows``
    documents. The output counts documents ``kept`` after the step, ``removed`` by it, failing its filter but already
    removed (``redundant``) and failing only its filter (``unique_fails``). Each entry in ``losses`` adds a count of the
    step's removals that match its condition. ``shapley`` is the filter's total removals across all orders, i.e. its
    Shapley value times the number of orders.

    Null flags and conditions are treated as false, and a null part as the empty string. Duplicate rows are counted
    separately, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < len(filters) <= MAX_FILTERS or sorted(set("".join(filters))) != sorted(
        filters
    ):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, each named by a letter of its own."
        )
    losses, letters, full_mask = (
        losses or {},
        "".join(filters),
        lit(2 ** len(filters) - 1),
    )
    coalitions = _coalition_removals(
        failures, filters, [lit(True), *losses.values()], part, lit(n_rows)
    )
    shapley_totals = arrow_udf(_sum_over_permutations, "array<bigint>")(
        F.col("removals")[0]
    )
    orders = split(lit(" ".join(map("".join, permutations(letters)))), " ")
    steps = (
        coalitions.withColumn("shares", shapley_totals)
        .withColumn("filter_order", explode(orders))
        .withColumn("step", explode(sequence(lit(1), lit(len(filters)))))
    )

    def to_bitmask(filter_letters: Column) -> Column:
        return sum(
            filter_letters.contains(letter).cast("int") * 2**bit
            for bit, letter in enumerate(letters)
        )

    def removed_by(mask: Column, condition_index: int = 0) -> Column:
        return get(F.col("removals")[condition_index], mask)

    letter = substr("filter_order", "step", lit(1))
    prior_mask = to_bitmask(left("filter_order", F.col("step") - 1))
    step_mask = to_bitmask(letter)
    removed, *loss_counts = (
        removed_by(prior_mask + step_mask, i) - removed_by(prior_mask, i)
        for i in range(len(losses) + 1)
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("n_documents") - removed_by(prior_mask + step_mask)).alias("kept"),
        removed.alias("removed"),
        (removed_by(step_mask) - removed).alias("redundant"),
        (removed_by(full_mask) - removed_by(full_mask - step_mask)).alias(
            "unique_fails"
        ),
        *(count.alias(name) for name, count in zip(losses, loss_counts, strict=True)),
        element_at("shares", position(letter, lit(letters))).alias("shapley"),
    )


def shapley_values(payoffs: Sequence[int]) -> list[Fraction]:
    """Compute each player's Shapley value from the coalition payoffs, indexed by bitmask.

    The values minimise the kernel-weighted squared error between each coalition's payoff and its members' total,
    subject to the efficiency constraint that they sum to the grand coalition's payoff. The last unknown in the linear
    system is the Lagrange multiplier for that constraint.
    """
    n_players = len(payoffs).bit_length() - 1
    equations = [
        [Fraction(0)] * n_players + [Fraction(1), Fraction(0)] for _ in range(n_players)
    ]
    for coalition in range(1, len(payoffs) - 1):
        members = [player for player in range(n_players) if coalition >> player & 1]
        size = len(members)
        weight = Fraction(
            n_players - 1, math.comb(n_players, size) * size * (n_players - size)
        )
        for player in members:
            equations[player][-1] += weight * (payoffs[coalition] - payoffs[0])
            for other in members:
                equations[player][other] += weight
    efficiency = [*map(Fraction, [1] * n_players + [0, payoffs[-1] - payoffs[0]])]
    return _solve_linear_system([*equations, efficiency])[:n_players]


def _scale_count(factor: int, count: Column) -> Column:
    return factor * count.cast("bigint")


def _coalition_removals(
    failures: DataFrame,
    filters: Sequence[str],
    conditions: Sequence[Column],
    part: Column | str,
    n_rows: Column,
) -> DataFrame:
    """Count the documents removed by each coalition of filters, per part.

    ``removals[condition][coalition]`` counts documents that match the condition and fail any filter in the coalition.
    """
    failure_mask = sum(
        when(F.col(name), 2**bit).otherwise(0) for bit, name in enumerate(filters)
    )
    counts = array(
        *(coalesce(F.sum(when(condition, n_rows)), lit(0)) for condition in conditions)
    )
    keys = coalesce(part, lit("")).alias("part"), failure_mask.alias("pattern")
    pattern_counts = failures.groupBy(*keys).agg(counts.alias("counts"))
    parts = pattern_counts.groupBy("part").agg(
        F.sum(F.col("counts")[0]).alias("n_documents"),
        collect_list(struct("pattern", "counts")).alias("patterns"),
    )

    def build_removal_counts(condition_index: int) -> Column:
        def count_removed(coalition: Column) -> Column:
            matched = F.filter(
                "patterns", lambda x: x.pattern.bitwiseAND(coalition) != 0
            )
            return aggregate(
                matched,
                lit(0).cast("bigint"),
                lambda acc, x: acc + x.counts[condition_index],
            )

        return transform(sequence(lit(0), lit(2 ** len(filters) - 1)), count_removed)

    return parts.select(
        "part",
        "n_documents",
        array(*map(build_removal_counts, range(len(conditions)))).alias("removals"),
    )


def _sum_over_permutations(removals: pa.Array) -> pa.Array:
    values_per_part = [shapley_values(payoffs) for payoffs in removals.to_pylist()]
    totals = [
        [int(value * math.factorial(len(values))) for value in values]
        for values in values_per_part
    ]
    return pa.array(totals, pa.list_(pa.int64()))


def _solve_linear_system(equations: list[list[Fraction]]) -> list[Fraction]:
    """Solve a nonsingular system, given as an augmented matrix, by Gauss-Jordan elimination."""
    for col in range(len(equations)):
        pivot = equations.pop(
            next(row for row in range(col, len(equations)) if equations[row][col])
        )
        pivot = [value / pivot[col] for value in pivot]
        equations = [
            [value - row[col] * pivot_value for value, pivot_value in zip(row, pivot)]
            for row in equations
        ]
        equations.insert(col, pivot)
    return [row[-1] for row in equations]
