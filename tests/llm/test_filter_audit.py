import math
from collections import Counter
from fractions import Fraction
from itertools import compress, permutations, product

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelcast.llm import jobs, statements
from panelcast.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    shapley_values,
    evaluate_standard_filters,
)
from tests.llm.corpus import run_statement, collect_sorted_tuples

GAMES = st.integers(1, 5).flatmap(
    lambda n: st.lists(st.integers(0, 10**18), min_size=2**n, max_size=2**n)
)
DOCS_WITH_LANGUAGE_SCHEMA = "doc_id bigint, text string, lang string"


def distinct_words(count: int) -> str:
    return " ".join(f"w{i}" for i in range(count))


def brute_force_audit(
    docs: list[tuple[str, set, bool]], filter_names: str
) -> list[tuple]:
    """Compute the expected audit rows by applying the filters in every order.

    Each document is a tuple of (corpus part, failed filters, whether its removal counts as a loss).
    """
    rows, total_removed = [], Counter()
    for part, order in product(
        {part for part, _, _ in docs}, map("".join, permutations(filter_names))
    ):
        part_docs = remaining = [
            (failed, is_tracked)
            for doc_part, failed, is_tracked in docs
            if doc_part == part
        ]
        for step, name in enumerate(order, start=1):
            removed, remaining = [doc for doc in remaining if name in doc[0]], [
                doc for doc in remaining if name not in doc[0]
            ]
            n_redundant = sum(name in failed for failed, _ in part_docs) - len(removed)
            n_exclusive = sum(failed == {name} for failed, _ in part_docs)
            n_lost = sum(is_tracked for _, is_tracked in removed)
            rows.append(
                (
                    part,
                    order,
                    step,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_exclusive,
                    n_lost,
                )
            )
            total_removed[part, name] += len(removed)
    return sorted((*row, total_removed[row[0], row[1][row[2] - 1]]) for row in rows)


@for_all(GAMES)
@settings(deadline=None)
def test_shapley_values_equal_mean_marginal_contributions(payoffs):
    n_players = len(payoffs).bit_length() - 1
    expected = [Fraction(0)] * n_players
    for order in permutations(range(n_players)):
        for pos, player in enumerate(order):
            coalition = sum(1 << member for member in order[:pos])
            expected[player] += Fraction(
                payoffs[coalition | 1 << player] - payoffs[coalition],
                math.factorial(n_players),
            )
    assert shapley_values(payoffs) == expected


def test_audit_counts_match_brute_force(cluttered):
    patterns = list(product([False, True, None], repeat=4))
    rows = [
        (["x", "", None][n % 3], *patterns[n * n % 79], [True, False, None][n % 7 % 3])
        for n in range(200)
    ]
    rows += [("clean", False, False, False, False, True)] * 3
    failures_df = cluttered(
        rows, "origin string, p boolean, q boolean, r boolean, s boolean, good boolean"
    )
    audit_df = audit_filters(
        failures_df, list("pqrs"), {"good_lost": col("good")}, part="origin"
    )
    docs = [
        (part or "", set(compress("pqrs", flags)), bool(good))
        for part, *flags, good in rows
    ]
    assert sorted(map(tuple, audit_df.collect())) == brute_force_audit(docs, "pqrs")


def test_standard_filters_at_boundary_values(cluttered):
    valid_text = distinct_words(100)
    cases = [
        (1, valid_text, ""),
        (2, distinct_words(99), "A"),
        (3, distinct_words(80) + " w0" * 20, ""),
        (4, distinct_words(79) + "\vw0" * 21, "B"),
        (5, "Aéééé😀éééÉ", "A"),
        (6, "Aéééé😀ééÉ", "AC"),
        (7, valid_text + " |", "D"),
        (8, valid_text + " <>", ""),
        (9, valid_text, "E"),
        (10, None, "A"),
        (11, "", "AE"),
        (12, "WORD " * 300_000, "BC"),
        (None, valid_text, ""),
    ]
    rows = [
        (doc_id, text, None if doc_id == 9 else "en") for doc_id, text, _ in cases
    ] + [(1, valid_text, "en")]
    results = {
        row.doc_id: row
        for row in evaluate_standard_filters(
            cluttered(rows, DOCS_WITH_LANGUAGE_SCHEMA)
        ).collect()
    }
    failed = {
        doc_id: "".join(name for name in STANDARD_FILTERS if row[name])
        for doc_id, row in results.items()
    }
    assert failed == {
        doc_id: expected_failures for doc_id, _, expected_failures in cases
    }
    assert (results[1].n_rows, results[2].n_rows, results[9].part) == (2, 1, "")


def test_empty_input_returns_no_rows(table):
    assert (
        audit_filters(
            evaluate_standard_filters(table(DOCS_WITH_LANGUAGE_SCHEMA, [])),
            STANDARD_FILTERS,
        ).count()
        == 0
    )


@pytest.mark.parametrize("filters", [[], ["long"], ["p", "p"], list("pqrstuvw")])
def test_rejects_invalid_filter_lists(table, filters):
    with pytest.raises(ValueError, match="a letter of its own"):
        audit_filters(table("part string", []), filters)


def test_filter_interactions_job_matches_reference_sql(spark, chain):
    assert sorted(
        collect_sorted_tuples(jobs.filter_interactions(spark, chain))
    ) == run_statement(statements.FILTER_INTERACTIONS, chain)
