import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, substring

from panelcast.llm import jobs
from panelcast.llm.shards import Shards
from panelcast.llm.substring_dedup import (
    LEAF_BYTES,
    _left_maximal_suffixes,
    _find_candidate_passages,
    internal_nodes,
    prefix_groups,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    random_words,
    split,
    collect_sorted_tuples,
)

COMPARED_COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text"]


def deduplicate_brute_force(rows: list[tuple], min_words: int = 50) -> list[tuple]:
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split(text), set()
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + min_words]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + min_words))
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return sorted(results, key=lambda row: (row[0], repr(row)))


def make_overlapping_docs() -> list[tuple]:
    """Build overlapping excerpts, near-duplicates, periodic texts, and a passage shared by a third of the documents."""
    rng = random.Random(3)
    source = random_words(1, 600)
    excerpts = [
        source[rng.randrange(500) :][: rng.randrange(30, 200)] for _ in range(40)
    ]
    texts = [
        random_words(seed, 9) + excerpt + random_words(seed, 4)
        for seed, excerpt in enumerate(excerpts, start=10)
    ]
    texts += [apply_random_edits(random_words(2, 300), 3, seed) for seed in range(25)]
    texts += [["a", "b"] * length for length in (20, 25, 26, 70)] + [
        ["a"] * length for length in (49, 50, 51, 200)
    ]
    texts += [random_words(seed, 80, vocabulary=2) for seed in range(15)]
    texts += [
        random_words(seed, seed % 7) + random_words(4, 60)
        for seed in range(len(texts) // 2)
    ]
    return [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(-9, 10**10), len(texts)), texts)
    ]


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (50, {}),
        (50, {"group_bytes": 1500, "shard_bytes": 9000}),
        (7, {"shard_bytes": 20_000}),
        (1, {}),
    ],
)
def test_deduplication_matches_brute_force(table, n, sizes):
    deduped_df = remove_repeated_passages(
        table(DOCS_SCHEMA, make_overlapping_docs()),
        min_words=n,
        keep_layout=False,
        **sizes,
    )
    assert collect_sorted_tuples(
        deduped_df.select(*COMPARED_COLUMNS)
    ) == deduplicate_brute_force(make_overlapping_docs(), n)


def test_job_matches_brute_force_on_sample_documents(spark, chain, given):
    expected = deduplicate_brute_force(given("documents", "doc_id", "text"))
    expected_hashed = [
        (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in expected
    ]
    assert (
        collect_sorted_tuples(jobs.repeated_passage_report(spark, chain))
        == expected_hashed
    )


def test_handles_edge_case_rows(cluttered):
    long_doc = random_words(1, 100_000)
    passage = " ".join(random_words(2, 50))
    rows = [
        (1, None),
        (2, ""),
        (3, f"{passage} | {passage}"),
        (4, passage.upper()),
        (5, passage.replace(" ", "\r\n")),
    ]
    rows += [
        (6, " ".join(long_doc)),
        (7, " ".join(random_words(3, 90_000) + long_doc[-50:])),
        *[(8, " ".join(random_words(4, 60)))] * 2,
    ]
    rows += [(9, passage), (9, "another text under the same id")]
    actual = collect_sorted_tuples(
        remove_repeated_passages(
            cluttered([*rows, (None, passage)]), keep_layout=False
        ).select(*COMPARED_COLUMNS)
    )
    assert actual == deduplicate_brute_force(rows)
    assert [row[2] for row in actual[:9]] == [0, 0, 0, 0, 50, 0, 50, 0, 0]


def test_empty_input(cluttered):
    assert remove_repeated_passages(cluttered([])).collect() == []


def test_preserves_whitespace_around_removed_passage(table):
    docs_df = table(
        DOCS_SCHEMA, [(1, "un deux trois"), (2, "Déjà\tvu:\nun  deux\ntrois\n\nfin ")]
    )
    result = remove_repeated_passages(docs_df, min_words=3).filter("doc_id = 2").first()
    assert (result.kept_text, result.removed) == ("Déjà\tvu:\n\n\nfin ", [(2, 5)])


def test_skewed_prefixes_are_extended_until_groups_fit_size_limit(table):
    rng = random.Random(0)
    paths = [
        b"abc"[:prefix_len] + rng.randbytes(16 - prefix_len)
        for prefix_len in (0, 3)
        for _ in range(300)
    ]
    max_group_bytes = 20 * (16 + LEAF_BYTES)
    grouped_df = prefix_groups(
        table("path binary", [(path,) for path in paths]), max_group_bytes
    )
    agg_exprs = count("*").alias("n"), count_distinct("group").alias("groups")
    prefixes = grouped_df.groupBy("prefix").agg(*agg_exprs).collect()
    assert sum(row.n for row in prefixes) == 600
    assert all(row.n <= 20 and row.groups == 1 for row in prefixes)
    assert {len(row.prefix) for row in prefixes} >= {1, 4}


def test_common_header_does_not_cause_prefix_skew(table):
    rows = [
        (
            doc_id,
            " ".join(random_words(0, 50) + random_words(1 + doc_id // 2, 100, 10**6)),
        )
        for doc_id in range(200)
    ]
    suffixes_df = _left_maximal_suffixes(
        _find_candidate_passages(Shards.of(table(DOCS_SCHEMA, rows)), 50), 50
    )
    assert (
        suffixes_df.groupBy(substring("path", 1, 16))
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 1
    )


def test_internal_nodes_of_banana():
    # Sorted suffixes: a, ana, anana, banana, na, nana.
    assert list(internal_nodes([1, 3, 0, 0, 2], min_depth=1)) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 4, 6),
    ]
    assert list(internal_nodes([1, 3, 0, 0, 2], min_depth=3)) == [(3, 1, 3)]
