import random

import numpy as np
import pytest

from panelcast.llm import jaccard_join as module
from panelcast.llm import jobs
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard_join import (
    _build_bitmap,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    reference_components,
    apply_random_edits,
    brute_force_jaccard,
    random_words,
    collect_sorted_tuples,
)


def make_near_duplicate_docs() -> list[tuple]:
    """Generate near-duplicate documents above and below the similarity threshold.

    Includes a chain of overlapping documents and documents built from shared passages.
    About a third of the rows are exact duplicates.
    """
    bases = [random_words(seed, 20 + 25 * seed) for seed in range(6)]
    texts = [
        apply_random_edits(base, variant % 5, 100 * i + variant)
        for i, base in enumerate(bases)
        for variant in range(15)
    ]
    texts += [random_words(50, 400)[8 * step :][:120] for step in range(25)]
    passages = [random_words(60 + i, 30) for i in range(7)]
    texts += [sum(random.Random(seed).sample(passages, 6), []) for seed in range(20)]
    texts += [random_words(70 + seed, 3 + seed, vocabulary=2) for seed in range(30)]
    texts += [texts[20]] * (len(texts) // 2)
    ids = random.Random(1).sample(range(-50, 10**12), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize(
    ("percent", "n", "sizes"),
    [
        (80, 5, {}),
        (80, 5, {"block_rows": 4, "shard_bytes": 20_000}),
        (50, 2, {"block_rows": 16, "shard_bytes": 50_000}),
    ],
)
def test_jaccard_join_matches_brute_force(table, configure, percent, n, sizes):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = jaccard_join(
        table(DOCS_SCHEMA, make_near_duplicate_docs()),
        threshold=percent / 100,
        shingle_words=n,
        **sizes,
    )
    assert collect_sorted_tuples(joined_df) == brute_force_jaccard(
        make_near_duplicate_docs(), percent, n
    )


def test_skipping_already_connected_pairs_preserves_components(table):
    groups_df = near_duplicate_groups(
        table(DOCS_SCHEMA, make_near_duplicate_docs()), block_rows=3
    )
    assert collect_sorted_tuples(groups_df) == [
        row[:3] for row in brute_force_jaccard(make_near_duplicate_docs())
    ]


def test_verified_pair_count_grows_subquadratically_with_group_size(
    spark, table, monkeypatch
):
    n_pairs = spark.sparkContext.accumulator(0)
    original_verify = module._verify

    def count_and_verify(similarity, tile):
        n_pairs.add(sum(map(len, tile["partners"].to_pylist())) // 4)
        return original_verify(similarity, tile)

    monkeypatch.setattr(module, "_verify", count_and_verify)
    pair_counts = []
    for size in (600, 2400):
        rows = [
            (doc_id, " ".join(apply_random_edits(random_words(0, 300), 2, doc_id)))
            for doc_id in range(size)
        ]
        assert {
            row.component_id
            for row in near_duplicate_groups(table(DOCS_SCHEMA, rows)).collect()
        } == {0}
        pair_counts.append(n_pairs.value - sum(pair_counts))
    assert pair_counts[1] < 8 * pair_counts[0] and pair_counts[1] < 100 * 2400


def test_near_duplicate_job_matches_brute_force_on_sample_documents(
    spark, chain, given
):
    expected = brute_force_jaccard(given("documents", "doc_id", "text"))
    assert collect_sorted_tuples(jobs.near_duplicate_documents(spark, chain)) == [
        row[:3] for row in expected
    ]
    assert (
        collect_sorted_tuples(jaccard_join(jobs.read_table(spark, chain, "documents")))
        == expected
    )


def test_edge_cases_match_brute_force(cluttered):
    long = random_words(1, 120_000)
    short = random_words(2, 9)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two words"),
        (5, "two\vWORDS "),
        (6, "É"),
        (7, "é"),
        (8, "a\xa0b"),
    ]
    rows += [
        (9, " ".join(long)),
        (10, " ".join(apply_random_edits(long, 50, 1))),
        (11, " ".join(long[:90_000] + random_words(3, 30_000))),
    ]
    # Sharing 4 of 5 shingles is exactly at the threshold; 3 of 4 is below it.
    rows += [
        (12, " ".join(short)),
        (13, " ".join(short[:8])),
        (14, " ".join(short[:7])),
        (15, "same"),
        (15, "same"),
    ]
    actual = collect_sorted_tuples(
        jaccard_join(cluttered([*rows, (None, "Two words")]))
    )
    assert actual == brute_force_jaccard(rows)
    assert [row[2] for row in actual] == [
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
        14,
        15,
        15,
    ]


def test_empty_input_returns_no_rows(cluttered):
    assert jaccard_join(cluttered([])).collect() == []


def test_deduplication_keeps_one_complete_row_per_group(cluttered):
    docs = cluttered(
        [
            (3, "a b"),
            (2, "A b"),
            (2, "A b"),
            (4, None),
            (5, None),
            (5, "other"),
            (None, "c"),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs.select(*reversed(docs.columns)))
    assert deduplicated_df.columns == docs.columns[::-1]
    assert collect_sorted_tuples(
        deduplicated_df.select(docs.columns)
    ) == collect_sorted_tuples(
        cluttered([(2, "A b"), (4, None), (5, None), (5, "other")])
    )


def test_bitmap_distance_is_a_lower_bound_and_prunes_disjoint_sets():
    shingles = np.random.default_rng(0).integers(2**63, size=600, dtype=np.uint64)
    bitmaps = [
        np.frombuffer(_build_bitmap(shingles[shift : shift + 300]), np.uint8)
        for shift in range(301)
    ]
    hamming_distances = [
        np.bitwise_count(bitmaps[0] ^ bitmap).sum() for bitmap in bitmaps
    ]
    assert all(
        distance <= 2 * shift for shift, distance in enumerate(hamming_distances)
    )
    assert hamming_distances[300] > 600 / 9


def test_connected_components_handles_long_chain_star_and_cycles(table):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = collect_sorted_tuples(
        connected_components(table("a bigint, b bigint", edges))
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
