import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.cross_entropy import cross_entropy_difference
from panelcast.llm.jaccard_join import jaccard_join
from panelcast.llm.partitioning import GROUPS_PER_TASK
from panelcast.llm.shards import (
    MAX_FAN_OUT,
    Census,
    Shards,
    _encode_block,
    _decode_block,
)
from panelcast.llm.substring_dedup import remove_repeated_passages
from panelcast.llm.text import VERBATIM_WORDS, TokenizedTexts
from tests.llm.corpus import DOCS_SCHEMA, random_words, split, collect_sorted_tuples

ROWS = [
    (seed, " ".join(["common", *random_words(seed, seed, vocabulary=200)]))
    for seed in range(60)
]
WORD_COUNTS = Counter(word for _, text in ROWS for word in text.split())


@settings(deadline=None)
@for_all(st.lists(st.text(" \t\n\x1c\x85\xa0aé𝄞\0"), max_size=5))
def test_tokens_and_byte_spans_match_reference_split(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts], VERBATIM_WORDS)
    for row, text in enumerate(texts):
        indices = range(*tokenized.bounds[row : row + 2])
        assert [tokenized.joined(i, i + 1).decode() for i in indices] == split(text)
        assert [
            text.encode()[slice(*tokenized.byte_span(row, i, i + 1))].decode()
            for i in indices
        ] == split(text)


@settings(deadline=None)
@for_all(st.lists(st.integers(0, 2**64 - 1), min_size=1))
def test_block_encoding_round_trip(values):
    columns = [sorted(values), values, [7] * len(values)]
    block = _encode_block(
        [np.array(column, np.uint64) for column in columns], first_is_sorted=True
    )
    assert [
        column.tolist() for column in _decode_block(block, first_is_sorted=True)
    ] == columns


@pytest.fixture
def survey():
    """Return a mapper that emits a hash and a count of 1 for each word occurrence in a shard."""

    def emit_word_counts(shard):
        hashes = TokenizedTexts(shard.texts, VERBATIM_WORDS).hashes
        return hashes, np.ones(len(hashes), int)

    return emit_word_counts


@pytest.mark.parametrize("max_fan_out", [MAX_FAN_OUT, 3, 2])
def test_each_shard_receives_global_totals_for_its_keys(table, survey, max_fan_out):
    shards = Shards.of(table(DOCS_SCHEMA, ROWS), shard_bytes=2000)
    aggregator = Census(shards.count, [np.add], max_fan_out=max_fan_out)

    def lookup_word_totals(shard, responses):
        return {
            "word": b" ".join(shard.texts).split(),
            "total": aggregator.look_up(responses, survey(shard)[0])[0],
        }

    responses = aggregator.answer(
        aggregator.take(shards, survey), lambda totals: [totals]
    )
    actual = shards.map(
        lookup_word_totals, "word string, total bigint", responses
    ).collect()
    assert shards.count > 4
    assert sorted(actual) == sorted(
        (word, WORD_COUNTS[word]) for word in WORD_COUNTS.elements()
    )


def test_multi_stage_shuffle_bounds_fan_in_and_fan_out(table, survey):
    shards = Shards.of(
        table(DOCS_SCHEMA, [*ROWS, *((doc_id, None) for doc_id in range(100, 130))]),
        shard_bytes=250,
    )
    aggregator = Census(shards.count, [np.add], max_fan_out=4)
    partial_counts = aggregator.take(shards, survey)
    stages = [
        stage_df.select("shard", "key_range").collect()
        for stage_df in aggregator._legs(partial_counts)
    ]
    assert len(stages) == 3
    for blocks in stages:
        assert (
            max(
                Counter(
                    (sender, key_range // 4) for sender, key_range in blocks
                ).values()
            )
            <= 4
        )
        assert len(blocks) <= 4 * 4**3 < shards.count**2 / 10
    assert max(Counter(key_range for _, key_range in stages[-1]).values()) <= 4
    totals_df = aggregator.summarise(
        partial_counts, lambda keys, totals: {"total": totals}, "total bigint"
    )
    assert sorted(row.total for row in totals_df.collect()) == sorted(
        WORD_COUNTS.values()
    )


def test_partition_count_exceeds_session_default_for_many_shards(table):
    shards = Shards.of(table(DOCS_SCHEMA, ROWS), shard_bytes=20)
    sizes_df = shards.map(
        lambda shard: {"n_rows": [shard.rows.num_rows]}, "n_rows bigint"
    )
    assert (
        sizes_df.rdd.getNumPartitions() == math.ceil(shards.count / GROUPS_PER_TASK) > 3
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_documents,
        jobs.secret_report,
        jobs.near_duplicate_embeddings,
        jobs.packing_layout,
        jobs.url_verdicts,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.contamination_report,
        jobs.archive_round_trip,
        jobs.repeated_passage_report,
    ],
)
def test_job_returns_one_row_per_id_when_other_columns_are_null(
    spark, table, monkeypatch, job
):
    schemas = {
        "documents": "doc_id bigint, text string, lang string",
        "labels": "doc_id bigint, quality int, toxic int",
        "benchmark": "item_id bigint, text string, answer string",
        "pages": "page_id bigint, url string, html string",
        "embeddings": "vec_id bigint, embedding array<float>, label int",
    }
    rows = [(1, None, None), (2, None, None)]
    monkeypatch.setattr(
        jobs, "read_table", lambda spark, folder, name: table(schemas[name], rows)
    )
    assert sorted(row[0] for row in job(spark, "unused").collect()) == [1, 2]


def test_heavily_duplicated_row_does_not_skew_shards(table):
    shards = Shards.of(table(DOCS_SCHEMA, ROWS + [ROWS[-1]] * 3000), shard_bytes=50_000)
    sizes = shards.rows.groupBy("shard").agg({"*": "count"}).collect()
    assert (len(sizes), sum(size for _, size in sizes)) == (
        shards.count,
        len(ROWS) + 3000,
    )
    assert (
        shards.count > 15 and max(size for _, size in sizes) < 2 * 3000 / shards.count
    )


@pytest.mark.parametrize(
    "operator",
    [
        jaccard_join,
        remove_repeated_passages,
        lambda docs_df, **kwargs: cross_entropy_difference(
            docs_df, docs_df.filter("doc_id >= 50"), **kwargs
        ),
    ],
)
def test_splitting_duplicates_across_shards_preserves_results(table, operator):
    docs_df = table(
        DOCS_SCHEMA, [*ROWS, (-1, f"{ROWS[-1][1]} more"), *[ROWS[-1]] * 200]
    )
    assert collect_sorted_tuples(
        operator(docs_df, shard_bytes=20_000)
    ) == collect_sorted_tuples(operator(docs_df))
