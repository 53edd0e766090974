import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from panelcast.llm import jobs
from panelcast.llm.decontamination import (
    _BenchmarkPartitions,
    drop_contaminated,
    find_contamination,
)
from panelcast.llm.window_routing import WindowRouter
from tests.llm.corpus import (
    DOCS_SCHEMA,
    ascii_lower,
    random_words,
    collect_sorted_tuples,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = random_words(1, 25)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[12:] + random_words(2, 5))),
    (3, "Café au lait?"),
    (3, "Café au lait?"),
    (4, "au"),
    (None, "no name"),
    (5, None),
    (6, "..."),
]
ROWS = [
    (1, None),
    (2, ""),
    (3, "Née: " + ",\n".join(QUESTION[2:12]).upper() + "!"),
    (4, " ".join(QUESTION[:9])),
    (5, " ".join(random_words(3, 150_000) + QUESTION)),
    (6, "un CAFÉ au-lait, un CAFé au_lait; beau"),
    (7, "no name no name"),
    (7, "no name no name"),
    (None, "au"),
]


def brute_force_window_matches(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_window, results = {}, []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids)),
            )
        )
    return results


@pytest.mark.parametrize("size", [{}, {"automaton_characters": 900}])
def test_edge_cases_match_brute_force(cluttered, size):
    result_df = find_contamination(
        cluttered(ROWS), cluttered(BENCHMARK_ITEMS, BENCHMARK_SCHEMA), **size
    )
    assert collect_sorted_tuples(result_df.drop("spans")) == brute_force_window_matches(
        ROWS, BENCHMARK_ITEMS
    )
    clean_df = drop_contaminated(
        cluttered(ROWS), cluttered(BENCHMARK_ITEMS, BENCHMARK_SCHEMA), **size
    )
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        cluttered(ROWS).filter("doc_id in (1, 2, 4)")
    )


def test_contamination_report_matches_brute_force_on_sample_documents(
    spark, chain, given
):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_window_matches(
            given("documents", "doc_id", "text"), given("benchmark", "item_id", "text")
        )
    ]
    report = collect_sorted_tuples(jobs.contamination_report(spark, chain))
    texts = dict(given("documents", "doc_id", "text"))
    assert [row[:-1] for row in report] == sorted(expected)
    for doc_id, _, n_hit, *_, spans in report:
        hits = [
            texts[doc_id][int(start) : int(end)]
            for start, end in re.findall(r"(\d+):(\d+)", spans)
        ]
        assert len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", " ".join(hits))) == n_hit


def test_question_and_answer_spans_map_to_original_text(table):
    benchmark = table(
        "item_id string, question string, answer string",
        [("q1", "Où est la gare?", "Tout droit")],
    )
    text = "𝄞 é — «Bon», où\test  LA gare ? Hmm: tout... droit!"
    result = find_contamination(
        table(DOCS_SCHEMA, [(1, text)]), benchmark, fields=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "où\test  LA gare",
        "tout... droit",
    ]
    assert (result.n_hit, result.item_ids) == (6, ["q1"])


def test_long_item_is_split_across_automata_without_losing_windows(table):
    item_words = random_words(4, 1500)
    benchmark = table(BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    rows = [
        (start, " ".join(item_words[start : start + 10]))
        for start in range(len(item_words))
    ]
    result_df = find_contamination(
        table(DOCS_SCHEMA, rows), benchmark, automaton_characters=30_000
    )
    assert [
        n_hit for _, n_hit in collect_sorted_tuples(result_df.select("doc_id", "n_hit"))
    ] == [10] * 1491 + [0] * 9
    assert _BenchmarkPartitions(benchmark, ["text"], 10, 30_000).count == 3


def test_short_and_duplicate_items_do_not_inflate_partition_count(table):
    answers = [(item_id, f"answer {item_id:02}") for item_id in range(100)]
    assert (
        _BenchmarkPartitions(
            table(BENCHMARK_SCHEMA, answers * 3), ["text"], 10, 1000
        ).count
        == 1
    )


def test_multiple_automata_scan_corpus_once_and_match_single_automaton(spark, chain):
    docs, benchmark = (
        jobs.read_table(spark, chain, name) for name in ("documents", "benchmark")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    result_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), benchmark, automaton_characters=2000
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        find_contamination(docs, benchmark)
    )
    assert _BenchmarkPartitions(benchmark, ["text"], 10, 2000).count > 10
    assert rows_read.value == docs.count()


@pytest.mark.parametrize("max_slots", [1, 1000])
def test_skewed_partition_is_split_into_batches_regardless_of_filter_saturation(
    table, max_slots
):
    passages = [random_words(part, 100) for part in range(3)]
    excerpts = [(part, " ".join(words), 10) for part, words in enumerate(passages)]
    router = WindowRouter(
        table("part bigint, text string, window_size int", excerpts),
        max_slots,
        batch_bytes=5000,
    )
    rows = [
        (str(i), " ".join(random_words(i, 20) + (passages[1][:10] if i % 2 else [])))
        for i in range(10, 410)
    ]
    prefiltered_df = table("key string, text string", rows).withColumn(
        "windows", router.sieve().windows
    )
    assert prefiltered_df.filter(F.size("windows") > 0).count() == (
        400 if max_slots == 1 else 200
    )
    batches, n_batches = router.batches(prefiltered_df)
    sizes = (
        batches.groupBy("part", "batch")
        .agg(count("key"), count_if(isnull("key")))
        .collect()
    )
    assert len(sizes) == n_batches > 5
    assert sum(n_texts for _, _, n_texts, _ in sizes) == 200
    assert all(
        part == 1 and n_texts < 50 and n_excerpts == 1
        for part, _, n_texts, n_excerpts in sizes
    )


@pytest.mark.parametrize("size", [{}, {"automaton_characters": 900}])
def test_empty_tables(cluttered, size):
    assert (
        find_contamination(
            cluttered([]), cluttered(BENCHMARK_ITEMS, BENCHMARK_SCHEMA), **size
        ).collect()
        == []
    )
    assert collect_sorted_tuples(
        find_contamination(
            cluttered([(1, "a b")]), cluttered([], BENCHMARK_SCHEMA), **size
        )
    ) == [(1, 2, 0, [], [])]
