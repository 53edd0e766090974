import math
import random
from collections import Counter
from statistics import fmean

import pytest

from panelcast.llm import bloom, jobs
from panelcast.llm.quality_rules import (
    QUALITY_METRICS,
    THRESHOLD_STEP,
    QualityModel,
    QualityRules,
    fit_quality,
    evaluate_quality,
)
from panelcast.sources.folders import Folder
from tests.llm.corpus import DOCS_SCHEMA, random_words, split, collect_sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a b c a b c d",
    "x x x x",
    "A b c a b c",
    "line\nline\nline\r\n \n \n\n\nline",
    "é 😀 <b> #1 & 50% |*$ \x00\x1c ",
    " ".join(random_words(1, 49)),
    " ".join(random_words(1, 50)),
    " ".join(random_words(2, 25) * 2 + random_words(3, 50)),
    " ".join(random_words(2, 25) * 2 + random_words(3, 49)),
    " ".join(random_words(4, 400_000, vocabulary=150)),
]


def compute_reference_metrics(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def grams(text: str) -> list[tuple]:
    words = split(text)
    return [*zip(words), *zip(words, words[1:])]


def test_metrics_match_reference_on_edge_cases(cluttered):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = cluttered(rows).withColumnsRenamed({"words": "kept", "terms": "n_words"})
    scored_df = evaluate_quality(docs, fit_quality(docs, docs.limit(0)))
    expected = [
        (
            doc_id,
            *compute_reference_metrics(text),
            not compute_reference_metrics(text)[-1],
            "theirs",
        )
        for doc_id, text in rows
    ]
    assert Counter(
        collect_sorted_tuples(
            scored_df.select("doc_id", *QUALITY_METRICS, "base_failed", "kept", "score")
        )
    ) == Counter(expected)


def test_scores_and_threshold_match_unhashed_multinomial_reference(table):
    rules = QualityRules(
        min_words=5, max_repeated_percent=100, prior_weight=0.001, trusted_share=0.75
    )
    raw = [
        " ".join(random_words(seed, 4 + seed, vocabulary=4 + seed % 4))
        for seed in range(30)
    ]
    trusted = raw[:9]
    raw_counts, trusted_counts = (
        Counter(gram for text in texts for gram in grams(text))
        for texts in (raw, trusted)
    )
    prior = rules.prior_weight * rules.n_buckets

    def score(text: str, target_counts: Counter) -> float:
        gram_stats = [
            (
                (raw_counts[gram] + 1) / (raw_counts.total() + rules.n_buckets),
                target_counts[gram],
            )
            for gram in grams(text)
        ]
        return fmean(
            math.log((n + prior * p_raw) / (target_counts.total() + prior) / p_raw)
            for p_raw, n in gram_stats
        )

    docs = table(DOCS_SCHEMA, list(enumerate(raw)))
    model = fit_quality(docs, docs.filter("doc_id < 9"), rules)
    results = evaluate_quality(docs, model).orderBy("doc_id").collect()
    assert [row.log_ratio for row in results] == pytest.approx(
        [score(text, trusted_counts) for text in raw]
    )
    # The first trusted text is too short; six of the other eight must pass.
    sixth_highest_score = sorted(
        score(text, trusted_counts - Counter(grams(text))) for text in trusted[1:]
    )[-6]
    assert 0 <= sixth_highest_score - model.threshold < THRESHOLD_STEP
    assert [row.kept for row in results] == [
        row.doc_id > 0 and row.log_ratio >= model.threshold for row in results
    ]


def test_model_drops_junk_and_keeps_unlabelled_clean_text_regardless_of_partitioning(
    spark, table, output
):
    rng = random.Random(0)
    clean = [
        (seed, " ".join(random_words(seed, 200, vocabulary=300))) for seed in range(400)
    ]
    # This synthetic junk passes the length and repetition rules, so only the model can reject it.
    junk = [
        (1000 + i, " ".join(f"$${rng.randrange(999)}" for _ in range(200)))
        for i in range(40)
    ]
    docs = table(DOCS_SCHEMA, clean + junk)
    model = fit_quality(docs, docs.filter("doc_id < 200"))
    assert (
        fit_quality(docs.repartition(7), docs.filter("doc_id < 200").repartition(2))
        == model
    )
    model.save(Folder(spark, output))
    scored_df = evaluate_quality(docs, QualityModel.load(Folder(spark, output)))
    kept_ids = {row.doc_id for row in scored_df.filter("kept").collect()}
    assert max(kept_ids) < 1000 and len(kept_ids & set(range(200, 400))) >= 190
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_score_threshold_is_inclusive(table):
    model = QualityModel(QualityRules(min_words=1, n_buckets=1), [0.25], 0.25)
    assert evaluate_quality(table(DOCS_SCHEMA, [(1, "word")]), model).first().kept


def test_empty_input_returns_no_rows(table):
    docs = table(DOCS_SCHEMA, [])
    assert evaluate_quality(docs, fit_quality(docs, docs)).count() == 0


def test_quality_job_matches_reference_metrics_and_labels(spark, chain, given):
    rows = {row.doc_id: row for row in jobs.quality_verdicts(spark, chain).collect()}
    expected = {
        doc_id: compute_reference_metrics(text)
        for doc_id, text in given("documents", "doc_id", "text")
    }
    assert {doc_id: tuple(row[1:7]) for doc_id, row in rows.items()} == expected
    assert not any(row.kept and row.base_failed for row in rows.values())
    labelled = [
        (rows[doc_id], quality)
        for doc_id, quality in given("labels", "doc_id", "quality")
    ]
    label_matches = [
        row.kept == quality for row, quality in labelled if not row.base_failed
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)


@pytest.mark.parametrize("max_slots", [bloom.MAX_SLOTS, 1])
def test_semi_join_is_exact_even_with_saturated_bloom_filter(
    cluttered, table, monkeypatch, max_slots
):
    monkeypatch.setattr(bloom, "MAX_SLOTS", max_slots)
    docs = cluttered([(doc_id, "text") for doc_id in [*range(900), 3, None]])
    ids_df = table(
        "doc_id int", [(doc_id,) for doc_id in [*range(0, 1200, 3), 3, None]]
    )
    assert sorted(
        row.doc_id for row in bloom.semi_join_by_ids(docs, ids_df).collect()
    ) == sorted([*range(0, 900, 3), 3])
    assert bloom.semi_join_by_ids(docs, ids_df.limit(0)).isEmpty()
