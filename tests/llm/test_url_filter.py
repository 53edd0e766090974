import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from panelcast.llm import jobs
from panelcast.llm.url_filter import (
    UrlRule,
    UrlModel,
    UrlTrainingConfig,
    fit_url_model,
    classify_urls,
    label_urls_by_rules,
)
from panelcast.sources.folders import Folder
from tests.llm.corpus import collect_sorted_tuples

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"
ZERO_WEIGHT_MODEL = UrlModel((3,), 0.0, [0.0] * 8)


def make_labeled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labeled URLs on reserved domains. Blocked URLs contain a spam keyword in the host or path."""
    rng, urls = random.Random(seed), []
    for i in range(count):
        host, path = rng.choices(
            ["library", "garden", "recipes", "weather", "museum"], k=2
        )
        if i % 4 == 0:
            host = rng.choice(["casino", "freebets", "pills"])
        elif i % 4 == 1:
            path = rng.choice(["jackpot", "click-here"])
        urls.append(
            (
                f"https://{rng.randbytes(3).hex()}{host}.example/{path}/{rng.randrange(9999)}",
                i % 4 < 2,
            )
        )
    return urls


def test_model_generalizes_to_unseen_urls(spark, table, cluttered, tmp_path):
    model = fit_url_model(
        cluttered(
            [*make_labeled_urls(1, 200), (None, True), ("http://a.example/", None)],
            LABELLED,
        )
    )
    model.save(Folder(spark, str(tmp_path)))
    test_urls = make_labeled_urls(2, 300)
    pages_df = table(
        PAGES, [(page_id, url) for page_id, (url, _) in enumerate(test_urls)]
    )
    predictions = classify_urls(
        pages_df, UrlModel.load(Folder(spark, str(tmp_path)))
    ).collect()
    assert sum(
        (row.verdict == "block") == test_urls[row.page_id][1] for row in predictions
    ) >= 0.97 * len(test_urls)


def test_rule_matching_and_edge_case_urls(cluttered):
    long_path = "/en/" + "é" * 200_000
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://x.www.example.com/en/",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://www.x.example.com/en/",
            "www.x.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("https://example.net:80/fr/", "example.net:80", "/fr/", None, "allow"),
        (
            "a\n://É.NET/fr/\nhttp://com/",
            "É.net",
            "/fr/\nhttp://com/",
            "net/fr/",
            "block",
        ),
        (
            f"://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, "", "example.com/en/")),
    ]
    page_ids = [*range(len(cases) - 3), 50, 50, None]
    classified_df = classify_urls(
        cluttered(
            [(page_id, case[0]) for page_id, case in zip(page_ids, cases)], PAGES
        ),
        ZERO_WEIGHT_MODEL,
        jobs.DEFAULT_URL_RULES,
    )
    assert collect_sorted_tuples(classified_df) == [
        (page_id, *case[1:], 0.5) for page_id, case in zip(page_ids, cases)
    ]


@pytest.mark.parametrize("verdicts", [("allow", "block"), ("block", "allow")])
def test_first_rule_takes_precedence_on_tie(table, verdicts):
    rules = [UrlRule(verdict, "example") for verdict in verdicts]
    assert (
        classify_urls(table(PAGES, [(1, "http://example/")]), ZERO_WEIGHT_MODEL, rules)
        .first()
        .verdict
        == verdicts[0]
    )


def test_job_plan_has_no_python_udfs_or_shuffles(spark, chain, given):
    classified_df = jobs.url_verdicts(spark, chain)
    assert not re.search(
        "Python|Arrow|Exchange",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert classified_df.count() == len(given("pages", "page_id"))


def test_model_trained_on_rule_labels_agrees_with_rules(spark, chain):
    pages_df = jobs.read_table(spark, chain, "pages")
    classified_df = classify_urls(
        pages_df,
        fit_url_model(label_urls_by_rules(pages_df, jobs.DEFAULT_URL_RULES)),
        jobs.DEFAULT_URL_RULES,
    )
    matches_verdict = (col("block_probability") > 0.5) == (col("verdict") == "block")
    assert (
        classified_df.filter("rule is not null")
        .agg(avg(matches_verdict.cast("int")))
        .first()[0]
        > 0.9
    )


def test_job_falls_back_to_seed_labels_when_label_table_is_missing(
    spark, table, output
):
    urls = [
        "https://lucky-casino.test/bonus",
        "https://city.test/library/opening-hours",
    ]
    table(PAGES, list(enumerate(urls))).write.parquet(f"{output}/pages.parquet")
    assert [
        row[4] for row in collect_sorted_tuples(jobs.url_verdicts(spark, output))
    ] == ["block", "allow"]
    table(LABELLED, list(zip(urls, [False, True]))).write.parquet(
        f"{output}/url_labels.parquet"
    )
    assert [
        row[4] for row in collect_sorted_tuples(jobs.url_verdicts(spark, output))
    ] == ["allow", "block"]


def test_fit_matches_reference_logistic_regression_on_unhashed_ngrams(table):
    examples = [
        ("bet.x", "/win", True),
        ("bets.y", "/", True),
        ("lib.x", "/win", False),
        ("lib.y", "", False),
    ]
    config = UrlTrainingConfig(steps=5)
    ngram_counts = [
        Counter(
            (part, f"^{text}$"[start : start + length])
            for part, text in enumerate(example[:2])
            for length in config.gram_lengths
            for start in range(len(text) + 3 - length)
        )
        for example in examples
    ]
    vocabulary = sorted(set().union(*ngram_counts))
    features = np.array(
        [
            [1, *(counts[ngram] / counts.total() ** 0.5 for ngram in vocabulary)]
            for counts in ngram_counts
        ]
    )
    weights = np.zeros(len(vocabulary) + 1)
    grad_sq_sum = 1e-8
    for _ in range(config.steps):
        errors = 1 / (1 + np.exp(-features @ weights)) - [
            blocked for _, _, blocked in examples
        ]
        gradient = features.T @ errors / len(examples) + config.l2 * weights
        grad_sq_sum += gradient**2
        weights -= config.rate * gradient / np.sqrt(grad_sq_sum)

    urls = [(f"http://{host}{path}", blocked) for host, path, blocked in examples]
    pages_df = table(PAGES, [(page_id, url) for page_id, (url, _) in enumerate(urls)])
    classified_df = classify_urls(
        pages_df, fit_url_model(table(LABELLED, urls), config)
    )
    assert [row[-1] for row in collect_sorted_tuples(classified_df)] == pytest.approx(
        1 / (1 + np.exp(-features @ weights)), abs=1e-4
    )


def test_empty_tables(cluttered):
    model = fit_url_model(cluttered([], LABELLED))
    assert not any([model.bias, *model.weights])
    assert classify_urls(cluttered([], PAGES), model).collect() == []
