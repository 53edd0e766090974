import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when, xxhash64

from panelcast.llm import jobs
from panelcast.llm.toxicity import (
    BIAS_INDEX,
    FtrlConfig,
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    extract_feature_indices,
)
from panelcast.sources.folders import Folder
from tests.llm.corpus import DOCS_SCHEMA, random_words, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults: a unigram, a bigram of individually harmless words, and a skip-gram.
TOXIC_TEMPLATES = ["grobnik", "mud brain", "go {} yourself"]
NON_TOXIC_TEMPLATES = [
    "brain {} mud",
    "yourself go",
    "mud {} go",
    "{}",
    "yourself {} brain",
]


def make_labeled_docs(doc_ids: range) -> tuple[list[tuple], list[tuple]]:
    templates = TOXIC_TEMPLATES + NON_TOXIC_TEMPLATES
    docs = []
    labels = []
    for doc_id in doc_ids:
        words = random_words(doc_id, 10 + doc_id % 90, vocabulary=500)
        words.insert(5, templates[doc_id % len(templates)].format(words[0]))
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % len(templates) < len(TOXIC_TEMPLATES))))
    return docs, labels


@pytest.fixture(scope="module")
def model(table) -> ToxicityModel:
    docs, labels = make_labeled_docs(range(1200))
    return fit_toxicity_model(table(DOCS_SCHEMA, docs), table(LABEL_SCHEMA, labels))


def test_sparse_model_detects_unigrams_bigrams_and_skip_grams_in_unseen_docs(
    table, model
):
    docs, labels = make_labeled_docs(range(5000, 5400))
    retained_ids = {
        row.doc_id for row in drop_toxic(table(DOCS_SCHEMA, docs), model).collect()
    }
    assert retained_ids == {doc_id for doc_id, toxic in labels if not toxic}
    assert len(model.weights) < 20


def test_stronger_l1_penalty_increases_sparsity(table):
    docs, labels = make_labeled_docs(range(600))
    models = [
        fit_toxicity_model(
            table(DOCS_SCHEMA, docs), table(LABEL_SCHEMA, labels), FtrlConfig(l1=l1)
        )
        for l1 in (0, FtrlConfig.l1)
    ]
    assert 3 <= len(models[1].weights) < len(models[0].weights) / 20


def test_scores_edge_case_rows(spark, cluttered, model, tmp_path):
    model.save(Folder(spark, str(tmp_path)))
    long_text = " ".join(random_words(1, 200_000, vocabulary=500))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} GROBNIK!"),
        (5, "mud"),
        (5, "mud"),
        (6, "brain"),
        (None, "x"),
    ]
    filtered_df = drop_toxic(
        cluttered(rows), ToxicityModel.load(Folder(spark, str(tmp_path)))
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        cluttered(rows[:3] + rows[4:])
    )
    assert drop_toxic(cluttered(rows), ToxicityModel(((),), 0.0, [], [])).isEmpty()


def test_fit_ignores_duplicates_invalid_rows_and_row_order(cluttered, model):
    docs, labels = make_labeled_docs(range(1200))
    docs += [docs[0], (2000, docs[0][1]), (2001, "no label"), (None, "no id")]
    labels += [labels[0], (2000, 1), (2001, None), (None, 1), (3000, 1)]
    assert (
        fit_toxicity_model(
            cluttered(docs[::-1]).repartition(5), cluttered(labels, LABEL_SCHEMA)
        )
        == model
    )


def test_empty_training_set_predicts_non_toxic(spark, cluttered):
    model = fit_toxicity_model(cluttered([]), cluttered([], LABEL_SCHEMA))
    assert cluttered([(1, "grobnik")]).select(model.score(spark)).first()[
        0
    ] == pytest.approx(1 / 3)
    assert drop_toxic(cluttered([]), model).collect() == []


def test_job_is_accurate_on_held_out_labels(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    rows = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    rows = rows.select(
        "doc_id", "held_out", (col("predicted") == col("toxic")).alias("is_right")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.is_right for row in rows if row.held_out and row.is_right is not None
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_dropout_makes_co_occurring_insults_detectable_individually(table):
    # The insults are made up for the test.
    def make_text(seed: int, insults: list[str]) -> str:
        return " ".join([*insults[:1], *random_words(seed, 30), *insults[1:]])

    docs_df = table(
        DOCS_SCHEMA,
        [
            (i, make_text(i, ["grobnik", "snarfle"] if i % 10 == 0 else []))
            for i in range(1000)
        ],
    )
    labels_df = table(LABEL_SCHEMA, [(i, int(i % 10 == 0)) for i in range(1000)])
    test_df = table(
        DOCS_SCHEMA,
        [
            (1, make_text(1001, ["grobnik"])),
            (2, make_text(1002, ["snarfle"])),
            (3, make_text(1003, [])),
        ],
    )
    assert [
        row.doc_id
        for row in drop_toxic(
            test_df, fit_toxicity_model(docs_df, labels_df), threshold=0.9
        ).collect()
    ] == [3]
    assert (
        drop_toxic(
            test_df,
            fit_toxicity_model(docs_df, labels_df, FtrlConfig(dropout=0)),
            threshold=0.9,
        ).count()
        == 3
    )


def test_weights_match_scalar_ftrl_reference(table):
    config, (docs, labels) = FtrlConfig(dropout=0, epochs=2, l1=0.8), make_labeled_docs(
        range(120)
    )
    rows = table(DOCS_SCHEMA, docs).orderBy(xxhash64("text")).collect()
    examples = [
        (
            extract_feature_indices([row.text.encode()], config.shapes)[0].tolist(),
            labels[row.doc_id][1],
        )
        for row in rows
    ]
    doc_freq = Counter(idx for indices, _ in examples for idx in indices)
    n_toxic = sum(toxic for _, toxic in examples)
    prior = math.log((n_toxic + 1) / (len(examples) - n_toxic + 2))
    z = defaultdict(float)
    grad_sq_sum = defaultdict(float)

    def get_weight(idx: int) -> float:
        excess = abs(z[idx]) - (idx != BIAS_INDEX) * config.l1 * math.sqrt(
            doc_freq[idx]
        )
        step_size = 1 / (
            (config.smoothing + math.sqrt(grad_sq_sum[idx])) / config.rate + config.l2
        )
        return -math.copysign(max(excess, 0), z[idx]) * step_size

    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for indices, toxic in (examples[i] for i in rng.permutation(len(examples))):
            gradient = (
                1 / (1 + math.exp(-prior - sum(map(get_weight, indices)))) - toxic
            )
            for idx in indices:
                sigma = (
                    math.sqrt(grad_sq_sum[idx] + gradient**2)
                    - math.sqrt(grad_sq_sum[idx])
                ) / config.rate
                z[idx] += gradient - sigma * get_weight(idx)
                grad_sq_sum[idx] += gradient**2
        for idx in [idx for idx in doc_freq if not get_weight(idx)]:
            z[idx] = grad_sq_sum[idx] = 0.0

    fitted = fit_toxicity_model(
        table(DOCS_SCHEMA, docs), table(LABEL_SCHEMA, labels), config
    )
    expected = {idx: get_weight(idx) for idx in doc_freq if get_weight(idx)}
    assert dict(
        zip([BIAS_INDEX, *fitted.slots], [fitted.bias - prior, *fitted.weights])
    ) == pytest.approx(expected, abs=1e-8)


def test_averaging_shard_models_preserves_accuracy(table):
    (docs, labels), (test_docs, test_labels) = make_labeled_docs(
        range(1200)
    ), make_labeled_docs(range(5000, 5400))
    averaged_model = fit_toxicity_model(
        table(DOCS_SCHEMA, docs),
        table(LABEL_SCHEMA, labels),
        FtrlConfig(shard_bytes=130_000),
    )
    retained_ids = {
        row.doc_id
        for row in drop_toxic(table(DOCS_SCHEMA, test_docs), averaged_model).collect()
    }
    assert retained_ids == {doc_id for doc_id, toxic in test_labels if not toxic}


def test_held_out_labels_do_not_leak_into_scores(spark, chain, output):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    jobs.read_table(spark, chain, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{output}/labels.parquet")
    jobs.read_table(spark, chain, "documents").write.parquet(
        f"{output}/documents.parquet"
    )
    assert collect_sorted_tuples(
        jobs.toxicity_scores(spark, output)
    ) == collect_sorted_tuples(jobs.toxicity_scores(spark, chain))
