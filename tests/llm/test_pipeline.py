from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelcast.llm.storage import materialize
from panelcast.llm.tokens import read_tokenizer_json
from tests.llm.corpus import apply_random_edits, random_words

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_QUESTION = " ".join(random_words(1000, 30))
CLEAN_DOCS = {doc_id: " ".join(random_words(doc_id, 200)) for doc_id in range(100)}
# The toxic term and the credential below are synthetic test data.
TOXIC_DOCS = {
    doc_id: " ".join([*random_words(doc_id, 200), "grobnik"])
    for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0].upper(),
    201: " ".join(apply_random_edits(CLEAN_DOCS[1].split(), 2, 0)),
    202: f"{' '.join(random_words(202, 99))} {BENCHMARK_QUESTION}",
    203: "call with token=made-up-for-tests now",
    # This near-duplicate is retained because its toxic original is dropped before deduplication.
    204: TOXIC_DOCS[129].removesuffix(" grobnik"),
    205: None,
    206: "",
    207: " ".join(random_words(207, 60_000)),
}


@pytest.fixture
def folder(cluttered, tmp_path: Path):
    def write_tables(texts: list[tuple]) -> str:
        rows = [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in texts
        ]
        labels = (
            [(doc_id, None, int(doc_id in TOXIC_DOCS)) for doc_id in range(125)]
            if texts
            else []
        )
        cluttered(rows, DOCUMENT_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        cluttered(labels, "doc_id bigint, quality int, toxic int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        cluttered(
            [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
        ).write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    data_dir = folder([*texts.items(), (2, CLEAN_DOCS[2]), (None, "no id")])
    input_df = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = {*texts, None}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(TOXIC_DOCS), {200, 201, None}, {202}, set()]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir), name),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    token_ids = {doc_id: [] for doc_id in remaining_ids}
    for piece in corpus_pipeline.pack(spark, docs, data_dir).orderBy("start").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    expected = {doc_id: texts[doc_id] or "" for doc_id in remaining_ids} | {
        203: "call with token=[REDACTED] now"
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    } == expected


def test_end_to_end_run_packs_only_documents_that_pass_every_stage(spark, folder):
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    data_dir = folder(list(texts.items()))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert [
        marker.parent.name.split("-")[0]
        for marker in set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers
    ] == ["packing"]
    assert spark.read.parquet(f"{data_dir}/documents.parquet").count() == len(texts)
    assert {piece.doc_id for piece in pieces} == texts.keys() - TOXIC_DOCS.keys() - {
        200,
        201,
        202,
    }
    assert sum(piece.length for piece in pieces) == sum(
        {piece.doc_id: piece.doc_tokens for piece in pieces}.values()
    )


def test_empty_input_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).collect() == []
