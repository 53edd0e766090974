"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, drop documents that overlap the benchmark, redact
credentials, and tokenise and pack the remainder. Each stage's output is materialised as Parquet in shared storage and
read back by the next stage, so losing an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.jaccard_join import drop_near_duplicates
from panelcast.llm.jobs import (
    read_table,
    fit_toxicity_on_train_split,
    with_id_checksums,
)
from panelcast.llm.packing import pack_documents
from panelcast.llm.secret_scan import redact_secrets
from panelcast.llm.storage import SHUFFLE_CLEANUP, Scratch, materialize
from panelcast.llm.toxicity import drop_toxic
from panelcast.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are scored on the bias term alone, and long texts are not truncated. Duplicate rows are kept or
    dropped together, and other columns pass through. Nothing is dropped if there are no labels or documents.
    """
    return drop_toxic(docs, fit_toxicity_on_train_split(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are kept; null ids are dropped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in ``sf_dir``.

    Null and empty texts are kept, and long texts are scanned in full. Duplicate rows are kept or dropped together, and
    other columns pass through. Nothing is dropped if the benchmark is empty.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for redacted texts. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its sequence position and token ids.

    A null or empty text becomes a single EOS token, and long texts are split into chunks. Duplicate rows are packed
    separately. Other columns and rows with a null id are dropped. Empty input produces empty output.
    """
    return with_id_checksums(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    A null text is treated as empty and becomes a single EOS token. Extra columns and nulls in other columns pass
    through the first four stages unchanged. Long texts are not truncated, repeated rows are deduplicated, and empty
    input produces empty output.

    Once a stage's output is written, its intermediate tables and the previous stage's output are released, so only the
    packed chunks remain in shared storage. An enclosing ``Scratch`` cleans up those and anything left by a failed run.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_scratch = Scratch(spark)
    for name, stage in STAGES:
        previous_scratch = output_scratch
        output_scratch = Scratch(spark)
        with Scratch(spark):
            docs = output_scratch.store(stage(spark, docs, sf_dir), name)
        previous_scratch.release()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    session = build_session("corpus pipeline", {SHUFFLE_CLEANUP: "true"})
    with Scratch(session):
        run(session, arguments.tables).write.parquet(arguments.output)
