"""Jobs that run each corpus operator with its production settings on the full tables in a folder.

Most jobs return one report row per input row, with digests in place of output texts or files. The input tables are
``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    substr,
    substring_index,
    transform,
)

from panelcast.llm.archive_reader import read_index, read_records
from panelcast.llm.archive_writer import RECORD_ID_PREFIX, write_archives
from panelcast.llm.bloom import semi_join_by_ids
from panelcast.llm.cross_entropy import cross_entropy_difference
from panelcast.llm.decontamination import find_contamination
from panelcast.llm.embedding_dedup import embedding_duplicates
from panelcast.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    evaluate_standard_filters,
)
from panelcast.llm.jaccard_join import near_duplicate_groups
from panelcast.llm.lexical_search import build_index, search
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality_rules import QUALITY_METRICS, fit_quality, evaluate_quality
from panelcast.llm.secret_scan import SECRET_RULES, find_secrets
from panelcast.llm.storage import scratch_path, materialize
from panelcast.llm.substring_dedup import remove_repeated_passages
from panelcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from panelcast.llm.url_filter import UrlRule, fit_url_model, classify_urls
from panelcast.llm.url_labels import generate_seed_labels
from panelcast.sources.folders import Folder

DEFAULT_URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets found in each document.

    Includes counts by kind and a digest of the high-confidence findings, plus all findings as ``kind:start:end``.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    high_confidence_kinds = [rule.name for rule in SECRET_RULES if not rule.needs]
    return find_secrets(read_table(spark, folder, "documents"), with_keys=True).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_findings(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, regardless of label."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"))


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    return with_id_checksums(
        pack_documents(read_table(spark, folder, "documents"))
    ).drop("ids")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL with ``DEFAULT_URL_RULES``, falling back to a model trained on labelled URLs.

    Trains on the folder's ``url_labels`` (url, blocked) table, or on the seed labels if that table is missing.
    """
    has_labels = Folder(spark, folder).has("url_labels.parquet")
    labels = (
        read_table(spark, folder, "url_labels")
        if has_labels
        else generate_seed_labels(spark)
    )
    return classify_urls(
        read_table(spark, folder, "pages"), fit_url_model(labels), DEFAULT_URL_RULES
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference, using documents labelled high quality as the target."""
    high_quality_labels = read_table(spark, folder, "labels").filter(
        col("quality") == 1
    )
    return cross_entropy_difference(
        read_table(spark, folder, "documents"), high_quality_labels
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    docs = read_table(spark, folder, "documents")
    score = fit_toxicity_on_train_split(spark, docs, folder).score(spark)
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: word counts, spans and a digest of matched items."""
    matches = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        array_join(
            transform("spans", lambda span: concat_ws(":", span.start, span.end)), ","
        ).alias("spans"),
    )


def archive_round_trip(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``output`` or a new shared scratch folder, then read back and summarise each record."""

    def parse_page_id(record_id_col: str) -> Column:
        return substr(record_id_col, lit(len(RECORD_ID_PREFIX) + 1)).cast("bigint")

    archives = write_archives(
        read_table(spark, folder, "pages"), output or scratch_path(spark, "archives")
    )
    return read_records(read_index(archives)).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        coalesce(
            sha2("payload", 256), substring_index("payload_digest", ":", -1)
        ).alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and report word counts and a digest of each remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents"), keep_layout=False
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Index all documents and return the top ten BM25 matches for each benchmark item."""
    return search(
        build_index(read_table(spark, folder, "documents")),
        read_table(spark, folder, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and filter decisions, using documents labelled high quality as the trusted set."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    high_quality_labels = read_table(spark, folder, "labels").filter(
        col("quality") == 1
    )
    trusted = materialize(
        semi_join_by_ids(docs, high_quality_labels).select("text"), "trusted"
    )
    evaluated = evaluate_quality(docs, fit_quality(docs, trusted))
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "log_ratio"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what the five standard filters remove under every ordering.

    Includes high-quality and toxic removals. A document is high quality, or toxic, if any of its labels says so.
    """
    label_aggs = (bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(*label_aggs)
    failures = evaluate_standard_filters(read_table(spark, folder, "documents")).join(
        labels, "doc_id", "left"
    )
    losses = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    return audit_filters(failures, STANDARD_FILTERS, losses, n_rows=col("n_rows"))


def fit_toxicity_on_train_split(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using the folder's labels, excluding the 20% held out for testing."""
    return fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    )


def with_id_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
