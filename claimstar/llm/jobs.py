"""Jobs that run the text operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from claimstar.llm.decontamination import find_contamination
from claimstar.llm.exact_dedup import find_exact_duplicates
from claimstar.llm.frames import spill
from claimstar.llm.html_extraction import (
    extract_main_text,
    load_labelled_pages,
    train_block_tree,
)
from claimstar.llm.line_dedup import dedup_lines
from claimstar.llm.minhash import find_near_duplicates
from claimstar.llm.packing import pack_documents
from claimstar.llm.secret_scan import ENTROPY, SECRET_PATTERNS, scan_secrets
from claimstar.llm.sharding import assign_shards
from claimstar.llm.suffix_dedup import remove_repeated_passages
from claimstar.llm.toxicity import ClassifierChain, score_toxicity, train_chain


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def train_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on two targets: low quality first, then toxicity."""
    targets = labels.selectExpr("doc_id", "1 - quality AS low_quality", "toxic")
    return train_chain(docs, targets, ["low_quality", "toxic"])


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and list the secrets in each document, with a hash of the spans that match a known pattern."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != ENTROPY)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(ENTROPY),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 100-byte passages and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeated_passages(
        read_table(spark, source_dir, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document without the lines that are within two edits of an earlier line.

    One edit is allowed if both lines are under 24 characters, and none if both are under 12.
    """
    deduplicated = dedup_lines(read_table(spark, source_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_exact", "n_near")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        read_table(spark, source_dir, "pages"),
        train_block_tree(load_labelled_pages(spark)),
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the toxicity probability of every document."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_chain(docs, read_table(spark, source_dir, "labels"))
    )
    return scored.selectExpr(
        "doc_id",
        "toxic",
        "scores.toxic AS toxic_score",
        "scores.low_quality AS low_quality_score",
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, and return each record's size and checksum.

    A record is an 8-byte id plus the text. ``grown_shard`` (a key's shard after another shard is added) is
    null, because assignment depends on balancing rather than on the key alone.
    """
    records = read_table(spark, source_dir, "documents").selectExpr(
        "doc_id",
        "8L + coalesce(octet_length(text), 0) AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    sharded = assign_shards(
        spill(records, "records"), shards=24, ties=["size", "text_crc32"]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, with no duplicate source or text within a sequence."""
    return pack_documents(read_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles, and keep the first of each group."""
    grouped = find_near_duplicates(
        read_table(spark, source_dir, "documents"), shingle_words=3, percent=85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and keep the last of each group."""
    grouped = find_exact_duplicates(read_table(spark, source_dir, "documents"))
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the minimum edit distance among the matches."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "array_distinct(matches.item_id) AS item_ids",
        "array_min(matches.edits) AS least_edits",
    )
