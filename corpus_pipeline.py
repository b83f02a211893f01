"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last returns the retained documents with only ``DOCUMENT_COLUMNS``.
Documents with null or blank text pass every filter, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimstar.llm.decontamination import find_contamination
from claimstar.llm.frames import spill
from claimstar.llm.jobs import read_table, train_toxicity_chain
from claimstar.llm.line_dedup import dedup_lines
from claimstar.llm.minhash import find_near_duplicates
from claimstar.llm.packing import pack_documents
from claimstar.llm.toxicity import score_toxicity

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents and drop toxic ones. Duplicate rows get the same result."""
    chain = train_toxicity_chain(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return score_toxicity(docs, chain).where("NOT toxic").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines. Drop documents that lose every line, e.g. duplicate rows."""
    deduped_df = dedup_lines(docs).where("n_lines = 0 OR n_lines > n_exact + n_near")
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group (Jaccard similarity of at least 80% on five-word shingles)."""
    return (
        find_near_duplicates(docs, shingle_words=5, percent=80)
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicate rows get the same result."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the bin and offset of each chunk."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir), name)
    return docs
