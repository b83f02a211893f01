"""Helpers for building small document tables in tests. All text is synthetic."""

import random
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimstar.sqltext import load_sql

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "_doc",
    "_found",
    "_hash",
    "_cell",
    "bucket",
    "count",
    "line",
    "size",
    "a.b",
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, adding a null source and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    docs = spark.createDataFrame(table).withColumn("source", lit(None).cast("string"))
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS}).coalesce(
        3
    )


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns sorted by ``doc_id``, asserting that ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    rows.sort(
        key=lambda row: (
            row["doc_id"] is None,
            row["doc_id"],
            repr([row[name] for name in columns]),
        )
    )
    return [tuple(row[name] for name in columns) for row in rows]


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, symbols: Iterable, n_edits: int, alphabet: Iterable
) -> list:
    """Apply random insertions, substitutions and deletions."""
    symbols, alphabet = list(symbols), list(alphabet)
    for _ in range(n_edits):
        pos = rng.randrange(len(symbols) + 1)
        edit_type = rng.randrange(3)
        symbols[pos : pos + (edit_type > 0)] = rng.choices(alphabet, k=edit_type < 2)
    return symbols


def run_reference_sql(source_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'")
        return db.sql(load_sql(query_name)).to_arrow_table()
