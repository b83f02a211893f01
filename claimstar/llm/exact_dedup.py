"""Exact text deduplication using Grace hash partitioning.

Records are spilled to shared storage and hash-partitioned into buckets. Buckets that fit in memory are
deduplicated with a hash table that compares full contents. Oversized buckets are spilled and recursively
repartitioned with a new hash seed until they fit. Duplicates are pre-aggregated before every spill, so even
a heavily skewed text that makes up a third of the corpus reduces to a single record.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod, xxhash64

from claimstar.llm.frames import Corpus, get_shuffle_partitions, spill
from claimstar.operators.combine import splittable_join

# Per-record memory overhead in a hash table, excluding the content.
_RECORD_BYTES = 256
# Number of records from an oversized bucket to merge at a time.
_MERGE_FAN_IN = 1024

_SPILL_SCHEMA = pa.schema(
    dict.fromkeys(["doc", "leader", "last", "keep_id", "copies", "digest"], pa.int64())
    | {"content": pa.binary()}
)
_SPILL_DDL = "doc long, leader long, last long, keep_id long, copies long, digest long, content binary"
_RESOLVED_SCHEMA = pa.schema(
    dict.fromkeys(["doc", "last", "keep_id", "copies"], pa.int64())
    | {"sha256": pa.string()}
)
_RESOLVED_DDL = "doc long, last long, keep_id long, copies long, sha256 string"


def find_exact_duplicates(docs: DataFrame, table_bytes: int = 16 << 20) -> DataFrame:
    """Group documents with identical text after ASCII lowercasing, and mark the last of each group as kept.

    Adds ``keep_id`` (the group's maximum ``doc_id``), ``group_size``, ``kept`` and the ``text_sha256`` of the
    lowercased text. Each hash table holds up to ``table_bytes``, plus one additional text of any length.

    Null text is treated as empty. Exactly one row per group is kept, even among fully duplicate rows. A row
    with a null ID is kept only if all IDs in its group are null. Empty input produces empty output.
    """
    corpus = Corpus.of(docs, nulls_first=True)
    records = corpus.texts().selectExpr(
        "doc",
        "doc AS last",
        "doc_id AS keep_id",
        "1L AS copies",
        "binary(text) AS content",
    )
    groups = _resolve_duplicates(records, table_bytes, depth=0).withColumn(
        "kept", expr("doc = last")
    )
    return corpus.annotate(
        groups,
        lambda group: {
            "keep_id": group["keep_id"],
            "group_size": group["copies"],
            "kept": group["kept"],
            "text_sha256": group["sha256"],
        },
    )


@dataclass
class Group:
    """An aggregate of records with identical content. ``doc`` is the first document key seen, ``last`` the maximum."""

    doc: int
    last: int
    keep_id: int | None
    copies: int
    digest: int
    content: bytes


class ContentHashTable:
    """An open-addressing hash table with linear probing, for up to ``capacity`` distinct contents."""

    def __init__(self, capacity: int):
        self._slots: list[Group | None] = [None] * (2 * capacity + 1)
        self.groups: list[Group] = []
        self.size = 0

    def add(self, record: Group, may_grow: bool = True) -> Group | None:
        """Upsert a record and return its group, or None if its content is new and ``may_grow`` is false.

        Full contents are compared, so hash collisions never cause a merge.
        """
        slot = record.digest % len(self._slots)
        while (group := self._slots[slot]) is not None:
            if group.digest == record.digest and group.content == record.content:
                group.copies += record.copies
                if record.last > group.last:
                    group.last, group.keep_id = record.last, record.keep_id
                return group
            slot = (slot + 1) % len(self._slots)
        if not may_grow:
            return None
        self._slots[slot] = record
        self.groups.append(record)
        self.size += len(record.content) + _RECORD_BYTES
        return record


def _resolve_duplicates(records: DataFrame, table_bytes: int, depth: int) -> DataFrame:
    """Return each record's ``doc`` with the ``last``, ``keep_id``, ``copies`` and ``sha256`` of its duplicate group."""

    def merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one representative per distinct content in each hash table; duplicates only reference it as ``leader``."""
        capacity = table_bytes // _RECORD_BYTES + 1
        table = ContentHashTable(capacity)
        for batch in batches:
            duplicate_refs = []
            for record in _iter_records(batch, depth):
                group = table.add(record, may_grow=table.size < table_bytes)
                if group is None:
                    yield _build_representative_batch(table)
                    table = ContentHashTable(capacity)
                    table.add(record)
                elif group is not record:
                    duplicate_refs.append({"doc": record.doc, "leader": group.doc})
            yield pa.RecordBatch.from_pylist(duplicate_refs, _SPILL_SCHEMA)
        yield _build_representative_batch(table)

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        table = ContentHashTable(bucket.num_rows)
        doc_groups = [
            (record.doc, table.add(record)) for record in _iter_records(bucket, depth)
        ]
        sha256_by_group = {
            group.doc: hashlib.sha256(group.content).hexdigest()
            for group in table.groups
        }
        rows = [
            vars(group) | {"doc": doc, "sha256": sha256_by_group[group.doc]}
            for doc, group in doc_groups
        ]
        return pa.Table.from_pylist(rows, _RESOLVED_SCHEMA)

    merged = records.mapInArrow(merge_duplicates, _SPILL_DDL)
    spilled = spill(
        merged.withColumn("size", length("content").cast("long") + _RECORD_BYTES),
        "records",
    )
    total_bytes = spilled.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(2 * total_bytes / table_bytes), 4 * get_shuffle_partitions(records)
    )
    representatives = spilled.where("size IS NOT NULL").withColumn(
        "bucket", pmod(xxhash64("digest"), lit(num_buckets))
    )
    bucket_stats = representatives.groupBy("bucket").agg(
        expr("sum(size) - max(size) AS load"), expr("count(*) AS records")
    )
    oversized_buckets = bucket_stats.where(col("load") > table_bytes)

    if oversized_buckets.count() == 0:
        resolved = representatives.groupBy("bucket").applyInArrow(
            resolve_bucket, _RESOLVED_DDL
        )
    else:
        small_bucket_records = splittable_join(
            representatives, oversized_buckets, ["bucket"], "left_anti"
        )
        salt = expr(f"pmod(xxhash64(doc, {depth}), ceil(records / {_MERGE_FAN_IN}))")
        overflow_records = splittable_join(
            representatives, oversized_buckets, ["bucket"]
        ).repartition("bucket", salt)
        resolved = small_bucket_records.groupBy("bucket").applyInArrow(
            resolve_bucket, _RESOLVED_DDL
        )
        resolved = resolved.unionByName(
            _resolve_duplicates(
                overflow_records.sortWithinPartitions("digest"), table_bytes, depth + 1
            )
        )
    resolved = resolved.withColumnRenamed("doc", "leader")
    return splittable_join(spilled.select("doc", "leader"), resolved, ["leader"]).drop(
        "leader"
    )


def _iter_records(rows: pa.RecordBatch | pa.Table, depth: int) -> Iterator[Group]:
    metadata_cols = (
        rows[name].to_pylist() for name in ("doc", "last", "keep_id", "copies")
    )
    for content, *fields in zip(rows["content"], *metadata_cols, strict=True):
        normalized = content.as_py().lower()
        yield Group(
            *fields, xxhash.xxh3_64_intdigest(normalized, seed=depth) >> 1, normalized
        )


def _build_representative_batch(table: ContentHashTable) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [vars(group) | {"leader": group.doc} for group in table.groups], _SPILL_SCHEMA
    )
