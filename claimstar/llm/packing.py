"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). A sequence never contains two chunks from the same source or duplicate cluster, so a model
cannot learn to copy from a duplicate earlier in its context.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from claimstar.llm.frames import Corpus, spill
from claimstar.llm.tokens import token_count, token_ids

_CHUNK_COLUMNS = ("doc", "doc_id", "source", "cluster_id", "start", "n_tokens")
_PLACEMENT_DDL = (
    "doc long, doc_id long, source string, cluster_id long, start long, n_tokens long, "
    "bin_id long, offset long, room long"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
    cluster: str | None = None,
) -> DataFrame:
    """Pack documents by token count, including one end-of-document token each.

    ``cluster`` optionally names a column that identifies duplicates, such as the near-duplicate ``component_id``;
    null values never conflict. By default, texts that differ only in case form one cluster. A null text is
    treated as empty, so it takes one token. See :func:`pack_best_fit` for the output schema.
    """
    length = token_count(col("text"), vocabulary) + 1
    return pack_best_fit(
        docs.select("doc_id", "source", _cluster_id(cluster), length.alias("n_tokens")),
        capacity,
    )


def build_token_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
    cluster: str | None = None,
) -> DataFrame:
    """Pack documents as in :func:`pack_documents` and return token sequences ready for a data loader.

    Each row has a ``bin_id``, the unpadded ``tokens``, and the ``doc_ids`` and ``offsets`` of its chunks, which can
    be used to mask attention across chunks. Texts are tokenized once. Duplicate rows and rows with a null id are
    all packed, a null text yields only the end-of-document token, and empty input yields no sequences.
    """
    corpus = Corpus.of(docs, ties=["text", "source"])
    tokens = token_ids(col("text"), vocabulary).alias("tokens")
    encoded = corpus.rows.select(
        col(corpus.key).alias("doc"), "doc_id", "source", _cluster_id(cluster), tokens
    )
    encoded = spill(encoded.withColumn("n_tokens", F.size("tokens")), "tokens")

    placements = pack_best_fit(encoded.withColumn("doc_id", col("doc")), capacity)
    starts = sequence(lit(0), col("n_tokens") - 1, lit(capacity))
    slices = transform(
        starts,
        lambda i: struct(
            i.alias("start"), F.slice("tokens", i + 1, capacity).alias("ids")
        ),
    )
    chunks = encoded.select("doc", "doc_id", inline(slices))
    packed = chunks.join(
        placements.selectExpr("doc_id AS doc", "start", "bin_id", "offset"),
        ["doc", "start"],
    )
    bins = packed.groupBy("bin_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces")
    )
    return bins.selectExpr(
        "bin_id",
        "flatten(pieces.ids) AS tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _cluster_id(cluster: str | None) -> Column:
    if cluster:
        return when(isnotnull(cluster), xxhash64(cluster)).alias("cluster_id")
    return xxhash64(lower(coalesce("text", lit("")))).alias("cluster_id")


def pack_best_fit(items: DataFrame, capacity: int, pool_size: int = 4096) -> DataFrame:
    """Pack items with ``doc_id``, ``source``, an integer ``cluster_id`` and ``n_tokens`` into bins of ``capacity``.

    Returns one row per chunk: ``doc_id``, ``source``, ``cluster_id``, ``start`` (token offset in the
    document), ``n_tokens``, ``bin_id`` and ``offset`` (token offset in the bin).

    Chunks are hash-partitioned into pools of about ``pool_size``, so each pool is a representative sample
    regardless of source or cluster skew. Pools are packed independently, by descending chunk length and then
    by id. Underfilled bins from all pools are then repartitioned and repacked, which never increases the bin
    count. This repeats until they fit in a single pool or the number of pools no longer halves.

    A null source or cluster never conflicts. Duplicate rows and rows with a null id are all packed.
    Items with a zero or null token count produce no chunks, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    items = items.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        "bigint(cluster_id) AS cluster_id",
        "bigint(n_tokens) AS length",
    )
    corpus = Corpus.of(
        spill(items, "lengths").where("length > 0"),
        ties=["source", "cluster_id", "length"],
    )
    chunks = corpus.rows.withColumnRenamed(corpus.key, "doc").selectExpr(
        "*", f"explode(sequence(0, length - 1, {capacity})) AS start"
    )
    num_pools = max(math.ceil(chunks.count() / pool_size), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _assign_bins(
            pool,
            capacity,
            range(pool["pool"][0].as_py(), pool.num_rows * num_pools, num_pools),
        )

    pooled = chunks.selectExpr(
        "*",
        f"least(length - start, {capacity}) AS n_tokens",
        f"pmod(xxhash64(doc, start), {num_pools}) AS pool",
    )
    placements = pooled.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_DDL)
    return _repack(placements, capacity, num_pools, pool_size).drop("doc", "room")


def _repack(
    placements: DataFrame, capacity: int, num_pools: int, pool_size: int
) -> DataFrame:
    """Repack underfilled bins across pools, reusing the existing bin ids."""
    if num_pools == 1:
        return placements

    def repack_pool(pool: pa.Table) -> pa.Table:
        repacked_pool = _assign_bins(
            pool, capacity, sorted(set(pool["bin_id"].to_pylist()))
        )
        return pool.drop_columns("pool") if repacked_pool is None else repacked_pool

    placements = spill(placements, "bins")
    is_underfilled = col("room") > 0
    underfilled = placements.where(is_underfilled)
    new_num_pools = max(math.ceil(underfilled.count() / pool_size), 1)
    pooled = underfilled.selectExpr(
        "*", f"pmod(xxhash64(bin_id), {new_num_pools}) AS pool"
    )
    repacked = pooled.groupBy("pool").applyInArrow(repack_pool, _PLACEMENT_DDL)
    if 2 * new_num_pools <= num_pools:
        repacked = _repack(repacked, capacity, new_num_pools, pool_size)
    return placements.where(~is_underfilled).unionByName(repacked)


def _assign_bins(
    pool: pa.Table, capacity: int, bin_ids: Sequence[int]
) -> pa.Table | None:
    """Add each chunk's ``bin_id``, ``offset`` and ``room`` (bin free space). Return None if ``bin_ids`` runs out."""
    pool = pool.sort_by(
        [("n_tokens", "descending"), ("doc", "ascending"), ("start", "ascending")]
    )
    sizes = pool["n_tokens"].to_pylist()
    bitmasks = (
        _encode_bitmasks(pool[name].to_pylist()) for name in ("source", "cluster_id")
    )
    bins, offsets = zip(
        *best_fit(zip(sizes, *bitmasks, strict=True), capacity), strict=True
    )
    free_space = {
        i: capacity - offset - size
        for i, offset, size in zip(bins, offsets, sizes, strict=True)
    }
    if len(free_space) > len(bin_ids):
        return None
    placements = {
        "bin_id": [bin_ids[i] for i in bins],
        "offset": offsets,
        "room": [free_space[i] for i in bins],
    }
    columns = {
        name: pa.array(values, pa.int64()) for name, values in placements.items()
    }
    return pa.table({name: pool[name] for name in _CHUNK_COLUMNS} | columns)


def best_fit(
    chunks: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset for each ``(size, source_bit, cluster_bit)`` chunk.

    Open bins are sorted by free space and track their sources and clusters in bitmasks. The search starts
    at the fullest bin that fits the chunk and stops at the first one with no source or cluster conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for size, source_bit, cluster_bit in chunks:
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            free_space, bin_index, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            free_space = capacity
            bin_index = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        if free_space > size:
            insort(
                open_bins,
                (
                    free_space - size,
                    bin_index,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_index, capacity - free_space


def _encode_bitmasks(values: list) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and nulls as 0."""
    masks = {None: 0}
    return [masks.setdefault(value, 1 << len(masks)) for value in values]
