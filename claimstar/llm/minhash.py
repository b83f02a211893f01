"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

Each document's shingles are reduced to a MinHash signature using universal hash functions. Documents that
match on a full LSH band become candidate pairs, which are filtered by signature similarity and verified by
exact Jaccard similarity. The resulting edges are grouped with large-star/small-star connected components.

Large groups are never expanded into all pairs. Identical sets are deduplicated into one node up front, and
oversized buckets are handled by :mod:`claimstar.llm.set_links`, which preserves connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from claimstar.llm.frames import Corpus, spill
from claimstar.llm.set_links import filter_pairs_by_jaccard, link_similar_sets
from claimstar.llm.words import WordBatch, mix64, sorted_distinct
from claimstar.operators.combine import broadcast_if_small, splittable_join
from claimstar.operators.graph import connected_components

# Reject pairs whose signature match count is over this many standard deviations below the mean at the threshold.
_SIGNATURE_MARGIN = 6
_SHINGLE_BATCH_SIZE = 512
_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "signature": pa.list_(pa.int16())}
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 32,
    band_rows: int = 5,
    crowd: int = 16,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    produces a single shingle. A null text, or one without words, has an empty set and matches nothing.

    Adds ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the connected component) and ``kept``, which
    is true for that row only, even if it has duplicate rows. Null ids sort last, and empty input returns an
    empty DataFrame.

    A pair with similarity s is missed with probability (1 - s ** band_rows) ** bands: 3 in a million at 0.8
    and 7 in a billion at 0.85. Buckets with more than ``crowd`` documents are treated as oversized.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    corpus = Corpus.of(docs)
    sketch = _compute_sketch(col("text"), shingle_words, bands * band_rows)
    sketches = spill(
        corpus.texts().withColumn("sketch", sketch).select("doc", "doc_id", "sketch.*"),
        "sketches",
    )
    nodes = (
        sketches.where("size > 0")
        .groupBy("digest", "signature")
        .agg(F.min("doc").alias("doc"), F.min("doc_id").alias("doc_id"))
    )
    nodes = spill(nodes, "distinct-sets")

    band_keys = (
        xxhash64(lit(i), F.slice("signature", i * band_rows + 1, band_rows))
        for i in range(bands)
    )
    members = nodes.select("doc", explode(array(*band_keys)).alias("bucket"))
    members = spill(
        splittable_join(
            members, members.groupBy("bucket").count().where("count > 1"), ["bucket"]
        ),
        "buckets",
    )
    candidates = _generate_candidate_pairs(members.where(col("count") <= crowd))
    pairs = spill(
        _verify_signatures(candidates, nodes, percent / 100, bands * band_rows), "pairs"
    )

    doc_flags = pairs.selectExpr("explode(array(a, b)) AS doc", "false AS crowded")
    doc_flags = doc_flags.unionByName(
        members.where(col("count") > crowd).selectExpr("doc", "true AS crowded")
    )
    docs_to_verify = spill(
        doc_flags.groupBy("doc").agg(F.max("crowded").alias("crowded")), "wanted"
    )
    doc_count, has_oversized_buckets = docs_to_verify.agg(
        count("*"), F.max("crowded")
    ).first()
    texts = corpus.texts().join(broadcast_if_small(docs_to_verify, doc_count), "doc")
    sets = spill(
        texts.select(
            "doc",
            "crowded",
            _hash_shingles(col("text"), shingle_words).alias("elements"),
        ),
        "sets",
    )

    edges = filter_pairs_by_jaccard(pairs, sets, percent)
    if has_oversized_buckets:
        edges = edges.unionByName(link_similar_sets(sets.where("crowded"), percent))
    return corpus.annotate(
        _assign_components(sketches, nodes, connected_components(edges)),
        lambda result: {
            "n_shingles": result["size"],
            "component_id": result["component_id"],
            "kept": result["kept"],
        },
    )


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles."""
    padding = shingle_words - 1
    for words in WordBatch.between_spaces(texts):
        # Zero-pad each text so that a short one still produces one full shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(shingle_words):
            hashes *= 0x9E3779B97F4A7C15
            hashes += padded[offset : offset + len(hashes)]
        starts = words.bounds[:-1] + padding * np.arange(len(words))
        for start, word_count in zip(
            starts.tolist(), np.diff(words.bounds).tolist(), strict=True
        ):
            yield sorted_distinct(
                hashes[start : start + max(word_count - padding, min(word_count, 1))]
            )


def _hash_shingles(text: Column, shingle_words: int) -> Column:
    @arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [s.view(np.int64) for s in iter_shingle_sets(texts, shingle_words)],
            pa.list_(pa.int64()),
        )

    return shingles_udf(text)


def _compute_sketch(text: Column, shingle_words: int, num_hashes: int) -> Column:
    """Return the ``size``, ``digest`` and MinHash ``signature`` (16 bits per hash) of a text's shingle set."""
    # The high 32 bits of (a * x + b) mod 2 ** 64 are strongly universal for 32-bit x.
    multipliers, increments = mix64(
        np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)
    ).reshape(2, num_hashes, 1)

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(num_hashes, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashed = multipliers * (shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32)
            hashed += increments
            np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
        return mix64(min_hashes).astype(np.int16)

    @arrow_udf("size long, digest binary, signature array<short>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sets = iter_shingle_sets(texts, shingle_words)
        return pa.array(
            [(len(s), xxhash.xxh3_128_digest(s), compute_signature(s)) for s in sets],
            _SKETCH_TYPE,
        )

    return sketch_udf(text)


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct document pairs ``a``, ``b`` that share an LSH bucket. Assumes every bucket is small."""
    buckets = (
        members.groupBy("bucket")
        .agg(expr("sort_array(collect_list(doc)) AS docs"))
        .select("docs")
        .distinct()
    )
    exploded = buckets.selectExpr("docs", "posexplode(docs) AS (at, a)")
    return exploded.selectExpr(
        "a", "explode(slice(docs, at + 2, size(docs))) AS b"
    ).distinct()


def _verify_signatures(
    pairs: DataFrame, nodes: DataFrame, threshold: float, num_hashes: int
) -> DataFrame:
    cutoff = math.floor(
        num_hashes * threshold
        - _SIGNATURE_MARGIN * math.sqrt(num_hashes * threshold * (1 - threshold))
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            nodes.selectExpr(f"doc AS {side}", f"signature AS signature_{side}"), side
        )
    return pairs.where(
        f"size(filter(signature_a, (value, at) -> value = signature_b[at])) >= {cutoff}"
    ).select("a", "b")


def _assign_components(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate each distinct shingle set's component to all documents with that set."""
    assigned = nodes.join(components.withColumnRenamed("node", "doc"), "doc", "left")
    assigned = assigned.selectExpr("digest", "coalesce(component, doc) AS component")
    labeled = splittable_join(
        assigned,
        nodes.selectExpr("doc AS component", "doc_id AS component_id"),
        ["component"],
    )
    return splittable_join(sketches, labeled, ["digest"], "left").selectExpr(
        "doc",
        "size",
        "if(size = 0, doc_id, component_id) AS component_id",
        "size = 0 OR doc = component AS kept",
    )
