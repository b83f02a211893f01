"""Exact set similarity joins. A ``sets`` DataFrame has a numeric ``doc`` key and an array of distinct ``elements``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, size

from claimstar.llm.frames import collect_bin_counts, spill
from claimstar.operators.combine import splittable_join
from claimstar.operators.graph import connected_components

# Hash buckets for element counts. Any global ordering gives exact results; better counts give fewer candidates.
_FREQUENCY_BUCKETS = 1 << 20


def filter_pairs_by_jaccard(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep the pairs ``a``, ``b`` with a Jaccard similarity of at least ``percent`` / 100."""
    for side in ("a", "b"):
        pairs = splittable_join(
            pairs, sets.selectExpr(f"doc AS {side}", f"elements AS set_{side}"), [side]
        )
    is_similar = _jaccard_predicate(
        "size(array_intersect(set_a, set_b))", "size(set_a)", "size(set_b)", percent
    )
    return pairs.where(is_similar).select("a", "b")


def link_similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return edges ``a``, ``b`` that preserve the similarity graph's components without enumerating all pairs.

    Uses prefix filtering: with elements sorted by ascending frequency, similar sets must share a prefix element
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This prunes sets that only
    share a common passage. Sets that share a prefix element are compared with a hub, the set with the fewest
    rarer elements, which connects a cluster of near-duplicates in one step. Only cross-component pairs whose
    remaining elements could still reach the threshold are then left to verify.
    """
    prefix_elements = spill(_get_prefix_elements(sets, percent), "fronts")
    hubs = prefix_elements.groupBy("element").agg(
        expr("min(struct(size - remaining, doc)).doc AS hub"), expr("count(*) AS sets")
    )
    prefixes = splittable_join(prefix_elements, hubs.where("sets > 1"), ["element"])
    hub_pairs = prefixes.where("doc <> hub").selectExpr("doc AS a", "hub AS b")
    components = connected_components(
        filter_pairs_by_jaccard(hub_pairs.distinct(), sets, percent)
    )

    prefixes = prefix_elements.join(
        components.withColumnRenamed("node", "doc"), "doc", "left"
    )
    prefixes = spill(
        prefixes.withColumn("component", coalesce("component", "doc")), "fronts"
    )
    cross_component_edges = filter_pairs_by_jaccard(
        _find_cross_component_pairs(prefixes, percent), sets, percent
    )
    return components.selectExpr("node AS a", "component AS b").unionByName(
        cross_component_edges
    )


def _jaccard_predicate(overlap: str, size_a: str, size_b: str, percent: int) -> str:
    return f"{100 + percent}L * {overlap} >= {percent}L * ({size_a} + {size_b})"


def _get_prefix_elements(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix ``element``, meaning one that could be the first shared with a similar set.

    ``remaining`` is the suffix length, including that element. Frequencies are stored in a fixed-size lookup
    table, so each set is sorted locally without a shuffle.
    """

    def count_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["elements"].flatten().to_numpy() % _FREQUENCY_BUCKETS
            yield pa.record_batch(
                list(np.unique(buckets, return_counts=True)), ["cell", "count"]
            )

    subtotals = sets.select("elements").mapInArrow(
        count_by_bucket, "cell long, count long"
    )
    counts = collect_bin_counts(
        subtotals, col("cell"), _FREQUENCY_BUCKETS, weight=col("count")
    ).astype(np.float32)

    @arrow_udf("array<long>")
    def prefix_udf(arrays: pa.Array) -> pa.Array:
        prefixes = []
        for elements in (array.values.to_numpy() for array in arrays):
            rarest_first = elements[
                np.lexsort((elements, counts[elements % _FREQUENCY_BUCKETS]))
            ]
            prefixes.append(rarest_first[: len(elements) * (100 - percent) // 100 + 1])
        return pa.array(prefixes, pa.list_(pa.int64()))

    with_prefixes = sets.select(
        "doc",
        size("elements").alias("size"),
        prefix_udf.asNondeterministic()("elements").alias("front"),
    )
    exploded = with_prefixes.selectExpr(
        "doc", "size", "posexplode(front) AS (position, element)"
    )
    return exploded.selectExpr("doc", "size", "element", "size - position AS remaining")


def _find_cross_component_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs from different components.

    Groups of sets are joined first, so the cost scales with the output rather than the square of the bucket size.
    """

    def alias_other(df: DataFrame) -> DataFrame:
        return df.toDF(
            *(name if name == "element" else f"other_{name}" for name in df.columns)
        )

    keys = ["element", "size", "remaining"]
    other_keys = ["element", "other_size", "other_remaining"]
    groups = prefixes.select(*keys, "component").distinct()
    bounds = groups.groupBy(*keys).agg(F.max("component").alias("greatest"))
    can_match = _jaccard_predicate(
        "least(remaining, other_remaining)", "size", "other_size", percent
    )
    candidates = splittable_join(groups, alias_other(bounds), ["element"]).where(
        f"component < other_greatest AND {can_match}"
    )
    pairs = splittable_join(candidates, alias_other(groups), other_keys).where(
        "component < other_component"
    )
    pairs = splittable_join(
        pairs, alias_other(prefixes), [*other_keys, "other_component"]
    )
    pairs = splittable_join(pairs, prefixes, [*keys, "component"])
    return pairs.selectExpr("doc AS a", "other_doc AS b").distinct()
