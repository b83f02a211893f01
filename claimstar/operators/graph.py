"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is checkpointed to shared storage, so lineage stays short and a lost executor costs one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from claimstar.operators.combine import broadcast_if_small, splittable_join
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.runtime.scratch import get_checkpoint_folder, materialize

# A node's outgoing edges are salted into buckets (lanes) of about this size, so they can span partitions.
LANE_LINKS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, label each ``node`` with the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Uses the alternating large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which halve the length
    of a path in each iteration and never increase the edge count.
    """
    ordered = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(ordered.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(expr("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbour(edges).withColumnRenamed("high", "low")
    return splittable_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = splittable_join(edges, _get_min_neighbour(edges), ["high"])
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        expr("any(is_high) AS is_high"), expr("count(*) AS degree")
    )
    return degrees.where("is_high AND degree > 1").isEmpty()


def page_rank(
    edges: DataFrame, nodes: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return every ``node`` with its ``weight_in``, ``weight_out`` and weighted PageRank ``score``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. Initial scores are uniform. Each node distributes
    its score over its outgoing edges in proportion to weight; dangling nodes distribute theirs evenly to all nodes.
    """
    get_checkpoint_folder(edges.sparkSession)
    edges = materialize(edges, "links")
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, 1L, target, weight, 0L, 0L) AS (node, weight_in, weight_out, links_out)"
    )
    node_weights = (
        endpoints.unionByName(
            nodes.selectExpr(
                "node", "0L AS weight_in", "0L AS weight_out", "0L AS links_out"
            )
        )
        .groupBy("node")
        .agg(
            expr("sum(weight_in) AS weight_in"),
            expr("sum(weight_out) AS weight_out"),
            expr(f"sum(links_out) div {LANE_LINKS} + 1 AS lanes"),
        )
    )
    # Iterate on integer surrogate keys, which are much cheaper to join and group by than arbitrary IDs.
    nodes = materialize(
        assign_surrogate_keys(node_weights, "number", ["node"]), "nodes"
    )
    node_count, bucket_count = nodes.selectExpr(
        "greatest(count(*), 1)", "sum(lanes)"
    ).first()
    transitions = materialize(
        edges.join(
            nodes.selectExpr(
                "node AS source", "number AS sender", "weight_out", "lanes AS spread"
            ),
            "source",
        )
        .join(
            nodes.selectExpr("node AS target", "number AS receiver", "lanes"), "target"
        )
        .selectExpr(
            "sender",
            "pmod(xxhash64(receiver), spread) AS lane",
            "receiver",
            "lanes",
            f"{damping}D * weight / weight_out AS share",
        ),
        "shares",
    )
    # Partition, sort and cache the edges once, so that each iteration shuffles only the scores.
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_edges = (
        transitions.repartition(n_partitions, "sender", "lane")
        .sortWithinPartitions("sender", "lane")
        .persist()
    )

    # A score is the sum of a node's incoming contributions plus a uniform term (teleportation and dangling nodes).
    # Scores sum to 1, so the uniform term can be derived from the total of all contributions.
    def score_expr(total_contribs: float) -> str:
        return f"(coalesce(received, 0) + {(1 - total_contribs) / node_count!r}D)"

    contribs, total_contribs = (
        nodes.selectExpr("number", "lanes", "0D AS received").limit(0),
        0.0,
    )
    try:
        for _ in range(0 if transitions.isEmpty() else iterations):
            observation = Observation()
            salted = contribs.selectExpr(
                "number AS sender",
                "explode(sequence(0, lanes - 1)) AS lane",
                "received",
            )
            contribs = (
                cached_edges.join(
                    broadcast_if_small(salted, bucket_count), ["sender", "lane"], "left"
                )
                .groupBy(expr("receiver AS number"), "lanes")
                .agg(expr(f"sum(share * {score_expr(total_contribs)}) AS received"))
                .observe(observation, expr("sum(received) AS total"))
                .checkpoint()
            )
            total_contribs = observation.get["total"]
    finally:
        cached_edges.unpersist()
    scored = nodes.join(broadcast_if_small(contribs, node_count), "number", "left")
    return scored.selectExpr(
        "node", "weight_in", "weight_out", f"{score_expr(total_contribs)} AS score"
    )
