"""Identity resolution: link the member IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimstar.operators.combine import splittable_join
from claimstar.operators.graph import connected_components


def resolve_member_identities(members: DataFrame) -> DataFrame:
    """Assign each member a ``person_id`` (the minimum member ID in its cluster) and ``id_count`` (cluster size).

    Members match if they share birth date and first name, plus either last name or ZIP code. Matching
    is transitive and ignores case and surrounding spaces. Null and blank values never match.

    Members that share a match key are each linked to the minimum ID for that key. This produces the
    same connected components as linking every pair, with only one edge per member and key.
    """
    normalized_exprs = (
        f"nullif(lower(trim({column})), '') AS {column}"
        for column in ("first_name", "last_name", "zip_code")
    )
    join_keys = ["date_of_birth", "first_name", "field", "value"]
    match_keys = (
        members.selectExpr("member_id", "date_of_birth", *normalized_exprs)
        .unpivot(
            ["member_id", "date_of_birth", "first_name"],
            ["last_name", "zip_code"],
            "field",
            "value",
        )
        .dropna()
    )
    groups = match_keys.groupBy(*join_keys).agg(
        expr("min(member_id) AS least"), expr("count(*) AS members")
    )
    edges = splittable_join(
        match_keys, groups.where("members > 1"), join_keys
    ).selectExpr("member_id AS a", "least AS b")

    clusters = connected_components(edges).selectExpr(
        "node AS member_id", "component AS person_id"
    )
    cluster_sizes = clusters.groupBy("person_id").agg(expr("count(*) + 1 AS id_count"))
    identities = splittable_join(clusters, cluster_sizes, ["person_id"]).unionByName(
        cluster_sizes.withColumn("member_id", col("person_id"))
    )
    return members.join(identities, "member_id", "left").selectExpr(
        "member_id",
        "coalesce(person_id, member_id) AS person_id",
        "coalesce(id_count, 1) AS id_count",
    )
