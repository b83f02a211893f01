"""Provider analytics: denial reasons, network status and referral centrality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    nullif,
    row_number,
    sequence,
    struct,
    trim,
    unix_date,
    when,
)

from claimstar.functions.claims import OUT_OF_NETWORK, is_denied, is_paid
from claimstar.functions.money import percentage, total
from claimstar.functions.text import ascii_lower
from claimstar.operators.graph import page_rank
from claimstar.operators.ordered import SkewAwareWindow
from claimstar.operators.temporal import point_in_time_lookup
from claimstar.plans.history import build_network_versions
from claimstar.reports.measures import cost_per_member


def get_top_denial_reasons(claims: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each provider's most frequent denial reasons, ignoring ASCII case and surrounding spaces.

    Reasons are free text, so their cardinality per provider can be very high. Provider totals are therefore
    aggregated separately, and the rank filter lets Spark keep only each task's top rows before the shuffle.
    """
    reason = coalesce(
        nullif(ascii_lower(trim("denial_reason")), lit("")), lit("unspecified")
    )
    denied_claims = claims.where(is_denied())
    rank_window = Window.partitionBy("provider_id").orderBy(
        desc("denied_claims"), "reason"
    )
    return (
        denied_claims.groupBy("provider_id", reason.alias("reason"))
        .agg(
            expr("count(*) AS denied_claims"),
            expr("sum(total_billed) AS denied_billed_amount"),
        )
        .withColumn("reason_rank", row_number().over(rank_window))
        .where(f"reason_rank <= {top_n}")
        .join(denied_claims.groupBy("provider_id").count(), "provider_id")
        .withColumn("share_pct", percentage("denied_claims", "count"))
        .select(
            "provider_id",
            "reason",
            "denied_claims",
            "denied_billed_amount",
            "share_pct",
            "reason_rank",
        )
    )


def compute_network_cost_at_service_date(
    claims: DataFrame, network_history: DataFrame
) -> DataFrame:
    """Compute yearly payments per treated member, by the network status effective on each service date."""
    paid_claims = claims.where(is_paid()).selectExpr(
        "*", "year(service_date) AS year_number", "1 AS claim_count"
    )
    with_status = point_in_time_lookup(
        paid_claims,
        build_network_versions(network_history),
        "provider_id",
        "service_date",
    )
    return cost_per_member(with_status.fillna({"network_status": OUT_OF_NETWORK}))


def compute_network_change_impact(
    claims: DataFrame, network_history: DataFrame, window_days: int = 180
) -> DataFrame:
    """Compare each provider's paid claims in the ``window_days`` before and after each network status change.

    The change date belongs to the "after" period. Claims are pre-aggregated by day and assigned to bins
    of ``window_days`` for the range join. Each change joins only its own bin and the two adjacent ones,
    which bounds the number of rows it matches.
    """
    previous_status = lag("network_status").over(
        Window.partitionBy("provider_id").orderBy("effective_start")
    )
    changes = (
        build_network_versions(network_history)
        .withColumn("old_status", previous_status)
        .where("old_status IS NOT NULL")
        .selectExpr(
            "provider_id",
            "effective_start AS change_date",
            "old_status",
            "network_status AS new_status",
        )
    )
    daily_totals = (
        claims.where(is_paid())
        .groupBy("provider_id", "service_date")
        .agg(expr("count(*) AS claims"), expr("sum(total_paid) AS paid"))
        .withColumn("stretch", floor(unix_date("service_date") / window_days))
    )
    change_bin = floor(unix_date("change_date") / window_days)
    binned_changes = changes.withColumn(
        "stretch", explode(sequence(change_bin - 1, change_bin + 1))
    )

    offset = datediff("service_date", "change_date")
    measures = []
    for period, in_period in {
        "before": offset.between(-window_days, -1),
        "after": offset.between(0, window_days - 1),
    }.items():
        measures.append(
            F.sum(when(in_period, col("claims")).otherwise(0)).alias(f"claims_{period}")
        )
        measures.append(total("paid", where=in_period).alias(f"paid_{period}"))
    return (
        binned_changes.join(daily_totals, ["provider_id", "stretch"], "left")
        .groupBy(*changes.columns)
        .agg(*measures)
    )


def compute_referral_rank(
    claims: DataFrame, max_gap_days: int = 30, iterations: int = 20
) -> DataFrame:
    """Rank providers by PageRank over the graph of member transitions between them.

    A transition is a pair of consecutive claims for a member, at different providers, within ``max_gap_days``.
    """
    visits = claims.select("member_id", "service_date", "claim_id", "provider_id")
    transitions = (
        SkewAwareWindow.of(visits, ["member_id"], ["service_date", "claim_id"])
        .with_previous("previous", struct("provider_id", "service_date"))
        .rows()
        .where("previous.provider_id <> provider_id")
        .where(f"datediff(service_date, previous.service_date) <= {max_gap_days}")
        .selectExpr("previous.provider_id AS source", "provider_id AS target")
    )
    edges = transitions.groupBy("source", "target").agg(expr("count(*) AS weight"))
    ranked = page_rank(edges, claims.selectExpr("provider_id AS node"), iterations)
    return ranked.selectExpr(
        "node AS provider_id",
        "weight_in AS moves_in",
        "weight_out AS moves_out",
        "score",
    )
