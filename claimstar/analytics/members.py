"""Member utilization analytics: profiles, spend rankings and episodes of care."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from claimstar.functions.claims import is_denied, is_paid
from claimstar.functions.money import TOTAL, percentage, total
from claimstar.operators.combine import splittable_join
from claimstar.operators.ordered import SkewAwareWindow
from claimstar.operators.ranking import rank_descending
from claimstar.plans.dimensions import get_latest_plans
from claimstar.sources.source import Source


def build_member_profiles(source: Source) -> DataFrame:
    """Build one row per member: latest plan, claim history, spend and most frequent diagnosis by line count."""
    measures = {
        "claim_count": count("*"),
        "denied_claims": count_if(is_denied()),
        "provider_count": count_distinct("provider_id"),
        "total_paid": total("total_paid", where=is_paid()),
        "member_liability": total("member_liability", where=is_paid()),
    }
    claim_summary = source.claims.groupBy("member_id").agg(
        *(measure.alias(name) for name, measure in measures.items()),
        expr("min(service_date) AS first_service"),
        expr("max(service_date) AS last_service"),
    )
    top_diagnoses = (
        splittable_join(
            source.claim_lines.where("diagnosis_code IS NOT NULL"),
            source.claims,
            ["claim_id"],
        )
        .groupBy("member_id", "diagnosis_code")
        .count()
        .groupBy("member_id")
        .agg(
            expr("min(struct(-count, diagnosis_code)).diagnosis_code AS top_diagnosis")
        )
    )
    return (
        source.members.select("member_id")
        .join(
            get_latest_plans(source.member_plan_history).drop("effective_date"),
            "member_id",
            "left",
        )
        .join(claim_summary, "member_id", "left")
        .join(top_diagnoses, "member_id", "left")
        .fillna(0, list(measures))
    )


def rank_members_by_spend(claims: DataFrame) -> DataFrame:
    """Rank members by descending paid amount within each year, with the cumulative share of that year's total."""
    spend = (
        claims.where(is_paid())
        .groupBy(expr("year(service_date) AS year_number"), "member_id")
        .agg(total("total_paid").alias("total_paid"))
    )
    return rank_descending(spend, ["year_number"], "total_paid").select(
        "year_number",
        "member_id",
        "total_paid",
        expr("rank AS spend_rank"),
        expr(f"CAST(cumulative AS {TOTAL}) AS cumulative_paid"),
        percentage("cumulative", "group_total", precision=22).alias("cumulative_pct"),
    )


def build_care_episodes(claims: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each member's claims into episodes. A gap of more than ``max_gap_days`` starts a new episode."""
    visits = claims.select(
        "member_id",
        "service_date",
        "claim_id",
        "provider_id",
        "claim_status",
        "total_paid",
    )
    new_episode_flag = expr(
        f"if(datediff(service_date, previous_date) <= {max_gap_days}, 0, 1)"
    )
    with_episode = (
        SkewAwareWindow.of(visits, ["member_id"], ["service_date", "claim_id"])
        .with_previous("previous_date", col("service_date"))
        .with_running_total("episode_number", new_episode_flag)
        .rows()
    )
    return with_episode.groupBy(
        "member_id", expr("int(episode_number) AS episode_number")
    ).agg(
        expr("min(service_date) AS start_date"),
        expr("max(service_date) AS end_date"),
        expr("count(*) AS claim_count"),
        expr("count(DISTINCT provider_id) AS provider_count"),
        total("total_paid", where=is_paid()).alias("total_paid"),
    )
