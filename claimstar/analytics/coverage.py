"""Coverage analytics: point-in-time plan and network lookups, coverage spans, PMPM and deductibles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimstar.functions.claims import is_paid
from claimstar.functions.dates import month_start, year_month
from claimstar.functions.money import TOTAL, rounded_ratio, total
from claimstar.operators.combine import union_all
from claimstar.operators.ordered import SkewAwareWindow
from claimstar.operators.periods import merge_periods, resolve_overlaps
from claimstar.operators.temporal import point_in_time_lookup
from claimstar.plans.history import build_plan_versions
from claimstar.runtime.execution import run_in_parallel
from claimstar.runtime.scratch import materialize
from claimstar.sources.source import Source


def resolve_plan_versions(plan_history: DataFrame) -> DataFrame:
    """Resolve each member's plan history into non-overlapping versions. End dates are inclusive."""
    return materialize(
        resolve_overlaps(
            plan_history.drop("updated_at"), "member_id", "member_plan_id"
        ),
        "plans",
    )


def resolve_network_versions(network_history: DataFrame) -> DataFrame:
    """Resolve each provider's network history into non-overlapping versions. End dates are inclusive."""
    resolved = resolve_overlaps(
        network_history.drop("updated_at"), "provider_id", "provider_network_id"
    )
    return materialize(resolved, "networks")


def enrich_claims_with_coverage(source: Source) -> DataFrame:
    """Enrich each claim with the plan and network records effective on its service date."""
    plan_versions, network_versions = run_in_parallel(
        source.spark,
        [
            lambda: resolve_plan_versions(source.member_plan_history),
            lambda: resolve_network_versions(source.provider_network_history),
        ],
    )
    claims = point_in_time_lookup(
        source.claims, plan_versions, "member_id", "service_date"
    )
    return point_in_time_lookup(
        claims, network_versions, "provider_id", "service_date"
    ).select(
        "claim_id",
        "service_date",
        "member_plan_id",
        "plan_id",
        "provider_network_id",
        "network_status",
    )


def build_coverage_spans(plan_history: DataFrame) -> DataFrame:
    """Merge each member's plan periods into continuous coverage spans, with the gaps between them."""
    return merge_periods(plan_history, "member_id").withColumnRenamed(
        "periods", "plan_rows"
    )


def compute_pmpm_by_plan(
    source: Source, first_month: date, last_month: date
) -> DataFrame:
    """Compute claims and payments per member per month (PMPM) by plan type.

    Each member month is attributed to the plan effective on the first day of that month. Plan versions
    are aggregated by first and last month before the counts are exploded into months, which avoids
    generating a row per member per month.
    """
    first_sql = f"DATE '{first_month:%Y-%m}-01'"
    last_sql = f"DATE '{last_month:%Y-%m}-01'"
    plan_versions = resolve_plan_versions(source.member_plan_history)
    member_counts = (
        plan_versions.selectExpr(
            "plan_id",
            f"greatest(date_add(last_day(date_sub(effective_start, 1)), 1), {first_sql}) AS from_month",
            f"least(trunc(effective_end, 'month'), {last_sql}) AS to_month",
        )
        .where("from_month <= to_month")
        .groupBy("plan_id", "from_month", "to_month")
        .count()
        .selectExpr(
            "plan_id",
            "count AS members",
            "explode(sequence(from_month, to_month, INTERVAL 1 MONTH)) AS month",
        )
    )
    member_month_totals = (
        source.claims.where(
            f"service_date BETWEEN {first_sql} AND last_day({last_sql})"
        )
        .groupBy("member_id", month_start("service_date").alias("month"))
        .agg(
            expr("count(*) AS claims"),
            total("total_paid", where=is_paid()).alias("paid"),
        )
    )
    plan_month_totals = (
        point_in_time_lookup(member_month_totals, plan_versions, "member_id", "month")
        .where("plan_id IS NOT NULL")
        .groupBy("plan_id", "month")
        .agg(expr("sum(claims) AS claims"), expr("sum(paid) AS paid"))
    )
    return (
        union_all([member_counts, plan_month_totals])
        .join(source.plan_types, "plan_id", "left")
        .groupBy(year_month("month").alias("year_month"), "plan_type")
        .agg(
            expr("sum(members) AS member_count"),
            expr("coalesce(sum(claims), 0) AS claim_count"),
            total("paid").alias("total_paid"),
        )
        .withColumn(
            "claims_per_1000_members",
            rounded_ratio(expr("1000 * claim_count"), "member_count", 1),
        )
        .withColumn("paid_pmpm", rounded_ratio("total_paid", "member_count"))
    )


def compute_deductible_accumulator(source: Source) -> DataFrame:
    """Track each member's year-to-date liability against their plan's deductible and out-of-pocket maximum.

    The running total covers paid claims ordered by service date and claim ID. A plan change does not reset it.
    """
    paid_claims = source.claims.where(is_paid()).selectExpr(
        "claim_id",
        "member_id",
        "service_date",
        "year(service_date) AS year",
        "member_liability",
    )
    with_ytd = (
        SkewAwareWindow.of(
            paid_claims, ["member_id", "year"], ["service_date", "claim_id"]
        )
        .with_running_total("ytd_liability", col("member_liability"))
        .rows()
    )
    with_plan = point_in_time_lookup(
        with_ytd,
        build_plan_versions(source.member_plan_history),
        "member_id",
        "service_date",
    )
    return with_plan.join(source.plan_types, "plan_id", "left").selectExpr(
        "claim_id",
        "member_id",
        "service_date",
        "plan_id",
        "ytd_liability",
        "ytd_liability >= annual_deductible AS deductible_met",
        f"CAST(if(ytd_liability < oop_max, 0, ytd_liability - oop_max) AS {TOTAL}) AS over_oop_max",
    )
