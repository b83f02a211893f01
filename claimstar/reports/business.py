"""The eight standard reports.

Facts are joined to dimensions by surrogate key, so each claim uses the dimension versions resolved
at load time. "This year" is the year of ``as_of``. Filters on ``service_year`` enable partition
pruning. The member dimension is too large to broadcast, so facts are pre-aggregated before joining
it to avoid skew from members with very many claims.
Final aggregates with one row per month, year or category are coalesced to a single partition and sorted.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from claimstar.functions.claims import is_denied, is_paid
from claimstar.functions.money import TOTAL, percentage, rounded_ratio, total
from claimstar.reports import measures
from claimstar.schemas.star import (
    DIM_DATE,
    DIM_DIAGNOSIS,
    DIM_MEMBER,
    DIM_PROVIDER,
    FACT_CLAIM,
    FACT_CLAIM_LINE,
)
from claimstar.sources.store import Snapshot

# Lookback period for the monthly trend.
TREND_MONTHS = 24

# Year-to-date paid amount that triggers a provider contract review, and the corresponding alert label.
YTD_ALERT_AMOUNT = Decimal(1_000_000)
YTD_ALERT_FLAG = "ALERT: >$1M YTD"


def top_providers_yoy(warehouse: Snapshot, as_of: date, top: int = 20) -> DataFrame:
    """Return this year's highest-paid providers, compared with the full prior year.

    Providers are grouped by name and specialty but joined to the prior year on name alone, so a name
    that had two specialties in the prior year appears twice.
    """
    providers = warehouse.read(DIM_PROVIDER).select(
        "provider_key", "provider_name", "specialty"
    )
    paid_claims = warehouse.read(FACT_CLAIM).where(is_paid())

    def sum_paid_by_provider(year: int, output_column: str) -> DataFrame:
        by_version = paid_claims.where(f"service_year = {year}").groupBy("provider_key")
        version_totals = by_version.agg(expr("sum(total_paid) AS paid")).join(
            providers, "provider_key"
        )
        return version_totals.groupBy("provider_name", "specialty").agg(
            total("paid").alias(output_column)
        )

    # Limiting before the left join is safe because every provider yields at least one row.
    sort_order = [desc("cy_paid"), asc("provider_name"), asc_nulls_last("specialty")]
    top_providers = (
        sum_paid_by_provider(as_of.year, "cy_paid").orderBy(*sort_order).limit(top)
    )
    prior_year_totals = sum_paid_by_provider(as_of.year - 1, "py_paid").drop(
        "specialty"
    )
    sort_order.append(asc_nulls_last("py_paid"))
    return (
        top_providers.join(prior_year_totals, "provider_name", "left")
        .orderBy(*sort_order)
        .limit(top)
        .withColumn(
            "yoy_diff", expr(f"CAST(cy_paid - coalesce(py_paid, 0) AS {TOTAL})")
        )
        .withColumn("yoy_pct", percentage("yoy_diff", "py_paid", scale=1, precision=22))
        .withColumn("rank_cy", expr("bigint(rank() OVER (ORDER BY cy_paid DESC))"))
        .orderBy(*sort_order)
    )


def diagnosis_category_spend(warehouse: Snapshot, as_of: date) -> DataFrame:
    """Aggregate this year's line payments by diagnosis category and chapter, regardless of claim status.

    The final ranking runs in one task over at most one row per entry of the code table.
    """
    lines = warehouse.read(FACT_CLAIM_LINE).where(f"service_year = {as_of.year}")
    return (
        lines.join(warehouse.read(DIM_DIAGNOSIS), "diagnosis_key")
        .groupBy("diagnosis_category", "icd_chapter")
        .agg(
            expr("count(DISTINCT claim_key) AS claim_count"),
            expr("sum(paid_amount) AS total_paid"),
            rounded_ratio(F.sum("paid_amount"), count("*"), precision=12).alias(
                "avg_paid_per_line"
            ),
        )
        .coalesce(1)
        .withColumn(
            "spend_rank", expr("bigint(rank() OVER (ORDER BY total_paid DESC))")
        )
        .orderBy(desc("total_paid"))
    )


def member_utilization_by_plan(
    warehouse: Snapshot, as_of: date, starts: DataFrame | None = None
) -> DataFrame:
    """Compute claims per 1,000 members by plan type and month, from the start of this year.

    The denominator is the number of members whose current version started in that month, not total
    enrollment. Pass the stored member-month snapshot as ``starts`` to avoid recomputing it.
    """
    member_plans = warehouse.read(DIM_MEMBER).select("member_key", "plan_type")
    return (
        measures.with_month(
            warehouse,
            measures.read_claims_since(warehouse, lit(date(as_of.year, 1, 1))),
        )
        .groupBy("member_key", "year_month")
        .count()
        .join(member_plans, "member_key")
        .groupBy("plan_type", "year_month")
        .agg(expr("sum(count) AS claim_count"))
        .join(
            measures.count_member_starts(warehouse) if starts is None else starts,
            ["plan_type", "year_month"],
            "left",
        )
        .withColumn(
            "claims_per_1000_members",
            rounded_ratio(expr("1000 * claim_count"), "member_count", 1),
        )
        .coalesce(1)
        .orderBy("year_month", asc_nulls_last("plan_type"))
    )


def denials_by_specialty(
    warehouse: Snapshot, as_of: date, min_claims: int = 100
) -> DataFrame:
    """Summarize this year's denials by specialty and claim type, for groups of more than ``min_claims`` claims."""
    by_provider = (
        warehouse.read(FACT_CLAIM)
        .where(f"service_year = {as_of.year}")
        .groupBy("provider_key", "claim_type")
        .agg(
            expr("count(*) AS claims"),
            count_if(is_denied()).alias("denied"),
            total("total_billed", where=is_denied()).alias("billed"),
        )
    )
    return (
        by_provider.join(warehouse.read(DIM_PROVIDER), "provider_key")
        .groupBy("specialty", "claim_type")
        .agg(
            expr("sum(claims) AS total_claims"),
            expr("sum(denied) AS denied_claims"),
            percentage(F.sum("denied"), F.sum("claims")).alias("denial_rate_pct"),
            total("billed").alias("denied_billed_amount"),
        )
        .where(f"total_claims > {min_claims}")
        .coalesce(1)
        .orderBy(desc("denial_rate_pct"))
    )


def network_cost_comparison(warehouse: Snapshot, as_of: date) -> DataFrame:
    """Compare in-network and out-of-network payments per treated member by year, from the prior year onward."""
    member_totals = (
        warehouse.read(FACT_CLAIM)
        .where(is_paid())
        .where(f"service_year >= {as_of.year - 1}")
        .join(
            warehouse.read(DIM_PROVIDER).select("provider_key", "network_status"),
            "provider_key",
        )
        .groupBy(expr("service_year AS year_number"), "network_status", "member_key")
        .agg(expr("count(*) AS claim_count"), expr("sum(total_paid) AS total_paid"))
    )
    return measures.cost_per_member(
        member_totals.join(warehouse.read(DIM_MEMBER), "member_key")
    )


def monthly_volume_moving_avg(
    warehouse: Snapshot, as_of: date, months: int = TREND_MONTHS, window: int = 3
) -> DataFrame:
    """Compute monthly claim volume and spend with moving averages, from the date ``months`` before ``as_of``."""
    claims = measures.read_claims_since(
        warehouse, measures.months_before(as_of, months)
    )
    return measures.with_moving_averages(
        measures.monthly_fact_totals(warehouse, claims), window
    )


def member_cohort_first_year(warehouse: Snapshot, min_year: int = 2022) -> DataFrame:
    """Compute mean and median claim counts in the twelve months from enrollment, by enrollment year.

    Claims are counted across all versions of a member, up to and including the anniversary date. Members
    with no such claims are excluded. The exact median keeps one counter per distinct claim count.
    """
    enrollment_date = expr(
        "max(if(is_current, enrollment_date, NULL)) OVER (PARTITION BY member_id) AS enrolled"
    )
    member_versions = warehouse.read(DIM_MEMBER).select(
        "member_key", "member_id", enrollment_date
    )
    per_member = (
        warehouse.read(FACT_CLAIM)
        .where(f"service_year >= {min_year}")
        .groupBy("member_key", "service_date")
        .count()
        .join(member_versions.where(f"year(enrolled) >= {min_year}"), "member_key")
        .where("service_date BETWEEN enrolled AND add_months(enrolled, 12)")
        .groupBy("member_id", "enrolled")
        .agg(expr("sum(count) AS claims"))
    )
    return (
        per_member.groupBy(expr("trunc(enrolled, 'year') AS cohort_year"))
        .agg(
            expr("count(*) AS cohort_size"),
            rounded_ratio(F.sum("claims"), count("*"), precision=12).alias(
                "avg_claims_first_year"
            ),
            expr("median(claims) AS median_claims"),
        )
        .coalesce(1)
        .orderBy("cohort_year")
    )


def provider_ytd_cumulative(
    warehouse: Snapshot,
    as_of: date,
    floor: Decimal = Decimal(150_000),
    alert: Decimal = YTD_ALERT_AMOUNT,
    days: DataFrame | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return cumulative YTD payments above ``floor`` per provider version, flagging totals at or above ``alert``.

    Pass the stored provider daily summary as ``days`` to avoid scanning the fact table. Either way, each
    window partition holds one row per day, regardless of claim volume. ``also`` lists additional provider
    dimension columns to include.
    """
    days = (
        measures.provider_daily_totals(warehouse.read(FACT_CLAIM))
        if days is None
        else days
    )
    running_total = F.sum("daily_paid").over(
        Window.partitionBy("provider_key").orderBy("date_key")
    )
    alert_flag = when(col("ytd_cumulative_paid") >= alert, YTD_ALERT_FLAG)
    return (
        days.where(f"service_year = {as_of.year}")
        .withColumn("ytd_cumulative_paid", running_total.cast(TOTAL))
        .where(col("ytd_cumulative_paid") > floor)
        .join(warehouse.read(DIM_PROVIDER), "provider_key")
        .join(warehouse.read(DIM_DATE), "date_key")
        .select(
            "provider_name",
            "specialty",
            "full_date",
            "daily_paid",
            "ytd_cumulative_paid",
            alert_flag.alias("threshold_flag"),
            *also,
        )
        .orderBy("provider_name", "full_date")
    )
