"""Job entry points that run each analysis on a source folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimstar.analytics import (
    completion,
    coverage,
    estimates,
    identity,
    members,
    providers,
)
from claimstar.defaults import FIRST_BUSINESS_DAY, LAST_CLOSED_DAY
from claimstar.sources.source import Source
from claimstar.sources.store import TableStore


def point_in_time_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each claim with the plan and network status effective on its service date."""
    return coverage.enrich_claims_with_coverage(Source(spark, source_dir))


def plan_coverage_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's continuous coverage spans and the gaps between them."""
    return coverage.build_coverage_spans(Source(spark, source_dir).member_plan_history)


def pmpm_by_plan(
    spark: SparkSession,
    source_dir: str,
    first_month: date = FIRST_BUSINESS_DAY,
    last_month: date = LAST_CLOSED_DAY,
) -> DataFrame:
    """Compute claims and spend per member per month by plan type, over all members enrolled that month."""
    return coverage.compute_pmpm_by_plan(
        Source(spark, source_dir), first_month, last_month
    )


def deductible_accumulator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare year-to-date member liability at each paid claim with the deductible and out-of-pocket maximum."""
    return coverage.compute_deductible_accumulator(Source(spark, source_dir))


def member_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one profile row per member: plan, claim history, spend and most frequent diagnosis."""
    return members.build_member_profiles(Source(spark, source_dir))


def member_spend_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank members by yearly spend, with the cumulative share of total spend."""
    return members.rank_members_by_spend(Source(spark, source_dir).claims)


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's episodes of care and their cost."""
    return members.build_care_episodes(Source(spark, source_dir).claims)


def member_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link member IDs that belong to the same person, so cohorts and per-member costs count each person once."""
    return identity.resolve_member_identities(Source(spark, source_dir).members)


def denial_reasons_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's three most frequent denial reasons, for provider education."""
    return providers.get_top_denial_reasons(Source(spark, source_dir).claims)


def network_cost_at_service_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare in-network and out-of-network cost for all years, using the status as of each service date."""
    source = Source(spark, source_dir)
    return providers.compute_network_cost_at_service_date(
        source.claims, source.provider_network_history
    )


def network_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare a provider's paid volume before and after each network status change, for contract reviews."""
    source = Source(spark, source_dir)
    return providers.compute_network_change_impact(
        source.claims, source.provider_network_history
    )


def provider_referral_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score providers by PageRank centrality in the graph of member transitions between providers."""
    return providers.compute_referral_rank(Source(spark, source_dir).claims)


def claim_lag_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute claim completion by service month and processing lag, to assess how stale summaries are."""
    return completion.build_lag_triangle(Source(spark, source_dir).claims)


def approx_provider_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct members each provider served per year."""
    return estimates.estimate_members_per_provider(Source(spark, source_dir).claims)


def approx_diagnosis_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store monthly sketches per diagnosis category, and estimate yearly distinct claims from them."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "sketches")
    sketches = estimates.build_diagnosis_month_sketches(
        source.claim_lines, source.diagnosis_codes
    )
    store.replace(estimates.DIAGNOSIS_MONTHS, sketches)
    return estimates.merge_diagnosis_sketches_by_year(
        store.read(estimates.DIAGNOSIS_MONTHS)
    )


def approx_paid_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of claim payments by specialty and claim type."""
    source = Source(spark, source_dir)
    return estimates.estimate_paid_quantiles(source.claims, source.providers)
