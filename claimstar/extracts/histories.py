"""Synthetic histories for real members and providers, so that an extract does not disclose their actual histories.

Each conforms to the schema of the source table it replaces, with ``updated_at`` set to the row's effective date.
"""

from collections.abc import Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, expr

from claimstar.functions.claims import IN_NETWORK, OUT_OF_NETWORK
from claimstar.functions.draws import draw, uniform_date, uniform_integer
from claimstar.operators.combine import union_all
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.operators.sampling import (
    assign_random_from_lookup,
    assign_weighted,
    draw_independent_samples,
    sample_exact,
)
from claimstar.schemas.source import MEMBER_PLAN_HISTORY, PROVIDER_NETWORK_HISTORY
from claimstar.schemas.table import Table

# Fraction of providers to sample for each year.
YEARLY_QUOTAS = {
    2023: Fraction(1100, 15000),
    2024: Fraction(2200, 15000),
    2025: Fraction(7700, 15000),
    2026: Fraction(11000, 15000),
}

# Minimum and maximum duration of a prior plan, in days.
EARLIER_PLAN_DAYS = (30, 730)


def sample_providers_by_year(
    providers: DataFrame,
    quotas: Mapping[int, int | Fraction],
    max_date: date,
    seed: int,
) -> DataFrame:
    """Sample providers independently for each year, assigning each a random date in that year up to ``max_date``."""
    sampled = draw_independent_samples(
        providers.select("provider_id"), ["provider_id"], "sample_year", quotas, seed
    )
    sample_date = uniform_date(
        draw(["sample_year", "provider_id"], seed, "sample_date"),
        expr("make_date(sample_year, 1, 1)"),
        expr(f"least(make_date(sample_year, 12, 31), DATE '{max_date}')"),
    )
    return sampled.withColumn("sample_date", sample_date)


def generate_network_history(
    providers: DataFrame,
    quotas: Mapping[int, int | Fraction],
    max_date: date,
    seed: int,
) -> DataFrame:
    """Assign each year's sampled providers a status: in-network in the first year, then a random 50/50 choice."""
    sampled = sample_providers_by_year(providers, quotas, max_date, seed)
    with_status = assign_weighted(
        sampled,
        ["sample_year", "provider_id"],
        "network_status",
        {IN_NETWORK: 1, OUT_OF_NETWORK: 1},
        seed,
    )
    history = with_status.selectExpr(
        "provider_id",
        f"if(sample_year = {min(quotas)}, '{IN_NETWORK}', network_status) AS network_status",
        "sample_date AS effective_date",
        "date(NULL) AS end_date",
    )
    return _conform_to_source_schema(history, PROVIDER_NETWORK_HISTORY, "provider_id")


def generate_plan_history(
    members: DataFrame, plans: DataFrame, prior_plan_quota: int | Fraction, seed: int
) -> DataFrame:
    """Assign every member an open-ended plan from enrollment, and a sample a prior plan ending the day before."""
    duration = uniform_integer(
        draw(["member_id"], seed, "duration"), *EARLIER_PLAN_DAYS
    )
    prior_periods = sample_exact(members, ["member_id"], prior_plan_quota, seed).select(
        "member_id",
        date_sub("enrollment_date", duration).alias("effective_date"),
        date_sub("enrollment_date", 1).alias("end_date"),
    )
    periods = union_all(
        [
            prior_periods,
            members.selectExpr("member_id", "enrollment_date AS effective_date"),
        ]
    )
    with_plan = assign_random_from_lookup(
        periods, ["member_id", "effective_date"], "plan_id", plans, seed
    )
    return _conform_to_source_schema(with_plan, MEMBER_PLAN_HISTORY, "member_id")


def _conform_to_source_schema(
    df: DataFrame, table: Table, entity_key: str
) -> DataFrame:
    with_keys = assign_surrogate_keys(df, table.key, [entity_key, "effective_date"])
    return table.conform(with_keys.withColumn("updated_at", col("effective_date")))
