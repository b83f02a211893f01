"""Tests that synthetic extracts can substitute for the real source tables."""

from collections import Counter
from datetime import date

from claimstar.defaults import LOAD_TIME
from claimstar.extracts import jobs
from claimstar.extracts.claims import AMOUNT_RANGES
from claimstar.plans.load import load_warehouse
from claimstar.schemas.star import FACT_CLAIM
from claimstar.sources.source import Source
from tests.test_sampling import assert_near


def test_warehouse_loads_from_masked_plan_and_network_histories(spark, store, odd_dir):
    masked_source = Source(spark, odd_dir).with_tables(
        member_plan_history=jobs.plan_history(spark, odd_dir),
        provider_network_history=jobs.network_history(spark, odd_dir),
    )
    assert (
        load_warehouse(spark, masked_source, store.root, LOAD_TIME, [FACT_CLAIM])[
            -1
        ].loaded
        > 0
    )


def test_synthetic_claims_match_source_row_count_and_expected_distributions(
    spark, sample_dir
):
    claims = jobs.synthetic_claims_extract(spark, sample_dir).collect()
    count = Source(spark, sample_dir).claims.count()
    assert len({claim.claim_id for claim in claims}) == len(claims) == count
    year_weights = {2026: 0.5, 2025: 0.4, 2024: 0.095, 2023: 0.005}
    assert_near(
        Counter(claim.service_date.year for claim in claims),
        {year: count * year_weights[year] for year in year_weights},
    )
    assert max(claim.processed_date for claim in claims) == date(2026, 7, 6)
    for column, (low, high) in AMOUNT_RANGES.items():
        assert all(low <= claim[column] <= high for claim in claims)
        assert_near(
            Counter(2 * claim[column] < low + high for claim in claims),
            {True: count / 2, False: count / 2},
        )
    assert all(
        claim.stored_lines == claim.line_count
        and abs(claim.lines_paid - claim.total_paid) < 0.03
        for claim in claims
    )
