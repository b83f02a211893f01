"""Tests that compare approximate results with exact values."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from claimstar.analytics import estimates, jobs
from claimstar.quality.jobs import table_stats
from tests.support import assert_same_rows, run_sql, run_reference_sql, to_tuples


def pair_estimates_with_exact(actual, exact, column):
    """Return (estimate, exact value) pairs for ``column`` after asserting that all other columns match."""
    keys = exact.drop_columns(column)
    assert_same_rows(actual, keys, [column])
    exact_by_key = dict(zip(to_tuples(keys), exact[column].to_pylist(), strict=True))
    return [
        (row[-1], exact_by_key[row[:-1]])
        for row in to_tuples(actual, *keys.column_names, column)
    ]


@pytest.mark.parametrize(
    ("job", "exact", "column"),
    [
        (jobs.approx_provider_members, "exact_provider_members", "unique_members"),
        (jobs.approx_diagnosis_claims, "exact_diagnosis_claims", "claim_count"),
        (table_stats, "table_stats", "distinct_count"),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, source_dir, job, exact, column):
    for estimate, expected in pair_estimates_with_exact(
        job(spark, source_dir).toArrow(), run_reference_sql(source_dir, exact), column
    ):
        assert abs(estimate - expected) <= 0.05 * expected


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    lines_df = spark.range(600_000).selectExpr(
        "string(id div 3) AS claim_id",
        "make_date(2026, int(pmod(id, 3)) + 1, 1) AS service_date",
        "string(NULL) AS diagnosis_code",
        "1.00 AS paid_amount",
    )
    empty_codes_df = spark.range(0).selectExpr(
        "'' AS diagnosis_code", "'' AS description", "'' AS chapter"
    )
    sketches_df = estimates.build_diagnosis_month_sketches(lines_df, empty_codes_df)
    assert max(to_tuples(sketches_df, "length(claim_sketch)")) < (9000,)
    assert to_tuples(
        estimates.merge_diagnosis_sketches_by_year(sketches_df), "claim_count"
    ) == [(pytest.approx(200_000, rel=0.04),)]


def test_quantiles_are_group_values_within_rank_error_tolerance(spark, source_dir):
    groups = {
        (specialty, claim_type): payments
        for specialty, claim_type, payments in to_tuples(
            run_reference_sql(source_dir, "sorted_payments")
        )
    }
    rows = to_tuples(jobs.approx_paid_quantiles(spark, source_dir))
    assert len(rows) == len(groups)
    for specialty, claim_type, count, *quantiles in rows:
        payments = groups[specialty, claim_type]
        assert count == len(payments)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in payments
            assert bisect_left(payments, value) <= (q + 0.002) * count + 1
            assert bisect_right(payments, value) >= (q - 0.002) * count - 1


def test_referral_rank_matches_twenty_pagerank_iterations(spark, source_dir):
    providers = sorted(
        run_sql(source_dir, "SELECT DISTINCT provider_id FROM claims")[0].to_pylist()
    )
    adjacency = np.zeros((len(providers), len(providers)))
    for source, target, weight in to_tuples(
        run_reference_sql(source_dir, "provider_moves")
    ):
        adjacency[providers.index(source), providers.index(target)] = weight
    transitions = np.where(adjacency.sum(axis=1, keepdims=True) > 0, adjacency, 1)
    scores = np.full(len(providers), 1 / len(providers))
    for _ in range(20):
        scores = 0.15 / len(providers) + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    actual = sorted(to_tuples(jobs.provider_referral_rank(spark, source_dir)))
    assert [row[:3] for row in actual] == list(
        zip(providers, adjacency.sum(axis=0), adjacency.sum(axis=1), strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-10)
