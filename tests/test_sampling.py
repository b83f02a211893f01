"""Tests for random sampling: exact sizes, unbiased distributions and determinism regardless of partitioning."""

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations
from math import sqrt

import pytest
from pyspark.sql.functions import lit

from claimstar.extracts import jobs
from claimstar.extracts.histories import YEARLY_QUOTAS, sample_providers_by_year
from claimstar.functions.draws import draw, uniform_integer, weighted_choice
from claimstar.operators.sampling import (
    assign_random_from_lookup,
    assign_weighted,
    sample_exact,
)
from tests.support import make_df, run_sql, to_tuples


def assert_near(counts: Counter, expected: dict) -> None:
    """Assert that no unexpected values occur and each count is within five standard deviations (+5) of its mean."""
    assert counts.keys() <= expected.keys()
    for value, mean in expected.items():
        assert abs(counts[value] - mean) <= 5 * sqrt(mean) + 5, value


@pytest.mark.parametrize(
    ("size", "expected"),
    [(0, 0), (1, 1), (33_333, 33_333), (10**6, 100_001), (Fraction(1, 2), 50_000)],
)
def test_sample_has_exact_size_and_is_uniform(spark, size, expected):
    sampled_ids = [
        n
        for (n,) in to_tuples(sample_exact(spark.range(100_001), ["id"], size, seed=1))
    ]
    assert len(sampled_ids) == len(set(sampled_ids)) == expected
    assert_near(
        Counter(min(n // 10_000, 9) for n in sampled_ids),
        dict.fromkeys(range(10), expected / 10),
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    lookup_df = make_df(spark, "code string", [(code,) for code in "abcde"])

    def collect_sample(num_partitions, seed):
        df = sample_exact(
            spark.range(2000).repartition(num_partitions), ["id"], 700, seed
        )
        df = assign_weighted(df, ["id"], "group", {"x": 1, "y": 2}, seed)
        return set(
            to_tuples(
                assign_random_from_lookup(
                    df, ["id"], "code", lookup_df.repartition(num_partitions), seed
                )
            )
        )

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(7, seed=2)
    )


def test_empty_lookup_assigns_nulls(spark):
    df = assign_random_from_lookup(
        spark.range(2), ["id"], "code", make_df(spark, "code string", []), seed=1
    )
    assert sorted(to_tuples(df, "id", "code")) == [(0, None), (1, None)]


def test_weighted_choice_mixes_ranges_by_weight(spark):
    rand_col = draw(["id"], 1, "within")
    choices = [
        (uniform_integer(rand_col, 0, 1), 3),
        (lit(5), 0),
        (uniform_integer(rand_col, 10, 13), 1),
    ]
    counts = Counter(
        n
        for (n,) in to_tuples(
            spark.range(16_000).select(
                weighted_choice(draw(["id"], 1, "which"), choices)
            )
        )
    )
    assert_near(counts, {0: 6000, 1: 6000, 10: 1000, 11: 1000, 12: 1000, 13: 1000})
    with pytest.raises(ValueError, match="weights"):
        weighted_choice(rand_col, {"a": -1, "b": 2})


def test_yearly_samples_are_independent_and_dated_within_their_year(spark):
    providers_df = spark.range(15_000).selectExpr("string(id) AS provider_id")
    rows = to_tuples(
        sample_providers_by_year(providers_df, YEARLY_QUOTAS, date(2026, 6, 30), seed=1)
    )
    samples = {
        year: {provider for y, provider, _ in rows if y == year}
        for year in YEARLY_QUOTAS
    }
    assert [len(sample) for sample in samples.values()] == [1100, 2200, 7700, 11000]
    for left, right in combinations(samples.values(), 2):
        assert_near(
            Counter(shared=len(left & right)),
            {"shared": len(left) * len(right) / 15_000},
        )
    assert all(day.year == year for year, _, day in rows)
    expected_daily_counts = {
        date(2026, 1, 1) + timedelta(n): 11000 / 181 for n in range(181)
    }
    assert_near(
        Counter(day for year, _, day in rows if year == 2026), expected_daily_counts
    )


def test_member_and_provider_samples_match_source_and_requested_sizes(
    spark, source_dir
):
    members = set(
        to_tuples(
            run_sql(source_dir, "SELECT member_id, state, enrollment_date FROM members")
        )
    )
    sampled_members = to_tuples(jobs.sample_exact(spark, source_dir))
    assert (
        len(sampled_members) == len(members & set(sampled_members)) == len(members) // 2
    )

    provider_count = run_sql(source_dir, "FROM providers").num_rows
    sampled_providers = set(
        to_tuples(
            jobs.sample_yearly_quotas(spark, source_dir), "sample_year", "provider_id"
        )
    )
    counts_by_year = Counter(year for year, _ in sampled_providers)
    assert counts_by_year == {
        year: int(provider_count * fraction) for year, fraction in YEARLY_QUOTAS.items()
    }


def test_review_groups_and_dates_are_sampled_independently(spark, sample_dir):
    processed_dates = dict(
        to_tuples(run_sql(sample_dir, "SELECT claim_id, processed_date FROM claims"))
    )
    reviews = to_tuples(jobs.assign_weighted(spark, sample_dir))
    assignments = {
        claim_id: (group, (day - processed_dates[claim_id]).days)
        for claim_id, group, day in reviews
    }
    assert assignments.keys() == processed_dates.keys()
    expected = {
        group: probability * len(assignments)
        for group, probability in jobs.REVIEW_GROUPS.items()
    }
    assert_near(Counter(group for group, _ in assignments.values()), expected)
    assert_near(
        Counter(assignments.values()),
        {(g, lag): n / 181 for g, n in expected.items() for lag in range(181)},
    )


def test_masked_codes_are_uniform_and_independent(spark, odd_dir):
    pairs = to_tuples(
        run_sql(
            odd_dir,
            "SELECT procedure_code, diagnosis_code FROM procedure_codes, diagnosis_codes",
        )
    )
    masked = jobs.assign_from_lookup(spark, odd_dir).toArrow()
    assert masked.column_names == ["claim_line_id", "procedure_code", "diagnosis_code"]
    assert masked.num_rows == run_sql(odd_dir, "FROM claim_lines").num_rows
    pair_counts = Counter(to_tuples(masked, "procedure_code", "diagnosis_code"))
    assert_near(pair_counts, dict.fromkeys(pairs, masked.num_rows / len(pairs)))


def test_synthetic_plan_history_aligns_with_enrollment_dates(spark, odd_dir):
    enrollments = dict(
        to_tuples(run_sql(odd_dir, "SELECT member_id, enrollment_date FROM members"))
    )
    rows = to_tuples(
        jobs.plan_history(spark, odd_dir),
        "member_id",
        "plan_id",
        "effective_date",
        "end_date",
    )
    assert sorted(
        (member_id, start) for member_id, _, start, end in rows if end is None
    ) == sorted(enrollments.items())
    prior_spans = {
        member_id: (start, end) for member_id, _, start, end in rows if end is not None
    }
    assert len(prior_spans) == len(rows) - len(enrollments) == len(enrollments) // 2
    for member_id, (start, end) in prior_spans.items():
        assert (enrollments[member_id] - end).days == 1
        assert 30 <= (enrollments[member_id] - start).days <= 730
    assert {(plan,) for _, plan, _, _ in rows} == set(
        to_tuples(run_sql(odd_dir, "SELECT plan_id FROM plan_types"))
    )


def test_synthetic_network_history_starts_in_network(spark, sample_dir):
    rows = to_tuples(
        jobs.network_history(spark, sample_dir),
        "provider_id",
        "network_status",
        "effective_date",
    )
    assert {status for _, status, day in rows if day.year == 2023} == {"In-Network"}
    later_counts = Counter(status for _, status, day in rows if day.year > 2023)
    assert_near(
        later_counts,
        dict.fromkeys(["In-Network", "Out-of-Network"], later_counts.total() / 2),
    )
