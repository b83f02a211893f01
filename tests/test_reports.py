"""Boundary cases for reports and quality checks, on warehouses with multiple dimension versions or invalid data."""

from datetime import date

from claimstar.defaults import AS_OF
from claimstar.plans.load import get_scratch_warehouse
from claimstar.quality import checks, load_audits
from claimstar.reports import business, jobs, summaries
from claimstar.schemas.star import DEAD_LETTERS, FACT_CLAIM
from tests.support import FakeWarehouse, make_df, texts


def fact_row(day, paid=0, **overrides):
    service_date = date.fromisoformat(day)
    dates = {
        "service_date": service_date,
        "service_year": service_date.year,
        "date_key": int(f"{service_date:%Y%m%d}"),
    }
    return {
        "member_key": 1,
        "provider_key": 1,
        "claim_status": "Paid",
        "total_paid": paid,
        **dates,
        **overrides,
    }


def provider_row(key, name="Oak", specialty="Heart", **overrides):
    return {
        "provider_key": key,
        "provider_name": name,
        "specialty": specialty,
        **overrides,
    }


def member(key, member_id, start_date="2026-01-10", **overrides):
    dates = {"effective_start": start_date, "enrollment_date": start_date}
    return {
        "member_key": key,
        "member_id": member_id,
        "plan_type": "HMO",
        "is_current": True,
        **dates,
        **overrides,
    }


def test_yoy_lists_provider_name_once_per_prior_year_specialty(spark):
    warehouse = FakeWarehouse(
        spark,
        dim_provider=[
            provider_row(1),
            provider_row(2, specialty=None),
            provider_row(3, "Elm"),
        ],
        fact_claim=[
            fact_row("2026-01-01", 300),
            fact_row("2025-01-01", 100),
            fact_row("2025-12-31", 50, provider_key=2),
            fact_row("2026-01-01", 7, provider_key=3),
        ],
    )
    assert texts(
        business.top_providers_yoy(warehouse, AS_OF), "rank_cy", "yoy_diff", "yoy_pct"
    ) == [
        (1, "200.00", "200.0"),
        (1, "250.00", "500.0"),
        (3, "7.00", None),
    ]
    assert texts(business.top_providers_yoy(warehouse, AS_OF, top=1), "py_paid") == [
        ("50.00",)
    ]


def test_utilization_denominator_is_members_starting_that_month(spark):
    warehouse = FakeWarehouse(
        spark,
        dim_member=[member(1, "a"), member(2, "b"), member(3, "b", is_current=False)],
        fact_claim=[
            fact_row("2025-12-31"),
            *[fact_row("2026-01-20")] * 3,
            fact_row("2026-02-01"),
        ],
    )
    report = business.member_utilization_by_plan(warehouse, AS_OF)
    assert texts(report) == [
        ("HMO", "2026-01", 3, 2, "1500.0"),
        ("HMO", "2026-02", 1, None, None),
    ]


def test_denial_report_requires_more_than_100_claims(spark):
    facts = [
        fact_row(
            "2026-03-01",
            claim_type=claim_type,
            claim_status="Denied" if n < 10 else "Pending",
            total_billed=2,
        )
        for claim_type, count in [("few", 100), ("enough", 101)]
        for n in range(count)
    ]
    warehouse = FakeWarehouse(spark, dim_provider=[provider_row(1)], fact_claim=facts)
    report = business.denials_by_specialty(warehouse, AS_OF)
    assert texts(report) == [("Heart", "enough", 101, 10, "9.90", "20.00")]


def test_network_cost_counts_member_with_two_versions_once(spark):
    warehouse = FakeWarehouse(
        spark,
        dim_member=[member(1, "a", is_current=False), member(2, "a")],
        dim_provider=[provider_row(1, network_status="In-Network")],
        fact_claim=[
            fact_row("2026-01-01", 10),
            fact_row("2026-06-01", 20, member_key=2),
            fact_row("2024-12-31", 99),
        ],
    )
    assert texts(business.network_cost_comparison(warehouse, AS_OF)) == [
        (2026, "In-Network", 1, 2, "30.00", "30.00")
    ]


def test_moving_averages_skip_empty_months(spark):
    facts = [
        fact_row("2024-07-05"),
        fact_row("2026-01-01"),
        *[fact_row("2026-02-01")] * 2,
        *[fact_row("2026-05-01")] * 6,
    ]
    report = business.monthly_volume_moving_avg(
        FakeWarehouse(spark, fact_claim=facts), AS_OF
    )
    assert texts(report, "year_month", "rolling_3mo_claims") == [
        ("2026-01", 1),
        ("2026-02", 2),
        ("2026-05", 3),
    ]


def test_cohorts_count_claims_across_member_versions_through_first_anniversary(spark):
    warehouse = FakeWarehouse(
        spark,
        dim_member=[
            member(1, "two claims", "2020-01-01", is_current=False),
            member(2, "two claims", "2024-02-29"),
            member(3, "one claim", "2024-05-01"),
            member(4, "no claims", "2024-05-01"),
        ],
        fact_claim=[
            fact_row("2024-02-28"),
            fact_row("2024-02-29"),
            fact_row("2025-02-28", member_key=2),
            fact_row("2025-03-01", member_key=2),
            fact_row("2024-06-01", member_key=3),
        ],
    )
    assert texts(business.member_cohort_first_year(warehouse)) == [
        ("2024-01-01", 2, "1.50", 1.5)
    ]


def test_running_totals_are_reported_above_threshold_and_reset_per_provider_version(
    spark,
):
    warehouse = FakeWarehouse(
        spark,
        dim_provider=[provider_row(1), provider_row(2)],
        fact_claim=[
            fact_row("2026-01-01", "150000.00"),
            fact_row("2026-01-02", "0.01"),
            fact_row("2026-01-03", "849999.99"),
            fact_row("2026-01-04", "5.00", provider_key=2),
        ],
    )
    report = business.provider_ytd_cumulative(warehouse, AS_OF)
    assert texts(report, "full_date", "threshold_flag") == [
        ("2026-01-02", None),
        ("2026-01-03", "ALERT: >$1M YTD"),
    ]


def test_reports_from_summary_tables_match_reports_from_base_tables(
    spark, store, odd_dir
):
    warehouse = get_scratch_warehouse(spark, odd_dir, AS_OF, FACT_CLAIM)
    with store.transaction() as tx:
        summaries.refresh_member_month_snapshot(tx, warehouse)
        summaries.refresh_provider_daily_summary(tx, warehouse)
    ytd_df = business.provider_ytd_cumulative(
        warehouse, AS_OF, days=store.read(summaries.PROVIDER_DAILY_SUMMARY)
    )
    assert texts(ytd_df) == texts(business.provider_ytd_cumulative(warehouse, AS_OF))
    assert not any(FACT_CLAIM.name in path for path in ytd_df.inputFiles())
    utilization_df = business.member_utilization_by_plan(
        warehouse, AS_OF, store.read(summaries.MEMBER_MONTH_SNAPSHOT)
    )
    assert texts(utilization_df) == texts(
        business.member_utilization_by_plan(warehouse, AS_OF)
    )


def test_summary_reports_match_fact_table_reports_after_each_load(
    spark, odd_dir, monkeypatch
):
    original_refresh = summaries.refresh_summaries
    snapshots = {}

    def snapshot_and_refresh(store, as_of):
        snapshots[as_of] = store.snapshot()
        original_refresh(store, as_of)

    monkeypatch.setattr(summaries, "refresh_summaries", snapshot_and_refresh)
    actual_df = spark.createDataFrame(
        jobs.build_reports_from_summaries(spark, odd_dir).toArrow()
    )
    assert len(snapshots) == 2
    for as_of, warehouse in snapshots.items():
        for name in summaries.SUMMARY_REPORTS:
            expected_df = getattr(business, name)(warehouse, as_of)
            assert texts(
                actual_df.where(f"as_of = '{as_of}' AND report_name = '{name}'"),
                *expected_df.columns,
            ) == texts(expected_df)


def test_every_quality_check_detects_its_violation(spark):
    current = {"is_current": True, "effective_start": "2026-01-01"}
    warehouse = FakeWarehouse(
        spark,
        dim_member=[
            member(1, "a"),
            member(2, "b"),
            member(3, "b"),
            member(4, "c", is_current=False),
        ],
        dim_provider=[
            provider_row(key, provider_id=provider_id, **current)
            for key, provider_id in enumerate("aab")
        ],
        dim_procedure=[{"procedure_key": -1}, {"procedure_key": 1}],
        fact_claim=[
            fact_row("2026-01-01", "105.00", claim_key=1, total_allowed=100),
            fact_row(
                "2025-12-31", "105.01", claim_key=2, total_allowed=100, member_key=-1
            ),
        ],
        fact_claim_line=[
            {"claim_key": 1, "procedure_key": 1},
            {"claim_key": 9, "procedure_key": -1},
        ],
    )
    assert (
        texts(checks.quality_report(warehouse).drop("check_name"))
        == [(2, 1, 1, "50.00", "FAIL")] * 7
    )


def test_quality_checks_fail_on_empty_tables(spark):
    report = checks.quality_report(FakeWarehouse(spark)).drop("check_name")
    assert (
        texts(report)
        == [(0, 0, 0, None, "FAIL")] * 2 + [(0, None, None, None, "FAIL")] * 5
    )


def test_check_status_uses_unrounded_pass_rate(spark):
    counts_df = make_df(
        spark, "total_rows_evaluated bigint, passed bigint", [(100, 99), (20000, 19799)]
    )
    assert texts(checks.with_check_status(counts_df)) == [
        (100, 99, "99.00", "PASS"),
        (20000, 19799, "99.00", "FAIL"),
    ]


def test_dlq_summary_window_starts_at_midnight_seven_days_ago(spark):
    timestamps = [
        "2026-06-28 23:59:59.999999",
        "2026-06-29 00:00:00",
        "2026-09-01 00:00:00",
    ]
    dlq_df = make_df(
        spark,
        DEAD_LETTERS.ddl,
        [{"error_type": "MISSING_DATE", "created_at": ts} for ts in timestamps],
    )
    assert texts(load_audits.dlq_summary(dlq_df, AS_OF)) == [
        ("MISSING_DATE", 2, timestamps[1], timestamps[2])
    ]
