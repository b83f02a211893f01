"""Every job whose result can be stated in SQL returns exactly that result."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from claimstar.analytics import jobs as analytics
from claimstar.extracts import jobs as extracts
from claimstar.plans import jobs as plans
from claimstar.quality import jobs as quality
from claimstar.reports import jobs as reports
from claimstar.streaming import jobs as streaming
from tests.support import assert_same_rows, run_reference_sql, to_tuples

EXACT_MATCH_JOBS = [
    plans.warehouse_full_load,
    plans.warehouse_incremental_load,
    plans.warehouse_load_restart,
    plans.source_snapshot_load,
    plans.dim_date_load,
    plans.fact_claim_line_incremental,
    plans.dlq_replay,
    plans.dlq_line_replay,
    plans.fact_layout,
    plans.claims_retention_archive,
    plans.dim_provider_backfill,
    plans.member_type1_upsert,
    plans.claim_append_new,
    plans.claim_adjustment_merge,
    plans.claim_batch_validation,
    reports.top_providers_yoy,
    reports.diagnosis_category_spend,
    reports.member_utilization_by_plan,
    reports.denials_by_specialty,
    reports.network_cost_comparison,
    reports.monthly_volume_moving_avg,
    reports.member_cohort_first_year,
    reports.provider_ytd_cumulative,
    reports.procedure_utilization,
    reports.claim_line_drill_through,
    reports.monthly_summary_refresh,
    reports.live_monthly_summary,
    reports.member_month_snapshot,
    reports.nightly_reporting_run,
    quality.quality_report,
    quality.dlq_summary,
    quality.dlq_backlog_report,
    quality.paid_over_allowed_claims,
    quality.load_reconciliation,
    quality.high_water_mark_audit,
    quality.source_row_counts,
    quality.source_constraint_audit,
    quality.orphan_codes,
    quality.history_integrity_audit,
    quality.provider_anachronistic_claims,
    quality.header_line_reconciliation,
    quality.duplicate_claims,
    analytics.point_in_time_lookup,
    analytics.plan_coverage_spans,
    analytics.pmpm_by_plan,
    analytics.deductible_accumulator,
    analytics.member_360,
    analytics.member_spend_rank,
    analytics.care_episodes,
    analytics.member_identity_clusters,
    analytics.denial_reasons_by_provider,
    analytics.network_cost_at_service_date,
    analytics.network_change_impact,
    analytics.claim_lag_triangle,
    extracts.allocate_lines,
    extracts.expand_code_ranges,
    streaming.stream_fact_claim_load,
    streaming.stream_claim_line_match,
    streaming.stream_provider_ytd_alerts,
    streaming.stream_claim_upsert,
    streaming.stream_quality_monitor,
    streaming.stream_monthly_summary,
    streaming.stream_provider_history,
]

# The columns that a job's rows are sorted by.
SORT_COLUMNS_BY_JOB = {
    plans.source_snapshot_load: ["table_name"],
    reports.top_providers_yoy: ["cy_paid", "provider_name", "specialty", "py_paid"],
    reports.diagnosis_category_spend: ["total_paid"],
    reports.member_utilization_by_plan: ["year_month", "plan_type"],
    reports.denials_by_specialty: ["denial_rate_pct"],
    reports.network_cost_comparison: ["year_number", "network_status"],
    reports.monthly_volume_moving_avg: ["year_month"],
    reports.member_cohort_first_year: ["cohort_year"],
    reports.provider_ytd_cumulative: ["provider_name", "full_date"],
    quality.quality_report: ["check_name"],
    quality.dlq_summary: ["error_count"],
    quality.dlq_backlog_report: ["error_count"],
}

# Jobs with surrogate keys, whose values SQL cannot state: each key and the columns that it stands for.
SURROGATE_KEY_JOBS = {
    plans.dim_member_load: {"member_key": ["member_id", "is_current"]},
    plans.dim_member_reload: {"member_key": ["member_id", "is_current"]},
    plans.dim_provider_load: {"provider_key": ["provider_id", "is_current"]},
    plans.dim_provider_reload: {"provider_key": ["provider_id", "is_current"]},
    plans.member_history_rebuild: {"member_key": ["member_id", "effective_start"]},
    plans.fact_claim_load: {
        "claim_key": ["claim_id"],
        "member_key": ["member_id"],
        "provider_key": ["provider_id"],
    },
    plans.fact_claim_incremental: {"claim_key": ["claim_id"]},
    plans.fact_claim_rekey: {"claim_key": ["claim_id"], "prior_key": ["claim_id"]},
    plans.fact_claim_line_load: {
        "claim_line_key": ["claim_id", "claim_line_number"],
        "claim_key": ["claim_id"],
    },
    reports.provider_daily_summary: {"provider_key": ["provider_id"]},
}
PLACEHOLDER_ROW_JOBS = (plans.dim_member_load, plans.dim_provider_load)

# Jobs that return a key both as it is and as it was after their first batch.
UPSERT_KEY_BY_JOB = {
    plans.dim_plan_upsert: "plan_key",
    plans.dim_diagnosis_upsert: "diagnosis_key",
    plans.dim_procedure_upsert: "procedure_key",
    plans.surrogate_keys: "claim_line_key",
}


def parametrize_jobs(jobs):
    """Try every job on the odd source, and those that need no warehouse of their own on the sample too."""
    cases = [
        pytest.param(job, source, id=f"{source}-{job.__name__}")
        for job in jobs
        for source in (
            ["odd"]
            if job.__module__ in (plans.__name__, streaming.__name__)
            else ["odd", "sample"]
        )
    ]
    return pytest.mark.parametrize(("job", "source"), cases)


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, sample_dir):
    """Run the selected jobs several at a time, since on small tables each mostly waits for Spark."""
    folders = {"odd": odd_dir, "sample": sample_dir}

    def run(job, source):
        return job(spark, folders[source]).toArrow(), run_reference_sql(
            folders[source], job.__name__
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    running = {
        (case["job"], case["source"]): pool.submit(run, **case) for case in selected
    }
    yield lambda job, source: running[job, source].result()
    pool.shutdown(cancel_futures=True)


def distinct(table: pa.Table, *columns: str) -> int:
    return len(set(to_tuples(table, *columns)))


@parametrize_jobs(UPSERT_KEY_BY_JOB)
def test_old_keys_stay_and_new_ones_are_greater(results, job, source):
    (actual, expected), key = results(job, source), UPSERT_KEY_BY_JOB[job]
    assert_same_rows(actual, expected, [key, "prior_key"])
    assert distinct(actual, key) == actual.num_rows
    old = {
        now: before
        for now, before in to_tuples(actual, key, "prior_key")
        if before is not None
    }
    new = [now for now, before in to_tuples(actual, key, "prior_key") if before is None]
    assert list(old) == list(old.values())
    assert min(new) > max(old) > 0
