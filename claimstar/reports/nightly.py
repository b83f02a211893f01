"""Nightly pipeline that loads the warehouse from the source and publishes reports."""

from collections.abc import Callable
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimstar.plans.load import load_warehouse
from claimstar.quality.checks import quality_report
from claimstar.reports import business
from claimstar.reports.summaries import (
    MEMBER_MONTH_SNAPSHOT,
    MONTHLY_SUMMARY,
    PROVIDER_DAILY_SUMMARY,
    refresh_summaries,
)
from claimstar.runtime.execution import run_in_parallel
from claimstar.schemas.table import Table
from claimstar.sources.store import Snapshot, TableStore

REPORTS: dict[str, Callable[[Snapshot, date], DataFrame]] = {
    "top_providers_yoy": business.top_providers_yoy,
    "diagnosis_category_spend": business.diagnosis_category_spend,
    "member_utilization_by_plan": business.member_utilization_by_plan,
    "denials_by_specialty": business.denials_by_specialty,
    "network_cost_comparison": business.network_cost_comparison,
    "monthly_volume_moving_avg": business.monthly_volume_moving_avg,
    "member_cohort_first_year": lambda warehouse, _: business.member_cohort_first_year(
        warehouse
    ),
    "provider_ytd_cumulative": business.provider_ytd_cumulative,
    "quality_report": lambda warehouse, _: quality_report(warehouse),
}

# Outputs that reuse the refreshed summaries instead of recomputing them from the base tables.
_SUMMARY_BACKED_REPORTS: dict[str, Callable[[Snapshot, date], DataFrame]] = {
    "member_utilization_by_plan": lambda warehouse, as_of: business.member_utilization_by_plan(
        warehouse, as_of, starts=warehouse.read(MEMBER_MONTH_SNAPSHOT)
    ),
    "provider_ytd_cumulative": lambda warehouse, as_of: business.provider_ytd_cumulative(
        warehouse, as_of, days=warehouse.read(PROVIDER_DAILY_SUMMARY)
    ),
    **dict.fromkeys(
        ["monthly_volume_moving_avg", MONTHLY_SUMMARY.name],
        lambda warehouse, _: warehouse.read(MONTHLY_SUMMARY).orderBy("year_month"),
    ),
}


def run_nightly(
    spark: SparkSession, source_dir: str, output_dir: str, as_of: date
) -> dict[str, DataFrame]:
    """Load ``<output_dir>/warehouse`` and publish its reports to ``<output_dir>/reports``.

    Summary tables are refreshed first and reused where possible. All outputs are built from a single
    warehouse snapshot and atomically replace the previous run's. Failed quality checks are reported
    but do not fail the run. Returns the published outputs, read back from storage and keyed by name.
    """
    store = TableStore(spark, f"{output_dir}/warehouse")
    load_warehouse(spark, source_dir, store.root, datetime.combine(as_of, time()))
    refresh_summaries(store, as_of)
    warehouse = store.snapshot()
    report_builders = REPORTS | _SUMMARY_BACKED_REPORTS

    with TableStore(spark, f"{output_dir}/reports").transaction() as tx:

        def write_report(name: str) -> None:
            report_df = report_builders[name](warehouse, as_of)
            tx.replace(Table.like(name, report_df), report_df)

        run_in_parallel(
            spark, [partial(write_report, name) for name in report_builders]
        )
    return read_published_outputs(spark, output_dir)


def read_published_outputs(
    spark: SparkSession, output_dir: str
) -> dict[str, DataFrame]:
    """Return the outputs of the latest nightly run in ``output_dir``, keyed by name."""
    snapshot = TableStore(spark, f"{output_dir}/reports").snapshot()
    return {
        name: spark.read.parquet(*snapshot.folders(name))
        for name in sorted(snapshot.batches)
    }
