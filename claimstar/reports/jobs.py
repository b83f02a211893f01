"""Job entry points that run each report against a source directory.

Each job loads the warehouse tables it needs into scratch storage, as of its report date. Jobs in
the same Spark application reuse that load when they read the same source.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimstar.defaults import AS_OF, LOAD_TIME, PRIOR_AS_OF, PRIOR_LOAD_TIME
from claimstar.operators.combine import union_all
from claimstar.operators.statistics import count_table_rows
from claimstar.plans.load import load_warehouse, get_scratch_warehouse
from claimstar.reports import business, lines, summaries
from claimstar.reports.nightly import run_nightly
from claimstar.runtime.scratch import new_scratch_path
from claimstar.schemas.star import DIM_MEMBER, DIM_PROVIDER, FACT_CLAIM, FACT_CLAIM_LINE
from claimstar.sources.source import Source, build_prior_source
from claimstar.sources.store import TableStore


def top_providers_yoy(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return this year's top 20 providers by paid amount, with a year-over-year comparison."""
    return business.top_providers_yoy(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM), as_of
    )


def diagnosis_category_spend(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return this year's ranked spend by diagnosis category and ICD chapter."""
    return business.diagnosis_category_spend(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM_LINE), as_of
    )


def member_utilization_by_plan(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return claims per 1,000 starting members by plan type and month, from the start of this year."""
    return business.member_utilization_by_plan(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM), as_of
    )


def denials_by_specialty(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return this year's denial rate and denied amount by provider specialty and claim type."""
    return business.denials_by_specialty(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM), as_of
    )


def network_cost_comparison(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare in-network and out-of-network paid amounts per member per year."""
    return business.network_cost_comparison(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM), as_of
    )


def monthly_volume_moving_avg(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return claim volume and spend for the last 24 months, with three-month moving averages."""
    return business.monthly_volume_moving_avg(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM), as_of
    )


def member_cohort_first_year(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the mean and median claim count in members' first 12 months, by enrollment year."""
    return business.member_cohort_first_year(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM)
    )


def provider_ytd_cumulative(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return cumulative year-to-date payments per provider, flagging totals of one million or more."""
    return business.provider_ytd_cumulative(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM), as_of
    )


def procedure_utilization(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return line, claim and member counts, units, spend and median allowed amount by procedure and year."""
    return lines.procedure_utilization(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM_LINE)
    )


def claim_line_drill_through(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write a denormalized table of claim lines with header and dimension attributes, for BI tools."""
    warehouse = get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM_LINE)
    store = TableStore.in_scratch(spark, "drill-through")
    store.replace(lines.DRILL_THROUGH, lines.drill_through(warehouse))
    return store.read(lines.DRILL_THROUGH).drop("service_year")


def monthly_summary_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    first_stored: date = PRIOR_AS_OF,
) -> DataFrame:
    """Materialize the monthly summary as of ``first_stored``, refresh it, and return both snapshots."""
    warehouse = get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM)
    store = TableStore.in_scratch(spark, "summaries")
    snapshot_dfs = []
    for snapshot_date, processed_by in [(first_stored, first_stored), (as_of, None)]:
        with store.transaction() as tx:
            summaries.refresh_monthly_summary(
                tx, warehouse, snapshot_date, processed_by
            )
        snapshot_dfs.append(
            store.read(summaries.MONTHLY_SUMMARY).select(
                lit(snapshot_date).alias("as_of"), "*"
            )
        )
    return union_all(snapshot_dfs)


def live_monthly_summary(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Combine the monthly summary, materialized as of the first of the month, with this month's facts."""
    warehouse = get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM)
    store = TableStore.in_scratch(spark, "summaries")
    snapshot_date = as_of.replace(day=1)
    with store.transaction() as tx:
        summaries.refresh_monthly_summary(
            tx, warehouse, snapshot_date, processed_by=snapshot_date
        )
    return summaries.live_monthly_summary(
        store.read(summaries.MONTHLY_SUMMARY), warehouse, as_of
    )


def member_month_snapshot(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Materialize member counts by plan type and start month."""
    warehouse = get_scratch_warehouse(spark, source_dir, as_of, DIM_MEMBER)
    store = TableStore.in_scratch(spark, "summaries")
    with store.transaction() as tx:
        summaries.refresh_member_month_snapshot(tx, warehouse)
    return store.read(summaries.MEMBER_MONTH_SNAPSHOT)


def provider_daily_summary(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Materialize daily paid totals per provider, so running totals avoid a fact table scan."""
    warehouse = get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM)
    store = TableStore.in_scratch(spark, "summaries")
    with store.transaction() as tx:
        summaries.refresh_provider_daily_summary(tx, warehouse)
    daily_df = store.read(summaries.PROVIDER_DAILY_SUMMARY).join(
        warehouse.read(DIM_PROVIDER), "provider_key"
    )
    return daily_df.select(
        "provider_key", "provider_id", "date_key", "claim_count", "daily_paid"
    )


def build_reports_from_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the summaries after the prior and current loads, and union the three reports from each."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "warehouse")
    report_dfs = []
    for load_source, load_time in [
        (build_prior_source(source, PRIOR_AS_OF), PRIOR_LOAD_TIME),
        (source, LOAD_TIME),
    ]:
        as_of = load_time.date()
        load_warehouse(spark, load_source, store.root, load_time)
        summaries.refresh_summaries(store, as_of)
        for name, build_report in summaries.SUMMARY_REPORTS.items():
            report_dfs.append(
                build_report(store.snapshot(), as_of).withColumns(
                    {"as_of": lit(as_of), "report_name": lit(name)}
                )
            )
    combined_df = union_all(report_dfs).withColumnRenamed(
        "effective_start", "provider_start"
    )
    key_columns = [
        "as_of",
        "report_name",
        "year_month",
        "plan_type",
        "provider_id",
        "provider_start",
        "full_date",
    ]
    return combined_df.select(
        *key_columns,
        *(column for column in combined_df.columns if column not in key_columns)
    )


def nightly_reporting_run(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load a new warehouse, publish all reports, and return the row count of each output."""
    outputs = run_nightly(spark, source_dir, new_scratch_path(spark, "nightly"), as_of)
    return count_table_rows(outputs).withColumnRenamed("table_name", "output_name")
