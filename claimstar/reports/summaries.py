"""Materialized summary tables that serve common queries without scanning the fact tables.

Each refresh is a full recompute. Readers see the previous version until the refresh commits.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimstar.reports import business, measures
from claimstar.runtime.execution import run_in_parallel
from claimstar.schemas.star import FACT_CLAIM
from claimstar.schemas.table import Table
from claimstar.sources.store import Snapshot, TableStore, Transaction

MONTHLY_SUMMARY = Table(
    "mv_monthly_claims_summary",
    """year_month string NOT NULL, claim_count bigint NOT NULL, paid_amount decimal(22,2) NOT NULL,
    rolling_3mo_claims bigint NOT NULL, rolling_3mo_paid decimal(22,2) NOT NULL""",
    unique=(("year_month",),),
)

MEMBER_MONTH_SNAPSHOT = Table(
    "member_month_snapshot",
    "plan_type string, year_month string NOT NULL, member_count bigint NOT NULL",
)

PROVIDER_DAILY_SUMMARY = Table(
    "provider_daily_summary",
    """provider_key bigint NOT NULL, date_key int NOT NULL, claim_count bigint NOT NULL,
    daily_paid decimal(22,2) NOT NULL, service_year int NOT NULL""",
    partition_by=("service_year",),
)

SUMMARY_TABLES = (MONTHLY_SUMMARY, MEMBER_MONTH_SNAPSHOT, PROVIDER_DAILY_SUMMARY)


def refresh_monthly_summary(
    tx: Transaction, warehouse: Snapshot, as_of: date, processed_by: date | None = None
) -> int:
    """Rebuild the monthly summary. Set ``processed_by`` to exclude claims processed later and restate a past date."""
    claims_df = measures.read_claims_since(
        warehouse, measures.months_before(as_of, business.TREND_MONTHS)
    )
    if processed_by is not None:
        claims_df = claims_df.where(col("processed_date") <= processed_by)
    return tx.replace(
        MONTHLY_SUMMARY,
        measures.with_moving_averages(
            measures.monthly_fact_totals(warehouse, claims_df)
        ),
    )


def live_monthly_summary(
    stored: DataFrame, warehouse: Snapshot, as_of: date
) -> DataFrame:
    """Return the monthly trend, with closed months from the ``stored`` summary and open months from the fact table."""
    month_start = as_of.replace(day=1)
    open_months_df = measures.monthly_fact_totals(
        warehouse, measures.read_claims_since(warehouse, lit(month_start))
    )
    closed_months_df = stored.where(f"year_month < '{month_start:%Y-%m}'").select(
        *open_months_df.columns
    )
    return measures.with_moving_averages(closed_months_df.unionByName(open_months_df))


def refresh_member_month_snapshot(tx: Transaction, warehouse: Snapshot) -> int:
    """Rebuild the member counts used as the utilization report's denominator."""
    return tx.replace(MEMBER_MONTH_SNAPSHOT, measures.count_member_starts(warehouse))


def refresh_provider_daily_summary(tx: Transaction, warehouse: Snapshot) -> int:
    """Rebuild the daily provider totals used by the cumulative year-to-date report."""
    return tx.replace(
        PROVIDER_DAILY_SUMMARY,
        measures.provider_daily_totals(warehouse.read(FACT_CLAIM)),
    )


def refresh_summaries(store: TableStore, as_of: date) -> None:
    """Refresh all three summary tables in a single transaction."""
    warehouse = store.snapshot()
    refresh_fns = (
        partial(refresh_monthly_summary, as_of=as_of),
        refresh_member_month_snapshot,
        refresh_provider_daily_summary,
    )
    with store.transaction() as tx:
        run_in_parallel(
            store.spark,
            [partial(refresh_fn, tx, warehouse) for refresh_fn in refresh_fns],
        )


# Reports served from the summary tables, which must have been refreshed since the latest warehouse load.
SUMMARY_REPORTS: dict[str, Callable[[Snapshot, date], DataFrame]] = {
    "monthly_volume_moving_avg": lambda warehouse, as_of: live_monthly_summary(
        warehouse.read(MONTHLY_SUMMARY), warehouse, as_of
    ),
    "member_utilization_by_plan": lambda warehouse, as_of: business.member_utilization_by_plan(
        warehouse, as_of, starts=warehouse.read(MEMBER_MONTH_SNAPSHOT)
    ),
    "provider_ytd_cumulative": lambda warehouse, as_of: business.provider_ytd_cumulative(
        warehouse,
        as_of,
        days=warehouse.read(PROVIDER_DAILY_SUMMARY),
        also=["provider_id", "effective_start"],
    ),
}
