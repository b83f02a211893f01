"""Streaming jobs over the claims system's tables, where each row arrives exactly once."""

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from claimstar.functions.claims import is_paid
from claimstar.functions.money import total
from claimstar.operators.combine import union_all
from claimstar.plans.facts import HEADER_GRAIN, append_staged, stage_claims
from claimstar.reports.business import YTD_ALERT_AMOUNT
from claimstar.runtime.execution import run_in_parallel, stage
from claimstar.schemas.star import DEAD_LETTERS, FACT_CLAIM
from claimstar.schemas.table import Table
from claimstar.sources.store import TableStore, Transaction
from claimstar.streaming.sink import transactional_sink

CLAIM_STATES = Table(
    "claim_states",
    """claim_id string NOT NULL, declared_lines smallint, lines_seen bigint NOT NULL,
    lines_paid decimal(22,2) NOT NULL, state string NOT NULL""",
    merge_key=("claim_id",),
)

PROVIDER_DAILY_PAYMENTS = Table(
    "provider_days",
    "provider_id string NOT NULL, year_number int NOT NULL, service_date date NOT NULL, paid decimal(22,2) NOT NULL",
    merge_key=("provider_id", "year_number", "service_date"),
)

YTD_ALERTS = Table(
    "provider_ytd_alerts",
    """provider_id string NOT NULL, year_number int NOT NULL, crossed_on date NOT NULL,
    paid_at_crossing decimal(22,2) NOT NULL, year_paid decimal(22,2) NOT NULL""",
)


def load_claims(
    claims: DataFrame, warehouse: TableStore, clock: Callable[[], datetime]
) -> DataStreamWriter:
    """Load claim headers into the fact and dead-letter tables, using the dimensions as of each micro-batch.

    The stream's checkpoint replaces the high-water mark. ``clock`` returns each batch's load time.
    """

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        append_staged(
            tx, HEADER_GRAIN, stage_claims(tx, batch, small_batch=True), clock()
        )
        for table in (FACT_CLAIM, DEAD_LETTERS):
            tx.compact(table)

    return transactional_sink(claims, warehouse, "load_claims", apply_batch)


def track_claim_completeness(
    claims: DataFrame, lines: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Track in ``claim_states`` whether each claim has its header and all its lines, in any arrival order."""
    arrivals = union_all(
        [
            claims.selectExpr("claim_id", "line_count AS declared_lines"),
            lines.selectExpr(
                "claim_id", "1L AS lines_seen", "paid_amount AS lines_paid"
            ),
        ]
    )
    return transactional_sink(arrivals, store, "match_lines", _update_states)


def _update_states(tx: Transaction, arrivals: DataFrame) -> None:
    existing = tx.matching(CLAIM_STATES, arrivals, ["claim_id"])
    totals = (
        union_all([existing, arrivals])
        .groupBy("claim_id")
        .agg(
            expr("max(declared_lines) AS declared_lines"),
            expr("coalesce(sum(lines_seen), 0) AS lines_seen"),
            total("lines_paid").alias("lines_paid"),
        )
    )
    state_expr = """CASE
        WHEN declared_lines IS NULL THEN 'NO_HEADER'
        WHEN lines_seen < declared_lines THEN 'WAITING'
        WHEN lines_seen > declared_lines THEN 'EXCESS'
        ELSE 'COMPLETE'
    END"""
    tx.upsert(CLAIM_STATES, totals.withColumn("state", expr(state_expr)))


def monitor_provider_payments(
    claims: DataFrame, store: TableStore, threshold: Decimal = YTD_ALERT_AMOUNT
) -> DataStreamWriter:
    """Maintain ``provider_ytd_alerts``: the first date each year that a provider's YTD payments reach ``threshold``.

    Payments are stored at daily grain, so a late claim or a reversal can change an alert's date or retract it.
    """
    payments = claims.where(is_paid()).selectExpr(
        "provider_id",
        "year(service_date) AS year_number",
        "service_date",
        "total_paid AS paid",
    )
    return transactional_sink(
        payments, store, "watch_provider_payments", partial(_update_alerts, threshold)
    )


def _update_alerts(threshold: Decimal, tx: Transaction, payments: DataFrame) -> None:
    provider_year_key = ["provider_id", "year_number"]
    existing = tx.matching(PROVIDER_DAILY_PAYMENTS, payments, provider_year_key)
    merged = (
        union_all([existing, payments.withColumn("changed", lit(True))])
        .groupBy(*provider_year_key, "service_date")
        .agg(total("paid").alias("paid"), expr("any(changed) AS changed"))
    )
    with stage(merged) as daily_totals:
        ytd_paid = F.sum("paid").over(
            Window.partitionBy(*provider_year_key).orderBy("service_date")
        )
        crossing = struct(
            col("service_date").alias("crossed_on"), ytd_paid.alias("paid_at_crossing")
        )
        updated_alerts = (
            daily_totals.withColumn("crossing", when(ytd_paid >= threshold, crossing))
            .groupBy(*provider_year_key)
            .agg(expr("min(crossing) AS crossing"), total("paid").alias("year_paid"))
            .where("crossing IS NOT NULL")
            .select(*provider_year_key, "crossing.*", "year_paid")
        )
        alerts = (
            tx.read(YTD_ALERTS)
            .join(daily_totals, provider_year_key, "left_anti")
            .unionByName(updated_alerts)
        )
        run_in_parallel(
            tx.spark,
            [
                lambda: tx.upsert(
                    PROVIDER_DAILY_PAYMENTS, daily_totals.where("changed")
                ),
                lambda: tx.replace(YTD_ALERTS, alerts),
            ],
        )
