"""Audits of completed loads and of the expected outcome of the next incremental load."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, when

from claimstar.functions.claims import is_paid, paid_within_allowed
from claimstar.functions.dates import month_start, timestamp_ntz_literal, year_month
from claimstar.functions.money import AMOUNT, total
from claimstar.operators.combine import splittable_join, union_all
from claimstar.operators.incremental import is_after_watermark, skip_loaded
from claimstar.operators.temporal import latest_per_key
from claimstar.plans.replay import enrich_dead_letters, is_header_dead_letter
from claimstar.schemas.star import (
    DEAD_LETTERS,
    DIM_PROVIDER,
    FACT_CLAIM,
    REPLAY_OUTCOMES,
)
from claimstar.sources.store import Snapshot


def dlq_summary(
    dead_letters: DataFrame, as_of: date, lookback_days: int = 7
) -> DataFrame:
    """Count dead letters by error type, starting at midnight ``lookback_days`` before ``as_of``."""
    return (
        dead_letters.where(
            f"created_at >= TIMESTAMP_NTZ '{as_of - timedelta(days=lookback_days)}'"
        )
        .groupBy("error_type")
        .agg(
            expr("count(*) AS error_count"),
            expr("min(created_at) AS first_occurrence"),
            expr("max(created_at) AS last_occurrence"),
        )
        .orderBy(desc("error_count"))
    )


def get_unresolved_dead_letters(warehouse: Snapshot) -> DataFrame:
    """Return unresolved dead letters, with ``error_type`` taken from the latest replay, if any."""
    dead_letters = warehouse.read(DEAD_LETTERS).join(
        warehouse.read(REPLAY_OUTCOMES).select("dlq_id", "latest_outcome"),
        "dlq_id",
        "left",
    )
    return dead_letters.withColumn(
        "error_type", coalesce("latest_outcome", "error_type")
    ).drop("latest_outcome")


def dlq_backlog(warehouse: Snapshot) -> DataFrame:
    """Summarize dead-letter counts and paid amounts by first error and latest outcome, including recovered records."""
    retried = warehouse.read(REPLAY_OUTCOMES)
    not_retried = skip_loaded(
        enrich_dead_letters(warehouse.read(DEAD_LETTERS)), retried, ["dlq_id"]
    )
    return (
        union_all(
            [retried, not_retried.withColumn("latest_outcome", col("first_error"))]
        )
        .groupBy("record_type", "first_error", "latest_outcome")
        .agg(
            expr("count(*) AS error_count"),
            expr("count(DISTINCT claim_id) AS claim_count"),
            total("paid").alias("paid_amount"),
            expr("min(service_date) AS first_service"),
            expr("max(service_date) AS last_service"),
        )
        .coalesce(1)
        .orderBy(desc("error_count"))
    )


def with_source_timestamps(
    dead_letters: DataFrame, claims: DataFrame, default_timestamp: datetime
) -> DataFrame:
    """Set each dead letter's ``created_at`` to its source claim's ``updated_at``, or ``default_timestamp`` if null.

    A bulk load gives years of rejected rows the same timestamp, which hides whether an error still occurs.
    """
    source_timestamps = claims.select(
        "claim_id",
        coalesce("updated_at", timestamp_ntz_literal(default_timestamp)).alias(
            "created_at"
        ),
    )
    return splittable_join(
        dead_letters.drop("created_at"), source_timestamps, ["claim_id"]
    )


def overpaid_claims(warehouse: Snapshot) -> DataFrame:
    """List the paid claims that fail the overpayment check, with the amount to recover."""
    overpaid = warehouse.read(FACT_CLAIM).where(is_paid() & ~paid_within_allowed())
    return overpaid.join(warehouse.read(DIM_PROVIDER), "provider_key").selectExpr(
        "claim_id",
        "provider_id",
        "service_date",
        "total_allowed",
        "total_paid",
        "total_paid - total_allowed AS overpaid_amount",
    )


def load_reconciliation(warehouse: Snapshot, claims: DataFrame) -> DataFrame:
    """Reconcile source claim counts and paid amounts by service month as loaded, rejected or skipped.

    Loaded and rejected amounts come from the warehouse, so a claim that was altered or appears in
    both tables shows up as a discrepancy for its month.
    """
    rejected_paid_expr = (
        f"from_json(source_payload, 'total_paid {AMOUNT}').total_paid AS rejected"
    )
    claim_amounts = union_all(
        [
            claims.select(
                "claim_id",
                month_start("service_date").alias("month"),
                expr("total_paid AS source"),
            ),
            warehouse.read(FACT_CLAIM).selectExpr("claim_id", "total_paid AS loaded"),
            warehouse.read(DEAD_LETTERS)
            .where(is_header_dead_letter())
            .selectExpr("claim_id", rejected_paid_expr),
        ]
    )
    amount_columns = ("source", "loaded", "rejected")
    per_claim = claim_amounts.groupBy("claim_id").agg(
        *(F.max(column).alias(column) for column in ("month", *amount_columns))
    )
    monthly_totals = (
        per_claim.where("source IS NOT NULL")
        .groupBy("month")
        .agg(
            *(count(column).alias(f"{column}_claims") for column in amount_columns),
            expr("count_if(loaded IS NULL AND rejected IS NULL) AS skipped_claims"),
            *(total(column).alias(f"{column}_paid") for column in amount_columns),
        )
    )
    return monthly_totals.select(year_month("month").alias("year_month"), "*").drop(
        "month"
    )


def high_water_mark_audit(
    warehouse: Snapshot, feed: DataFrame, mark: date | None = None
) -> DataFrame:
    """Classify how the next incremental load would handle the latest version of each claim in the feed.

    ``mark`` defaults to the stored high-water mark. A claim after it is ``TAKEN``, or a ``CONFLICT`` that fails
    the load if the claim already exists. Other claims are skipped, as a ``MISSED_UPDATE`` or a ``MISSED_CLAIM``.
    """
    deliveries = feed.select("claim_id", "delivery_id", "processed_date").dropna()
    loaded_claims = warehouse.matching(FACT_CLAIM, deliveries, ["claim_id"]).selectExpr(
        "claim_id", "true AS stored"
    )
    after_watermark = is_after_watermark(
        "processed_date", mark or warehouse.high_water_mark(FACT_CLAIM)
    )
    outcome = when(after_watermark, expr("if(stored, 'CONFLICT', 'TAKEN')")).otherwise(
        expr("if(stored, 'MISSED_UPDATE', 'MISSED_CLAIM')")
    )
    latest_deliveries = latest_per_key(deliveries, ["claim_id"], ["delivery_id"])
    return (
        latest_deliveries.join(loaded_claims, "claim_id", "left")
        .withColumn("outcome", outcome)
        .drop("stored")
    )
