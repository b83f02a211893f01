"""Entry points that run each streaming job over a source folder.

Each job backfills a new scratch store from the source folder in several batches, restarting
between them, and returns the resulting table.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimstar.defaults import AS_OF, LOAD_TIME
from claimstar.functions.money import AMOUNT
from claimstar.plans.load import load_warehouse
from claimstar.schemas.source import (
    CLAIM_FEED,
    CLAIM_LINES,
    CLAIMS,
    PROVIDER_NETWORK_HISTORY,
)
from claimstar.schemas.star import DEAD_LETTERS, FACT_CLAIM
from claimstar.sources.source import Source
from claimstar.sources.store import TableStore
from claimstar.streaming import claims, feed, network
from claimstar.streaming.backfill import backfill


def stream_fact_claim_load(
    spark: SparkSession, source_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load claim headers from a stream exactly once, and return each claim with its destination table."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "warehouse")
    load_warehouse(spark, source, store.root, load_time, FACT_CLAIM.parents.values())
    backfill(
        source,
        [CLAIMS],
        lambda headers: claims.load_claims(headers, store, lambda: load_time),
    )

    loaded = store.read(FACT_CLAIM).selectExpr(
        "claim_id",
        f"'{FACT_CLAIM.name}' AS table_name",
        "string(NULL) AS error_type",
        "date_key",
        "total_paid",
    )
    rejected = store.read(DEAD_LETTERS).selectExpr(
        "claim_id",
        f"'{DEAD_LETTERS.name}' AS table_name",
        "error_type",
        f"inline(array(from_json(source_payload, 'date_key int, total_paid {AMOUNT}')))",
    )
    return loaded.unionByName(rejected)


def stream_claim_line_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match streams of headers and lines, and track which claims are complete."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "stream")
    backfill(
        source,
        [CLAIMS, CLAIM_LINES],
        lambda headers, lines: claims.track_claim_completeness(headers, lines, store),
    )
    return store.read(claims.CLAIM_STATES)


def stream_provider_ytd_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain alerts for providers whose year-to-date payments have reached one million."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "stream")
    backfill(
        source,
        [CLAIMS],
        lambda headers: claims.monitor_provider_payments(headers, store),
    )
    return store.read(claims.YTD_ALERTS)


def stream_claim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each claim's latest version from a stream with duplicate and out-of-order deliveries."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "stream")
    backfill(
        source, [CLAIM_FEED], lambda deliveries: feed.upsert_claims(deliveries, store)
    )
    return store.read(feed.LATEST_DELIVERIES).select(
        "claim_id",
        "delivery_id",
        "received_at",
        "processed_date",
        "claim_status",
        "denial_reason",
        "total_paid",
        "version_count",
    )


def stream_quality_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the daily data quality of incoming claims against a 99 percent pass rate threshold."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "stream")
    members = source.members
    providers = source.providers
    backfill(
        source,
        [CLAIM_FEED],
        lambda deliveries: feed.monitor_quality(deliveries, members, providers, store),
    )
    return store.read(feed.DAILY_QUALITY)


def stream_monthly_summary(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally update the monthly summary as new and reprocessed claims arrive."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "stream")
    initial_claims = source.claims
    backfill(
        source,
        [CLAIM_FEED],
        lambda deliveries: feed.maintain_monthly_summary(
            deliveries, initial_claims, store, as_of
        ),
    )
    return store.read(feed.RUNNING_SUMMARY)


def stream_provider_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain provider network versions from a stream of out-of-order updates."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "stream")
    backfill(
        source,
        [PROVIDER_NETWORK_HISTORY],
        lambda updates: network.maintain_versions(updates, store),
    )
    return store.read(network.NETWORK_VERSIONS)
