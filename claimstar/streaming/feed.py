"""Streaming jobs over the claim feed, which has duplicate and out-of-order deliveries and multiple claim versions."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from claimstar.functions.claims import is_paid, paid_within_allowed
from claimstar.functions.dates import year_month
from claimstar.operators.combine import union_all
from claimstar.operators.incremental import build_key_filter, skip_loaded
from claimstar.operators.temporal import latest_per_key
from claimstar.plans.intake import (
    QUARANTINED_DELIVERIES,
    deduplicate_deliveries,
    is_complete,
    set_aside,
)
from claimstar.quality.checks import with_check_status
from claimstar.reports.business import TREND_MONTHS
from claimstar.reports.measures import (
    monthly_totals,
    months_before,
    with_moving_averages,
)
from claimstar.reports.summaries import MONTHLY_SUMMARY
from claimstar.runtime.execution import run_in_parallel, stage
from claimstar.schemas.source import CLAIM_COLUMNS, CLAIM_FEED, CLAIMS
from claimstar.schemas.table import Table
from claimstar.sources.store import TableStore, Transaction
from claimstar.streaming.sink import transactional_sink

LATEST_DELIVERIES = Table(
    "latest_deliveries",
    f"{CLAIM_COLUMNS}, delivery_id bigint NOT NULL, received_at timestamp_ntz NOT NULL, version_count bigint NOT NULL",
    merge_key=("claim_id",),
)

DAILY_QUALITY = Table(
    "daily_feed_quality",
    """received_date date NOT NULL, check_name string NOT NULL, total_rows_evaluated bigint NOT NULL,
    passed bigint NOT NULL, failed bigint NOT NULL, pass_rate_pct decimal(5,2) NOT NULL, status string NOT NULL""",
)

KNOWN_MEMBERS = Table(
    "known_members", "member_id string NOT NULL", lookup_key=("member_id",)
)
KNOWN_PROVIDERS = Table(
    "known_providers", "provider_id string NOT NULL", lookup_key=("provider_id",)
)

# A separate table, because a micro-batch may only retract amounts that this stream added.
RUNNING_SUMMARY = Table("running_monthly_claims_summary", MONTHLY_SUMMARY.ddl)

# The version of each claim currently in the running summary. delivery_id is null if it predates the feed.
COUNTED_VERSIONS = Table(
    "counted_versions",
    "claim_id string NOT NULL, delivery_id bigint, service_date date NOT NULL, total_paid decimal(12,2)",
    merge_key=("claim_id",),
)


def _build_deduplicating_sink(
    feed: DataFrame,
    store: TableStore,
    name: str,
    *consumers: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build a sink that passes each delivery to the consumers once, however late its duplicates arrive."""
    seen_ids_table = Table(
        f"{name}_seen", "delivery_id bigint NOT NULL", lookup_key=("delivery_id",)
    )

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        seen_ids = tx.matching(seen_ids_table, batch, ["delivery_id"])
        with stage(
            skip_loaded(deduplicate_deliveries(batch), seen_ids, ["delivery_id"])
        ) as new_deliveries:
            writes = [partial(consumer, tx, new_deliveries) for consumer in consumers]
            run_in_parallel(
                tx.spark, [*writes, partial(tx.append, seen_ids_table, new_deliveries)]
            )
        for table in (seen_ids_table, QUARANTINED_DELIVERIES):
            tx.compact(table)

    return transactional_sink(feed, store, name, apply_batch)


def _replace_tables_atomically(
    store: TableStore, dfs_by_table: Mapping[Table, DataFrame]
) -> None:
    with store.transaction() as tx:
        run_in_parallel(
            tx.spark,
            [partial(tx.replace, table, df) for table, df in dfs_by_table.items()],
        )


def upsert_claims(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each claim's latest valid version into ``latest_deliveries`` and quarantine incomplete deliveries."""
    return _build_deduplicating_sink(
        feed,
        store,
        "upsert_claims",
        _upsert_latest_deliveries,
        partial(set_aside, required=CLAIMS.required),
    )


def _upsert_latest_deliveries(tx: Transaction, deliveries: DataFrame) -> None:
    valid_deliveries = deliveries.where(is_complete(CLAIMS.required)).withColumn(
        "version_count", lit(1)
    )
    existing = tx.matching(LATEST_DELIVERIES, valid_deliveries, ["claim_id"])
    latest = (
        existing.unionByName(valid_deliveries)
        .groupBy("claim_id")
        .agg(
            max_by(struct(*CLAIM_FEED.columns), "delivery_id").alias("latest"),
            expr("sum(version_count) AS version_count"),
        )
    )
    tx.upsert(LATEST_DELIVERIES, latest.select("latest.*", "version_count"))


def monitor_quality(
    feed: DataFrame, members: DataFrame, providers: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Record daily checks for unknown members or providers and for overpayment in ``daily_feed_quality``.

    The IDs in ``members`` and ``providers`` are written to sorted lookup tables at call time, so each batch can
    look up its keys without a full scan. Call this again to restart the stream with refreshed IDs.
    """
    reference_data = {KNOWN_MEMBERS: members, KNOWN_PROVIDERS: providers}

    def update_quality_metrics(tx: Transaction, deliveries: DataFrame) -> None:
        enriched = deliveries
        for table in reference_data:
            (join_key,) = table.lookup_key
            lookup = build_key_filter(deliveries, [join_key], exactly=False)(
                tx.read(table)
            )
            enriched = enriched.join(
                lookup.selectExpr(join_key, f"true AS known_{join_key}"),
                join_key,
                "left",
            )
        checks = {
            "references_known": enriched.withColumn(
                "passes", expr("known_member_id AND known_provider_id")
            ),
            "paid_vs_allowed": deliveries.where(is_paid()).withColumn(
                "passes", paid_within_allowed()
            ),
        }
        check_results = (
            df.selectExpr(
                "date(received_at) AS received_date",
                f"'{name}' AS check_name",
                "1L AS total_rows_evaluated",
                "if(passes, 1L, 0L) AS passed",
                "if(passes, 0L, 1L) AS failed",
            )
            for name, df in checks.items()
        )
        daily_counts = (
            union_all([tx.read(DAILY_QUALITY), *check_results])
            .groupBy("received_date", "check_name")
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("total_rows_evaluated", "passed", "failed")
                )
            )
        )
        tx.replace(DAILY_QUALITY, with_check_status(daily_counts))

    _replace_tables_atomically(store, reference_data)
    return _build_deduplicating_sink(
        feed, store, "monitor_quality", update_quality_metrics
    )


def maintain_monthly_summary(
    feed: DataFrame, claims: DataFrame, store: TableStore, as_of: date
) -> DataStreamWriter:
    """Incrementally update the monthly summary as deliveries add claims or supersede those in ``claims``.

    ``claims`` is read only if the store has no summary yet, to initialize it and record each claim's
    contribution. After that, each batch looks up the versions it supersedes, retracts them and adds the new
    ones. Duplicate and stale deliveries supersede nothing, so no separate deduplication state is needed.
    ``as_of`` must stay the same for the lifetime of the store.
    """
    in_trend_window = col("service_date") >= months_before(as_of, TREND_MONTHS)

    def aggregate_by_month(versions: DataFrame) -> DataFrame:
        return monthly_totals(
            versions.where(in_trend_window).withColumn(
                "year_month", year_month("service_date")
            )
        )

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        valid_deliveries = batch.where(is_complete(CLAIMS.required)).select(
            *COUNTED_VERSIONS.columns
        )
        existing = tx.matching(
            COUNTED_VERSIONS, valid_deliveries, ["claim_id"]
        ).selectExpr(
            "claim_id",
            "delivery_id AS last_id",
            "struct(service_date, total_paid) AS last",
        )
        new_versions = (
            latest_per_key(valid_deliveries, ["claim_id"], ["delivery_id"])
            .join(existing, "claim_id", "left")
            .where("last_id IS NULL OR delivery_id > last_id")
        )
        with stage(new_versions) as changes:
            retractions = aggregate_by_month(changes.select("last.*")).selectExpr(
                "year_month",
                "-claim_count AS claim_count",
                "-paid_amount AS paid_amount",
            )
            updated_totals = (
                union_all(
                    [tx.read(RUNNING_SUMMARY), aggregate_by_month(changes), retractions]
                )
                .groupBy("year_month")
                .agg(
                    expr("sum(claim_count) AS claim_count"),
                    expr("sum(paid_amount) AS paid_amount"),
                )
                .where("claim_count > 0")
            )
            run_in_parallel(
                tx.spark,
                [
                    lambda: tx.upsert(COUNTED_VERSIONS, changes),
                    lambda: tx.replace(
                        RUNNING_SUMMARY, with_moving_averages(updated_totals)
                    ),
                ],
            )

    if not store.snapshot().holds(RUNNING_SUMMARY):
        initial_versions = claims.where(in_trend_window).withColumn(
            "delivery_id", lit(None)
        )
        _replace_tables_atomically(
            store,
            {
                COUNTED_VERSIONS: initial_versions,
                RUNNING_SUMMARY: with_moving_averages(aggregate_by_month(claims)),
            },
        )
    return transactional_sink(feed, store, "maintain_monthly_summary", apply_batch)
