"""Ingest a batch of claim header deliveries into a table: append, merge, or validate and insert."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from claimstar.functions.dates import timestamp_ntz_literal
from claimstar.operators.constraints import list_violations
from claimstar.operators.incremental import skip_loaded
from claimstar.operators.temporal import earliest_per_key, latest_per_key
from claimstar.runtime.execution import run_in_parallel
from claimstar.schemas.source import CLAIM_COLUMNS, CLAIM_FEED, CLAIMS
from claimstar.schemas.star import FACT_CLAIM
from claimstar.schemas.table import Table
from claimstar.sources.source import Source
from claimstar.sources.store import Transaction

# Append-only claims table.
RECEIVED_CLAIMS = Table(
    "received_claims",
    f"{CLAIM_COLUMNS}, etl_loaded_at timestamp_ntz NOT NULL",
    unique=CLAIMS.unique,
    defaults=FACT_CLAIM.defaults,
    lookup_key=("claim_id",),
)

# The latest version of each claim, with its source delivery id and merge action.
CURRENT_CLAIMS = Table(
    "current_claims",
    f"{CLAIM_COLUMNS}, delivery_id bigint, action string NOT NULL",
    unique=CLAIMS.unique,
    defaults={"delivery_id": "NULL", "action": "'kept'"},
    merge_key=("claim_id",),
)

QUARANTINED_DELIVERIES = Table(
    "deliveries_set_aside", f"{CLAIM_FEED.ddl}, null_columns string NOT NULL"
)

BATCH_VIOLATIONS = Table(
    "claim_batch_violations",
    "delivery_id bigint NOT NULL, column_name string NOT NULL, rule string NOT NULL",
)


def is_complete(required: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``required`` columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in required))


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed on ``delivery_id``."""
    return feed.dropDuplicates(["delivery_id"])


def set_aside(tx: Transaction, feed: DataFrame, required: Sequence[str]) -> int:
    """Quarantine deliveries with nulls in required columns, listing those columns. Each delivery is stored once."""
    incomplete = deduplicate_deliveries(feed.where(~is_complete(required)))
    null_columns_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in required
    )
    new_rows = skip_loaded(
        incomplete,
        tx.matching(QUARANTINED_DELIVERIES, incomplete, ["delivery_id"]),
        ["delivery_id"],
    )
    return tx.append(
        QUARANTINED_DELIVERIES,
        new_rows.withColumn(
            "null_columns", expr(f"concat_ws(',', {null_columns_sql})")
        ),
    )


def append_received_claims(
    tx: Transaction, claims: DataFrame, load_time: datetime
) -> int:
    """Append claims to ``received_claims``. The write fails if a claim already exists."""
    return tx.append(
        RECEIVED_CLAIMS,
        claims.withColumn("etl_loaded_at", timestamp_ntz_literal(load_time)),
    )


def append_new_claims(tx: Transaction, feed: DataFrame, load_time: datetime) -> int:
    """Append the earliest complete delivery of each new claim, and return the appended row count.

    A delivery is complete if every required column has a value or a default. The rest are quarantined.
    """
    required = [
        column for column in CLAIMS.required if column not in RECEIVED_CLAIMS.defaults
    ]
    earliest = earliest_per_key(
        feed.where(is_complete(required)), ["claim_id"], ["delivery_id"]
    )
    new_claims = skip_loaded(
        earliest, tx.matching(RECEIVED_CLAIMS, feed, ["claim_id"]), ["claim_id"]
    )
    appended_count, _ = run_in_parallel(
        tx.spark,
        [
            lambda: append_received_claims(tx, new_claims, load_time),
            lambda: set_aside(tx, feed, required),
        ],
    )
    return appended_count


def merge_adjustments(tx: Transaction, feed: DataFrame) -> int:
    """Upsert each claim's latest complete delivery into ``current_claims``, and return the merged row count.

    Deliveries that are not newer than the existing version are skipped, so batches can be replayed
    or arrive out of order. Only changed rows are written.
    """
    latest = latest_per_key(
        feed.where(is_complete(CLAIMS.required)), ["claim_id"], ["delivery_id"]
    )
    existing = tx.matching(CURRENT_CLAIMS, feed, ["claim_id"]).selectExpr(
        "claim_id", "struct(delivery_id) AS _stored"
    )
    changes = (
        latest.join(existing, "claim_id", "left")
        .where("_stored.delivery_id IS NULL OR delivery_id > _stored.delivery_id")
        .withColumn("action", expr("if(_stored IS NULL, 'inserted', 'replaced')"))
    )
    merged_count, _ = run_in_parallel(
        tx.spark,
        [
            lambda: tx.upsert(CURRENT_CLAIMS, changes),
            lambda: set_aside(tx, feed, CLAIMS.required),
        ],
    )
    return merged_count


def insert_if_valid(
    tx: Transaction, feed: DataFrame, source: Source, load_time: datetime
) -> bool:
    """Append the batch only if no delivery violates a constraint of the claims table.

    Overwrites ``claim_batch_violations`` with any violations found. Returns whether the batch was accepted.
    """
    deliveries = deduplicate_deliveries(feed)
    target = source.with_tables(claims=tx.matching(RECEIVED_CLAIMS, feed, ["claim_id"]))
    if tx.replace(
        BATCH_VIOLATIONS,
        list_violations(deliveries, "delivery_id", CLAIMS, target.read),
    ):
        return False
    append_received_claims(tx, deliveries, load_time)
    return True
