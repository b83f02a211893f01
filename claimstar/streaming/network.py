"""Maintain provider network versions from a stream that includes backdated and corrected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from claimstar.operators.temporal import latest_per_key, build_versions_from_states
from claimstar.runtime.execution import run_in_parallel, stage
from claimstar.schemas.table import Table
from claimstar.sources.store import TableStore, Transaction
from claimstar.streaming.sink import transactional_sink

# The latest row per provider and day. A row with an unchanged status creates no version, but a late row
# with an earlier effective date can turn it into a change, so the versions alone are not enough state.
DAILY_NETWORK_STATUS = Table(
    "provider_network_days",
    """provider_id string NOT NULL, effective_start date NOT NULL,
    provider_network_id bigint NOT NULL, network_status string NOT NULL""",
    merge_key=("provider_id",),
)

NETWORK_VERSIONS = Table(
    "provider_network_versions",
    """provider_id string NOT NULL, network_status string NOT NULL,
    effective_start date NOT NULL, effective_end date NOT NULL, is_current boolean NOT NULL""",
    versions_of="provider_id",
    merge_key=("provider_id",),
)


def maintain_versions(
    network_updates: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain ``provider_network_versions`` (SCD Type 2), rebuilding the history of each provider in a batch."""
    return transactional_sink(
        network_updates, store, "maintain_versions", _merge_network_batch
    )


def _merge_network_batch(tx: Transaction, batch: DataFrame) -> None:
    updates = batch.withColumnRenamed("effective_date", "effective_start").select(
        *DAILY_NETWORK_STATUS.columns
    )
    existing = tx.matching(DAILY_NETWORK_STATUS, updates, ["provider_id"])
    merged = latest_per_key(
        existing.unionByName(updates),
        ["provider_id", "effective_start"],
        ["provider_network_id"],
    )
    with stage(merged) as daily_status:
        versions = build_versions_from_states(
            daily_status, "provider_id", "effective_start", ["network_status"]
        )
        run_in_parallel(
            tx.spark,
            [
                lambda: tx.upsert(DAILY_NETWORK_STATUS, daily_status),
                lambda: tx.upsert(NETWORK_VERSIONS, versions),
            ],
        )
