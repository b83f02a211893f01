"""Maintenance between loads: rekey claims after backdated dimension changes and archive old source rows."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, greatest, lit

from claimstar.operators.combine import broadcast_if_small, splittable_join, union_all
from claimstar.operators.incremental import build_bloom_filter, skip_loaded
from claimstar.operators.temporal import point_in_time_lookup
from claimstar.plans.copies import SOURCE_COPIES
from claimstar.plans.facts import LINE_GRAIN
from claimstar.runtime.execution import bounded_tasks, run_in_parallel, stage
from claimstar.runtime.scratch import materialize
from claimstar.schemas.source import CLAIM_LINES, CLAIMS
from claimstar.schemas.star import DIM_MEMBER, DIM_PROVIDER, FACT_CLAIM, FACT_CLAIM_LINE
from claimstar.schemas.table import Table
from claimstar.sources.store import Snapshot, Transaction

RETENTION_MONTHS = 18
ARCHIVE_TABLES = {
    table: Table(f"archived_{table.name}", table.ddl) for table in (CLAIMS, CLAIM_LINES)
}


def rekey_claims(tx: Transaction) -> int:
    """Rekey loaded claims to the member and provider versions effective on their service date.

    A backdated change can close a version before the service dates of claims that reference it. Only those claims
    are looked up again, and only their two surrogate keys change. The latest version is used if several overlap, and
    claims with no matching version are unchanged. Returns the number of rekeyed claims; writes nothing if it is zero.
    """
    key_updates = union_all(
        _find_claims_to_rekey(tx, dim) for dim in (DIM_MEMBER, DIM_PROVIDER)
    )
    keys = (DIM_MEMBER.key, DIM_PROVIDER.key)
    key_updates = materialize(
        key_updates.groupBy("claim_key").agg(
            *(F.max(key).alias(f"new_{key}") for key in keys)
        ),
        "moves",
    )
    if rekeyed_count := key_updates.count():
        claims = tx.read(FACT_CLAIM).join(key_updates, "claim_key", "left")
        tx.replace(
            FACT_CLAIM,
            claims.withColumns({key: coalesce(f"new_{key}", key) for key in keys}),
        )
    return rekeyed_count


def _find_claims_to_rekey(warehouse: Snapshot, dim: Table) -> DataFrame:
    """Return ``claim_key`` and the corrected dimension key for claims dated after their version's end."""
    versions = warehouse.read(dim).where(f"{dim.key} > 0")
    closed_versions = versions.where("NOT is_current").select(
        dim.key, dim.versions_of, "effective_end"
    )
    stale_claims = (
        splittable_join(warehouse.read(FACT_CLAIM), closed_versions, [dim.key])
        .where("service_date > effective_end")
        .select("claim_key", dim.versions_of, "service_date")
    )
    effective_periods = versions.select(
        dim.versions_of, dim.key, "effective_start", "effective_end"
    )
    return (
        point_in_time_lookup(
            stale_claims, effective_periods, dim.versions_of, "service_date"
        )
        .select("claim_key", dim.key)
        .dropna()
    )


def is_within_retention(as_of: date, months: int = RETENTION_MONTHS) -> Column:
    """Return whether a claim's service date or processed date is within the retention period."""
    return greatest("service_date", "processed_date") >= add_months(lit(as_of), -months)


def archive_old_claims(
    copy: Transaction, warehouse: Snapshot, as_of: date, months: int = RETENTION_MONTHS
) -> int:
    """Move claims past the retention period, and their lines, from the source ``copy`` to its archive tables.

    A claim is retained until its header and all its lines are loaded, because a later replay needs them. Orphan
    lines are also retained. Returns the number of archived claims; writes nothing if it is zero.
    """
    with bounded_tasks(
        copy.spark, [copy.read(SOURCE_COPIES[table]) for table in ARCHIVE_TABLES]
    ):
        archivable_ids = _find_fully_loaded_claims(
            copy, warehouse, ~is_within_retention(as_of, months)
        )
        if archived_count := archivable_ids.count():
            run_in_parallel(
                copy.spark,
                [
                    partial(
                        _move_to_archive, copy, table, archivable_ids, archived_count
                    )
                    for table in ARCHIVE_TABLES
                ],
            )
    return archived_count


def _find_fully_loaded_claims(
    copy: Snapshot, warehouse: Snapshot, condition: Column
) -> DataFrame:
    """Return the ``claim_id`` of each claim matching ``condition`` whose header and lines are all loaded."""
    candidate_ids = copy.read(SOURCE_COPIES[CLAIMS]).where(condition).select("claim_id")
    loaded_ids = materialize(
        candidate_ids.join(warehouse.read(FACT_CLAIM), "claim_id", "left_semi"),
        "old-claims",
    )
    bloom_filter = build_bloom_filter(loaded_ids, ["claim_id"], loaded_ids.count())
    lines = copy.read(SOURCE_COPIES[CLAIM_LINES]).selectExpr(
        "claim_id", "line_number AS claim_line_number"
    )
    unloaded_lines = skip_loaded(
        lines.where(bloom_filter),
        warehouse.read(FACT_CLAIM_LINE).where(bloom_filter),
        LINE_GRAIN.natural_key,
    )
    return materialize(
        loaded_ids.join(
            unloaded_lines.select("claim_id").distinct(), "claim_id", "left_anti"
        ),
        "due",
    )


def _move_to_archive(
    copy: Transaction, table: Table, due: DataFrame, count: int
) -> None:
    """Archive the rows of the ``count`` claims in ``due``. Only Bloom filter matches are joined, and only once."""
    source_rows = copy.read(SOURCE_COPIES[table])
    bloom_filter = build_bloom_filter(due, ["claim_id"], count)
    archive_flags = broadcast_if_small(
        due.distinct().withColumn("_due", lit(True)), count
    )
    with stage(
        splittable_join(
            source_rows.where(bloom_filter), archive_flags, ["claim_id"], "left"
        )
    ) as flagged:
        copy.append(ARCHIVE_TABLES[table], flagged.where("_due"))
        copy.replace(
            SOURCE_COPIES[table],
            union_all(
                [source_rows.where(~bloom_filter), flagged.where("_due IS NULL")]
            ),
        )
