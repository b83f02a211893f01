"""Backfill the SCD Type 2 versions that the regular load did not capture.

A regular load stores only the latest state of a member or provider, so earlier claims have no
matching version. These plans derive the earlier versions from the source's history tables.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from claimstar.functions.claims import OUT_OF_NETWORK
from claimstar.functions.dates import open_end_date
from claimstar.operators.combine import union_all
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.operators.scd import scd2_backfill_versions
from claimstar.operators.temporal import (
    build_versions_from_history,
    build_versions_from_states,
)
from claimstar.plans.dimensions import with_plan_attributes
from claimstar.runtime.execution import bounded_tasks, run_in_parallel, stage
from claimstar.schemas.star import DIM_MEMBER, DIM_PROVIDER, FACT_CLAIM
from claimstar.schemas.table import Table
from claimstar.sources.source import Source
from claimstar.sources.store import Transaction

PROVIDER_BACKFILL = Table(
    "dim_provider_backfill",
    """provider_id string NOT NULL, opened_on date NOT NULL, network_status string NOT NULL,
    effective_start date NOT NULL, effective_end date NOT NULL, is_current boolean NOT NULL""",
    versions_of="provider_id",
)

_LAST_CHANGE_EXPR = "greatest(updated_at, CAST(effective_start AS timestamp_ntz))"


def build_plan_versions(plan_history: DataFrame) -> DataFrame:
    """Return each member's plan versions. Renewing the same plan does not create a new version."""
    return build_versions_from_history(
        plan_history, "member_id", "member_plan_id", ["plan_id"]
    )


def build_network_versions(network_history: DataFrame) -> DataFrame:
    """Return each provider's network status versions."""
    return build_versions_from_history(
        network_history, "provider_id", "provider_network_id", ["network_status"]
    )


def build_member_history(source: Source) -> DataFrame:
    """Return all member versions. A member with no plan history gets one version starting at enrollment."""
    members = source.members.join(
        build_plan_versions(source.member_plan_history), "member_id", "left"
    )
    return with_plan_attributes(members, source.plan_types).withColumns(
        {
            "source_updated_at": expr(_LAST_CHANGE_EXPR),
            "effective_start": coalesce("effective_start", "enrollment_date"),
            "effective_end": coalesce("effective_end", open_end_date()),
            "is_current": expr("coalesce(is_current, true)"),
        }
    )


def build_provider_history(source: Source) -> DataFrame:
    """Return all versions of the providers that have network history."""
    providers = source.providers.join(
        build_network_versions(source.provider_network_history), "provider_id"
    )
    return providers.withColumn("source_updated_at", expr(_LAST_CHANGE_EXPR))


def rebuild_dim_member(tx: Transaction, source: Source) -> int:
    """Overwrite the member dimension with the full history, assigning new surrogate keys."""
    if tx.holds(FACT_CLAIM):
        raise ValueError(
            "facts point to the stored member keys; use extend_dimensions instead"
        )
    versions = assign_surrogate_keys(
        build_member_history(source), "member_key", ["member_id", "effective_start"]
    )
    return tx.replace(
        DIM_MEMBER, union_all([DIM_MEMBER.not_applicable_row(tx.spark), versions])
    )


def backfill_dimensions(tx: Transaction, source: Source) -> None:
    """Backfill earlier member and provider versions. Existing versions and their keys do not change."""

    def backfill_dimension(dim: Table, history: DataFrame) -> None:
        with stage(
            scd2_backfill_versions(
                tx.read(dim), history, dim.versions_of, dim.key, tx.last_key(dim)
            )
        ) as backfill:
            tx.upsert(
                dim,
                tx.matching(dim, backfill, [dim.versions_of]).unionByName(
                    dim.conform(backfill)
                ),
            )

    histories = {
        DIM_MEMBER: build_member_history(source),
        DIM_PROVIDER: build_provider_history(source),
    }
    with bounded_tasks(
        tx.spark,
        [source.members, source.member_plan_history, source.provider_network_history],
    ):
        run_in_parallel(
            tx.spark,
            [
                partial(backfill_dimension, dim, history)
                for dim, history in histories.items()
            ],
        )


def build_month_end_provider_versions(
    source: Source, first_month: date, last_month: date
) -> DataFrame:
    """Return the versions that a provider load at each month end would have built, with ``opened_on``.

    A network row stays visible once written, so the row each run selects is the running maximum (by
    effective date, then id) of the rows added each month. This computes all runs in one pass over the history.
    """
    first_run = f"last_day(DATE '{first_month}')"
    last_run = f"last_day(DATE '{last_month}')"
    network_updates = source.provider_network_history.selectExpr(
        "provider_id",
        f"greatest({first_run}, last_day(date(updated_at))) AS opened_on",
        "struct(effective_date, provider_network_id, network_status) AS best",
    ).where(f"opened_on <= {last_run}")
    known_providers = source.providers.selectExpr(
        "provider_id", f"{first_run} AS opened_on", "true AS known"
    )
    updates_per_run = (
        union_all([network_updates, known_providers])
        .groupBy("provider_id", "opened_on")
        .agg(expr("max(best) AS best"), expr("max(known) AS known"))
    )
    running_window = Window.partitionBy("provider_id").orderBy("opened_on")
    states = (
        updates_per_run.withColumns(
            {
                "best": F.max("best").over(running_window),
                "known": F.max("known").over(running_window),
            }
        )
        .where("known")
        .selectExpr(
            "provider_id",
            "opened_on",
            f"coalesce(best.network_status, '{OUT_OF_NETWORK}') AS network_status",
            "coalesce(best.effective_date, opened_on) AS effective_start",
        )
    )
    return build_versions_from_states(
        states, "provider_id", "opened_on", ["network_status"]
    )
