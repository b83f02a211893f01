"""Load steps for the six dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimstar.functions.claims import OUT_OF_NETWORK
from claimstar.operators.calendar import build_dim_date
from claimstar.operators.incremental import skip_loaded
from claimstar.operators.scd import (
    scd1_upsert,
    scd2_detect_changes,
    scd2_expire_versions,
    scd2_create_versions,
)
from claimstar.operators.temporal import latest_per_key
from claimstar.plans.run import LoadMetrics, LoadRun
from claimstar.runtime.execution import stage
from claimstar.schemas.star import (
    DIM_DATE,
    DIM_DIAGNOSIS,
    DIM_MEMBER,
    DIM_PLAN,
    DIM_PROCEDURE,
    DIM_PROVIDER,
)
from claimstar.schemas.table import Table
from claimstar.sources.source import Source
from claimstar.sources.store import Snapshot, Transaction

# A change in any of these columns creates a new version. Other columns are refreshed only when that happens.
MEMBER_TRACKED_COLUMNS = ("plan_id", "state", "zip_code")
PROVIDER_TRACKED_COLUMNS = ("network_status", "specialty")

# Plan and code dimensions are small and have 32-bit keys, so use fewer buckets to keep key gaps small.
_CODE_KEY_BUCKETS = 16


def read_dimension(warehouse: Snapshot, table: Table) -> DataFrame:
    """Read a dimension, or return only its not-applicable row if it has not been loaded yet."""
    return (
        warehouse.read(table)
        if warehouse.holds(table)
        else table.not_applicable_row(warehouse.spark)
    )


def load_dim_date(tx: Transaction, run: LoadRun) -> LoadMetrics:
    """Append the dates in the run's calendar range that are not loaded yet."""
    new_dates = skip_loaded(
        build_dim_date(tx.spark, *run.calendar), tx.read(DIM_DATE), ["date_key"]
    )
    return LoadMetrics(DIM_DATE.name, tx.append(DIM_DATE, new_dates))


def load_dim_plan(tx: Transaction, run: LoadRun) -> LoadMetrics:
    return _upsert_type1(
        tx, DIM_PLAN, run.source.plan_types.drop("created_at"), "plan_id"
    )


def load_dim_diagnosis(tx: Transaction, run: LoadRun) -> LoadMetrics:
    return _upsert_type1(
        tx, DIM_DIAGNOSIS, stage_diagnoses(run.source.diagnosis_codes), "diagnosis_code"
    )


def load_dim_procedure(tx: Transaction, run: LoadRun) -> LoadMetrics:
    codes = run.source.procedure_codes.selectExpr(
        "procedure_code",
        "description AS procedure_desc",
        "category AS procedure_category",
    )
    return _upsert_type1(tx, DIM_PROCEDURE, codes, "procedure_code")


def load_dim_member(tx: Transaction, run: LoadRun) -> LoadMetrics:
    return _merge_type2(
        tx, DIM_MEMBER, stage_members(run.source), MEMBER_TRACKED_COLUMNS
    )


def load_dim_provider(tx: Transaction, run: LoadRun) -> LoadMetrics:
    return _merge_type2(
        tx,
        DIM_PROVIDER,
        stage_providers(run.source, run.load_time.date()),
        PROVIDER_TRACKED_COLUMNS,
    )


def stage_diagnoses(codes: DataFrame) -> DataFrame:
    """Stage each diagnosis with its ICD chapter and its category (the code's first three characters)."""
    return codes.selectExpr(
        "diagnosis_code",
        "description AS diagnosis_desc",
        "substring(diagnosis_code, 1, 3) AS diagnosis_category",
        "chapter AS icd_chapter",
    )


def get_latest_plans(plan_history: DataFrame) -> DataFrame:
    """Return each member's ``plan_id`` with the latest ``effective_date``, even if future-dated or ended."""
    member_plans = plan_history.select("member_id", "effective_date", "plan_id")
    return latest_per_key(member_plans, ["member_id"], ["effective_date"])


def with_plan_attributes(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``plan_name`` and ``plan_type``, which are null for a missing or unknown plan."""
    return df.join(plans.select("plan_id", "plan_name", "plan_type"), "plan_id", "left")


def stage_members(source: Source) -> DataFrame:
    """Stage members with their latest plan, effective from the plan's start date or else the enrollment date."""
    members = source.members.join(
        get_latest_plans(source.member_plan_history), "member_id", "left"
    )
    return _with_version_dates(
        with_plan_attributes(members, source.plan_types), otherwise="enrollment_date"
    )


def stage_providers(source: Source, as_of: date) -> DataFrame:
    """Stage providers with their latest network status, defaulting to out of network from ``as_of``."""
    history = source.provider_network_history.drop("end_date", "updated_at")
    latest = latest_per_key(
        history, ["provider_id"], ["effective_date", "provider_network_id"]
    )
    providers = source.providers.join(
        latest.drop("provider_network_id"), "provider_id", "left"
    )
    return _with_version_dates(
        providers.fillna({"network_status": OUT_OF_NETWORK}),
        otherwise=f"DATE '{as_of}'",
    )


def _with_version_dates(staged: DataFrame, otherwise: str) -> DataFrame:
    """Derive ``effective_start`` and ``source_updated_at``, using the history row's date when there is one."""
    return staged.withColumns(
        {
            "effective_start": expr(f"coalesce(effective_date, {otherwise})"),
            "source_updated_at": expr(
                "greatest(updated_at, CAST(effective_date AS timestamp_ntz))"
            ),
        }
    ).drop("effective_date", "updated_at")


def _upsert_type1(
    tx: Transaction, table: Table, updates: DataFrame, natural_key: str
) -> LoadMetrics:
    dim = read_dimension(tx, table)
    upserted = scd1_upsert(
        dim, updates, natural_key, table.key, tx.last_key(table), _CODE_KEY_BUCKETS
    )
    return LoadMetrics(table.name, tx.replace(table, upserted))


def _merge_type2(
    tx: Transaction, table: Table, staged: DataFrame, tracked_cols: Sequence[str]
) -> LoadMetrics:
    """Upsert all versions of new or changed natural keys in a single write. Other keys are not touched."""
    natural_key = table.versions_of

    def upsert_versions(existing: DataFrame, changes: DataFrame) -> LoadMetrics:
        new_versions = scd2_create_versions(
            changes, natural_key, table.key, tx.last_key(table)
        )
        return LoadMetrics(
            table.name, tx.upsert(table, existing.unionByName(new_versions))
        )

    if not tx.holds(table):
        return upsert_versions(table.not_applicable_row(tx.spark), staged)
    with stage(
        scd2_detect_changes(tx.read(table), staged, natural_key, tracked_cols)
    ) as changes:
        return upsert_versions(
            scd2_expire_versions(
                tx.matching(table, changes, [natural_key]), changes, natural_key
            ),
            changes,
        )
