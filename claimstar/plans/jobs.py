"""Job entry points that run each load against a source directory.

Each job loads a new warehouse in scratch space, then reads back and returns the result.
Jobs with two runs first load the source as of the snapshot date of its ``_prior`` tables.
"""

import logging
from collections.abc import Iterable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when, year

from claimstar.defaults import (
    AS_OF,
    FEED_LOAD_TIME,
    FIRST_BUSINESS_DAY,
    LAST_CLOSED_DAY,
    LOAD_TIME,
    PRIOR_AS_OF,
    PRIOR_LOAD_TIME,
    VALID_YEAR_RANGE,
)
from claimstar.functions.dates import timestamp_ntz_literal
from claimstar.functions.money import total
from claimstar.operators.combine import splittable_join, union_all
from claimstar.operators.statistics import count_table_rows
from claimstar.plans import copies, history, intake, replay, upkeep
from claimstar.plans.layout import cluster_facts
from claimstar.plans.load import load_warehouse
from claimstar.plans.run import LoadMetrics
from claimstar.schemas.source import CLAIM_LINES, CLAIMS, MEMBERS
from claimstar.schemas.star import (
    DEAD_LETTERS,
    DIM_DATE,
    DIM_DIAGNOSIS,
    DIM_MEMBER,
    DIM_PLAN,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    FACT_CLAIM,
    FACT_CLAIM_LINE,
    PAID_COLUMN,
    STAR_TABLES,
)
from claimstar.schemas.table import Table
from claimstar.sources.source import Source, build_prior_source
from claimstar.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

_VALIDITY_COLUMNS = ("effective_start", "effective_end", "is_current")


def _run_initial_load(
    spark: SparkSession, source_dir: str, tables: Iterable[Table]
) -> TableStore:
    store = TableStore.in_scratch(spark, "warehouse")
    load_warehouse(spark, source_dir, store.root, LOAD_TIME, tables)
    return store


def _run_initial_and_incremental_loads(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[Table],
    **seen_first: DataFrame,
) -> tuple[Snapshot, Snapshot]:
    """Load the prior source with ``seen_first`` table overrides, then the current source. Returns both snapshots."""
    store = TableStore.in_scratch(spark, "warehouse")
    prior_source = build_prior_source(
        Source(spark, source_dir), PRIOR_AS_OF
    ).with_tables(**seen_first)
    load_warehouse(spark, prior_source, store.root, PRIOR_LOAD_TIME, tables)
    before = store.snapshot()
    load_warehouse(spark, source_dir, store.root, LOAD_TIME, tables)
    return before, store.snapshot()


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the full star schema. Returns each table's row count and, for facts, the total paid."""
    warehouse = _run_initial_load(spark, source_dir, STAR_TABLES).snapshot()
    non_fact_counts = count_table_rows(
        {
            table.name: warehouse.read(table)
            for table in STAR_TABLES
            if table not in PAID_COLUMN
        }
    )
    fact_summaries = [
        warehouse.read(fact).select(
            lit(fact.name).alias("table_name"),
            count("*").alias("row_count"),
            total(paid_column).alias("paid_total"),
        )
        for fact, paid_column in PAID_COLUMN.items()
    ]
    return union_all([non_fact_counts, *fact_summaries])


def warehouse_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run initial and incremental warehouse loads. Returns each table's row count after each run."""
    before, after = _run_initial_and_incremental_loads(spark, source_dir, STAR_TABLES)
    return union_all(
        count_table_rows(
            {table.name: warehouse.read(table) for table in STAR_TABLES}
        ).select(lit(load_time.date()).alias("run_date"), "*")
        for load_time, warehouse in [(PRIOR_LOAD_TIME, before), (LOAD_TIME, after)]
    )


def warehouse_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt a load after the headers, then resume it. Returns header, line and dead-letter counts per claim."""

    def stop_after_headers(metrics: LoadMetrics) -> None:
        if metrics.table == FACT_CLAIM.name:
            raise InterruptedError

    store = TableStore.in_scratch(spark, "warehouse")
    with suppress(InterruptedError):
        load_warehouse(
            spark, source_dir, store.root, LOAD_TIME, on_published=stop_after_headers
        )
    load_warehouse(spark, source_dir, store.root, LOAD_TIME)

    tables_by_metric = {
        "header_rows": FACT_CLAIM,
        "line_rows": FACT_CLAIM_LINE,
        "dead_letters": DEAD_LETTERS,
    }
    tagged_rows = union_all(
        store.read(table).selectExpr("claim_id", f"1 AS {name}")
        for name, table in tables_by_metric.items()
    )
    return tagged_rows.groupBy("claim_id").agg(
        *(count(name).alias(name) for name in tables_by_metric)
    )


def source_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite a stale copy of the source with the current tables. Returns the copy's row counts."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "source-copy")
    with store.transaction() as tx:
        copies.copy_source(
            tx, source.with_tables(members=source.members_prior), [MEMBERS]
        )
    with store.transaction() as tx:
        copies.copy_source(tx, source)
    snapshot = store.snapshot()
    return count_table_rows(
        {table.name: snapshot.read(table) for table in copies.SOURCE_COPIES.values()}
    )


def dim_date_load(
    spark: SparkSession, source_dir: str, real_years: tuple[int, int] = VALID_YEAR_RANGE
) -> DataFrame:
    """Load the date dimension, then extend it to cover valid claim and line service years, keeping existing rows.

    Dates outside ``real_years`` are placeholders. They do not extend the dimension, so their rows stay dead-lettered.
    """
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "warehouse")
    load_warehouse(spark, source, store.root, PRIOR_LOAD_TIME, [DIM_DATE])

    service_dates = source.claims.select("service_date").unionByName(
        source.claim_lines.select("service_date")
    )
    service_dates = service_dates.where(year("service_date").between(*real_years))
    min_year, max_year = service_dates.selectExpr(
        "year(min(service_date))", "year(max(service_date))"
    ).first()
    if min_year is not None:
        load_warehouse(
            spark,
            source,
            store.root,
            LOAD_TIME,
            [DIM_DATE],
            (date(min_year, 1, 1), date(max_year, 12, 31)),
        )
    return store.read(DIM_DATE)


def _load_dimension_with_prior_keys(
    spark: SparkSession, source_dir: str, dim: Table, natural_key: str
) -> DataFrame:
    """Return a Type 1 dimension after two loads, with each row's key from the initial load as ``prior_key``."""
    before, after = _run_initial_and_incremental_loads(spark, source_dir, [dim])
    prior_keys = before.read(dim).selectExpr(natural_key, f"{dim.key} AS prior_key")
    attributes = [column for column in dim.columns if column != dim.key]
    return (
        after.read(dim)
        .join(prior_keys, natural_key, "left")
        .select(dim.key, "prior_key", *attributes)
    )


def dim_plan_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the current plans into a dimension loaded from the prior snapshot, preserving surrogate keys."""
    return _load_dimension_with_prior_keys(spark, source_dir, DIM_PLAN, "plan_id")


def dim_diagnosis_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the current diagnoses into a dimension loaded from the prior snapshot, preserving surrogate keys."""
    return _load_dimension_with_prior_keys(
        spark, source_dir, DIM_DIAGNOSIS, "diagnosis_code"
    )


def dim_procedure_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the current procedures into a dimension loaded from the prior snapshot, preserving surrogate keys."""
    return _load_dimension_with_prior_keys(
        spark, source_dir, DIM_PROCEDURE, "procedure_code"
    )


def dim_member_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial member dimension load: one version per member, with the latest plan."""
    return _run_initial_load(spark, source_dir, [DIM_MEMBER]).read(DIM_MEMBER)


def dim_member_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the current members into the prior dimension, adding an SCD Type 2 version on a plan or address change."""
    _, after = _run_initial_and_incremental_loads(
        spark, source_dir, [DIM_MEMBER], plan_types=Source(spark, source_dir).plan_types
    )
    versions = after.read(DIM_MEMBER).where("member_key > 0")
    return versions.select(
        "member_key",
        "member_id",
        "first_name",
        "last_name",
        "state",
        "zip_code",
        "plan_id",
        "plan_type",
        *_VALIDITY_COLUMNS,
    )


def dim_provider_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial provider dimension load: one version per provider, with the latest network status."""
    return _run_initial_load(spark, source_dir, [DIM_PROVIDER]).read(DIM_PROVIDER)


def dim_provider_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge newer network history into the provider dimension, adding an SCD Type 2 version on a status change."""
    _, after = _run_initial_and_incremental_loads(spark, source_dir, [DIM_PROVIDER])
    versions = after.read(DIM_PROVIDER).where("provider_key > 0")
    return versions.select(
        "provider_key",
        "provider_id",
        "provider_name",
        "specialty",
        "network_status",
        *_VALIDITY_COLUMNS,
    )


def fact_claim_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the claim headers. Returns them with the member and provider ids joined from the dimensions."""
    warehouse = _run_initial_load(spark, source_dir, [FACT_CLAIM]).snapshot()
    key_columns = [
        "claim_key",
        "claim_id",
        "date_key",
        "member_key",
        "member_id",
        "provider_key",
        "provider_id",
    ]
    return (
        warehouse.read(FACT_CLAIM)
        .join(
            warehouse.read(DIM_MEMBER).select("member_key", "member_id"), "member_key"
        )
        .join(
            warehouse.read(DIM_PROVIDER).select("provider_key", "provider_id"),
            "provider_key",
        )
        .select(
            *key_columns,
            *(column for column in FACT_CLAIM.columns if column not in key_columns),
        )
        .drop("service_year")
    )


def fact_claim_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run initial and incremental header loads. Returns each header with its load date and dimension versions."""
    _, warehouse = _run_initial_and_incremental_loads(spark, source_dir, [FACT_CLAIM])
    members = warehouse.read(DIM_MEMBER).selectExpr(
        "member_key", "effective_start AS member_start", "is_current AS member_current"
    )
    providers = warehouse.read(DIM_PROVIDER).selectExpr(
        "provider_key",
        "effective_start AS provider_start",
        "is_current AS provider_current",
    )
    claims = (
        warehouse.read(FACT_CLAIM)
        .join(members, "member_key")
        .join(providers, "provider_key")
    )
    return claims.selectExpr(
        "claim_key",
        "claim_id",
        "date(etl_loaded_at) AS load_date",
        "member_start",
        "member_current",
        "provider_start",
        "provider_current",
        "total_paid",
    )


def _read_lines_with_codes(warehouse: Snapshot) -> DataFrame:
    return (
        warehouse.read(FACT_CLAIM_LINE)
        .join(
            warehouse.read(DIM_PROCEDURE).select("procedure_key", "procedure_code"),
            "procedure_key",
        )
        .join(
            warehouse.read(DIM_DIAGNOSIS).select("diagnosis_key", "diagnosis_code"),
            "diagnosis_key",
        )
    )


def fact_claim_line_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the claim lines. Returns them with their procedure and diagnosis codes, ``N/A`` if unknown."""
    warehouse = _run_initial_load(spark, source_dir, [FACT_CLAIM_LINE]).snapshot()
    key_to_code = {"procedure_key": "procedure_code", "diagnosis_key": "diagnosis_code"}
    columns = [key_to_code.get(column, column) for column in FACT_CLAIM_LINE.columns]
    return (
        _read_lines_with_codes(warehouse)
        .select(*columns)
        .drop("procedure_listed", "diagnosis_listed", "service_year")
    )


def fact_claim_line_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run initial and incremental line loads. Returns each line with its load date and the codes known at that time."""
    _, warehouse = _run_initial_and_incremental_loads(
        spark, source_dir, [FACT_CLAIM_LINE]
    )
    return _read_lines_with_codes(warehouse).selectExpr(
        "claim_id",
        "claim_line_number",
        "date(etl_loaded_at) AS load_date",
        "procedure_code",
        "diagnosis_code",
        "paid_amount",
    )


def dead_letter_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the initial load's dead letters for headers with no matching dimension row."""
    return _run_initial_load(spark, source_dir, [FACT_CLAIM]).read(DEAD_LETTERS)


def dead_letter_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the initial load's dead letters for lines with no matching header or calendar date."""
    dead_letters = _run_initial_load(spark, source_dir, [FACT_CLAIM_LINE]).read(
        DEAD_LETTERS
    )
    return dead_letters.where(~replay.is_header_dead_letter()).select(
        "dlq_id",
        "claim_id",
        replay.dead_letter_line_number().alias("claim_line_number"),
        "error_type",
        "error_detail",
        "source_payload",
        "created_at",
    )


def dlq_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the dimension history and replay the rejected headers. Returns each header's outcome."""
    source = Source(spark, source_dir)
    store = _run_initial_load(spark, source_dir, [FACT_CLAIM])
    with store.transaction() as tx:
        history.backfill_dimensions(tx, source)
        replayed = replay.replay_headers(tx, source)

    loaded = (
        replayed.where("error_type IS NULL")
        .join(store.read(DIM_MEMBER).select("member_key", "plan_id"), "member_key")
        .join(
            store.read(DIM_PROVIDER).select("provider_key", "network_status"),
            "provider_key",
        )
        .selectExpr("claim_id", "'LOADED' AS outcome", "plan_id", "network_status")
    )
    return union_all(
        [
            loaded,
            replayed.where("error_type IS NOT NULL").selectExpr(
                "claim_id", "error_type AS outcome"
            ),
        ]
    )


def dlq_line_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the rejected lines after replaying their headers. Returns each line's outcome."""
    source = Source(spark, source_dir)
    store = _run_initial_load(spark, source_dir, [FACT_CLAIM_LINE])
    with store.transaction() as tx:
        history.backfill_dimensions(tx, source)
        replay.replay_headers(tx, source)
        replayed = replay.replay_lines(tx, source)
    return replayed.selectExpr(
        "claim_id",
        "claim_line_number",
        "coalesce(error_type, 'LOADED') AS outcome",
        "paid_amount",
    )


def fact_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster both fact tables for data skipping. Returns summary statistics per table and year partition."""
    store = _run_initial_load(spark, source_dir, [FACT_CLAIM_LINE])
    with store.transaction() as tx:
        cluster_facts(tx)
    return union_all(
        store.read(fact)
        .groupBy(lit(fact.name).alias("table_name"), "service_year")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(date_key) AS min_date_key"),
            expr("max(date_key) AS max_date_key"),
            total(paid_column).alias("paid_total"),
        )
        for fact, paid_column in PAID_COLUMN.items()
    )


def member_history_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the member dimension from the full plan history, so older claims also have a matching version."""
    store = TableStore.in_scratch(spark, "warehouse")
    with store.transaction() as tx:
        history.rebuild_dim_member(tx, Source(spark, source_dir))
    versions = store.read(DIM_MEMBER).where("member_key > 0")
    return versions.select(
        "member_key",
        "member_id",
        "plan_id",
        "plan_name",
        "plan_type",
        *_VALIDITY_COLUMNS,
    )


def dim_provider_backfill(
    spark: SparkSession,
    source_dir: str,
    first_month: date = FIRST_BUSINESS_DAY,
    last_month: date = LAST_CLOSED_DAY,
) -> DataFrame:
    """Backfill the provider versions that month-end loads over the given range would have built."""
    store = TableStore.in_scratch(spark, "backfill")
    versions = history.build_month_end_provider_versions(
        Source(spark, source_dir), first_month, last_month
    )
    store.replace(history.PROVIDER_BACKFILL, versions)
    return store.read(history.PROVIDER_BACKFILL)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign keys to lines with a service date up to ``PRIOR_AS_OF``, then all lines. Returns the keys after each batch."""
    lines = Source(spark, source_dir).claim_lines
    store = TableStore.in_scratch(spark, "line-keys")
    with store.transaction() as tx:
        copies.assign_line_keys(
            tx, lines.where(col("service_date") <= PRIOR_AS_OF), batch=1
        )
    prior_keys = store.read(copies.LINE_KEYS).selectExpr(
        "claim_id", "line_number", "claim_line_key AS prior_key"
    )
    with store.transaction() as tx:
        copies.assign_line_keys(tx, lines, batch=2)
    return splittable_join(
        store.read(copies.LINE_KEYS), prior_keys, ["claim_id", "line_number"], "left"
    )


def member_type1_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the current members into the prior snapshot. Returns every stored member with its merge action."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "members")
    store.replace(copies.MEMBER_DIRECTORY, source.members_prior)
    with store.transaction() as tx:
        actions = copies.upsert_members(tx, source.members)
    return (
        store.read(copies.MEMBER_DIRECTORY)
        .join(actions, "member_id", "left")
        .fillna({"action": "retained"})
    )


def _create_received_claims_store(source: Source) -> TableStore:
    store = TableStore.in_scratch(source.spark, "claims")
    with store.transaction() as tx:
        intake.append_received_claims(tx, source.claims, LOAD_TIME)
    return store


def claim_append_new(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append new claims from the feed, with defaults for missing amounts. Returns the appended rows."""
    source = Source(spark, source_dir)
    store = _create_received_claims_store(source)
    with store.transaction() as tx:
        appended_count = intake.append_new_claims(tx, source.claim_feed, FEED_LOAD_TIME)
    log.info("appended %d claims", appended_count)
    return store.read(intake.RECEIVED_CLAIMS).where(
        col("etl_loaded_at") == timestamp_ntz_literal(FEED_LOAD_TIME)
    )


def claim_adjustment_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed into the existing claims, keeping each claim's latest delivery. Returns the merged table."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "claims")
    store.replace(intake.CURRENT_CLAIMS, source.claims)
    with store.transaction() as tx:
        intake.merge_adjustments(tx, source.claim_feed)
    return store.read(intake.CURRENT_CLAIMS)


def claim_batch_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and insert the feed as one all-or-nothing batch. Returns any constraint violations."""
    source = Source(spark, source_dir)
    store = _create_received_claims_store(source)
    with store.transaction() as tx:
        accepted = intake.insert_if_valid(tx, source.claim_feed, source, FEED_LOAD_TIME)
    log.info("the batch was %s", "taken" if accepted else "refused")
    return store.read(intake.BATCH_VIOLATIONS)


def fact_claim_rekey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load headers twice and update dimension keys made stale by backdated changes. Returns each claim with its versions."""
    _, before = _run_initial_and_incremental_loads(spark, source_dir, [FACT_CLAIM])
    store = TableStore(spark, before.root)
    with store.transaction() as tx:
        log.info("repointed %d claims", upkeep.rekey_claims(tx))

    prior_keys = before.read(FACT_CLAIM).selectExpr(
        "claim_id", "struct(claim_key, member_key, provider_key) AS prior"
    )
    members = store.read(DIM_MEMBER).selectExpr("member_key", "struct(*) AS member")
    providers = store.read(DIM_PROVIDER).selectExpr(
        "provider_key", "struct(*) AS provider"
    )
    claims = (
        store.read(FACT_CLAIM)
        .join(prior_keys, "claim_id")
        .join(members, "member_key")
        .join(providers, "provider_key")
    )
    return claims.selectExpr(
        "claim_key",
        "prior.claim_key AS prior_key",
        "claim_id",
        "date(etl_loaded_at) AS load_date",
        "member_key <> prior.member_key AS member_moved",
        "member.effective_start AS member_start",
        "member.plan_id",
        "member.state",
        "member.zip_code",
        "provider_key <> prior.provider_key AS provider_moved",
        "provider.effective_start AS provider_start",
        "provider.network_status",
        "total_paid",
    )


def claims_retention_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive fully loaded claims past the retention period. Returns each claim's disposition and line counts."""
    warehouse = _run_initial_load(spark, source_dir, [FACT_CLAIM_LINE])
    store = TableStore.in_scratch(spark, "source-copy")
    with store.transaction() as tx:
        copies.copy_source(tx, Source(spark, source_dir), upkeep.ARCHIVE_TABLES)
    with store.transaction() as tx:
        log.info(
            "archived %d claims",
            upkeep.archive_old_claims(tx, warehouse.snapshot(), AS_OF),
        )

    def read_with_archive(table: Table) -> DataFrame:
        targets = {
            False: copies.SOURCE_COPIES[table],
            True: upkeep.ARCHIVE_TABLES[table],
        }
        return union_all(
            store.read(target).withColumn("archived", lit(archived))
            for archived, target in targets.items()
        )

    line_counts = (
        expr("count_if(NOT archived) AS kept_lines"),
        expr("count_if(archived) AS archived_lines"),
    )
    claims = read_with_archive(CLAIMS).join(
        read_with_archive(CLAIM_LINES).groupBy("claim_id").agg(*line_counts),
        "claim_id",
        "left",
    )
    disposition = (
        when(col("archived"), "ARCHIVED")
        .when(upkeep.is_within_retention(AS_OF), "RECENT")
        .otherwise("HELD")
    )
    return claims.fillna(0, ["kept_lines", "archived_lines"]).select(
        "claim_id",
        disposition.alias("disposition"),
        "kept_lines",
        "archived_lines",
        "total_paid",
    )
