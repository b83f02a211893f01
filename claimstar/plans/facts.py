"""Load steps for the two fact tables. Rejected rows are written to the dead-letter table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, isnotnull, lit, struct, to_json, year

from claimstar.functions.dates import date_key, timestamp_ntz_literal
from claimstar.operators.combine import splittable_join
from claimstar.operators.incremental import (
    classify_rejects,
    lookup_key,
    is_after_watermark,
    build_key_filter,
    skip_loaded,
)
from claimstar.operators.keys import child_key, assign_surrogate_keys
from claimstar.operators.temporal import point_in_time_lookup
from claimstar.plans.run import LoadMetrics, LoadRun
from claimstar.runtime.execution import run_in_parallel, stage
from claimstar.runtime.scratch import materialize
from claimstar.schemas.star import (
    DEAD_LETTERS,
    DIM_DATE,
    DIM_DIAGNOSIS,
    DIM_MEMBER,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    FACT_CLAIM,
    FACT_CLAIM_LINE,
)
from claimstar.schemas.table import Table
from claimstar.sources.store import Snapshot, Transaction

# Messages stored in the dead-letter table's error_detail column.
HEADER_REJECTED_MESSAGE = "Claim header missing dimension key"
LINE_WITHOUT_HEADER_MESSAGE = (
    "Claim line missing fact_claim parent key - claim header not loaded yet"
)
LINE_OUTSIDE_CALENDAR_MESSAGE = "Claim line service date is outside the calendar"


@dataclass(frozen=True)
class FactGrain:
    """Load configuration for one fact grain: claim headers or claim lines.

    Attributes:
        table: The target fact table.
        natural_key: The columns that identify a staged row.
        error_details: The dead-letter message for each error type.
        with_keys: Assigns surrogate keys to valid rows and, for lines, flags which code lookups matched.
    """

    table: Table
    natural_key: Sequence[str]
    error_details: Mapping[str, str]
    with_keys: Callable[[Snapshot, DataFrame], DataFrame]


def _with_claim_keys(warehouse: Snapshot, claims: DataFrame) -> DataFrame:
    return assign_surrogate_keys(
        claims, "claim_key", ["claim_id"], warehouse.last_key(FACT_CLAIM)
    )


def _with_line_keys(_: Snapshot, lines: DataFrame) -> DataFrame:
    match_flags = {
        f"{code_type}_listed": isnotnull(f"{code_type}_key")
        for code_type in ("procedure", "diagnosis")
    }
    return lines.withColumns(
        {"claim_line_key": child_key("claim_key", "claim_line_number"), **match_flags}
    )


HEADER_GRAIN = FactGrain(
    FACT_CLAIM,
    ["claim_id"],
    dict.fromkeys(
        ["MISSING_MEMBER", "MISSING_PROVIDER", "MISSING_DATE"], HEADER_REJECTED_MESSAGE
    ),
    _with_claim_keys,
)
LINE_GRAIN = FactGrain(
    FACT_CLAIM_LINE,
    ["claim_id", "claim_line_number"],
    {
        "MISSING_CLAIM": LINE_WITHOUT_HEADER_MESSAGE,
        "MISSING_DATE": LINE_OUTSIDE_CALENDAR_MESSAGE,
    },
    _with_line_keys,
)


def load_fact_claim(tx: Transaction, run: LoadRun) -> LoadMetrics:
    """Append claims processed after the table's watermark. Fails if a claim is already loaded."""
    watermark = tx.high_water_mark(FACT_CLAIM)
    staged = stage_claims(
        tx, run.source.claims.where(is_after_watermark("processed_date", watermark))
    )
    return replace(
        append_staged(tx, HEADER_GRAIN, staged, run.load_time), mark=watermark
    )


def load_fact_claim_line(tx: Transaction, run: LoadRun) -> LoadMetrics:
    """Append new lines for claims processed after the line table's own watermark."""
    watermark = tx.high_water_mark(FACT_CLAIM_LINE)
    batch_claims = run.source.claims.where(
        is_after_watermark("processed_date", watermark)
    )
    staged = stage_lines(tx, run.source.claim_lines, batch_claims)
    return replace(append_staged(tx, LINE_GRAIN, staged, run.load_time), mark=watermark)


def stage_claims(
    warehouse: Snapshot, claims: DataFrame, small_batch: bool = False
) -> DataFrame:
    """Look up each claim's member and provider keys as of its service date, and classify errors.

    With ``small_batch``, the dimensions are pre-filtered to the batch's ids to avoid shuffling them in full.
    """
    staged = claims.drop("updated_at")
    for dim in (DIM_MEMBER, DIM_PROVIDER):
        versions = (
            warehouse.matching(dim, claims, [dim.versions_of])
            if small_batch
            else warehouse.read(dim)
        )
        keys = versions.where(f"{dim.key} > 0").select(
            dim.versions_of, dim.key, "effective_start", "effective_end"
        )
        staged = point_in_time_lookup(
            staged, keys, dim.versions_of, "service_date"
        ).drop(dim.versions_of)
    return _classify_errors(
        warehouse,
        staged,
        {
            "MISSING_MEMBER": "member_key IS NULL",
            "MISSING_PROVIDER": "provider_key IS NULL",
        },
    )


def stage_lines(warehouse: Snapshot, lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Look up header and code keys for the lines of ``claims`` not yet loaded, and classify errors.

    An unknown code is not an error: its key stays null here and is written as the not-applicable key.
    """
    headers = warehouse.read(FACT_CLAIM).select("claim_id", "claim_key")
    existing = warehouse.read(FACT_CLAIM_LINE)
    if warehouse.holds(FACT_CLAIM_LINE):
        # Incremental batches are small, so filter the three large tables before any join.
        batch_filter = build_key_filter(claims, ["claim_id"], exactly=False, bloom=True)
        lines = batch_filter(lines)
        headers = batch_filter(headers)
        # Few of the batch's lines are already loaded. Materialize them so Spark knows their size and avoids a second shuffle.
        existing = batch_filter(existing.select(*LINE_GRAIN.natural_key)).join(
            claims.select("claim_id"), "claim_id", "left_semi"
        )
        existing = materialize(existing, "stored-lines")

    # Always shuffle the batch's lines so the output files depend on data volume rather than the source layout.
    # A shuffle hash join built on the claim keys streams the wide line rows; a sort-merge join would sort them.
    keyed_claims = splittable_join(
        claims.select("claim_id"), headers, ["claim_id"], "left"
    ).hint("shuffle_hash")
    staged = lines.drop("claim_line_id").withColumnRenamed(
        "line_number", "claim_line_number"
    )
    staged = skip_loaded(
        splittable_join(staged, keyed_claims, ["claim_id"]),
        existing,
        LINE_GRAIN.natural_key,
    )
    staged = lookup_key(
        staged, warehouse.read(DIM_PROCEDURE), "procedure_code", "procedure_key"
    )
    staged = lookup_key(
        staged, warehouse.read(DIM_DIAGNOSIS), "diagnosis_code", "diagnosis_key"
    )
    return _classify_errors(warehouse, staged, {"MISSING_CLAIM": "claim_key IS NULL"})


def _classify_errors(
    warehouse: Snapshot, staged: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Add ``date_key`` and ``error_type``. Dates missing from the date dimension are checked last."""
    calendar = warehouse.read(DIM_DATE).selectExpr("date_key", "true AS _in_calendar")
    joined = staged.withColumn("date_key", date_key("service_date")).join(
        calendar, "date_key", "left"
    )
    return classify_rejects(
        joined, {**rules, "MISSING_DATE": "_in_calendar IS NULL"}
    ).drop("_in_calendar")


def append_staged(
    tx: Transaction, grain: FactGrain, staged: DataFrame, load_time: datetime
) -> LoadMetrics:
    """Append valid rows to the fact table and rejected rows to the dead-letter table, in one transaction."""
    with stage(staged):
        loaded_count, rejected_count = run_in_parallel(
            tx.spark,
            [
                lambda: append_valid_rows(
                    tx, grain, staged, timestamp_ntz_literal(load_time)
                ),
                lambda: tx.append(
                    DEAD_LETTERS, build_dead_letters(tx, grain, staged, load_time)
                ),
            ],
        )
    return LoadMetrics(grain.table.name, loaded_count, rejected_count)


def append_valid_rows(
    tx: Transaction, grain: FactGrain, staged: DataFrame, loaded_at: Column
) -> int:
    """Append the staged rows that have no error."""
    valid_rows = grain.with_keys(tx, staged.where("error_type IS NULL"))
    fact_rows = valid_rows.withColumns(
        {"etl_loaded_at": loaded_at, "service_year": year("service_date")}
    )
    return tx.append(grain.table, fact_rows)


def build_dead_letters(
    warehouse: Snapshot, grain: FactGrain, staged: DataFrame, load_time: datetime
) -> DataFrame:
    """Return one dead letter per rejected row, with the full staged row as a JSON payload, including nulls."""
    last_id = warehouse.last_key(DEAD_LETTERS)
    rejects = assign_surrogate_keys(
        staged.where("error_type IS NOT NULL"), "dlq_id", grain.natural_key, last_id
    )
    error_details = create_map(
        *(lit(text) for entry in grain.error_details.items() for text in entry)
    )
    return rejects.withColumns(
        {
            "error_detail": error_details[col("error_type")],
            "source_payload": to_json(
                struct(*staged.columns), {"ignoreNullFields": "false"}
            ),
            "created_at": timestamp_ntz_literal(load_time),
        }
    )
