"""Replay dead-letter records after the dimensions or the calendar have been repaired.

A recovered row keeps its original load timestamp, so the high-water mark never advances past
claims that no load has processed yet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    get_json_object,
    inline,
    when,
)

from claimstar.functions.money import AMOUNT
from claimstar.operators.combine import splittable_join
from claimstar.operators.incremental import build_key_filter, skip_loaded
from claimstar.plans.facts import (
    HEADER_REJECTED_MESSAGE,
    HEADER_GRAIN,
    LINE_GRAIN,
    FactGrain,
    append_valid_rows,
    stage_claims,
    stage_lines,
)
from claimstar.runtime.execution import bounded_tasks, run_in_parallel
from claimstar.runtime.scratch import materialize
from claimstar.schemas.star import DEAD_LETTERS, FACT_CLAIM, REPLAY_OUTCOMES
from claimstar.sources.source import Source
from claimstar.sources.store import Transaction


def is_header_dead_letter() -> Column:
    """Return whether a dead letter is for a claim header rather than a claim line."""
    return col("error_detail") == HEADER_REJECTED_MESSAGE


def dead_letter_line_number() -> Column:
    """Extract the line number from a dead letter's payload. Null for headers."""
    return get_json_object("source_payload", "$.claim_line_number").cast("smallint")


def enrich_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Add ``record_type``, ``first_error`` and columns parsed from each dead letter's JSON payload.

    The parsed columns are ``claim_line_number``, ``service_date`` and ``paid``.
    """
    payload_schema = f"claim_line_number smallint, service_date date, total_paid {AMOUNT}, paid_amount {AMOUNT}"
    # Extracting the fields individually would parse the payload once per field.
    parsed = dead_letters.select(
        "*", inline(array(from_json("source_payload", payload_schema)))
    )
    return parsed.withColumns(
        {
            "record_type": when(is_header_dead_letter(), "header").otherwise("line"),
            "first_error": col("error_type"),
            "paid": coalesce("total_paid", "paid_amount"),
        }
    ).drop("total_paid", "paid_amount")


def replay_headers(tx: Transaction, source: Source) -> DataFrame:
    """Replay dead-lettered headers and return the staged rows. ``error_type`` is null for recovered rows."""
    with bounded_tasks(tx.spark, [source.claims, tx.read(DEAD_LETTERS)]):
        dead_letters = _read_dead_letter_metadata(tx, is_header_dead_letter())
        filter_to_rejected = build_key_filter(
            dead_letters, ["claim_id"], exactly=False, bloom=True
        )
        source_claims = filter_to_rejected(source.claims)
        loaded_claims = filter_to_rejected(tx.read(FACT_CLAIM))
        pending_keys = _get_pending_keys(dead_letters, HEADER_GRAIN).join(
            loaded_claims, "claim_id", "left_anti"
        )
        staged = stage_claims(tx, source_claims.join(pending_keys, "claim_id"))
        return _apply_replay_results(
            tx, HEADER_GRAIN, staged, dead_letters, is_header_dead_letter()
        )


def replay_lines(tx: Transaction, source: Source) -> DataFrame:
    """Replay dead-lettered lines and return the staged rows. ``error_type`` is null for recovered rows."""
    with bounded_tasks(tx.spark, [source.claim_lines, tx.read(DEAD_LETTERS)]):
        dead_letters = _read_dead_letter_metadata(tx, ~is_header_dead_letter())
        pending_keys = _get_pending_keys(dead_letters, LINE_GRAIN).withColumnRenamed(
            "claim_line_number", "line_number"
        )
        lines = source.claim_lines.join(pending_keys, ["claim_id", "line_number"])
        claim_ids = materialize(
            dead_letters.select("claim_id").distinct(), "waiting-claims"
        )
        return _apply_replay_results(
            tx,
            LINE_GRAIN,
            stage_lines(tx, lines, claim_ids),
            dead_letters,
            ~is_header_dead_letter(),
        )


def _read_dead_letter_metadata(tx: Transaction, grain_filter: Column) -> DataFrame:
    """Materialize the dead-letter columns needed for replay, keeping the large payloads out of joins."""
    enriched = enrich_dead_letters(tx.read(DEAD_LETTERS).where(grain_filter))
    return materialize(
        enriched.drop("source_payload", "error_type", "error_detail"), "letters"
    )


def _get_pending_keys(dead_letters: DataFrame, grain: FactGrain) -> DataFrame:
    return dead_letters.groupBy(*grain.natural_key).agg(
        expr("min(created_at) AS created_at")
    )


def _apply_replay_results(
    tx: Transaction,
    grain: FactGrain,
    staged: DataFrame,
    dead_letters: DataFrame,
    grain_filter: Column,
) -> DataFrame:
    """Record replay outcomes, append recovered rows to the fact table and delete their dead letters."""
    retried = materialize(staged, "retried")
    natural_key = grain.natural_key
    outcomes = retried.selectExpr(
        *natural_key, "coalesce(error_type, 'LOADED') AS latest_outcome"
    )
    recovered = outcomes.where("latest_outcome = 'LOADED'")

    def delete_recovered_dead_letters() -> None:
        unresolved_ids = materialize(
            skip_loaded(dead_letters, recovered, natural_key).select("dlq_id"), "stuck"
        )
        tx.thin_out(
            DEAD_LETTERS,
            grain_filter,
            build_key_filter(unresolved_ids, ["dlq_id"], bloom=True),
        )

    writes = [
        lambda: _upsert_replay_outcomes(
            tx, dead_letters, splittable_join(dead_letters, outcomes, natural_key)
        )
    ]
    if not recovered.isEmpty():
        writes += [
            lambda: append_valid_rows(tx, grain, retried, col("created_at")),
            delete_recovered_dead_letters,
        ]
    run_in_parallel(tx.spark, writes)
    return retried


def _upsert_replay_outcomes(
    tx: Transaction, dead_letters: DataFrame, outcomes: DataFrame
) -> None:
    """Upsert the new or changed ``outcomes`` for ``dead_letters``."""
    dead_letter_count, min_id, max_id = (
        dead_letters.selectExpr("count(*)", "min(dlq_id)", "max(dlq_id)")
        .fillna(0)
        .first()
    )
    existing = tx.read(REPLAY_OUTCOMES)
    in_id_range = col("dlq_id").between(min_id, max_id)
    previous_outcomes = materialize(existing.where(in_id_range), "earlier-outcomes")
    if previous_outcomes.isEmpty() and 0 < existing.count() < dead_letter_count:
        # Rewrite the smaller existing table with the new rows so readers avoid the shuffles to merge two batches.
        tx.replace(
            REPLAY_OUTCOMES, existing.unionByName(REPLAY_OUTCOMES.conform(outcomes))
        )
    else:
        tx.upsert(
            REPLAY_OUTCOMES,
            skip_loaded(outcomes, previous_outcomes, ["dlq_id", "latest_outcome"]),
        )
