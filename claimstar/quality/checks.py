"""The seven scored data quality checks on a loaded warehouse.

Each check returns one row: ``total_rows_evaluated``, ``passed`` and ``failed``. Failures are
reported rather than raised. Checks that need a join pre-aggregate the facts by key, so each key
is joined once regardless of how many fact rows share it.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from claimstar.functions.claims import (
    OVERPAYMENT_TOLERANCE,
    is_paid,
    paid_within_allowed,
)
from claimstar.functions.money import percentage
from claimstar.operators.combine import union_all
from claimstar.schemas.star import (
    DIM_MEMBER,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    FACT_CLAIM,
    FACT_CLAIM_LINE,
    NOT_APPLICABLE_KEY,
)
from claimstar.schemas.table import Table
from claimstar.sources.store import Snapshot

# The percentage of rows that must pass a check.
PASS_RATE_THRESHOLD = Decimal(99)


def _count_check_results(
    df: DataFrame, pass_condition: Column, weight: str = "1L"
) -> DataFrame:
    """Count rows by outcome. ``passed`` and ``failed`` are null for empty input."""
    return df.withColumn("_passes", pass_condition).selectExpr(
        f"coalesce(sum({weight}), 0) AS total_rows_evaluated",
        f"sum(if(_passes, {weight}, 0)) AS passed",
        f"sum(if(_passes, 0, {weight})) AS failed",
    )


def run_claim_checks(
    warehouse: Snapshot, tolerance: Decimal = OVERPAYMENT_TOLERANCE
) -> DataFrame:
    """Run the three claim header checks in a single fact table scan, returning one row per ``check_name``.

    ``fact_claim_fk_valid``: every claim references a real date, member and provider rather than a placeholder.
    ``fact_claim_paid_vs_allowed``: no paid claim was paid more than its allowed amount, within a tolerance.
    ``provider_anachronistic_claims``: no claim's service date precedes the start of its provider version.
    """
    has_valid_keys = expr("least(date_key, member_key, provider_key) > 0 AS keyed")
    is_within_allowed = when(is_paid(), paid_within_allowed(tolerance)).alias(
        "in_order"
    )
    daily_counts = (
        warehouse.read(FACT_CLAIM)
        .groupBy("provider_key", "service_date", has_valid_keys, is_within_allowed)
        .count()
    )
    # A condition evaluates to null when its check does not apply to the claim.
    pass_conditions = {
        "fact_claim_fk_valid": "keyed",
        "fact_claim_paid_vs_allowed": "in_order",
        "provider_anachronistic_claims": "(service_date >= effective_start)",
    }
    result_structs = ", ".join(
        f"""named_struct('check_name', '{name}',
            'total_rows_evaluated', coalesce(sum(count) FILTER (WHERE {condition} IS NOT NULL), 0),
            'passed', sum(count * int({condition})), 'failed', sum(count * int(NOT {condition})))"""
        for name, condition in pass_conditions.items()
    )
    joined = daily_counts.join(warehouse.read(DIM_PROVIDER), "provider_key", "left")
    return joined.selectExpr(f"array({result_structs}) AS tallies").selectExpr(
        "inline(tallies)"
    )


def _check_single_current_version(warehouse: Snapshot, dim: Table) -> DataFrame:
    current_counts = (
        warehouse.read(dim).where("is_current").groupBy(dim.versions_of).count()
    )
    return _count_check_results(current_counts, expr("count = 1")).fillna(0)


def dim_member_scd2_integrity(warehouse: Snapshot) -> DataFrame:
    """Check that no member has more than one current version."""
    return _check_single_current_version(warehouse, DIM_MEMBER)


def dim_provider_scd2_integrity(warehouse: Snapshot) -> DataFrame:
    """Check that no provider has more than one current version."""
    return _check_single_current_version(warehouse, DIM_PROVIDER)


def fact_line_claim_fk(warehouse: Snapshot) -> DataFrame:
    """Check that every claim line references an existing header."""
    line_counts = warehouse.read(FACT_CLAIM_LINE).groupBy("claim_key").count()
    headers = warehouse.read(FACT_CLAIM).selectExpr("claim_key", "true AS stored")
    return _count_check_results(
        line_counts.join(headers, "claim_key", "left"), col("stored"), "count"
    )


def orphan_procedure_codes(warehouse: Snapshot) -> DataFrame:
    """Check that every claim line's procedure is in the code table."""
    line_counts = warehouse.read(FACT_CLAIM_LINE).groupBy("procedure_key").count()
    matched = line_counts.join(
        warehouse.read(DIM_PROCEDURE), "procedure_key", "left_semi"
    )
    return _count_check_results(
        matched, expr(f"procedure_key <> {NOT_APPLICABLE_KEY}"), "count"
    )


_STANDALONE_CHECKS = (
    dim_member_scd2_integrity,
    dim_provider_scd2_integrity,
    fact_line_claim_fk,
    orphan_procedure_codes,
)


def with_check_status(
    check_results: DataFrame, threshold: Decimal = PASS_RATE_THRESHOLD
) -> DataFrame:
    """Add ``pass_rate_pct`` and ``status``. Status uses the unrounded rate and is ``FAIL`` if no rows were evaluated."""
    return check_results.withColumns(
        {
            "pass_rate_pct": percentage("passed", "total_rows_evaluated"),
            "status": expr(
                f"if(total_rows_evaluated > 0 AND 100 * passed >= {threshold} * total_rows_evaluated, 'PASS', 'FAIL')"
            ),
        }
    )


def quality_report(
    warehouse: Snapshot, threshold: Decimal = PASS_RATE_THRESHOLD
) -> DataFrame:
    """Run every check and score it against the pass rate threshold."""
    standalone_results = (
        check(warehouse).selectExpr(f"'{check.__name__}' AS check_name", "*")
        for check in _STANDALONE_CHECKS
    )
    return (
        with_check_status(
            union_all([run_claim_checks(warehouse), *standalone_results]), threshold
        )
        .coalesce(1)
        .orderBy("check_name")
    )
