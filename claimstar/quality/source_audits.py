"""Source table audits that do not require a loaded warehouse."""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, negative, struct, when

from claimstar.functions.claims import is_paid
from claimstar.functions.money import total
from claimstar.operators.combine import union_all
from claimstar.operators.constraints import find_orphan_values
from claimstar.operators.periods import count_period_issues
from claimstar.plans.run import CALENDAR_RANGE
from claimstar.runtime.scratch import materialize
from claimstar.schemas.source import (
    CLAIM_LINES,
    CLAIMS,
    DIAGNOSIS_CODES,
    HEADER_TO_LINE_AMOUNT_COLUMNS,
    MEMBER_PLAN_HISTORY,
    PROCEDURE_CODES,
    PROVIDER_NETWORK_HISTORY,
)
from claimstar.schemas.table import Table
from claimstar.sources.source import Source

TABLE_STATS = Table(
    "table_stats",
    """table_name string NOT NULL, column_name string NOT NULL, row_count bigint NOT NULL,
    null_count bigint NOT NULL, max_length bigint, distinct_count bigint NOT NULL""",
)


def constraint_audit(
    source: Source, calendar: tuple[date, date] = CALENDAR_RANGE
) -> DataFrame:
    """Count foreign key, not-null and calendar range violations by table, column and rule."""
    start_date, end_date = calendar
    date_rules = {
        (
            "service_date",
            "calendar",
        ): f"service_date NOT BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    }
    not_null_rules = {
        (column, "not_null"): f"{column} IS NULL"
        for column in ("units", "member_amount")
    }
    rules_by_table = {
        MEMBER_PLAN_HISTORY: {},
        PROVIDER_NETWORK_HISTORY: {},
        CLAIMS: date_rules,
        CLAIM_LINES: date_rules | not_null_rules,
    }
    violation_counts = union_all(
        counts
        for table, rules in rules_by_table.items()
        for counts in _count_violations(source, table, rules)
    )
    return violation_counts.groupBy("table_name", "column_name", "rule").agg(
        expr("sum(rows_checked) AS rows_checked"), expr("sum(violations) AS violations")
    )


def _count_violations(
    source: Source, table: Table, rules: Mapping[tuple[str, str], str]
) -> Iterator[DataFrame]:
    """Yield a table's violation counts: one row per rule and foreign key, plus one per orphan value."""
    df = source.read(table)
    all_rules = {
        **rules,
        **{(column, "foreign_key"): "false" for column in table.parents},
    }
    count_structs = ", ".join(
        f"struct('{column}' AS column_name, '{rule}' AS rule, count_if({violation_condition}) AS violations)"
        for (column, rule), violation_condition in all_rules.items()
    )
    table_name_expr = f"'{table.name}' AS table_name"
    totals = df.selectExpr(
        "count(*) AS rows_checked", f"array({count_structs}) AS counts"
    )
    yield totals.selectExpr(table_name_expr, "rows_checked", "inline(counts)")
    for column, parent in table.parents.items():
        orphans = find_orphan_values(df, column, source.read(parent))
        yield orphans.selectExpr(
            table_name_expr,
            f"'{column}' AS column_name",
            "'foreign_key' AS rule",
            "count AS violations",
        )


def orphan_codes(source: Source) -> DataFrame:
    """Aggregate claim lines by null or unmatched code, flagging codes found in the prior reference data."""

    def summarize_orphans(code_set: str, code_table: Table) -> DataFrame:
        prior_codes = source.reference_prior.where(
            f"source_table = '{code_table.name}'"
        )
        return (
            source.claim_lines.join(
                source.read(code_table), code_table.key, "left_anti"
            )
            .groupBy(col(code_table.key).alias("code"))
            .agg(
                expr("count(*) AS line_count"),
                expr("count(DISTINCT claim_id) AS claim_count"),
                expr("sum(paid_amount) AS paid_amount"),
            )
            .join(prior_codes.selectExpr("code", "true AS was_listed"), "code", "left")
            .selectExpr(f"'{code_set}' AS code_set", "*")
        )

    orphans = union_all(
        [
            summarize_orphans("procedure", PROCEDURE_CODES),
            summarize_orphans("diagnosis", DIAGNOSIS_CODES),
        ]
    )
    return orphans.fillna({"was_listed": False})


def history_integrity(source: Source) -> DataFrame:
    """List members and providers without exactly one open history row, or with inverted or overlapping periods."""
    id_columns = {
        MEMBER_PLAN_HISTORY: "member_id",
        PROVIDER_NETWORK_HISTORY: "provider_id",
    }
    issue_counts = union_all(
        count_period_issues(source.read(history_table), id_column)
        .withColumnRenamed(id_column, "owner_id")
        .selectExpr(f"'{history_table.name}' AS table_name", "*")
        for history_table, id_column in id_columns.items()
    )
    return issue_counts.where(
        "open_rows <> 1 OR inverted_rows > 0 OR overlapping_rows > 0"
    )


def claims_before_provider_version(source: Source, as_of: date) -> DataFrame:
    """Summarize each provider's claims that predate the single version an initial load on ``as_of`` would create.

    ``before_history`` counts the claims that even the provider's full network history would not cover.
    """
    history_bounds = source.provider_network_history.groupBy("provider_id").agg(
        expr("min(effective_date) AS first_row"),
        expr("max(effective_date) AS last_row"),
    )
    providers = source.providers.join(history_bounds, "provider_id", "left").selectExpr(
        "provider_id",
        "first_row",
        f"coalesce(last_row, DATE '{as_of}') AS version_start",
    )
    daily_totals = source.claims.groupBy("provider_id", "service_date").agg(
        expr("count(*) AS claims"), expr("sum(total_billed) AS billed")
    )
    return (
        daily_totals.join(providers, "provider_id")
        .where("service_date < version_start")
        .groupBy("provider_id", "version_start")
        .agg(
            expr("sum(claims) AS early_claims"),
            total("billed").alias("early_billed"),
            expr("min(service_date) AS earliest_service"),
            expr("sum(if(service_date >= first_row, 0, claims)) AS before_history"),
        )
    )


def header_line_mismatches(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """List claims whose header differs from the roll-up of its lines. Up to one cent per line is ``ROUNDING``."""
    diff_columns = [
        column.replace("_amount", "_diff")
        for column in HEADER_TO_LINE_AMOUNT_COLUMNS.values()
    ]
    signed_amounts = union_all(
        [
            claims.select(
                "claim_id", "line_count", *HEADER_TO_LINE_AMOUNT_COLUMNS
            ).toDF("claim_id", "line_count", *diff_columns),
            lines.select(
                "claim_id", *map(negative, HEADER_TO_LINE_AMOUNT_COLUMNS.values())
            ).toDF("claim_id", *diff_columns),
        ]
    )
    claim_diffs = signed_amounts.groupBy("claim_id").agg(
        expr("max(line_count) AS declared_lines"),
        expr("count(*) - count(line_count) AS actual_lines"),
        *(total(column).alias(column) for column in diff_columns),
    )
    max_abs_diff = f"greatest({', '.join(f'abs({column})' for column in diff_columns)})"
    finding_expr = f"""CASE
        WHEN declared_lines IS NULL THEN 'NO_HEADER'
        WHEN declared_lines <> actual_lines THEN 'LINE_COUNT'
        WHEN {max_abs_diff} > 0.01 * actual_lines THEN 'AMOUNT'
        WHEN {max_abs_diff} > 0 THEN 'ROUNDING'
    END AS finding"""
    classified = claim_diffs.selectExpr(
        "claim_id", finding_expr, "declared_lines", "actual_lines", *diff_columns
    )
    return classified.where("finding IS NOT NULL")


def duplicate_claims(claims: DataFrame) -> DataFrame:
    """List claims with the same member, provider, service date and billed amount as an earlier claim.

    ``paid_again`` flags a paid claim that follows another paid claim in its group. Each group is aggregated
    to one row and joined back, which avoids sorting or collecting very large groups.
    """
    duplicate_key = ["member_id", "provider_id", "service_date", "total_billed"]
    claims_with_sort_key = claims.withColumn(
        "_place", struct("processed_date", "claim_id")
    )
    groups = claims_with_sort_key.groupBy(*duplicate_key).agg(
        expr("count(*) AS group_size"),
        expr("min(_place) AS _original"),
        F.min(when(is_paid(), col("_place"))).alias("_first_paid"),
    )
    return (
        claims_with_sort_key.join(
            materialize(groups.where("group_size > 1"), "duplicate-groups"),
            duplicate_key,
        )
        .where("claim_id <> _original.claim_id")
        .select(
            "claim_id",
            expr("_original.claim_id AS original_claim_id"),
            "group_size",
            expr("datediff(processed_date, _original.processed_date) AS days_after"),
            "total_paid",
            (is_paid() & expr("claim_id <> _first_paid.claim_id")).alias("paid_again"),
        )
    )
