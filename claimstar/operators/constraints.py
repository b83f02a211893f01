"""Validate rows against a table's declared constraints."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import IntegralType

from claimstar.operators.combine import (
    broadcast_if_small,
    is_broadcastable,
    splittable_join,
    union_all,
)
from claimstar.schemas.table import Table

ReadTable = Callable[[Table], DataFrame]


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of their target table."""

    def __init__(self, table: Table, violations: Sequence[str]):
        super().__init__(f"{table.name}: {'; '.join(violations)}")


def build_row_violation_rules(table: Table) -> dict[tuple[str, str], str]:
    """Return SQL predicates that match row-level violations, keyed by column and rule."""
    rules = {(column, "not_null"): f"{column} IS NULL" for column in table.required}
    for column, max_length in table.max_lengths.items():
        rules[column, "length"] = f"length({column}) > {max_length}"
    return rules


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate values of ``key`` with their ``count``. Keys containing nulls are ignored."""
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return df.groupBy(*key).count().where(f"count > 1 AND {not_null}")


def find_orphan_values(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the values of ``column`` missing from ``parent``, with their ``count``. Nulls are ignored.

    Aggregating first means that the join processes each distinct value only once.
    """
    value_counts = df.where(f"{column} IS NOT NULL").groupBy(column).count()
    return value_counts.join(parent.select(column), column, "left_anti")


def find_orphan_references(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Check foreign keys against their ``parents`` in one scan of ``df`` and one shuffle. Nulls are ignored.

    Returns ``column_name``, ``value`` (as a string) and ``count`` for each value missing from its parent.
    """
    # Unpivot the foreign keys to (column index, value) rows, which Spark aggregates fastest when both are integers.
    data_types = [
        side.schema[column].dataType
        for column, parent in parents.items()
        for side in (df, parent)
    ]
    common_type = (
        "bigint"
        if all(isinstance(data_type, IntegralType) for data_type in data_types)
        else "string"
    )
    cast_exprs = ", ".join(f"{common_type}({column})" for column in parents)
    child_keys = df.selectExpr(
        f"posexplode(array({cast_exprs})) AS (number, value)", "false AS listed"
    )
    parent_keys = (
        parent.selectExpr(
            f"{index} AS number", f"{common_type}({column}) AS value", "true AS listed"
        )
        for index, (column, parent) in enumerate(parents.items())
    )
    return (
        union_all([child_keys, *parent_keys])
        .where("value IS NOT NULL")
        .groupBy("number", "value")
        .agg(expr("count(*) AS count"), expr("any(listed) AS listed"))
        .where("NOT listed")
        .select(
            lit(list(parents))[col("number")].alias("column_name"),
            col("value").cast("string"),
            "count",
        )
    )


def key_columns(table: Table) -> list[str]:
    """Return the columns that :func:`enforce_keys` uses to look up existing and parent rows."""
    return list(dict.fromkeys([*(key[0] for key in table.unique), *table.parents]))


def enforce_keys(
    df: DataFrame,
    table: Table,
    read_table: ReadTable,
    existing: DataFrame | None = None,
    key_ranges: Mapping[str, Sequence] | None = None,
    row_count: float = math.inf,
) -> None:
    """Raise on duplicate keys, orphaned foreign keys or multiple current rows for a natural key.

    ``read_table`` loads the parent tables. ``existing`` holds the rows that ``df`` would be appended to.
    ``key_ranges`` gives the min and max of key columns in ``df``. Files of the other tables outside
    those ranges are skipped, which prunes nearly all of them for keys that increase over time. If the
    appended ``row_count`` is small, the new keys are broadcast to avoid shuffling the other tables.
    """

    def prune(other: DataFrame, column: str) -> DataFrame:
        return (
            other.where(col(column).between(*key_ranges[column]))
            if column in (key_ranges or {})
            else other
        )

    def label_violations(values: DataFrame, key: Sequence[str], rule: str) -> DataFrame:
        names = ", ".join(key)
        return values.selectExpr(
            f"'{names} breaks {rule}' AS problem",
            f"string(struct({names})) AS value",
            "count",
        )

    def read_parent(column: str) -> DataFrame:
        parent = prune(read_table(table.parents[column]), column)
        if existing is not None and is_broadcastable(row_count):
            return parent.join(broadcast(df.select(column)), column, "left_semi")
        return parent

    violations = []
    for key in table.unique:
        violations.append(label_violations(find_duplicate_keys(df, key), key, "unique"))
        if existing is not None:
            conflicts = prune(existing, key[0]).join(
                broadcast_if_small(df.select(*key), row_count), list(key), "left_semi"
            )
            violations.append(
                label_violations(
                    conflicts.selectExpr(*key, "1L AS count"), key, "unique"
                )
            )
    if table.parents:
        orphans = find_orphan_references(
            df, {column: read_parent(column) for column in table.parents}
        )
        violations.append(
            orphans.selectExpr(
                "column_name || ' breaks foreign_key' AS problem", "value", "count"
            )
        )
    if table.versions_of:
        key = [table.versions_of]
        combined = df if existing is None else df.unionByName(existing)
        violations.append(
            label_violations(
                find_duplicate_keys(combined.where("is_current"), key),
                key,
                "single_current",
            )
        )
    if not violations:
        return

    summary = (
        union_all(violations)
        .groupBy("problem")
        .agg(F.sum("count"), F.min("value"))
        .collect()
    )
    if summary:
        raise ConstraintViolation(
            table,
            [
                f"{problem} in {n_rows} rows, such as {value}"
                for problem, n_rows, value in sorted(summary)
            ],
        )


def list_violations(
    df: DataFrame, row_id: str, table: Table, read_table: ReadTable
) -> DataFrame:
    """List every constraint violation that inserting ``df`` into ``table`` would cause.

    Returns ``row_id``, ``column_name`` and ``rule``. ``read_table`` loads the target table and its
    parents. Nulls can only violate ``not_null``.
    """
    check_exprs = ", ".join(
        f"named_struct('column_name', '{column}', 'rule', '{rule}', 'broken', {condition})"
        for (column, rule), condition in build_row_violation_rules(table).items()
    )
    violations = [
        df.selectExpr(row_id, f"inline(array({check_exprs}))")
        .where("broken")
        .drop("broken")
    ]

    def label_violations(
        invalid_rows: DataFrame, key: Sequence[str], rule: str
    ) -> DataFrame:
        return invalid_rows.selectExpr(
            row_id, f"'{', '.join(key)}' AS column_name", f"'{rule}' AS rule"
        )

    for key in table.unique:
        duplicates = find_duplicate_keys(
            df.select(*key).unionByName(read_table(table).select(*key)), key
        )
        violations.append(
            label_violations(
                splittable_join(df, duplicates, key, "left_semi"), key, "unique"
            )
        )
    for column, parent in table.parents.items():
        orphans = df.where(f"{column} IS NOT NULL").join(
            read_table(parent).select(column), column, "left_anti"
        )
        violations.append(label_violations(orphans, [column], "foreign_key"))
    return union_all(violations)
