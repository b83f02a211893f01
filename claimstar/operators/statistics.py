"""Row counts and column statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimstar.operators.combine import union_all


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, sorted by name."""
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return union_all(counts).orderBy("table_name")


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Profile all columns in a single pass, returning one row per column.

    ``row_count``, ``null_count`` and, for strings, ``max_length`` are exact. ``distinct_count`` is
    estimated with a HyperLogLog sketch and is typically within 2 percent.
    """
    stats_exprs = [f"""named_struct(
            'column_name', '{name}',
            'row_count', count(*),
            'null_count', count(*) - count({name}),
            'max_length', bigint({f"max(length({name}))" if dtype == "string" else "NULL"}),
            'distinct_count', hll_sketch_estimate(hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name}))))
        )""" for name, dtype in df.dtypes]
    return df.selectExpr(f"array({', '.join(stats_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )
