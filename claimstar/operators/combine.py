"""Union and join helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Maximum row count for a broadcast hint. Assumes narrow rows.
BROADCAST_ROWS = 500_000


def is_broadcastable(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count``, an upper bound, is within the threshold."""
    return broadcast(df) if is_broadcastable(row_count) else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def splittable_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join large inputs so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Joining rows back to their own aggregate breaks the
    first condition, and aggregating the result by the join key breaks the second; either way the
    hot key ends up in one task. Adding a hash of the key as an extra join column restores both.

    The hash comes first because Spark's sort prefix is the first eight bytes of the first key. IDs tend
    to share that prefix, which makes a sort-merge join on the IDs alone several times slower. The hash
    is only 32 bits because it does not compress in a shuffle.
    """
    hash_expr = f"hash({', '.join(on)}) AS _hash"
    return (
        left.selectExpr("*", hash_expr)
        .join(right.selectExpr("*", hash_expr), ["_hash", *on], how)
        .drop("_hash")
    )
