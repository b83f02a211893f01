"""Exact-size samples and random assignments that do not depend on input partitioning."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from claimstar.functions.draws import draw, weighted_choice
from claimstar.operators.combine import broadcast_if_small

# Assign rows to 2 ** 14 buckets by the leading bits of their random draw.
_BUCKET_EXPR = "shiftright(_draw, 50) AS _bucket"


def _compute_bucket_sizes(bucketed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return row counts for each bucket (``_rows``), preceding buckets (``_before``) and the group (``_population``)."""
    group_window = Window.partitionBy(*group_cols)
    sizes = bucketed.groupBy(*group_cols, "_bucket").agg(expr("count(*) AS _rows"))
    return sizes.withColumns(
        {
            "_before": F.sum("_rows").over(group_window.orderBy("_bucket"))
            - col("_rows"),
            "_population": F.sum("_rows").over(group_window),
        }
    )


def draw_independent_samples(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    sizes: Mapping[object, int | Fraction],
    seed: int,
) -> DataFrame:
    """Draw one sample without replacement for each entry of ``sizes``, identified by ``label_col``.

    A size is a row count, or a ``Fraction`` of all rows, rounded down. Each sample consists of the
    rows with the smallest random draws. Per-bucket row counts show which buckets are fully included,
    so only the boundary bucket is shuffled and sorted.
    """
    bucketed = (
        df.withColumn(label_col, explode(lit(list(sizes))))
        .withColumn("_draw", draw([label_col, *key_cols], seed, "sample"))
        .selectExpr("*", _BUCKET_EXPR)
    )
    sample_size = coalesce(
        *(
            when(col(label_col) == name, expr(_sample_size_expr(size)))
            for name, size in sizes.items()
        )
    )
    buckets = (
        _compute_bucket_sizes(bucketed, [label_col])
        .withColumn("_wanted", sample_size - col("_before"))
        .where("_wanted > 0")
    )

    interior_rows = bucketed.join(
        broadcast(buckets.where("_wanted >= _rows")),
        [label_col, "_bucket"],
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy(label_col, "_bucket").orderBy("_draw", *key_cols)
    )
    boundary_rows = (
        bucketed.join(
            broadcast(buckets.where("_wanted < _rows")), [label_col, "_bucket"]
        )
        .withColumn("_place", row_number)
        .where("_place <= _wanted")
    )
    return interior_rows.select(label_col, *df.columns).unionByName(
        boundary_rows.select(label_col, *df.columns)
    )


def _sample_size_expr(size: int | Fraction) -> str:
    if size < 0:
        raise ValueError("a sample cannot have a negative size")
    if isinstance(size, Fraction):
        return f"_population * {size.numerator} div {size.denominator}"
    return f"{size:d}L"


def sample_exact(
    df: DataFrame, key_cols: Sequence[str], size: int | Fraction, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer."""
    return draw_independent_samples(df, key_cols, "_sample", {0: size}, seed).drop(
        "_sample"
    )


def assign_weighted(
    df: DataFrame,
    key_cols: Sequence[str],
    column: str,
    choices: Mapping[object, float],
    seed: int,
) -> DataFrame:
    """Set ``column`` to a weighted random choice from ``choices``. The choice is deterministic per key."""
    return df.withColumn(column, weighted_choice(draw(key_cols, seed, column), choices))


def assign_random_from_lookup(
    df: DataFrame, key_cols: Sequence[str], column: str, lookup: DataFrame, seed: int
) -> DataFrame:
    """Set ``column`` from a uniformly sampled row of ``lookup``, or to null if ``lookup`` is empty.

    Lookup rows get consecutive zero-based indexes, bucket by bucket, and each input row joins on a random index.
    """
    bucketed = lookup.select(column, xxhash64(column).alias("_draw")).selectExpr(
        "*", _BUCKET_EXPR
    )
    row_number = F.row_number().over(Window.partitionBy("_bucket").orderBy(column))
    indexed_lookup = bucketed.join(
        broadcast(_compute_bucket_sizes(bucketed, [])), "_bucket"
    ).select(column, (col("_before") + row_number - 1).alias("_number"))
    lookup_count = lookup.count()
    assigned = df.withColumn(
        "_number", pmod(draw(key_cols, seed, column), lit(max(lookup_count, 1)))
    ).drop(column)
    return assigned.join(
        broadcast_if_small(indexed_lookup, lookup_count), "_number", "left"
    ).drop("_number")
