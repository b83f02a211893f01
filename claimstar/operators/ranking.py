"""Exact ranks and medians of groups that are too large to sort in one task.

Values are assigned to narrow logarithmic buckets. A group has at most a few thousand buckets, so one
task can sort them, and the values within each bucket are then sorted independently. Equal values are
pre-aggregated. Neither values nor group columns may be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, shiftright

from claimstar.operators.combine import broadcast_if_small, splittable_join
from claimstar.runtime.scratch import materialize


def _log_bucket(value_col: str) -> Column:
    """Return a bucket index that is non-decreasing in the value. Buckets are about 0.4 percent wide."""
    return expr(f"int(signum({value_col}) * floor(log1p(abs({value_col})) * 256))")


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each group's rows by ``value_col``, descending. Ties share all three added columns.

    ``rank`` is 1 plus the number of rows with a greater value, ``cumulative`` sums the values greater
    than or equal to the row's, and ``group_total`` sums all values in the group.
    """
    value_totals = (
        df.groupBy(*group_cols, value_col)
        .agg(expr("count(*) AS _rows"), expr(f"sum({value_col}) AS _sum"))
        .withColumn("_band", _log_bucket(value_col))
    )
    group_window = Window.partitionBy(*group_cols)
    higher_buckets = group_window.orderBy(desc("_band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets = (
        value_totals.groupBy(*group_cols, "_band")
        .agg(expr("sum(_rows) AS _rows"), expr("sum(_sum) AS _sum"))
        .select(
            *group_cols,
            "_band",
            coalesce(F.sum("_rows").over(higher_buckets), lit(0)).alias("_rows_above"),
            coalesce(F.sum("_sum").over(higher_buckets), lit(0)).alias("_sum_above"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(desc(value_col))
    ranked = value_totals.join(bucket_offsets, [*group_cols, "_band"]).select(
        *group_cols,
        value_col,
        (F.sum("_rows").over(bucket_window) + expr("_rows_above - _rows + 1")).alias(
            "rank"
        ),
        (F.sum("_sum").over(bucket_window) + col("_sum_above")).alias("cumulative"),
        "group_total",
    )
    return splittable_join(df, ranked, [*group_cols, value_col])


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``: its middle value, or the mean of the middle two.

    The first pass counts rows per bucket to find the one or two buckets that contain the median.
    The second pass sorts only the values in those buckets.
    """
    bucketed = df.select(*group_cols, value_col, _log_bucket(value_col).alias("_band"))
    group_window = Window.partitionBy(*group_cols)
    group_size = F.sum("count").over(group_window)
    contains_median = "_before < _upper AND _before + count >= _lower"
    median_buckets = (
        bucketed.groupBy(*group_cols, "_band")
        .count()
        .withColumns(
            {
                "_before": F.sum("count").over(group_window.orderBy("_band"))
                - col("count"),
                "_lower": shiftright(group_size + 1, 1),
                "_upper": shiftright(group_size, 1) + 1,
            }
        )
        .where(contains_median)
        .drop("count")
    )
    # Broadcast the median buckets if there are few, so rows in other buckets are dropped without a shuffle.
    median_buckets = materialize(median_buckets, "middle-bands")
    median_buckets = broadcast_if_small(median_buckets, median_buckets.count())
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    return (
        splittable_join(bucketed, median_buckets, [*group_cols, "_band"])
        .groupBy(*median_buckets.columns, value_col)
        .count()
        .withColumn(
            "_before", F.sum("count").over(bucket_window) + expr("_before - count")
        )
        .where(contains_median)
        .groupBy(*group_cols)
        .agg(expr(f"double((min({value_col}) + max({value_col})) / 2) AS median"))
    )
