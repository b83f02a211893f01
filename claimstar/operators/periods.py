"""Operators for date periods that may overlap, have gaps or be inverted.

A period runs from ``effective_date`` to ``end_date``, inclusive. A null end date is open-ended, and an
inverted period (one that ends before it starts) covers no days. Every operator first aggregates to one
row per key and day, so window partitions are bounded by the number of dates even for a skewed key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    expr,
    lead,
    when,
)

from claimstar.functions.dates import open_end_date
from claimstar.operators.combine import splittable_join, union_all

# Day numbers counted from 0001-01-01 stay below 2 ** 22.
_DAY_BITS = 22


def _with_last_day(periods: DataFrame) -> DataFrame:
    return periods.withColumn("_last", coalesce("end_date", open_end_date()))


def merge_periods(periods: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping and adjacent periods into continuous spans (gaps and islands).

    Returns ``key_col``, ``span_start``, ``span_end``, the number of ``periods`` merged, and
    ``gap_days``, the number of uncovered days since the key's previous span.
    """
    starts = (
        _with_last_day(periods)
        .where("effective_date <= _last")
        .groupBy(key_col, "effective_date")
        .agg(expr("max(_last) AS _last"), expr("count(*) AS periods"))
    )
    window = Window.partitionBy(key_col).orderBy("effective_date")
    previous_max_end = F.max("_last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = datediff("effective_date", previous_max_end) - 1
    return (
        starts.withColumn("gap_days", when(gap > 0, gap))
        .withColumn("_span", count("gap_days").over(window))
        .groupBy(key_col, "_span")
        .agg(
            expr("min(effective_date) AS span_start"),
            expr("max(_last) AS span_end"),
            expr("sum(periods) AS periods"),
            expr("max(gap_days) AS gap_days"),
        )
        .drop("_span")
    )


def count_period_issues(periods: DataFrame, key_col: str) -> DataFrame:
    """Count the total, open-ended, inverted and overlapping periods for each key.

    Periods with the same start date overlap each other. Any other period overlaps if an earlier
    one covers its start date or it covers the next start date, so no self-join is needed.
    """
    starts = (
        _with_last_day(periods)
        .groupBy(key_col, "effective_date")
        .agg(
            expr("count(*) AS _rows"),
            expr("count_if(end_date IS NULL) AS _open"),
            expr("count_if(effective_date <= _last) AS _valid"),
            expr("max(_last) AS _last"),
        )
    )
    window = Window.partitionBy(key_col).orderBy("effective_date")
    with_neighbours = starts.withColumns(
        {
            "_covered_to": F.max("_last").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_next_start": expr(
                f"lead(if(_valid > 0, effective_date, NULL)) IGNORE NULLS "
                f"OVER (PARTITION BY {key_col} ORDER BY effective_date)"
            ),
        }
    )
    overlaps = "_valid > 1 OR _covered_to >= effective_date OR _next_start <= _last"
    return with_neighbours.groupBy(key_col).agg(
        expr("sum(_rows) AS row_count"),
        expr("sum(_open) AS open_rows"),
        expr("sum(_rows - _valid) AS inverted_rows"),
        expr(f"sum(if({overlaps}, _valid, 0)) AS overlapping_rows"),
    )


def resolve_overlaps(periods: DataFrame, key_col: str, row_id: str) -> DataFrame:
    """Flatten periods into non-overlapping versions, each with the row in effect during it.

    Among the rows that cover a day, the latest start date takes precedence, then the highest ``row_id``,
    so an older row applies again once a newer one has ended. Returns the row's other columns with
    ``key_col``, ``effective_start`` and ``effective_end``.

    The effective row can change only on a start date, where the starting row takes precedence, or on
    the day after an end date. Only the latter needs a lookup, and only if that day is still covered.
    """
    other_cols = [
        column
        for column in periods.columns
        if column not in (key_col, row_id, "effective_date", "end_date")
    ]
    row_struct = f"struct({', '.join(['effective_date', row_id, *other_cols])}) AS _row"
    valid_periods = (
        _with_last_day(periods)
        .where("effective_date <= _last")
        .selectExpr(key_col, "effective_date AS _day", "_last", row_struct)
    )
    end_bounds = valid_periods.where(col("_last") < open_end_date()).selectExpr(
        key_col, "date_add(_last, 1) AS _day"
    )
    window = Window.partitionBy(key_col).orderBy("_day")
    intervals = (
        union_all([valid_periods, end_bounds])
        .groupBy(key_col, "_day")
        .agg(expr("max(_row) AS _row"), expr("max(_last) AS _last"))
        .withColumns(
            {
                "_covered_to": F.max("_last").over(window),
                "effective_end": coalesce(
                    date_sub(lead("_day").over(window), 1), open_end_date()
                ),
            }
        )
        .where("_covered_to >= _day")
        .select(key_col, "_day", "effective_end", "_row")
    )
    resumed = _find_max_covering_period(
        intervals.where("_row IS NULL").drop("_row"), valid_periods, key_col
    )
    return (
        intervals.where("_row IS NOT NULL")
        .unionByName(resumed)
        .selectExpr(key_col, "_day AS effective_start", "effective_end", "_row.*")
        .drop("effective_date")
    )


def _find_max_covering_period(
    probes: DataFrame, periods: DataFrame, key_col: str
) -> DataFrame:
    """Add to each probe the maximum ``_row`` among its key's periods that cover its ``_day``.

    As in a segment tree, each period is split into aligned blocks of 1, 2, 4, ... days, at most two
    per size, and each block stores its maximum row. A day falls in one block of each size, so each
    probe needs a fixed number of lookups and no range join against the periods.
    """
    explode_sizes = f"explode(sequence(0, {_DAY_BITS - 1})) AS _size"
    day_number = "datediff(_day, DATE '0001-01-01')"
    blocks = (
        splittable_join(periods, probes.select(key_col), [key_col], "left_semi")
        .selectExpr("*", explode_sizes)
        .selectExpr(
            key_col,
            "_row",
            "_size",
            f"shiftright({day_number} - 1, _size) + 1 AS _from",
            "shiftright(datediff(_last, DATE '0001-01-01') + 1, _size) AS _to",
        )
        .where("_from < _to")
        .withColumn(
            "_block",
            expr(
                "explode(array(if(_from & 1 = 1, _from, NULL), if(_to & 1 = 1, _to - 1, NULL)))"
            ),
        )
        .groupBy(key_col, "_size", "_block")
        .agg(expr("max(_row) AS _row"))
    )
    return (
        probes.selectExpr("*", explode_sizes)
        .withColumn("_block", expr(f"shiftright({day_number}, _size)"))
        .join(blocks, [key_col, "_size", "_block"])
        .groupBy(*probes.columns)
        .agg(expr("max(_row) AS _row"))
    )
