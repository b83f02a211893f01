"""Operators that explode one row into many."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimstar.functions.money import AMOUNT

CHUNK_SIZE = 10_000


def expand_code_ranges(ranges: DataFrame) -> DataFrame:
    """Explode ranges (``prefix``, ``low``, ``high``, ``width``) into one row per ``number``, with its ``code``.

    A code is the prefix followed by the number, zero-padded to at least the width. Other columns
    are preserved. Ranges are split into chunks and repartitioned before they are exploded, so
    that a wide range is not processed by a single task.
    """
    chunks = ranges.where("low <= high").withColumn(
        "_from", expr(f"explode(sequence(low, high, {CHUNK_SIZE}))")
    )
    numbers = expr(
        f"explode(sequence(_from, _from + least(high - _from, {CHUNK_SIZE - 1})))"
    )
    code = expr(
        "concat(prefix, repeat('0', width - length(string(number))), string(number))"
    )
    repartitioned = chunks.repartition(
        ranges.sparkSession.sparkContext.defaultParallelism, "prefix", "_from"
    )
    return (
        repartitioned.withColumn("number", numbers)
        .withColumn("code", code)
        .drop("low", "high", "width", "_from")
    )


def allocate_lines(
    headers: DataFrame, count_col: str, amount_cols: Mapping[str, str]
) -> DataFrame:
    """Explode each header into ``count_col`` rows numbered by ``line_number``, splitting amounts evenly.

    ``amount_cols`` maps header amount columns to line amount columns. Each line amount is rounded to the
    cent and the remainder is not redistributed, so line totals can differ from the header by a few cents.
    """
    line_amounts = {
        dst: expr(f"CAST({src} / {count_col} AS {AMOUNT})")
        for src, dst in amount_cols.items()
    }
    lines = (
        headers.where(f"{count_col} >= 1").withColumns(line_amounts).drop(*amount_cols)
    )
    return lines.withColumn("line_number", expr(f"explode(sequence(1S, {count_col}))"))
