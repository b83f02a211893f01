"""Numeric code ranges and gap detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_extract

from claimstar.operators.expansion import expand_code_ranges

# Matches a suffix of one to five digits that is not part of a longer digit sequence.
_TRAILING_NUMBER = r"(?<![0-9])[0-9]{1,5}\z"


def get_code_ranges(codes: DataFrame, column: str) -> DataFrame:
    """Return the ``low`` and ``high`` numeric suffix for each code ``prefix`` and suffix ``width``."""
    with_suffix = codes.withColumn(
        "digits", regexp_extract(column, _TRAILING_NUMBER, 0)
    ).where("digits <> ''")
    return with_suffix.groupBy(
        expr(f"left({column}, length({column}) - length(digits)) AS prefix"),
        expr("length(digits) AS width"),
    ).agg(expr("min(int(digits)) AS low"), expr("max(int(digits)) AS high"))


def compute_range_coverage(codes: DataFrame, column: str) -> DataFrame:
    """List every code within the table's ranges and flag whether it exists in the table."""
    existing_codes = codes.selectExpr(f"{column} AS code", "true AS listed")
    expanded = expand_code_ranges(get_code_ranges(codes, column)).join(
        existing_codes, "code", "left"
    )
    return expanded.selectExpr(
        "code", "prefix", "number", "listed IS NOT NULL AS is_listed"
    )
