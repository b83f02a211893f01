"""Exact decimal sums and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

AMOUNT = "decimal(12,2)"
TOTAL = "decimal(22,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none."""
    filtered_amount = amount if where is None else when(where, _to_column(amount))
    return coalesce(F.sum(filtered_amount), lit(0)).cast(TOTAL)


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int = 2,
    precision: int = 22,
) -> Column:
    """Return the quotient rounded once, half away from zero, or null if the denominator is 0 or null.

    Decimal ``/`` and ``avg`` already round their result, and double rounding can be off by a cent.
    Truncating the quotient to one extra digit instead never crosses a rounding midpoint.
    """
    divisor = _to_column(denominator)
    scaled_numerator = _to_column(numerator).cast("decimal(28,2)") * 10 ** (scale + 1)
    scaled_quotient = call_function(
        "div", scaled_numerator, when(divisor != 0, divisor)
    )
    return (scaled_quotient * Decimal(1).scaleb(-scale - 1)).cast(
        f"decimal({precision},{scale})"
    )


def percentage(
    numerator: Column | str,
    denominator: Column | str,
    scale: int = 2,
    precision: int = 5,
) -> Column:
    """Return ``100 * numerator / denominator``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(_to_column(numerator) * 100, denominator, scale, precision)
