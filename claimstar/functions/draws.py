"""Deterministic, hash-based random draws.

A draw is a hash of a seed, a label and the row key. Unlike ``rand()``, it does not depend on row
order or partitioning, so a row gets the same value on a task retry or in a later run over more
rows. Draws with different labels are independent.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from claimstar.functions.money import AMOUNT


def draw(key_cols: Sequence[Column | str], seed: int, label: str) -> Column:
    """Hash ``key_cols`` with the seed and label to a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{seed}:{label}"), *key_cols)


def uniform_fraction(draw_col: Column) -> Column:
    """Map a draw to a uniform value in [0, 1)."""
    return shiftrightunsigned(draw_col, 11) / float(2**53)


def uniform_integer(draw_col: Column, low: Column | int, high: Column | int) -> Column:
    """Map a draw to an integer between ``low`` and ``high``, inclusive."""
    return (pmod(draw_col, lit(high - low + 1)) + low).cast("int")


def uniform_date(draw_col: Column, start_date: Column, end_date: Column) -> Column:
    """Map a draw to a date between ``start_date`` and ``end_date``, inclusive."""
    return date_add(
        start_date, uniform_integer(draw_col, 0, datediff(end_date, start_date))
    )


def uniform_amount(draw_col: Column, low: Decimal | int, high: Decimal | int) -> Column:
    """Map a draw to a monetary amount between ``low`` and ``high``, inclusive, with cent precision."""
    cents = pmod(draw_col, lit(int(100 * (high - low)) + 1)) + int(100 * low)
    return (cents * Decimal("0.01")).cast(AMOUNT)


def weighted_choice(
    draw_col: Column, choices: Mapping[object, float] | Sequence[tuple[object, float]]
) -> Column:
    """Map a draw to one of ``choices`` with probability proportional to its weight.

    Choices can be literals or columns. For a weighted mixture of ranges, pass
    :func:`uniform_date` or :func:`uniform_integer` columns built from a second draw.
    """
    pairs = list(choices.items() if isinstance(choices, Mapping) else choices)
    weights = [weight for _, weight in pairs]
    if not pairs or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    cumulative_weights = list(accumulate(weights))
    fraction = uniform_fraction(draw_col)
    choice_expr = when(
        fraction < cumulative_weights[0] / cumulative_weights[-1], pairs[0][0]
    )
    for (value, _), upper_bound in zip(pairs[1:], cumulative_weights[1:], strict=True):
        choice_expr = choice_expr.when(
            fraction < upper_bound / cumulative_weights[-1], value
        )
    return choice_expr
