import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from claimstar.functions.dates import date_key, timestamp_ntz_literal, year_month
from claimstar.functions.money import rounded_ratio, total
from claimstar.functions.text import ascii_lower
from claimstar.operators.calendar import build_dim_date
from tests.support import make_df, settings, texts, to_tuples


@pytest.mark.parametrize("scale", [0, 1, 2])
def test_ratios_match_exact_fractions_rounded_half_away_from_zero(spark, scale):
    rng = random.Random(scale)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.choice([-8, -2, 2, 3, 4, 20]))
        for _ in range(400)
    ]
    pairs += [
        (Decimal("99999999999999.99"), Decimal("20000000000000000")),
        (Decimal("199.99"), Decimal(40000)),
    ]
    ratios_df = make_df(spark, "a decimal(22,2), b decimal(22,2)", pairs).select(
        "a", "b", rounded_ratio("a", "b", scale)
    )
    for a, b, actual in to_tuples(ratios_df):
        exact = Fraction(a) / Fraction(b) * 10**scale
        assert actual * 10**scale == math.copysign(
            math.floor(abs(exact) + Fraction(1, 2)), exact
        )


def test_undefined_ratio_is_null_and_empty_total_is_zero(spark):
    df = make_df(
        spark, "a decimal(12,2), b bigint", [("1.00", 0), ("1.00", None), (None, 1)]
    )
    assert to_tuples(df.select(rounded_ratio("a", "b"))) == [(None,)] * 3
    assert texts(df.select(total("a", where=lit(False)))) == [("0.00",)]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_dates_and_timestamps_are_independent_of_session_time_zone(spark, zone):
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 5)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = make_df(spark, "d date", [("2026-01-01",)]).select(
            date_key("d"), year_month("d"), timestamp_ntz_literal(timestamp)
        )
        assert to_tuples(df) == [(20260101, "2026-01", timestamp)]


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert to_tuples(spark.range(1).select(ascii_lower(lit("ÉCOLE İZ")))) == [
        ("École İz",)
    ]


def test_dim_date_uses_iso_weeks_and_calendar_years(spark):
    (day,) = build_dim_date(spark, date(2021, 1, 3), date(2021, 1, 3)).collect()
    assert (day.date_key, day.day_of_week, day.day_name, day.is_weekend) == (
        20210103,
        7,
        "Sunday",
        True,
    )
    assert (day.week_of_year, day.year_number, day.quarter_name, day.year_month) == (
        53,
        2021,
        "Q1",
        "2021-01",
    )


def test_weekend_holidays_are_not_shifted_to_observed_dates(spark):
    holidays_df = build_dim_date(spark, date(2021, 1, 1), date(2021, 12, 31)).where(
        "is_us_holiday"
    )
    assert texts(holidays_df, "full_date", "holiday_name") == [
        ("2021-01-01", "New Years Day"),
        ("2021-07-04", "Independence Day"),
        ("2021-12-25", "Christmas"),
    ]
