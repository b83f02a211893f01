"""Build the date dimension."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, when

from claimstar.functions.dates import date_key, year_month

# Fixed-date US holidays by month and day. They are not moved when they fall on a weekend.
US_HOLIDAYS = {
    (1, 1): "New Years Day",
    (7, 4): "Independence Day",
    (12, 25): "Christmas",
}


def build_dim_date(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row for each day from ``start_date`` to ``end_date``, inclusive.

    Weekdays (Monday is 1) and weeks follow ISO 8601, while the year is the calendar year.
    """
    days = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    dates = days.selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS full_date"
    ).selectExpr(
        "full_date",
        "smallint(weekday(full_date) + 1) AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "smallint(day(full_date)) AS day_of_month",
        "smallint(dayofyear(full_date)) AS day_of_year",
        "smallint(weekofyear(full_date)) AS week_of_year",
        "smallint(month(full_date)) AS month_number",
        "date_format(full_date, 'MMMM') AS month_name",
        "date_format(full_date, 'MMM') AS month_short",
        "smallint(quarter(full_date)) AS quarter_number",
        "date_format(full_date, 'QQQ') AS quarter_name",
        "year(full_date) AS year_number",
        "weekday(full_date) >= 5 AS is_weekend",
    )
    dim_date = dates.withColumns(
        {"date_key": date_key("full_date"), "year_month": year_month("full_date")}
    )
    return mark_holidays(dim_date, US_HOLIDAYS)


def mark_holidays(
    dates: DataFrame, holidays: Mapping[tuple[int, int], str]
) -> DataFrame:
    """Set ``holiday_name`` and ``is_us_holiday`` from a mapping of (month, day) to holiday name."""
    cases = [
        when(expr(f"month_number = {month} AND day_of_month = {day}"), name)
        for (month, day), name in holidays.items()
    ]
    name = coalesce(*cases, lit(None).cast("string"))
    return dates.withColumns({"is_us_holiday": name.isNotNull(), "holiday_name": name})
