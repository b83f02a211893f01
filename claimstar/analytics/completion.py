"""Claim processing lag and completion analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from claimstar.functions.dates import month_start, year_month
from claimstar.functions.money import TOTAL, percentage


def build_lag_triangle(claims: DataFrame) -> DataFrame:
    """Aggregate claims by service month and processing lag in calendar months, with cumulative totals.

    A claim processed before its service month has its lag clamped to zero.
    """
    lag = expr("""greatest(12 * (year(processed_date) - year(service_date))
            + month(processed_date) - month(service_date), 0) AS lag_months""")
    lag_totals = claims.groupBy(month_start("service_date").alias("month"), lag).agg(
        expr("count(*) AS claim_count"), expr("sum(total_paid) AS paid_amount")
    )
    month_window = Window.partitionBy("month")
    running_window = month_window.orderBy("lag_months")
    return lag_totals.select(
        year_month("month").alias("year_month"),
        "lag_months",
        "claim_count",
        "paid_amount",
        F.sum("claim_count").over(running_window).alias("cumulative_claims"),
        F.sum("paid_amount").over(running_window).cast(TOTAL).alias("cumulative_paid"),
        percentage(
            F.sum("claim_count").over(running_window),
            F.sum("claim_count").over(month_window),
        ).alias("complete_pct"),
    )
