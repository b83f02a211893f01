"""Aggregations shared by reports and summary tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, year

from claimstar.functions.claims import is_paid
from claimstar.functions.dates import month_start, year_month
from claimstar.functions.money import rounded_ratio, total
from claimstar.schemas.star import DIM_DATE, DIM_MEMBER, FACT_CLAIM
from claimstar.sources.store import Snapshot

_TOTAL_EXPRS = ("count(*) AS claim_count", "sum(total_paid) AS paid_amount")


def read_claims_since(warehouse: Snapshot, start_date: Column) -> DataFrame:
    """Return claims with a service date on or after ``start_date``, pruning partitions for earlier years."""
    claims_df = warehouse.read(FACT_CLAIM)
    return claims_df.where(
        (col("service_year") >= year(start_date)) & (col("service_date") >= start_date)
    )


def with_month(warehouse: Snapshot, df: DataFrame) -> DataFrame:
    """Add ``year_month`` by joining the date dimension on ``date_key``."""
    return df.join(
        warehouse.read(DIM_DATE).select("date_key", "year_month"), "date_key"
    )


def monthly_fact_totals(warehouse: Snapshot, claims_df: DataFrame) -> DataFrame:
    """Compute :func:`monthly_totals` for fact rows, aggregating by month before joining the date dimension."""
    monthly_df = claims_df.groupBy(expr("date_key div 100")).agg(
        expr("min(date_key) AS date_key"), *map(expr, _TOTAL_EXPRS)
    )
    return with_month(warehouse, monthly_df).select(
        "year_month", "claim_count", "paid_amount"
    )


def months_before(as_of: date, months: int) -> Column:
    return expr(f"add_months(DATE '{as_of}', {-months})")


def monthly_totals(claims_df: DataFrame) -> DataFrame:
    """Return ``claim_count`` and ``paid_amount`` by ``year_month``, regardless of claim status."""
    return claims_df.groupBy("year_month").agg(*map(expr, _TOTAL_EXPRS))


def with_moving_averages(monthly_df: DataFrame, window_size: int = 3) -> DataFrame:
    """Add trailing moving averages of the monthly totals. The window is row-based, so missing months are skipped.

    There is only one row per month, so the final aggregation and the sort run in a single task.
    """
    trailing_window = Window.orderBy("year_month").rowsBetween(
        1 - window_size, Window.currentRow
    )
    row_count = count("*").over(trailing_window)
    return (
        monthly_df.coalesce(1)
        .withColumns(
            {
                f"rolling_{window_size}mo_claims": rounded_ratio(
                    F.sum("claim_count").over(trailing_window), row_count, 0
                ).cast("long"),
                f"rolling_{window_size}mo_paid": rounded_ratio(
                    F.sum("paid_amount").over(trailing_window), row_count
                ),
            }
        )
        .orderBy("year_month")
    )


def count_member_starts(warehouse: Snapshot) -> DataFrame:
    """Count members by plan type and the effective start month of their current version."""
    current_df = warehouse.read(DIM_MEMBER).where("is_current")
    counts_df = current_df.groupBy(
        "plan_type", month_start("effective_start").alias("month")
    ).count()
    return counts_df.select(
        "plan_type",
        year_month("month").alias("year_month"),
        expr("count AS member_count"),
    )


def provider_daily_totals(claims_df: DataFrame) -> DataFrame:
    """Count and sum paid claims by provider version and service date."""
    return (
        claims_df.where(is_paid())
        .groupBy("provider_key", "date_key", "service_year")
        .agg(expr("count(*) AS claim_count"), expr("sum(total_paid) AS daily_paid"))
    )


def cost_per_member(claims_df: DataFrame) -> DataFrame:
    """Return claim count, total paid and paid amount per distinct member, by year and network status."""
    return (
        claims_df.groupBy("year_number", "network_status")
        .agg(
            expr("count(DISTINCT member_id) AS unique_members"),
            expr("sum(claim_count) AS claim_count"),
            total("total_paid").alias("total_paid"),
        )
        .withColumn(
            "paid_per_member_per_year", rounded_ratio("total_paid", "unique_members")
        )
        .coalesce(1)
        .orderBy("year_number", "network_status")
    )
