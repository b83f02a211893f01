"""Reports at claim line grain. Lines join to members and providers through the claim header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimstar.functions.money import total
from claimstar.operators.ranking import exact_median
from claimstar.runtime.execution import compute_task_count
from claimstar.schemas.star import (
    DIM_DATE,
    DIM_DIAGNOSIS,
    DIM_MEMBER,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    FACT_CLAIM,
    FACT_CLAIM_LINE,
)
from claimstar.schemas.table import Table
from claimstar.sources.store import Snapshot

DRILL_THROUGH = Table(
    "claim_line_drill_through",
    """claim_id string NOT NULL, line_number smallint NOT NULL, year_month string, claim_status string,
    member_id string, member_state string, plan_type string,
    provider_name string, specialty string, network_status string,
    procedure_category string, icd_chapter string, paid_amount decimal(12,2), service_year int""",
    partition_by=("service_year",),
)


def procedure_utilization(warehouse: Snapshot) -> DataFrame:
    """Return utilization and cost by procedure and year. Distinct counts and the median allowed amount are exact.

    Each claim has one member, so both distinct counts come from deduplicating by claim and then grouping by member.
    These steps barely reduce the row count, so they shuffle only keys and scale their partitions with the line count.
    """
    group_keys = ["service_year", "procedure_key"]
    lines_df = warehouse.read(FACT_CLAIM_LINE)
    num_partitions = compute_task_count(lines_df.sparkSession, lines_df.count())
    claim_members_df = warehouse.read(FACT_CLAIM).join(
        warehouse.read(DIM_MEMBER), "member_key"
    )
    claim_members_df = claim_members_df.select("claim_key", "member_id").repartition(
        num_partitions, "claim_key"
    )
    distinct_counts_df = (
        lines_df.select(*group_keys, "claim_key")
        .repartition(num_partitions, "claim_key")
        .distinct()
        .join(claim_members_df.hint("shuffle_hash"), "claim_key")
        .select(*group_keys, "member_id")
        .repartition(num_partitions, *group_keys, "member_id")
        .groupBy(*group_keys, "member_id")
        .count()
        .groupBy(*group_keys)
        .agg(expr("sum(count) AS claim_count"), expr("count(*) AS member_count"))
    )
    totals_df = lines_df.groupBy(*group_keys).agg(
        expr("count(*) AS line_count"),
        total("units").alias("total_units"),
        total("paid_amount").alias("total_paid"),
    )
    return (
        totals_df.join(distinct_counts_df, group_keys)
        .join(exact_median(lines_df, group_keys, "allowed_amount"), group_keys)
        .join(warehouse.read(DIM_PROCEDURE), "procedure_key")
        .selectExpr(
            "service_year AS year_number",
            "procedure_code",
            "procedure_category",
            "line_count",
            "claim_count",
            "member_count",
            "total_units",
            "total_paid",
            "median AS median_allowed",
        )
    )


def drill_through(warehouse: Snapshot) -> DataFrame:
    """Join claim lines to their headers and all dimensions. Headers are enriched first, as they have fewer rows."""
    headers_df = (
        warehouse.read(FACT_CLAIM)
        .join(
            warehouse.read(DIM_MEMBER).withColumnRenamed("state", "member_state"),
            "member_key",
        )
        .join(warehouse.read(DIM_PROVIDER), "provider_key")
        .select(
            "claim_key",
            "claim_status",
            "member_id",
            "member_state",
            "plan_type",
            "provider_name",
            "specialty",
            "network_status",
        )
    )
    return (
        warehouse.read(FACT_CLAIM_LINE)
        .withColumnRenamed("claim_line_number", "line_number")
        .join(headers_df, "claim_key")
        .join(warehouse.read(DIM_DATE), "date_key")
        .join(warehouse.read(DIM_PROCEDURE), "procedure_key")
        .join(warehouse.read(DIM_DIAGNOSIS), "diagnosis_key")
        .withColumn(
            "procedure_category",
            expr("if(procedure_listed, procedure_category, 'N/A')"),
        )
        .withColumn("icd_chapter", expr("if(diagnosis_listed, icd_chapter, 'N/A')"))
        .select(*DRILL_THROUGH.columns)
    )
