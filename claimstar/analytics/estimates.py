"""Approximate aggregations using sketches, whose size does not grow with the number of rows in a group.

IDs are hashed before being added to a HyperLogLog sketch, which would otherwise skip empty strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from claimstar.functions.claims import is_paid
from claimstar.functions.dates import month_start
from claimstar.functions.money import total
from claimstar.plans.dimensions import stage_diagnoses
from claimstar.schemas.table import Table

# A sketch has 2 ** 13 registers: a standard error of about 1.2 percent in at most 8 KB.
HLL_LG_CONFIG_K = 13
# Maximum rank error of an approximate quantile, as a fraction of the group size.
QUANTILE_ERROR = 0.0005

DIAGNOSIS_MONTHS = Table(
    "diagnosis_month_sketches",
    """month date NOT NULL, diagnosis_category string NOT NULL, line_count bigint NOT NULL,
    total_paid decimal(22,2) NOT NULL, claim_sketch binary NOT NULL""",
)


def estimate_members_per_provider(claims: DataFrame) -> DataFrame:
    """Estimate the number of distinct members with paid claims per provider and year."""
    approx_members_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(member_id), {HLL_LG_CONFIG_K}))"
    )
    return (
        claims.where(is_paid())
        .groupBy(expr("year(service_date) AS year_number"), "provider_id")
        .agg(
            expr("count(*) AS claim_count"),
            expr("sum(total_paid) AS total_paid"),
            expr(f"least({approx_members_sql}, count(*)) AS unique_members"),
        )
    )


def build_diagnosis_month_sketches(
    lines: DataFrame, diagnosis_codes: DataFrame
) -> DataFrame:
    """Aggregate claim lines by month and diagnosis category, with a mergeable HLL sketch of their claim IDs."""
    return (
        lines.join(stage_diagnoses(diagnosis_codes), "diagnosis_code", "left")
        .fillna({"diagnosis_category": "N/A"})
        .groupBy(month_start("service_date").alias("month"), "diagnosis_category")
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(paid_amount) AS total_paid"),
            expr(
                f"hll_sketch_agg(xxhash64(claim_id), {HLL_LG_CONFIG_K}) AS claim_sketch"
            ),
        )
    )


def merge_diagnosis_sketches_by_year(month_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches by year. A claim with lines in several months is counted once."""
    return month_sketches.groupBy(
        expr("year(month) AS year_number"), "diagnosis_category"
    ).agg(
        expr("sum(line_count) AS line_count"),
        total("total_paid").alias("total_paid"),
        expr(
            "least(hll_sketch_estimate(hll_union_agg(claim_sketch)), sum(line_count)) AS claim_count"
        ),
    )


def estimate_paid_quantiles(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of payments by specialty and claim type."""
    quantiles = percentile_approx(
        "total_paid", [0.5, 0.9, 0.99], int(1 / QUANTILE_ERROR)
    )
    return (
        claims.where(is_paid())
        .join(providers, "provider_id", "left")
        .groupBy("specialty", "claim_type")
        .agg(expr("count(*) AS claim_count"), quantiles.alias("q"))
        .selectExpr(
            "specialty",
            "claim_type",
            "claim_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )
