"""Extract jobs over a source directory. Output is deterministic for a given seed, regardless of partitioning."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, expr

from claimstar.defaults import AS_OF, LAST_CLOSED_DAY, SEED
from claimstar.extracts import codes, histories
from claimstar.extracts.claims import write_synthetic_claims
from claimstar.functions.draws import draw, uniform_integer
from claimstar.functions.money import total
from claimstar.operators import expansion, sampling
from claimstar.schemas.source import (
    DIAGNOSIS_CODES,
    HEADER_TO_LINE_AMOUNT_COLUMNS,
    PROCEDURE_CODES,
)
from claimstar.sources.source import Source
from claimstar.sources.store import TableStore

# Probability of each review group, and the maximum number of days between processing and review.
REVIEW_GROUPS = {"A": 0.60, "B": 0.36, "C": 0.04}
REVIEW_DAYS = 180


def allocate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand each claim header into its declared number of lines, splitting its amounts evenly."""
    lines = expansion.allocate_lines(
        Source(spark, source_dir).claims, "line_count", HEADER_TO_LINE_AMOUNT_COLUMNS
    )
    return lines.select(
        "claim_id",
        "line_number",
        "service_date",
        *HEADER_TO_LINE_AMOUNT_COLUMNS.values()
    )


def expand_code_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand the numeric procedure code ranges and report which codes are missing from the table."""
    return codes.compute_range_coverage(
        Source(spark, source_dir).procedure_codes, "procedure_code"
    )


def sample_exact(
    spark: SparkSession,
    source_dir: str,
    size: int | Fraction = Fraction(1, 2),
    seed: int = SEED,
) -> DataFrame:
    """Randomly sample an exact number of members without replacement (half of them by default)."""
    members = Source(spark, source_dir).members.select(
        "member_id", "state", "enrollment_date"
    )
    return sampling.sample_exact(members, ["member_id"], size, seed)


def sample_yearly_quotas(
    spark: SparkSession,
    source_dir: str,
    last_day: date = LAST_CLOSED_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Take an independent fixed-size sample of providers per year, assigning each a random date in that year."""
    return histories.sample_providers_by_year(
        Source(spark, source_dir).providers, histories.YEARLY_QUOTAS, last_day, seed
    )


def assign_weighted(
    spark: SparkSession, source_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each claim a weighted random review group and a review date, independently of other claims."""
    claims = Source(spark, source_dir).claims
    assigned_claims = sampling.assign_weighted(
        claims, ["claim_id"], "review_group", REVIEW_GROUPS, seed
    )
    delay_days = uniform_integer(
        draw(["claim_id"], seed, "review_date"), 0, REVIEW_DAYS
    )
    return assigned_claims.select(
        "claim_id",
        "review_group",
        date_add("processed_date", delay_days).alias("review_date"),
    )


def assign_from_lookup(
    spark: SparkSession, source_dir: str, seed: int = SEED
) -> DataFrame:
    """Mask each claim line's procedure and diagnosis with codes sampled uniformly from the lookup tables."""
    source = Source(spark, source_dir)
    lines = source.claim_lines.select("claim_line_id")
    for table in (PROCEDURE_CODES, DIAGNOSIS_CODES):
        lines = sampling.assign_random_from_lookup(
            lines, ["claim_line_id"], table.key, source.read(table), seed
        )
    return lines


def plan_history(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Generate a masked plan history with a random plan for every member and a prior plan for half of them."""
    source = Source(spark, source_dir)
    return histories.generate_plan_history(
        source.members, source.plan_types, Fraction(1, 2), seed
    )


def network_history(
    spark: SparkSession,
    source_dir: str,
    last_day: date = LAST_CLOSED_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Generate a masked network history with a random status and date for the providers sampled each year."""
    return histories.generate_network_history(
        Source(spark, source_dir).providers, histories.YEARLY_QUOTAS, last_day, seed
    )


def synthetic_claims_extract(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, seed: int = SEED
) -> DataFrame:
    """Write loadable synthetic claims and lines, and return each header with its line count and line payment total."""
    with TableStore.in_scratch(spark, "extract").transaction() as tx:
        extract = write_synthetic_claims(tx, Source(spark, source_dir), as_of, seed)
    line_totals = extract.claim_lines.groupBy("claim_id").agg(
        expr("count(*) AS stored_lines"), total("paid_amount").alias("lines_paid")
    )
    return extract.claims.drop("denial_reason", "updated_at").join(
        line_totals, "claim_id"
    )
