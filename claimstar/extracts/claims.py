"""Synthetic claims and claim lines at the same volume as the source, for populating test warehouses.

Only the claim IDs are preserved. Every other value is sampled independently, so an extract discloses no
real claim details but can contain inconsistencies, such as a processed date before the service date.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, least, lit, make_date, when

from claimstar.functions.draws import (
    draw,
    uniform_amount,
    uniform_integer,
    weighted_choice,
)
from claimstar.operators.constraints import enforce_keys
from claimstar.operators.expansion import allocate_lines
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.operators.sampling import assign_random_from_lookup, assign_weighted
from claimstar.plans.copies import SOURCE_COPIES
from claimstar.schemas.source import (
    CLAIM_LINES,
    CLAIMS,
    DIAGNOSIS_CODES,
    HEADER_TO_LINE_AMOUNT_COLUMNS,
    PROCEDURE_CODES,
)
from claimstar.sources.source import Source
from claimstar.sources.store import Transaction

# Probability that the service or processed date falls a given number of years before the extract year.
SERVICE_YEARS_BACK = {0: 0.5, 1: 0.4, 2: 0.095, 3: 0.005}
PROCESSED_YEARS_BACK = {0: 0.5, 1: 0.4, 2: 0.1}
# Maximum day offset from January 1 in the extract year and in earlier years, and the processing lag in days.
DAYS_THIS_YEAR = 180
DAYS_EARLIER = 364
PROCESSING_DAYS = 7

CATEGORY_WEIGHTS = {
    "claim_type": {"Professional": 0.88, "Institutional": 0.12},
    "claim_status": {"Paid": 0.91, "Denied": 0.0873, "Pending": 0.0027},
    "line_count": {4: 0.75, 3: 0.25},
}
AMOUNT_RANGES = {
    "total_billed": (100, 8100),
    "total_allowed": (80, 6080),
    "total_paid": (50, 5050),
    "member_liability": (0, 800),
}
PLACES_OF_SERVICE = ("11", "21", "22", "23", "24")


def write_synthetic_claims(
    tx: Transaction, source: Source, as_of: date, seed: int
) -> Source:
    """Overwrite the extract's claims and lines with synthetic data, and return a source that reads them.

    Raises if either table fails source validation or referential integrity checks, so nothing is published.
    """
    tx.replace(SOURCE_COPIES[CLAIMS], generate_synthetic_claims(source, as_of, seed))
    extract = source.with_tables(claims=tx.read(SOURCE_COPIES[CLAIMS]))
    tx.replace(SOURCE_COPIES[CLAIM_LINES], generate_synthetic_lines(extract, seed))
    extract = extract.with_tables(claim_lines=tx.read(SOURCE_COPIES[CLAIM_LINES]))
    extract.verify([CLAIMS, CLAIM_LINES])
    for table in (CLAIMS, CLAIM_LINES):
        enforce_keys(extract.read(table), table, extract.read)
    return extract


def generate_synthetic_claims(source: Source, as_of: date, seed: int) -> DataFrame:
    """Generate a synthetic header for each claim ID. Returns no rows if the members or providers table is empty."""

    def random_value(label: str) -> Column:
        return draw(["claim_id"], seed, label)

    def random_date(
        label: str, year_weights: Mapping[int, float], lag_days: int = 0
    ) -> Column:
        years_back = weighted_choice(random_value(f"{label} year"), year_weights)
        day_offset = uniform_integer(
            random_value(label),
            0,
            when(years_back == 0, DAYS_THIS_YEAR).otherwise(DAYS_EARLIER),
        )
        return least(
            date_add(
                make_date(as_of.year - years_back, lit(1), lit(1)),
                day_offset + lag_days,
            ),
            lit(as_of),
        )

    claims = source.claims.select("claim_id")
    for column, parent in CLAIMS.parents.items():
        claims = assign_random_from_lookup(
            claims, ["claim_id"], column, source.read(parent), seed
        )
    return claims.dropna().withColumns(
        {
            "service_date": random_date("service_date", SERVICE_YEARS_BACK),
            "processed_date": random_date(
                "processed_date", PROCESSED_YEARS_BACK, PROCESSING_DAYS
            ),
            **{
                column: weighted_choice(random_value(column), weights)
                for column, weights in CATEGORY_WEIGHTS.items()
            },
            **{
                column: uniform_amount(random_value(column), *bounds)
                for column, bounds in AMOUNT_RANGES.items()
            },
            "denial_reason": lit(None),
            "updated_at": lit(as_of),
        }
    )


def generate_synthetic_lines(source: Source, seed: int) -> DataFrame:
    """Split each header evenly into ``line_count`` single-unit lines with random codes and places of service."""
    key_columns = ["claim_id", "line_number"]
    lines = allocate_lines(source.claims, "line_count", HEADER_TO_LINE_AMOUNT_COLUMNS)
    for code_table in (PROCEDURE_CODES, DIAGNOSIS_CODES):
        lines = assign_random_from_lookup(
            lines, key_columns, code_table.key, source.read(code_table), seed
        )
    lines = assign_weighted(
        lines,
        key_columns,
        "place_of_service",
        dict.fromkeys(PLACES_OF_SERVICE, 1),
        seed,
    )
    return assign_surrogate_keys(lines, CLAIM_LINES.key, key_columns).withColumn(
        "units", lit(1)
    )
