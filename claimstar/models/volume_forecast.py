"""Forecast monthly claim volume per specialty with a multiplicative level, trend and seasonality model.

Seasonality and a global growth rate are fitted on the total across specialties, which is far less noisy
than any single one. Each specialty has its own level and growth rate, with the growth rate shrunk
towards the global one when the specialty has few claims.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    explode,
    expr,
    lit,
    transform,
)

from claimstar.functions.dates import year_month
from claimstar.runtime.scratch import materialize

# Half-life of the monthly weights used to estimate a specialty's level and growth.
HALF_LIFE_MONTHS = 9
# Number of claims at which a specialty's own growth rate and the global rate get equal weight.
GROWTH_PRIOR = 500


def count_monthly_claims(
    claims: DataFrame, providers: DataFrame, first_month: date
) -> DataFrame:
    """Count ``claims`` by specialty and ``month``, a zero-based index starting at ``first_month``."""
    month = expr(
        f"12 * (year(service_date) - {first_month.year}) + month(service_date) - {first_month.month}"
    )
    by_provider = (
        claims.groupBy("provider_id", month.alias("month"))
        .count()
        .join(providers, "provider_id", "left")
    )
    return by_provider.groupBy("specialty", "month").agg(expr("sum(count) AS claims"))


def forecast_volume(
    claims: DataFrame,
    providers: DataFrame,
    first_month: date,
    last_month: date,
    horizon: int = 6,
) -> DataFrame:
    """Fit on ``first_month`` through ``last_month``, and return forecasts and actuals for ``horizon`` months."""
    n_train = (
        12 * (last_month.year - first_month.year)
        + last_month.month
        - first_month.month
        + 1
    )
    counts = count_monthly_claims(claims, providers, first_month).where(
        f"month BETWEEN 0 AND {n_train + horizon - 1}"
    )
    volumes = materialize(counts, "volumes")
    history = volumes.where(f"month < {n_train}")

    totals = np.zeros(n_train)
    for month, count in history.groupBy("month").sum("claims").collect():
        totals[month] = count
    global_growth, seasonality = _fit_trend_and_seasonality(totals)

    # Estimate year-over-year growth, skipping months that had no claims at all a year earlier.
    weights = 0.5 ** ((n_train - 1 - np.arange(n_train)) / HALF_LIFE_MONTHS)
    yoy_weights = np.pad(weights[12:] * (totals[:-12] > 0), (12, 0))[:n_train]
    current, year_ago = (
        lit(w.tolist())[col("month")] * col("claims")
        for w in (yoy_weights, np.roll(yoy_weights, -12))
    )
    fitted = history.groupBy("specialty").agg(
        (
            (F.sum(current) + GROWTH_PRIOR * global_growth)
            / (F.sum(year_ago) + GROWTH_PRIOR)
        ).alias("growth"),
        F.sum(lit(weights.tolist())[col("month")] * col("claims")).alias(
            "weighted_claims"
        ),
    )

    def trend_season_factor(month):
        return (
            F.pow("growth", (month - n_train) / 12)
            * lit(seasonality.tolist())[month % 12]
        )

    weighted_factors = transform(
        lit(weights.tolist()), lambda weight, month: weight * trend_season_factor(month)
    )
    level = col("weighted_claims") / aggregate(
        weighted_factors, lit(0.0), lambda acc, x: acc + x
    )
    forecasts = (
        fitted.withColumn("level", level)
        .withColumn("month", explode(lit(list(range(n_train, n_train + horizon)))))
        .withColumn("forecast_claims", col("level") * trend_season_factor(col("month")))
    )
    actuals = volumes.selectExpr(
        "specialty AS actual_specialty", "month AS actual_month", "claims"
    )
    return forecasts.join(
        actuals, expr("specialty <=> actual_specialty AND month = actual_month"), "left"
    ).select(
        "specialty",
        year_month(add_months(lit(first_month), col("month"))).alias("year_month"),
        "forecast_claims",
        expr("coalesce(claims, 0) AS actual_claims"),
    )


def _fit_trend_and_seasonality(totals: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit annual growth and twelve seasonal factors by weighted least squares on log monthly totals.

    Months are weighted by claim count. A small ridge penalty keeps unidentifiable factors at 1.
    """
    months = np.flatnonzero(totals)
    design = np.column_stack(
        [np.ones(len(months)), months / 12, np.eye(12)[months % 12]]
    )
    weighted_design = design.T * totals[months]
    ridge = np.diag([1e-9, 1.0, *[10.0] * 12])
    coefficients = np.linalg.solve(
        weighted_design @ design + ridge, weighted_design @ np.log(totals[months])
    )
    return float(np.exp(coefficients[1])), np.exp(coefficients[2:])
