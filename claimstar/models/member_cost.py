"""Predict each member's cost over the coming months.

Individual claim amounts are heavy-tailed and poor predictors of future claims, so the model predicts
utilization at standard prices: every claim is valued at the mean payment for its type. It trains on
snapshots from six and twelve months earlier, whose outcomes are known. The less training data there is,
the more weight the prediction gives to the member's own recent cost.
"""

from datetime import date
from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide

from claimstar.functions.claims import is_paid
from claimstar.functions.money import total
from claimstar.models.linear import fit_linear_predictor
from claimstar.operators.combine import union_all
from claimstar.runtime.execution import run_in_parallel
from claimstar.runtime.scratch import materialize
from claimstar.sources.source import Source

# Half-life of the exponential decay applied to each claim's weight.
HALF_LIFE_DAYS = 180
# The ridge penalty, on standardized features and cost.
L2_PENALTY = 0.1
# Number of training examples at which the regression and a member's own recent cost get equal weight.
PRIOR_EXAMPLES = 200
# Expected cost of a member with no recent claims, as a fraction of the mean.
QUIET_SHARE = 0.2

FEATURES = [
    "recent_cost",
    "recent_claims",
    "yearly_claims",
    "log_tenure",
    "age",
    "cover_ended",
]


def predict_member_cost(source: Source, cutoff: date, months: int = 6) -> DataFrame:
    """Return ``predicted_paid`` for the ``months`` after ``cutoff``, for each member enrolled by then.

    Records with a service, processed or effective date after the cutoff are excluded to prevent leakage.
    """
    paid_claims = source.claims.where(is_paid()).where(
        f"greatest(service_date, processed_date) <= DATE '{cutoff}'"
    )
    filled_claims = paid_claims.fillna({"claim_type": ""})
    standard_prices = filled_claims.groupBy("claim_type").agg(
        F.expr("greatest(double(avg(total_paid)), 0) AS cost")
    )
    priced = filled_claims.join(
        materialize(standard_prices, "standard-prices"), "claim_type"
    )

    (lag,) = paid_claims.selectExpr(
        "coalesce(avg(least(greatest(datediff(processed_date, service_date), 0), 90)), 0)"
    ).first()
    snapshot_dates = [
        f"add_months(DATE '{cutoff}', {-months_back})"
        for months_back in (12, months, 0)
    ]
    last_year, last_period, current_cohort = run_in_parallel(
        source.spark,
        [
            partial(_build_cohort, source, priced, day, months, lag)
            for day in snapshot_dates
        ],
    )

    # Add one all-zero row so that the fit succeeds even when there is no training data.
    train_df = union_all([last_year, last_period, source.spark.range(1)]).fillna(0)
    informative_count, label_stddev = train_df.selectExpr(
        "count_if(recent_cost > 0 AND next_cost > 0)", "stddev_pop(next_cost)"
    ).first()
    ridge = LinearRegression(
        labelCol="next_cost", regParam=L2_PENALTY * label_stddev, solver="normal"
    )
    ridge_prediction = fit_linear_predictor(
        ridge, train_df, [col(name) for name in FEATURES]
    )
    scored = current_cohort.withColumn("learnt", greatest(ridge_prediction, lit(0.0)))

    means = scored.selectExpr(
        "avg(learnt) AS learnt",
        "avg(recent_cost) AS recent_cost",
        "try_divide(sum(last_cost), sum(observed)) AS cost",
    ).first()

    def ratio_to_mean(column: str) -> Column:
        return coalesce(try_divide(col(column), lit(means[column] or 0.0)), lit(1.0))

    weight = informative_count / (informative_count + PRIOR_EXAMPLES)
    baseline = QUIET_SHARE + (1 - QUIET_SHARE) * ratio_to_mean("recent_cost")
    predicted = (
        (weight * ratio_to_mean("learnt") + (1 - weight) * baseline)
        * (means.cost or 0.0)
        * _estimate_seasonal_growth(last_year)
    )
    return scored.select("member_id", predicted.alias("predicted_paid"))


def _estimate_seasonal_growth(last_year: DataFrame) -> float:
    """Estimate the seasonal growth in claim rate from the same months a year earlier.

    The factor is shrunk towards 1 when it is based on few claims, and more strongly the more extreme it is,
    since an extreme value suggests that the data starts in those months rather than true seasonality.
    """
    previous_count, expected_count, actual_count = (
        last_year.selectExpr(
            "sum(last_claims)",
            "try_divide(sum(last_claims), avg(observed))",
            "sum(next_claims)",
        )
        .fillna(0)
        .first()
    )
    growth = (actual_count + 1) / (expected_count + 1)
    return growth ** (
        previous_count
        / (previous_count + PRIOR_EXAMPLES)
        * (2 * growth / (1 + growth**2)) ** 2
    )


def _build_cohort(
    source: Source, priced: DataFrame, day: str, months: int, lag: float
) -> DataFrame:
    """Build point-in-time features for members enrolled by ``day``, labeled with their subsequent cost.

    ``observed`` is the fraction of the lookback window for which a member's claims were available, given
    a processing delay of ``lag`` days.
    """
    period_days = f"datediff({day}, add_months({day}, -{months}))"
    enrolled_days = f"least(datediff({day}, enrollment_date) + 1, {period_days})"
    is_known = f"greatest(service_date, processed_date) <= {day}"
    decay_weight = f"if({is_known}, power(0.5, datediff({day}, service_date) / {HALF_LIFE_DAYS}), 0)"
    in_lookback = f"{is_known} AND service_date > add_months({day}, -{months})"
    in_horizon = _within_months_after(day, months)
    agg_exprs = {
        "recent_cost": f"sum({decay_weight} * cost)",
        "recent_claims": f"sum({decay_weight})",
        "all_claims": f"count_if({is_known})",
        "last_claims": f"count_if({in_lookback})",
        "last_cost": f"sum(if({in_lookback}, cost, 0))",
        "next_claims": f"count_if({in_horizon})",
        "next_cost": f"sum(if({in_horizon}, cost, 0))",
    }
    history = priced.groupBy("member_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    coverage = (
        source.member_plan_history.where(f"effective_date <= {day}")
        .groupBy("member_id")
        .agg(F.expr(f"every(coalesce(end_date < {day}, false)) AS ended"))
    )
    members = source.members.where(f"enrollment_date <= {day}")
    cohort = (
        members.join(history, "member_id", "left")
        .join(coverage, "member_id", "left")
        .fillna(0, list(agg_exprs))
    )
    return materialize(
        cohort.selectExpr(
            "member_id",
            *agg_exprs,
            f"all_claims / (datediff({day}, enrollment_date) / 365 + 1) AS yearly_claims",
            f"power({enrolled_days}, 2) / ({enrolled_days} + {lag}) / {period_days} AS observed",
            f"log1p(datediff({day}, enrollment_date) / 30) AS log_tenure",
            f"least(greatest(coalesce(datediff({day}, date_of_birth) / 365.25D, 40), 0), 100) AS age",
            "if(ended, 1D, 0D) AS cover_ended",
        ),
        "cohort",
    )


def _within_months_after(day: str, months: int) -> str:
    return f"service_date > {day} AND service_date < add_months(date_add({day}, 1), {months})"


def with_actual_paid(
    predictions: DataFrame, claims: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Add ``actual_paid``, the total paid for each member's services within the prediction horizon."""
    horizon_claims = claims.where(is_paid()).where(
        _within_months_after(f"DATE '{cutoff}'", months)
    )
    actuals = horizon_claims.groupBy("member_id").agg(
        total("total_paid").alias("actual_paid")
    )
    return predictions.join(actuals, "member_id", "left").fillna(0, ["actual_paid"])
