"""Predict the probability that a claim is denied, using features available at submission."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, when

from claimstar.functions.claims import OUT_OF_NETWORK, is_denied, is_paid
from claimstar.models.linear import fit_linear_predictor
from claimstar.operators.temporal import point_in_time_lookup
from claimstar.plans.history import build_network_versions
from claimstar.runtime.scratch import materialize
from claimstar.sources.source import Source

CATEGORICAL_FEATURES = {
    "kind": "claim_type",
    "network": f"coalesce(network_status, '{OUT_OF_NETWORK}')",
    "field": "lower(trim(specialty))",
    "practice": "provider_type",
}
# Amounts and line counts are binned, so any number of claims aggregates to a bounded number of training rows.
NUMERIC_FEATURES = {
    "provider_unknown": "provider_name IS NULL",
    "member_unknown": "enrollment_date IS NULL",
    "before_enrollment": "coalesce(service_date < enrollment_date, false)",
    "reversal": "total_billed < 0",
    "log_billed": "rint(4 * log1p(abs(total_billed))) / 4",
    "log_lines": "rint(log1p(greatest(line_count, 0)))",
}

# Smoothing pseudo-count: the number of denials at which a provider's or category's data weighs as much as the prior.
PRIOR_DENIALS = 3.0


def build_claim_features(source: Source) -> DataFrame:
    """Build each claim's categorical and numeric features. The ``denied`` label is 1, 0 if paid, or else null."""
    network_versions = build_network_versions(source.provider_network_history)
    return (
        point_in_time_lookup(
            source.claims, network_versions, "provider_id", "service_date"
        )
        .join(source.providers, "provider_id", "left")
        .join(source.members, "member_id", "left")
        .withColumn("denied", when(is_denied(), 1.0).when(is_paid(), 0.0))
        .selectExpr(
            "claim_id",
            "provider_id",
            "processed_date",
            "denied",
            *(
                f"coalesce({expr}, '') AS {name}"
                for name, expr in CATEGORICAL_FEATURES.items()
            ),
            *(f"{expr} AS {name}" for name, expr in NUMERIC_FEATURES.items()),
        )
    )


@dataclass(frozen=True)
class DenialModel:
    """A logistic regression on claim features, adjusted by a per-provider odds ratio.

    Providers and categorical features have unbounded cardinality, so their odds ratios are lookup tables
    joined at scoring time. Each ratio is observed over expected denial odds, shrunk towards 1. Categorical
    features are target-encoded as the log of that ratio.
    """

    category_odds: Mapping[str, DataFrame]
    expected: Column
    provider_odds: DataFrame

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``claim_id`` and ``denial_probability``."""
        encoded = _encode_categories(features, self.category_odds)
        with_odds = encoded.withColumn("expected", self.expected).join(
            self.provider_odds, "provider_id", "left"
        )
        return with_odds.fillna({"odds": 1.0}).selectExpr(
            "claim_id",
            "expected * odds / (expected * odds + (1 - expected)) AS denial_probability",
        )


def fit_denial_model(features: DataFrame) -> DenialModel:
    """Fit the model on adjudicated claims. Fall back to a base rate unless both classes are present."""
    labeled = features.where("denied IS NOT NULL")
    grouped = materialize(
        labeled.groupBy("denied", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES).count(),
        "denial-cells",
    )
    claim_count, denial_count = (
        grouped.selectExpr("sum(count)", "sum(count * denied)").fillna(0).first()
    )
    base_rate = (denial_count + 1) / (claim_count + 2)
    expected_prob = lit(base_rate)

    def compute_odds_ratios(key: str, df: DataFrame, prob: Column) -> DataFrame:
        def smoothed_ratio(observed: Column, expected: Column, prior: float) -> Column:
            return (F.sum(col("count") * observed) + prior) / (
                F.sum(col("count") * expected) + prior
            )

        denied = col("denied")
        prior_paid = PRIOR_DENIALS * (1 - base_rate) / base_rate
        odds_ratio = smoothed_ratio(denied, prob, PRIOR_DENIALS) / smoothed_ratio(
            1 - denied, 1 - prob, prior_paid
        )
        return materialize(df.groupBy(key).agg(odds_ratio.alias("odds")), "denial-odds")

    category_odds = {
        name: compute_odds_ratios(name, grouped, expected_prob)
        for name in CATEGORICAL_FEATURES
    }
    if 0 < denial_count < claim_count:
        logistic = LogisticRegression(
            labelCol="denied", weightCol="count", regParam=1 / claim_count, maxIter=30
        )
        log_odds = fit_linear_predictor(
            logistic,
            _encode_categories(grouped, category_odds),
            [*map(col, NUMERIC_FEATURES | CATEGORICAL_FEATURES)],
        )
        expected_prob = 1 / (1 + exp(-log_odds))

    encoded = _encode_categories(labeled, category_odds).withColumn("count", lit(1))
    return DenialModel(
        category_odds,
        expected_prob,
        compute_odds_ratios("provider_id", encoded, expected_prob),
    )


def _encode_categories(
    df: DataFrame, category_odds: Mapping[str, DataFrame]
) -> DataFrame:
    """Target-encode each categorical feature as its log odds ratio, using 0 for unseen values."""
    for name, odds_ratios in category_odds.items():
        df = (
            df.join(odds_ratios, name, "left")
            .withColumn(name, F.expr("coalesce(ln(odds), 0)"))
            .drop("odds")
        )
    return df
