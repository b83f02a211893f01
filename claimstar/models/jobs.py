"""Jobs that run each model on a source directory. Predictive models train up to a cutoff and predict beyond it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimstar.defaults import FIRST_BUSINESS_DAY, SEED, TRAINING_CUTOFF
from claimstar.models import (
    billing_anomalies,
    denial_risk,
    member_cost,
    segments,
    volume_forecast,
)
from claimstar.runtime.scratch import materialize
from claimstar.sources.source import Source


def denial_risk_model(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train the denial model on claims processed up to the cutoff, and score those processed after it."""
    features = materialize(
        denial_risk.build_claim_features(Source(spark, source_dir)), "claim-features"
    )
    model = denial_risk.fit_denial_model(
        features.where(col("processed_date") <= cutoff)
    )
    return model.score(features.where(col("processed_date") > cutoff))


def member_cost_model(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each member's predicted and actual paid amounts for the six months after the cutoff."""
    source = Source(spark, source_dir)
    return member_cost.with_actual_paid(
        member_cost.predict_member_cost(source, cutoff), source.claims, cutoff
    )


def monthly_volume_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each specialty's forecast and actual claim counts for the six months after the cutoff."""
    source = Source(spark, source_dir)
    return volume_forecast.forecast_volume(
        source.claims, source.providers, FIRST_BUSINESS_DAY, cutoff
    )


def provider_segments(
    spark: SparkSession, source_dir: str, seed: int = SEED
) -> DataFrame:
    """Cluster providers into six peer segments by volume, price, denials and claim mix."""
    return segments.segment_providers(Source(spark, source_dir).claims, seed)


def billing_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank providers by how far their prices and procedures deviate from their peers'."""
    return billing_anomalies.score_billing_anomalies(Source(spark, source_dir))
