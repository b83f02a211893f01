"""Cluster providers into peer segments by volume, price, denials and claim mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from claimstar.functions.claims import is_denied
from claimstar.runtime.execution import run_in_parallel
from claimstar.runtime.scratch import materialize

FEATURES = ["log_claims", "log_billed", "denied_share", "institutional_share"]


def provider_features(claims: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each provider from all of its claims."""
    return claims.groupBy("provider_id").agg(
        expr("ln(count(*)) AS log_claims"),
        expr("log1p(double(sum(abs(total_billed))) / count(*)) AS log_billed"),
        (count_if(is_denied()) / count("*")).alias("denied_share"),
        expr(
            "count_if(claim_type = 'Institutional') / count(*) AS institutional_share"
        ),
    )


def segment_providers(
    claims: DataFrame, seed: int, n_segments: int = 6, n_init: int = 4
) -> DataFrame:
    """Assign each provider a ``segment`` using k-means on standardized features.

    K-means converges to a local optimum, so it runs with ``n_init`` seeds and the lowest-cost model is kept.
    """
    providers = materialize(provider_features(claims), "provider-features")
    if providers.isEmpty():
        return providers.withColumn("segment", lit(0))

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(providers)
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    estimators = [
        KMeans(k=n_segments, predictionCol="segment", seed=seed + i, tol=0.01)
        for i in range(n_init)
    ]
    models = run_in_parallel(
        claims.sparkSession,
        [partial(estimator.fit, scaled) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).drop("raw", "features")
