"""Linear models as column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit


def fit_linear_predictor(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column]
) -> Column:
    """Fit a linear or logistic regression, and return its intercept plus the weighted sum of ``features``.

    A column expression lets scoring use Spark's codegen. It also avoids serializing the model to executors,
    which Spark 4.1 cannot do for a classifier once the session has used an ``Observation``.
    """
    values = [feature.cast("double") for feature in features]
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*values)))
    )
    terms = (
        value * float(weight)
        for value, weight in zip(values, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, lit(model.intercept))
