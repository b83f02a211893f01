from claimstar.operators.ranking import exact_median
from tests.support import settings, count_shuffle_records, to_tuples


def test_rows_outside_median_buckets_are_not_shuffled(spark):
    df = spark.range(100_000).selectExpr("id % 2 AS g", "id AS v")
    medians = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffle_records(
                spark, lambda: medians.extend(to_tuples(exact_median(df, ["g"], "v")))
            )
            < 20_000
        )
    assert sorted(medians) == [(0, 49_999), (1, 50_000)]
