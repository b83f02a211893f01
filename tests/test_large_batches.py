"""Tests for batches that exceed the broadcast threshold."""

import pytest

from claimstar.operators.incremental import build_key_filter
from claimstar.plans import jobs
from claimstar.quality.jobs import dlq_backlog_report
from tests.support import assert_same_rows, run_reference_sql, to_tuples


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch):
    monkeypatch.setattr("claimstar.operators.combine.BROADCAST_ROWS", 0)


def test_bloom_filter_on_sparse_keys_prunes_rows_before_join(spark):
    df = spark.range(100_000)
    batch = spark.range(0, 100_000, 20).selectExpr("int(id) AS id")
    candidate_rows = to_tuples(
        build_key_filter(batch, ["id"], exactly=False, bloom=True)(df)
    )
    assert set(to_tuples(batch)) <= set(candidate_rows)
    assert len(candidate_rows) < 12_000
    assert sorted(to_tuples(build_key_filter(batch, ["id"], bloom=True)(df))) == sorted(
        to_tuples(batch)
    )


@pytest.mark.parametrize(
    "job",
    [dlq_backlog_report, jobs.fact_claim_line_incremental],
    ids=lambda job: job.__name__,
)
def test_results_match_reference_sql_without_broadcast(spark, odd_dir, job):
    assert_same_rows(
        job(spark, odd_dir).toArrow(), run_reference_sql(odd_dir, job.__name__)
    )
