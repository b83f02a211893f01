"""Tests that loads scale their task count with input size and avoid unnecessary sorts of wide rows."""

import pytest

from claimstar.plans.facts import stage_lines
from claimstar.runtime.execution import bounded_tasks
from claimstar.sources.source import Source
from tests.support import get_physical_plan, settings


def test_shuffle_partitions_scale_with_input_and_spark_conf_is_restored(
    spark, monkeypatch
):
    monkeypatch.setattr("claimstar.runtime.execution.TASK_ROWS", 100)
    original_conf = spark.conf.getAll
    df = spark.range(5000).selectExpr("string(id) AS id")
    with pytest.raises(InterruptedError), bounded_tasks(spark, [df]):
        assert ", 50), ENSURE" in get_physical_plan(df.distinct())
        with bounded_tasks(spark, [df, df]):
            assert ", 100), ENSURE" in get_physical_plan(df.distinct())
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_lines_join_claims_with_shuffled_hash_join(spark, store, odd_dir):
    source = Source(spark, odd_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            stage_lines(store.snapshot(), source.claim_lines, source.claims)
        )
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan
