"""Tests for the query plan properties needed to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import lit

from claimstar.analytics import jobs as analytics
from claimstar.defaults import AS_OF
from claimstar.operators.combine import splittable_join
from claimstar.operators.constraints import find_orphan_references
from claimstar.operators.graph import page_rank
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.operators.temporal import (
    point_in_time_lookup,
    build_versions_from_history,
)
from claimstar.plans.facts import stage_claims, stage_lines
from claimstar.plans.load import get_scratch_warehouse
from claimstar.quality import jobs as quality
from claimstar.reports.nightly import REPORTS
from claimstar.runtime.execution import stage
from claimstar.schemas.star import FACT_CLAIM_LINE
from claimstar.schemas.table import Table
from claimstar.sources.source import Source
from claimstar.sources.store import LOOKUP_PAGE_ROWS
from claimstar.streaming.claims import CLAIM_STATES
from tests.support import make_df, get_physical_plan, settings, to_tuples

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE thresholds so a few hundred thousand rows trigger the same skew handling as billions.
SMALL_SCALE_SETTINGS = {
    **NO_BROADCAST_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir):
    return get_scratch_warehouse(spark, odd_dir, AS_OF, FACT_CLAIM_LINE)


def make_skewed_df(spark):
    return spark.range(0, 120_000, numPartitions=8).selectExpr(
        "if(pmod(id, 3) = 0, 0, pmod(id, 500)) AS k",
        "DATE '2026-01-01' AS day",
        "sha1(string(id)) AS payload",
    )


def test_skewed_partition_is_split_in_join_with_own_aggregate(spark):
    skewed_df = make_skewed_df(spark)
    with settings(spark, SMALL_SCALE_SETTINGS):
        joined_df = (
            splittable_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
            .groupBy("k")
            .agg({"payload": "max"})
        )
        assert len(joined_df.collect()) == 500
        assert "skew=true" in get_physical_plan(joined_df)


def test_skewed_partition_is_split_in_point_in_time_lookup(spark):
    history_df = spark.range(500).selectExpr(
        "id AS k", "id", "DATE '2020-01-01' AS effective_date", "1 AS state"
    )
    with settings(spark, SMALL_SCALE_SETTINGS):
        versions_df = build_versions_from_history(history_df, "k", "id", ["state"])
        joined_df = point_in_time_lookup(make_skewed_df(spark), versions_df, "k", "day")
        aggregated_df = joined_df.groupBy("k").agg({"payload": "max", "state": "count"})
        assert sum(row["count(state)"] for row in aggregated_df.collect()) == 120_000
        assert "skew=true" in get_physical_plan(aggregated_df)


def test_surrogate_key_assignment_uses_one_shuffle(spark):
    assert re.findall(
        r"Exchange (\w+)",
        get_physical_plan(assign_surrogate_keys(spark.range(9), "key", ["id"])),
    ) == ["hashpartitioning"]


def test_staged_result_is_recomputed_with_same_keys_after_executor_loss(spark):
    keyed_df = assign_surrogate_keys(make_skewed_df(spark), "key", ["payload"])
    with stage(keyed_df) as staged_df:
        before = sorted(to_tuples(staged_df, "payload", "key"))
        env = spark._jvm.org.apache.spark.SparkEnv.get()
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            env.blockManager().master().removeRdd(rdd_id, True)
        assert sorted(to_tuples(staged_df, "payload", "key")) == before


def test_small_staged_result_coalesces_shuffle_partitions(spark):
    counts_df = spark.range(1000).selectExpr("string(id) AS k").groupBy("k").count()
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}), stage(
        counts_df
    ) as staged_df:
        assert (
            staged_df.selectExpr("spark_partition_id()").distinct().count()
            <= spark.sparkContext.defaultParallelism
        )
    assert not staged_df.is_cached


@pytest.mark.parametrize("name", [name for name in REPORTS if name != "quality_report"])
def test_reports_prune_fact_partitions_and_columns(spark, warehouse, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(REPORTS[name](warehouse, AS_OF))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/fact_claim" in line
    ]
    assert scans
    for scan in scans:
        assert re.search(r"PartitionFilters: \[[^]]*service_year#\d+ >?= 202", scan)
        assert scan.split("ReadSchema:")[1].count(":") <= 5


def test_staging_broadcasts_only_tables_known_to_be_small(
    spark, warehouse, odd_dir, monkeypatch
):
    source = Source(spark, odd_dir)
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert "BroadcastExchange" in get_physical_plan(
            stage_lines(warehouse, source.claim_lines, source.claims)
        )
        monkeypatch.setattr(
            "claimstar.operators.combine.BROADCAST_ROWS", source.claims.count() - 1
        )
        assert "BroadcastExchange" not in get_physical_plan(
            stage_lines(warehouse, source.claim_lines, source.claims)
        )
        claims_plan = get_physical_plan(stage_claims(warehouse, source.claims))
    assert "BroadcastExchange" not in claims_plan


@pytest.mark.parametrize(("late_lines", "recent"), [(1, 1), (1, 3000), (600, 1)])
def test_state_scan_for_batch_with_late_claim_stays_bounded_as_state_grows(
    spark, store, late_lines, recent
):
    def count_scanned_rows(state_size):
        states_df = spark.range(state_size).selectExpr(
            "format_string('C%07d', id) AS claim_id",
            "1 AS declared_lines",
            "1 AS lines_seen",
            "1 AS lines_paid",
        )
        store.replace(
            CLAIM_STATES, states_df.withColumn("state", lit("COMPLETE")).repartition(8)
        )
        claim_numbers = [1] * late_lines + list(range(state_size - recent, state_size))
        batch_df = make_df(
            spark, "claim_id string", [(f"C{number:07d}",) for number in claim_numbers]
        )
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            matched_df = store.snapshot().matching(CLAIM_STATES, batch_df, ["claim_id"])
            assert len(matched_df.collect()) == recent + 1
        return (
            matched_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert (
        max(count_scanned_rows(20_000), count_scanned_rows(200_000))
        < recent + 2.5 * LOOKUP_PAGE_ROWS
    )


def test_all_foreign_keys_are_checked_in_one_scan_and_one_shuffle(spark):
    child_df = spark.range(9).selectExpr(
        "nullif(id % 3, 0) AS number", "if(id < 8, '1', 'x') AS code"
    )
    parents = {
        "number": make_df(spark, "number bigint", [(2,), (2,)]),
        "code": make_df(spark, "code string", [("1",)]),
    }
    orphans_df = find_orphan_references(child_df, parents)
    plan = get_physical_plan(orphans_df)
    assert (plan.count("Range (0, 9"), plan.count("Exchange")) == (1, 1)
    assert sorted(to_tuples(orphans_df)) == [("code", "x", 1), ("number", "1", 3)]


def test_small_append_does_not_shuffle_existing_keys(spark, store):
    table = Table("ids", "id string NOT NULL", unique=(("id",),))
    sc = spark.sparkContext
    store.replace(table, spark.range(200_000).selectExpr("sha1(string(id)) AS id"))
    sc.setLocalProperty("spark.jobGroup.id", "append")
    with store.transaction() as tx:
        tx.append(table, make_df(spark, table.ddl, [("0",), ("g",)]))
    sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    stage_ids = [
        stage_id
        for job in tracker.getJobIdsForGroup("append")
        for stage_id in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )
        < 100
    )


@pytest.mark.parametrize("lane_links", [2, 1000])
def test_page_rank_shuffles_only_scores(spark, monkeypatch, lane_links):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr("claimstar.operators.combine.BROADCAST_ROWS", 0)
    monkeypatch.setattr("claimstar.operators.graph.LANE_LINKS", lane_links)
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    edges_df = spark.range(25).selectExpr(
        "id div 5 AS source", "id % 5 AS target", "1L AS weight"
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        scores = to_tuples(
            page_rank(edges_df, spark.range(5).toDF("node"), iterations=2), "score"
        )
    assert [score for (score,) in scores] == pytest.approx([0.2] * 5)
    assert (
        "Exchange"
        not in plans[-1].split("SortMergeJoin")[1].split("InMemoryTableScan")[0]
    )


@pytest.mark.parametrize(
    "job",
    [
        analytics.care_episodes,
        analytics.deductible_accumulator,
        analytics.denial_reasons_by_provider,
        analytics.member_360,
        analytics.member_spend_rank,
        analytics.network_change_impact,
        analytics.plan_coverage_spans,
        quality.duplicate_claims,
        quality.header_line_reconciliation,
        quality.history_integrity_audit,
    ],
    ids=lambda job: job.__name__,
)
def test_row_level_jobs_avoid_single_partition_and_python_operators(
    spark, odd_dir, job
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(job(spark, odd_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|collect_list|collect_set",
        plan,
    )
