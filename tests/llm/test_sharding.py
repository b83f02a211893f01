import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimstar.llm.jobs import document_shards, read_table
from claimstar.llm.sharding import (
    HashRing,
    assign_shards,
    compute_shard_capacities,
    write_shards,
)
from tests.llm.corpora import make_documents, collect_results
from tests.support import to_tuples


def assert_slots_are_contiguous(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("slack", [0, 0.1])
def test_clockwise_ring_probing_skips_only_full_shards(spark, slack):
    ring = HashRing.of(7, 4)
    capacities = compute_shard_capacities(3000, 7, slack)
    rows = to_tuples(
        assign_shards(spark.range(3000), 7, "id", slack=slack, virtual_nodes=4),
        "xxhash64(id)",
        "shard",
        "slot",
    )
    shard_sizes = Counter(shard for _, shard, _ in rows)
    assert len(rows) == 3000 and all(
        shard_sizes[shard] <= capacities[shard] for shard in shard_sizes
    )
    for key_hash, shard, _ in rows:
        probe_order = np.roll(ring.owners, -ring.arcs(key_hash)).tolist()
        assert all(
            shard_sizes[skipped] == capacities[skipped]
            for skipped in probe_order[: probe_order.index(shard)]
        )
    assert_slots_are_contiguous(row[1:] for row in rows)


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    def get_assignments(n_shards, n_partitions):
        return dict(
            to_tuples(
                assign_shards(spark.range(0, 20_000, 1, n_partitions), n_shards, "id"),
                "id",
                "shard",
            )
        )

    before = get_assignments(24, 3)
    after = get_assignments(25, 3)
    assert before == get_assignments(24, 8)
    assert sum(before[key] != after[key] for key in before) < 0.1 * len(before)


def test_hot_key_is_spread_across_shards_and_output_round_trips(spark, tmp_path):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, NULL, string(id)) AS source"
    )
    write_shards(
        assign_shards(skewed_df, 10, "source", ties=["id"], cell_rows=20),
        str(tmp_path / "shards"),
    )
    written_rows = to_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "id", "shard", "slot"
    )
    assert sorted(row[0] for row in written_rows) == list(range(3000))
    assert Counter(row[1] for row in written_rows) == dict.fromkeys(range(10), 300)
    assert_slots_are_contiguous(row[1:] for row in written_rows)


def test_handles_edge_cases(spark):
    rows = [(1, None), (2, ""), (3, "x" * 10**6), *[(4, "same")] * 3, (None, "none")]
    assignments = collect_results(
        assign_shards(make_documents(spark, rows), 3), "shard", "slot"
    )
    assert sorted(assignments) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert collect_results(assign_shards(make_documents(spark, []), 3), "shard") == []


def test_job_balances_shards_and_computes_text_checksums(spark, sample_dir):
    result = document_shards(spark, sample_dir).toArrow()
    texts = to_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "binary(text)"
    )
    assert sorted(to_tuples(result, "doc_id", "size", "text_crc32")) == sorted(
        (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes))
        for doc_id, text_bytes in texts
    )
    shard_sizes = Counter(result["shard"].to_pylist())
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
