"""Test the generic operators against brute-force Python reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from claimstar.operators.expansion import allocate_lines, expand_code_ranges
from claimstar.operators.graph import connected_components, page_rank
from claimstar.operators.incremental import build_key_filter
from claimstar.operators.keys import child_key, assign_surrogate_keys
from claimstar.operators.ordered import SkewAwareWindow
from claimstar.operators.periods import resolve_overlaps
from claimstar.operators.ranking import exact_median, rank_descending
from claimstar.operators.scd import scd1_upsert
from claimstar.operators.temporal import point_in_time_lookup
from tests.support import make_df, texts, to_tuples


@pytest.mark.parametrize("lanes", [1, 16, 65_536])
def test_surrogate_keys_are_unique_above_last_key_and_independent_of_partitioning(
    spark, lanes
):
    df = spark.range(3000)
    key_maps = [
        dict(
            to_tuples(
                assign_surrogate_keys(df.repartition(n), "key", ["id"], 500, lanes)
            )
        )
        for n in (1, 7)
    ]
    assert key_maps[0] == key_maps[1]
    assert len(set(key_maps[0].values())) == 3000
    assert min(key_maps[0].values()) > 500


def test_child_keys_of_consecutive_parent_keys_do_not_collide(spark):
    df = make_df(
        spark,
        "p bigint, n smallint",
        [(p, n) for p in (1, 2, 3) for n in (-32768, -1, 0, 1, 32767)],
    )
    keys = {key for (key,) in to_tuples(df.select(child_key("p", "n")))}
    assert len(keys) == 15
    assert min(keys) > 0


@pytest.mark.parametrize(
    ("limit", "exactly", "expected"),
    [
        (9, False, [3, 6]),
        (9, True, [3, 6]),
        (0, True, [3, 6]),
        (0, False, [3, 4, 5, 6]),
    ],
)
def test_key_filter_prunes_rows_for_small_and_large_batches(
    spark, monkeypatch, limit, exactly, expected
):
    monkeypatch.setattr("claimstar.operators.combine.BROADCAST_ROWS", limit)
    monkeypatch.setattr("claimstar.operators.incremental.POINT_LOOKUPS", limit)
    batch = make_df(spark, "id bigint", [(6,), (3,), (3,), (None,)])
    assert (
        sorted(
            n
            for (n,) in to_tuples(
                build_key_filter(batch, ["id"], exactly)(spark.range(10))
            )
        )
        == expected
    )


def test_scd1_upsert_overwrites_with_null_inserts_new_and_preserves_unmatched_rows(
    spark,
):
    dim = make_df(
        spark,
        "k bigint, code string, label string, other int",
        [(1, "a", "x", 8), (2, "b", "y", 9)],
    )
    updates = make_df(spark, "code string, label string", [("a", None), ("c", "z")])
    upserted = scd1_upsert(dim, updates, "code", "k", last_key=2, lanes=1)
    assert texts(upserted, *dim.columns) == [
        (1, "a", None, 8),
        (2, "b", "y", 9),
        (3, "c", "z", None),
    ]


@pytest.mark.parametrize("long_history", [0, 5, 10_000])
def test_point_in_time_lookup_returns_latest_effective_version(spark, long_history):
    rng = random.Random(long_history)
    base_date = date(1969, 1, 1)
    periods = [("a", -1, date(1, 1, 1), date(9999, 12, 30))]
    for row_id in range(400):
        start = base_date + timedelta(rng.randrange(600))
        end = rng.choice(
            [
                None,
                *(
                    start + timedelta(rng.randrange(-3, n))
                    for n in [4] * 60 + [40] * 6 + [400]
                ),
            ]
        )
        periods.append((rng.choice("aaaaaaaabbbc"), row_id, start, end))
    days = [
        date(1, 1, 1),
        date(9999, 12, 30),
        date(9999, 12, 31),
        *(base_date + timedelta(n) for n in range(-5, 1100)),
    ]
    lookups = [(owner, day) for owner in "abcd" for day in days]

    history = make_df(
        spark, "owner string, id bigint, effective_date date, end_date date", periods
    )
    versions = resolve_overlaps(history, "owner", "id")
    actual = point_in_time_lookup(
        make_df(spark, "owner string, day date", lookups),
        versions,
        "owner",
        "day",
        long_history,
    )

    def find_effective_id(owner, day):
        candidates = [
            (start, i)
            for o, i, start, end in periods
            if o == owner and start <= day <= (end or date.max)
        ]
        return max(candidates, default=(None, None))[1]

    assert sorted(to_tuples(actual, "owner", "day", "id")) == sorted(
        (*key, find_effective_id(*key)) for key in lookups
    )


@pytest.mark.parametrize(("slice_rows", "is_sliced"), [(40, True), (10_000, False)])
def test_skew_aware_window_matches_reference_with_and_without_slicing(
    spark, slice_rows, is_sliced
):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "warm", f"g{n % 40}"]),
            n,
            Decimal(rng.randint(-50, 99)),
            rng.choice(["x", None]),
        )
        for n in range(600)
    ]
    df = make_df(
        spark,
        "g string, n int, amount decimal(12,2), tag string",
        rng.sample(rows, len(rows)),
    )
    window = SkewAwareWindow.of(df, ["g"], ["n"], slice_rows)
    result = (
        window.with_previous("before", col("tag"))
        .with_running_total("so_far", col("amount"))
        .rows()
    )

    expected = []
    previous_tags = {}
    running_totals = defaultdict(Decimal)
    for group, n, amount, tag in rows:
        running_totals[group] += amount
        expected.append((n, previous_tags.get(group), running_totals[group]))
        previous_tags[group] = tag
    assert sorted(to_tuples(result, "n", "before", "so_far")) == expected
    assert dict(result.dtypes)["so_far"] == "decimal(22,2)"
    assert (window.sliced is not None) == is_sliced
    if is_sliced:
        assert (
            max(size for _, size in to_tuples(window.sliced.groupBy("_slice").count()))
            <= 2 * slice_rows
        )


def generate_amounts_by_group(seed):
    rng = random.Random(seed)
    heavy_tailed = [
        Decimal(round(rng.choice([-1, 1, 1]) * rng.lognormvariate(8, 4))) / 100
        for _ in range(700)
    ]
    return {
        "spread": heavy_tailed,
        "ties": [Decimal(rng.choice([0, 0, 0, 5, -5])) for _ in range(301)],
        "close": [Decimal(1_000_000 + rng.randrange(50)) / 100 for _ in range(200)],
        "one": [Decimal(7)],
        "far apart": [Decimal("-9999999999.99"), Decimal("9999999999.98")],
    }


def test_tied_values_share_rank_and_cumulative_sum(spark):
    groups = generate_amounts_by_group(1)
    df = make_df(
        spark,
        "g string, v decimal(12,2)",
        [(g, v) for g, values in groups.items() for v in values],
    )
    actual = to_tuples(
        rank_descending(df, ["g"], "v"), "g", "v", "rank", "cumulative", "group_total"
    )
    assert sorted(actual) == sorted(
        (
            g,
            v,
            1 + sum(w > v for w in values),
            sum(w for w in values if w >= v),
            sum(values),
        )
        for g, values in groups.items()
        for v in values
    )


def test_medians_are_exact(spark):
    groups = generate_amounts_by_group(2)
    df = make_df(
        spark,
        "g string, v decimal(12,2)",
        [(g, v) for g, values in groups.items() for v in values],
    )
    assert dict(to_tuples(exact_median(df, ["g"], "v"))) == {
        g: float(statistics.median(v)) for g, v in groups.items()
    }


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(3).sample(range(10_000), 500)
    chain = nodes[:300]
    star = nodes[300:480]
    ring = nodes[480:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
        (ring[1], ring[0]),
    ]
    actual = to_tuples(connected_components(make_df(spark, "a int, b int", edges)))
    assert sorted(actual) == sorted(
        (n, min(comp)) for comp in (chain, star, ring) for n in comp if n != min(comp)
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_page_rank_matches_power_iteration(spark, monkeypatch, broadcast_nodes):
    monkeypatch.setattr("claimstar.operators.combine.BROADCAST_ROWS", broadcast_nodes)
    weights = np.random.default_rng(4).poisson(0.3, (15, 15))
    weights[:3, :] = weights[:, 2:5] = 0
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    nodes = make_df(spark, "node int", [(n,) for n in range(15)])
    ranked = page_rank(
        make_df(spark, "source int, target int, weight bigint", edges),
        nodes,
        iterations=6,
    )

    adjacency = np.where(weights.sum(axis=1, keepdims=True) > 0, weights, 1)
    scores = np.full(15, 1 / 15)
    for _ in range(6):
        scores = 0.15 / 15 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    actual = np.array(
        sorted(to_tuples(ranked, "node", "weight_in", "weight_out", "score"))
    )
    assert actual[:, 1:] == pytest.approx(
        np.column_stack([weights.sum(axis=0), weights.sum(axis=1), scores]), rel=1e-12
    )


def test_code_ranges_are_zero_padded_without_truncation_and_complete_across_chunks(
    spark,
):
    ranges = [("A", 98, 101, 2, "x"), ("B", 5, 4, 1, "y"), ("", 0, 25_000, 6, "z")]
    codes = expand_code_ranges(
        make_df(
            spark, "prefix string, low int, high int, width int, label string", ranges
        )
    )
    assert sorted(to_tuples(codes, "code", "label")) == [
        *((f"{n:06d}", "z") for n in range(25_001)),
        *((code, "x") for code in ("A100", "A101", "A98", "A99")),
    ]


def test_allocated_amounts_are_rounded_per_line(spark):
    headers = make_df(
        spark,
        "n smallint, amount decimal(12,2)",
        [(3, "100.00"), (2, "-0.05"), (0, "1.00"), (-1, "1.00")],
    )
    lines = allocate_lines(headers, "n", {"amount": "share"}).select(
        "share", "line_number"
    )
    assert texts(lines) == [
        ("-0.03", 1),
        ("-0.03", 2),
        ("33.33", 1),
        ("33.33", 2),
        ("33.33", 3),
    ]
