from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from claimstar.operators.constraints import ConstraintViolation
from claimstar.runtime.scratch import get_checkpoint_folder, materialize
from claimstar.schemas.source import MEMBERS
from claimstar.schemas.table import Table
from claimstar.sources.source import (
    SchemaMismatchError,
    Source,
    compute_source_fingerprint,
)
from claimstar.sources.store import ConcurrentWriteError, TableStore
from tests.rows import member
from tests.support import make_df, texts, write_source

PARENT = Table("parent", "parent_key bigint NOT NULL", unique=(("parent_key",),))
CHILD = Table(
    "child",
    "id bigint NOT NULL, name string NOT NULL, parent_key bigint, is_current boolean NOT NULL, year int NOT NULL",
    unique=(("id",),),
    parents={"parent_key": PARENT},
    max_lengths={"name": 3},
    defaults={"year": "2020"},
    versions_of="name",
    partition_by=("year",),
)
SETTINGS = Table("settings", "name string NOT NULL, value int", merge_key=("name",))


def make_child_df(spark, *rows):
    return make_df(
        spark, "id bigint, name string, parent_key bigint, is_current boolean", rows
    )


@pytest.fixture
def family(spark, store):
    with store.transaction() as tx:
        tx.replace(PARENT, make_df(spark, PARENT.ddl, [(1,), (3,)]))
        tx.append(CHILD, make_child_df(spark, (1, "a", 1, True)))
    return store


def test_append_applies_defaults_and_preserves_existing_rows(spark, family):
    with family.transaction() as tx:
        assert (
            tx.append(
                CHILD,
                make_child_df(spark, (5, "😀😀😀", None, True), (2, "a", 3, False)),
            )
            == 2
        )
    snapshot = TableStore(spark, family.root).snapshot()
    assert snapshot.read(CHILD).columns == CHILD.columns
    assert texts(snapshot.read(CHILD), "id", "year") == [
        (1, 2020),
        (2, 2020),
        (5, 2020),
    ]
    assert snapshot.last_key(CHILD) == 5


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([(2, None, 1, True)], "name breaks not_null"),
        ([(2, "abcd", 1, True)], "name breaks length"),
        ([(2, "b", 1, True), (2, "c", 1, True)], "id breaks unique"),
        ([(1, "b", 1, True)], "id breaks unique"),
        (
            [(2, "b", 2, True), (3, "c", 1, True), (4, "d", 3, True)],
            "parent_key breaks foreign_key",
        ),
        ([(2, "b", 1, True), (3, "b", 1, True)], "name breaks single_current"),
        ([(2, "a", 1, True)], "name breaks single_current"),
    ],
)
def test_constraint_violation_aborts_entire_transaction(spark, family, rows, problem):
    before = family.snapshot()
    with pytest.raises(ConstraintViolation, match=problem), family.transaction() as tx:
        tx.append(PARENT, make_df(spark, PARENT.ddl, [(9,)]))
        tx.append(CHILD, make_child_df(spark, *rows))
    assert family.snapshot() == before
    assert len(family.unused_folders(PARENT)) == 1


def test_reads_are_snapshot_isolated(spark, family):
    original_df = family.read(PARENT)
    with family.transaction() as tx:
        tx.replace(PARENT, make_df(spark, PARENT.ddl, [(2,)]))
        assert texts(tx.read(PARENT)) == [(2,)]
        assert texts(family.read(PARENT)) == [(1,), (3,)]
    assert texts(family.read(PARENT)) == [(2,)]
    assert texts(original_df) == [(1,), (3,)]
    assert family.snapshot().last_key(PARENT) == 3


def test_concurrent_write_to_same_table_rejects_second_commit(spark, family):
    with pytest.raises(ConcurrentWriteError), family.transaction() as stale_tx:
        stale_tx.append(PARENT, make_df(spark, PARENT.ddl, [(7,)]))
        family.replace(PARENT, make_df(spark, PARENT.ddl, [(8,)]))
    assert texts(family.read(PARENT)) == [(8,)]


@pytest.mark.parametrize("untouched", [1, 20], ids=["small table", "large table"])
def test_upserts_replace_all_rows_per_merge_key_and_compact_at_batch_limit(
    spark, store, monkeypatch, untouched
):
    monkeypatch.setattr("claimstar.sources.store.MAX_BATCHES", 3)
    expected = [("a", 0), *(("other", n) for n in range(untouched))]
    store.replace(SETTINGS, make_df(spark, SETTINGS.ddl, expected))
    (base_folder,) = store.snapshot().folders(SETTINGS)
    for rows in [
        [("a", 1), ("b", 1), ("b", 2)],
        [("b", None)],
        [],
        [("c", 1), ("b", 4), ("b", 5)],
        [("a", 2)],
        [("c", 3)],
    ]:
        with store.transaction() as tx:
            tx.upsert(SETTINGS, make_df(spark, SETTINGS.ddl, rows))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert texts(store.read(SETTINGS)) == sorted(expected)
        assert len(store.snapshot().folders(SETTINGS)) <= 3
    assert (base_folder in store.snapshot().folders(SETTINGS)) == (untouched == 20)
    lookup_keys_df = make_df(
        spark, "name string", [("a",), ("c",), ("c",), ("z",), (None,)]
    )
    assert texts(store.snapshot().matching(SETTINGS, lookup_keys_df, ["name"])) == [
        ("a", 2),
        ("c", 3),
    ]


def test_write_with_missing_column_is_rejected(spark, store):
    with pytest.raises(ValueError, match="lack the columns"):
        store.replace(SETTINGS, make_df(spark, "name string", [("a",)]))


@pytest.mark.parametrize(
    ("damage", "problem"),
    [
        (lambda table: table.drop_columns("state"), "state is missing"),
        (
            lambda table: table.drop_columns("zip_code").append_column(
                "zip_code", [[1]]
            ),
            "zip_code is bigint",
        ),
    ],
)
def test_source_table_with_schema_mismatch_is_rejected(
    spark, tmp_path, damage, problem
):
    source = Source(spark, write_source(tmp_path, members=[member()]))
    original_fingerprint = compute_source_fingerprint(spark, source.folder)
    pq.write_table(
        damage(pq.read_table(tmp_path / "members.parquet")),
        tmp_path / "members.parquet",
    )
    with pytest.raises(SchemaMismatchError, match=problem):
        source.verify([MEMBERS])
    assert compute_source_fingerprint(spark, source.folder) != original_fingerprint


def test_scratch_tables_are_written_to_checkpoint_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_session_requires_checkpoint_folder():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_spark)
