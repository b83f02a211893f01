"""Tests for batch ingestion: written rows, quarantined rows and idempotency."""

from datetime import datetime

from claimstar.plans import copies, intake
from claimstar.schemas.source import SOURCE_TABLES
from claimstar.sources.source import Source
from tests.rows import claim, delivery, member, minimal_source
from tests.support import make_source, texts

NOW = datetime(2026, 8, 6)


def assert_idempotent(store, operation):
    """Run ``operation`` twice, assert that the rerun leaves the snapshot unchanged, and return the first result."""
    with store.transaction() as tx:
        result = operation(tx)
    first_snapshot = store.snapshot()
    with store.transaction() as tx:
        operation(tx)
    assert store.snapshot() == first_snapshot
    return result


def test_append_inserts_first_valid_delivery_per_new_claim(spark, store):
    invalid = delivery(1, "new", member_id=None, claim_status=None)
    feed = [
        invalid,
        invalid,
        delivery(2, "new", total_paid=None),
        delivery(3, "new"),
        delivery(4, "C1"),
    ]
    source = make_source(spark, claims=[claim()], claim_feed=feed)
    with store.transaction() as tx:
        intake.append_received_claims(tx, source.claims, NOW)
    original_files = set(store.read(intake.RECEIVED_CLAIMS).inputFiles())

    assert (
        assert_idempotent(
            store, lambda tx: intake.append_new_claims(tx, source.claim_feed, NOW)
        )
        == 1
    )
    assert texts(store.read(intake.RECEIVED_CLAIMS), "claim_id", "total_paid") == [
        ("C1", "100.00"),
        ("new", "0.00"),
    ]
    assert texts(
        store.read(intake.QUARANTINED_DELIVERIES), "delivery_id", "null_columns"
    ) == [(1, "member_id,claim_status")]
    assert original_files < set(store.read(intake.RECEIVED_CLAIMS).inputFiles())


def test_merge_keeps_highest_delivery_id_across_batches(spark, store):
    store.replace(
        intake.CURRENT_CLAIMS, make_source(spark, claims=[claim(), claim("C2")]).claims
    )
    newer_df = make_source(
        spark, claim_feed=[delivery(5, claim_type=None), delivery(6, line_count=None)]
    ).claim_feed
    older_df = make_source(
        spark, claim_feed=[delivery(4), delivery(3, "C3")]
    ).claim_feed
    assert (
        assert_idempotent(store, lambda tx: intake.merge_adjustments(tx, newer_df)) == 1
    )
    assert (
        assert_idempotent(store, lambda tx: intake.merge_adjustments(tx, older_df)) == 1
    )
    assert texts(
        store.read(intake.CURRENT_CLAIMS),
        "claim_id",
        "claim_type",
        "delivery_id",
        "action",
    ) == [
        ("C1", None, 5, "replaced"),
        ("C2", "Professional", None, "kept"),
        ("C3", "Professional", 3, "inserted"),
    ]
    assert texts(store.read(intake.QUARANTINED_DELIVERIES), "delivery_id") == [(6,)]


def test_single_constraint_violation_rejects_entire_batch(spark, store):
    def ingest_batch(*feed):
        source = make_source(spark, **minimal_source(claim_feed=list(feed)))
        with store.transaction() as tx:
            accepted = intake.insert_if_valid(tx, source.claim_feed, source, NOW)
        return (
            accepted,
            store.read(intake.RECEIVED_CLAIMS).count(),
            texts(store.read(intake.BATCH_VIOLATIONS)),
        )

    assert ingest_batch(delivery(1), delivery(2, "C2", provider_id="")) == (
        False,
        0,
        [(2, "provider_id", "foreign_key")],
    )
    assert ingest_batch(delivery(1), delivery(1)) == (True, 1, [])
    assert ingest_batch(delivery(1)) == (False, 1, [(1, "claim_id", "unique")])


def test_member_upsert_writes_only_new_and_changed_rows(spark, store):
    source = make_source(
        spark,
        members_prior=[member("same"), member("changed"), member("absent")],
        members=[
            member("same", updated_at="2026-01-01"),
            member("changed", state=None),
            member("new"),
        ],
    )
    store.replace(copies.MEMBER_DIRECTORY, source.members_prior)
    actions_df = assert_idempotent(
        store, lambda tx: copies.upsert_members(tx, source.members)
    )
    assert texts(actions_df) == [
        ("changed", "updated"),
        ("new", "inserted"),
        ("same", "unchanged"),
    ]
    written_df = spark.read.parquet(
        store.snapshot().folders(copies.MEMBER_DIRECTORY)[-1]
    )
    assert texts(written_df, "member_id", "state") == [("changed", None), ("new", "QA")]


def test_source_copy_round_trips_unchanged(spark, store, odd_dir):
    source = Source(spark, odd_dir)
    with store.transaction() as tx:
        copies.copy_source(tx, source)
    for table in SOURCE_TABLES:
        assert texts(store.read(copies.SOURCE_COPIES[table])) == texts(
            source.read(table)
        )
