"""Tests for streaming queries with late data, duplicates, failures and restarts."""

import os
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimstar.defaults import AS_OF
from claimstar.plans.intake import QUARANTINED_DELIVERIES
from claimstar.plans.load import load_warehouse
from claimstar.reports.summaries import MONTHLY_SUMMARY
from claimstar.schemas.source import (
    CLAIM_FEED,
    CLAIM_LINES,
    CLAIMS,
    PROVIDER_NETWORK_HISTORY,
)
from claimstar.schemas.star import DEAD_LETTERS, FACT_CLAIM
from claimstar.sources.store import TableStore
from claimstar.streaming import claims, feed, network
from claimstar.streaming.sink import read_parquet_stream
from tests.rows import claim, delivery, line, network_row, minimal_source
from tests.support import make_arrow_table, make_df, make_source, texts


class FileStreamInput:
    """A Parquet file stream source that reads one file per micro-batch."""

    def __init__(self, spark, base_dir, table):
        self.folder = base_dir / table.name
        self.table = table
        self.files = 0
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, table, str(self.folder), max_bytes_per_batch=1
        )

    def deliver(self, *rows):
        self.files += 1
        pq.write_table(
            make_arrow_table(self.table.ddl, rows),
            self.folder / f"{self.files}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return partial(FileStreamInput, spark, tmp_path)


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, store, inbox, monkeypatch, published
):
    now = datetime(2026, 7, 6)
    load_warehouse(
        spark,
        make_source(spark, **minimal_source()),
        store.root,
        now,
        FACT_CLAIM.parents.values(),
    )
    header_input = inbox(CLAIMS)
    header_input.deliver(claim(), claim("C2", provider_id="?"))
    writer = claims.load_claims(header_input.stream, store, lambda: now)
    original_publish = TableStore._publish

    def simulate_crash(*args):
        if published:
            original_publish(*args)
        raise OSError("the application was lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "_publish", simulate_crash)
        run_available_now(writer)
    assert (
        store.read(FACT_CLAIM).count() == store.read(DEAD_LETTERS).count() == published
    )

    header_input.deliver(claim("C3", processed_date="1969-01-01"))
    run_available_now(writer)
    assert texts(store.read(FACT_CLAIM), "claim_id") == [("C1",), ("C3",)]
    assert texts(store.read(DEAD_LETTERS), "claim_id", "error_type") == [
        ("C2", "MISSING_PROVIDER")
    ]


def test_long_running_stream_compacts_batch_folders(spark, store, inbox, monkeypatch):
    monkeypatch.setattr("claimstar.sources.store.MAX_BATCHES", 2)
    now = datetime(2026, 7, 6)
    header_input = inbox(CLAIMS)
    load_warehouse(
        spark,
        make_source(spark, **minimal_source()),
        store.root,
        now,
        FACT_CLAIM.parents.values(),
    )
    for i in range(3):
        header_input.deliver(claim(f"good {i}"), claim(f"bad {i}", member_id="?"))
    run_available_now(claims.load_claims(header_input.stream, store, lambda: now))
    for table in (FACT_CLAIM, DEAD_LETTERS):
        assert (store.read(table).count(), len(store.snapshot().folders(table))) == (
            3,
            1,
        )


def test_stream_fails_when_checkpoint_is_behind_committed_batch(store, inbox):
    with store.transaction() as tx:
        tx.progress["stream:maintain_versions"] = 5
    history_input = inbox(PROVIDER_NETWORK_HISTORY)
    history_input.deliver(network_row())
    with pytest.raises(StreamingQueryException, match="its tables at 5"):
        run_available_now(network.maintain_versions(history_input.stream, store))


def test_claim_transitions_through_all_completeness_states(store, inbox):
    header_input = inbox(CLAIMS)
    line_input = inbox(CLAIM_LINES)
    writer = claims.track_claim_completeness(
        header_input.stream, line_input.stream, store
    )
    for stream_input, row, expected in [
        (line_input, line(), (None, 1, "100.00", "NO_HEADER")),
        (header_input, claim(line_count=2), (2, 1, "100.00", "WAITING")),
        (line_input, line(line_number=2), (2, 2, "200.00", "COMPLETE")),
        (line_input, line(line_number=3, paid_amount="-1"), (2, 3, "199.00", "EXCESS")),
    ]:
        stream_input.deliver(row)
        run_available_now(writer)
        assert texts(store.read(claims.CLAIM_STATES)) == [("C1", *expected)]


def test_late_claim_backdates_alert_and_reversal_clears_it(store, inbox):
    header_input = inbox(CLAIMS)
    writer = claims.monitor_provider_payments(header_input.stream, store)
    for day, paid, expected in [
        ("2026-05-01", 1_000_000, [("2026-05-01", "1000000.00", "1000000.00")]),
        ("2026-02-01", 1_000_001, [("2026-02-01", "1000001.00", "2000001.00")]),
        ("2026-02-01", -1_000_002, []),
    ]:
        header_input.deliver(claim(str(paid), service_date=day, total_paid=paid))
        run_available_now(writer)
        assert (
            texts(
                store.read(claims.YTD_ALERTS),
                "crossed_on",
                "paid_at_crossing",
                "year_paid",
            )
            == expected
        )


def test_stale_and_duplicate_deliveries_do_not_overwrite_latest_version(store, inbox):
    feed_input = inbox(CLAIM_FEED)
    invalid_row = delivery(9, total_paid=None)
    writer = feed.upsert_claims(feed_input.stream, store)
    for batch in [
        [delivery(5, total_paid=5), invalid_row],
        [delivery(5, total_paid=5), delivery(2), invalid_row],
    ]:
        feed_input.deliver(*batch)
        run_available_now(writer)
    assert texts(
        store.read(feed.LATEST_DELIVERIES), "delivery_id", "total_paid", "version_count"
    ) == [(5, "5.00", 2)]
    assert texts(store.read(QUARANTINED_DELIVERIES), "delivery_id") == [(9,)]


def test_quality_monitor_deduplicates_deliveries_and_reads_files_with_old_mtime(
    spark, store, inbox, monkeypatch
):
    monkeypatch.setattr("claimstar.sources.store.MAX_BATCHES", 1)
    feed_input = inbox(CLAIM_FEED)
    source = make_source(spark, **minimal_source())
    writer = feed.monitor_quality(
        feed_input.stream, source.members, source.providers, store
    )
    feed_input.deliver(delivery(1))
    feed_input.deliver(delivery(2, member_id=None, total_allowed=None))
    run_available_now(writer)
    assert store.snapshot().progress["stream:monitor_quality"] == 1

    feed_input.deliver(delivery(1), delivery(3, claim_status="Denied"))
    os.utime(feed_input.folder / "3.parquet", (1e9, 1e9))
    run_available_now(writer)
    scores = texts(store.read(feed.DAILY_QUALITY), "check_name", "passed", "failed")
    assert scores == [("paid_vs_allowed", 1, 1), ("references_known", 2, 1)]


def test_running_summary_retracts_superseded_versions_and_ignores_batch_summary(
    spark, store, inbox
):
    store.replace(
        MONTHLY_SUMMARY, make_df(spark, MONTHLY_SUMMARY.ddl, [("2026-02", 9, 9, 9, 9)])
    )
    feed_input = inbox(CLAIM_FEED)
    writer = feed.maintain_monthly_summary(
        feed_input.stream, make_source(spark, claims=[claim()]).claims, store, AS_OF
    )
    for row, expected in [
        (
            delivery(5, service_date="2026-03-01", total_paid=7),
            [("2026-03", 1, "7.00")],
        ),
        (delivery(4, service_date="2026-04-01"), [("2026-03", 1, "7.00")]),
        (delivery(6, service_date="2024-07-05"), []),
    ]:
        feed_input.deliver(row)
        run_available_now(writer)
        assert (
            texts(
                store.read(feed.RUNNING_SUMMARY),
                "year_month",
                "claim_count",
                "paid_amount",
            )
            == expected
        )


def test_micro_batches_do_not_rescan_source_tables(spark, store, inbox, tmp_path):
    source = make_source(spark, **minimal_source() | {"claims": [claim()]})
    feed_input = inbox(CLAIM_FEED)
    tables = {}
    for name in ("claims", "members", "providers"):
        pq.write_table(getattr(source, name).toArrow(), tmp_path / f"{name}.parquet")
        tables[name] = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
    writers = [
        feed.maintain_monthly_summary(
            feed_input.stream, tables["claims"], store, AS_OF
        ),
        feed.monitor_quality(
            feed_input.stream, tables["members"], tables["providers"], store
        ),
    ]
    # Deliberately corrupt the source files so that any rescan fails.
    for name in tables:
        (tmp_path / f"{name}.parquet").write_bytes(b"")
    feed_input.deliver(delivery(1, service_date="2026-03-01", total_paid=7))
    for writer in writers:
        run_available_now(writer)
    assert texts(store.read(feed.RUNNING_SUMMARY), "year_month", "paid_amount") == [
        ("2026-03", "7.00")
    ]
    assert ("references_known", 1, 0) in texts(
        store.read(feed.DAILY_QUALITY), "check_name", "passed", "failed"
    )


def test_backdated_row_splits_version_and_correction_merges_it_back(store, inbox):
    history_input = inbox(PROVIDER_NETWORK_HISTORY)
    writer = network.maintain_versions(history_input.stream, store)
    single_version = [("2025-01-01", "9999-12-31", True)]
    split_versions = [
        ("2025-01-01", "2025-02-28", False),
        ("2025-03-01", "2025-05-31", False),
        ("2025-06-01", "9999-12-31", True),
    ]
    for batch, expected in [
        ([network_row(1), network_row(2, effective_date="2025-06-01")], single_version),
        ([network_row(3, "P1", "Out-of-Network", "2025-03-01")], split_versions),
        ([network_row(4, effective_date="2025-03-01")], single_version),
    ]:
        history_input.deliver(*batch)
        run_available_now(writer)
        assert (
            texts(
                store.read(network.NETWORK_VERSIONS),
                "effective_start",
                "effective_end",
                "is_current",
            )
            == expected
        )
