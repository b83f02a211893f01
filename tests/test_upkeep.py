"""Tests for rekeying and archiving claims, with hand-computed expected results."""

from datetime import date, datetime

from claimstar.plans.copies import SOURCE_COPIES, copy_source
from claimstar.plans.load import load_warehouse
from claimstar.plans.upkeep import ARCHIVE_TABLES, archive_old_claims, rekey_claims
from claimstar.schemas.source import CLAIM_LINES, CLAIMS
from claimstar.schemas.star import DIM_MEMBER, FACT_CLAIM, FACT_CLAIM_LINE
from claimstar.sources.store import TableStore
from tests.rows import claim, line, minimal_source, plan_row
from tests.support import make_source, texts


def test_backdated_plan_change_rekeys_later_claims_idempotently(spark, store):
    claims = [
        claim("early", service_date="2025-12-31"),
        claim("late", service_date="2026-01-01"),
    ]
    source = make_source(spark, **minimal_source(claims=claims))
    load_warehouse(spark, source, store.root, datetime(2026, 7, 6), [FACT_CLAIM])
    updated_rows = minimal_source(
        member_plan_history=[
            plan_row(),
            plan_row(2, plan_id="B", effective_date="2026-01-01"),
        ]
    )
    load_warehouse(
        spark,
        make_source(spark, **updated_rows),
        store.root,
        datetime(2026, 7, 7),
        [DIM_MEMBER],
    )
    before = store.snapshot()

    for expected_count in (1, 0):
        with store.transaction() as tx:
            assert rekey_claims(tx) == expected_count
    after = store.snapshot()
    joined_df = after.read(FACT_CLAIM).join(after.read(DIM_MEMBER), "member_key")
    assert texts(joined_df, "claim_id", "plan_id") == [("early", "A"), ("late", "B")]
    assert texts(after.read(FACT_CLAIM).drop("member_key")) == texts(
        before.read(FACT_CLAIM).drop("member_key")
    )
    assert (after.version, after.progress) == (before.version + 1, before.progress)


def test_archiving_moves_only_old_fully_loaded_claims_and_is_idempotent(
    spark, store, tmp_path
):
    old_dates = {"service_date": "2025-01-02", "processed_date": "2025-01-05"}
    rows = minimal_source(
        claims=[
            *(
                claim(claim_id, **old_dates)
                for claim_id in ("whole", "bare", "partial")
            ),
            claim("rejected", member_id="nobody", **old_dates),
            claim("recent", service_date="2025-01-02", processed_date="2025-01-06"),
        ],
        claim_lines=[
            line("whole"),
            line("partial"),
            line("partial", 2, service_date="2099-01-01"),
            line("orphan"),
        ],
    )
    source = make_source(spark, **rows)
    copy_store = TableStore(spark, str(tmp_path / "copy"))
    load_warehouse(spark, source, store.root, datetime(2026, 7, 6), [FACT_CLAIM_LINE])
    with copy_store.transaction() as tx:
        copy_source(tx, source, ARCHIVE_TABLES)

    for expected_count in (2, 0):
        with copy_store.transaction() as tx:
            assert (
                archive_old_claims(tx, store.snapshot(), date(2026, 7, 6))
                == expected_count
            )
    assert copy_store.snapshot().version == 2
    assert texts(copy_store.read(ARCHIVE_TABLES[CLAIMS])) == texts(
        source.claims.where("claim_id IN ('whole', 'bare')")
    )
    assert texts(copy_store.read(ARCHIVE_TABLES[CLAIM_LINES])) == texts(
        source.claim_lines.where("claim_id = 'whole'")
    )
    assert texts(copy_store.read(SOURCE_COPIES[CLAIMS]), "claim_id") == [
        ("partial",),
        ("recent",),
        ("rejected",),
    ]
    assert texts(copy_store.read(SOURCE_COPIES[CLAIM_LINES]), "claim_id") == [
        ("orphan",),
        ("partial",),
        ("partial",),
    ]
