"""Test the warehouse load rules against hand-computed expected results."""

import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from claimstar.operators.constraints import ConstraintViolation
from claimstar.plans import history, jobs, replay
from claimstar.plans.layout import CLUSTERING_COLUMNS, cluster_facts
from claimstar.plans.load import init_warehouse, load_warehouse
from claimstar.plans.run import LoadMetrics
from claimstar.quality import checks, load_audits
from claimstar.reports.business import diagnosis_category_spend
from claimstar.reports.lines import drill_through
from claimstar.schemas.star import (
    DEAD_LETTERS,
    DIM_MEMBER,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    DIMENSIONS,
    FACT_CLAIM,
    FACT_CLAIM_LINE,
)
from tests.rows import (
    claim,
    line,
    member,
    network_row,
    minimal_source,
    plan_row,
    provider,
)
from tests.support import (
    assert_same_rows,
    settings,
    make_source,
    run_reference_sql,
    texts,
    to_tuples,
    write_source,
)

VALIDITY_COLUMNS = ("effective_start", "effective_end", "is_current")


@pytest.fixture
def load(spark, store):
    """Return a function that loads a table and its upstream dependencies as of a given day in July 2026."""

    def run_load(day, table, **source_rows):
        source = make_source(spark, **minimal_source(**source_rows))
        return load_warehouse(
            spark, source, store.root, datetime(2026, 7, day), [table]
        )

    return run_load


def test_member_scd2_creates_versions_only_for_tracked_column_changes(load, store):
    plans = [plan_row(1, "new plan"), plan_row(2, "moved"), plan_row(3, "renamed")]
    member_ids = ["new plan", "moved", "renamed", "deleted"]
    load(
        6,
        DIM_MEMBER,
        members=[member(member_id) for member_id in member_ids],
        member_plan_history=plans,
    )
    initial_keys = set(to_tuples(store.read(DIM_MEMBER), "member_key", "member_id"))
    load(
        7,
        DIM_MEMBER,
        members=[
            member("new plan"),
            member("moved", state=None),
            member("renamed", last_name="Cy"),
        ],
        member_plan_history=[*plans, plan_row(4, "new plan", "B", "2026-03-01")],
    )
    assert texts(
        store.read(DIM_MEMBER).where("member_key > 0"),
        "member_id",
        "last_name",
        *VALIDITY_COLUMNS
    ) == [
        ("deleted", "Bo", "2025-01-01", "9999-12-31", True),
        ("moved", "Bo", "2025-01-01", "2024-12-31", False),
        ("moved", "Bo", "2025-01-01", "9999-12-31", True),
        ("new plan", "Bo", "2025-01-01", "2026-02-28", False),
        ("new plan", "Bo", "2026-03-01", "9999-12-31", True),
        ("renamed", "Bo", "2025-01-01", "9999-12-31", True),
    ]
    assert initial_keys < set(
        to_tuples(store.read(DIM_MEMBER), "member_key", "member_id")
    )


def test_provider_without_history_defaults_to_out_of_network_from_run_date(load, store):
    load(6, DIM_PROVIDER, provider_network_history=[])
    load(
        9,
        DIM_PROVIDER,
        provider_network_history=[],
        providers=[provider(specialty="Skin")],
    )
    assert texts(
        store.read(DIM_PROVIDER).where("provider_key > 0"),
        "network_status",
        *VALIDITY_COLUMNS
    ) == [
        ("Out-of-Network", "2026-07-06", "2026-07-08", False),
        ("Out-of-Network", "2026-07-09", "9999-12-31", True),
    ]


def test_provider_scd2_writes_versions_only_for_changed_providers(load, store):
    updated_providers = [provider(specialty="Skin"), provider("P2")]
    runs = [
        (6, [provider(), provider("P2")]),
        (7, updated_providers),
        (8, updated_providers),
    ]
    assert [
        load(day, DIM_PROVIDER, providers=providers)[0].loaded
        for day, providers in runs
    ] == [3, 2, 0]
    assert len(store.snapshot().folders(DIM_PROVIDER)) == 2
    assert texts(
        store.read(DIM_PROVIDER).where("provider_id = 'P1'"),
        "specialty",
        *VALIDITY_COLUMNS
    ) == [
        ("Heart", "2025-01-01", "2024-12-31", False),
        ("Skin", "2025-01-01", "9999-12-31", True),
    ]


def test_sentinel_dates_do_not_extend_date_dimension(spark, tmp_path):
    claims = [
        claim(day, service_date=day)
        for day in ("2000-01-01", "2019-05-05", "2026-01-01", "9999-12-31")
    ]
    dim_date = jobs.dim_date_load(spark, write_source(tmp_path, claims=claims))
    assert texts(dim_date, "min(full_date)", "max(full_date)") == [
        ("2019-01-01", "2030-12-31")
    ]


def test_unknown_codes_are_distinguished_from_source_code_matching_placeholder(
    load, store
):
    load(
        6,
        FACT_CLAIM_LINE,
        procedure_codes=[
            {"procedure_code": "N/A", "description": "listed", "category": "odd jobs"}
        ],
        diagnosis_codes=[
            {"diagnosis_code": "N/A", "description": "listed", "chapter": "last"}
        ],
        claims=[claim()],
        claim_lines=[
            line("C1", n, procedure_code=code, diagnosis_code=code)
            for n, code in enumerate(["N/A", None, "?"])
        ],
    )
    warehouse = store.snapshot()
    line_details = texts(
        drill_through(warehouse), "line_number", "procedure_category", "icd_chapter"
    )
    assert line_details == [
        (0, "odd jobs", "last"),
        (1, "N/A", "N/A"),
        (2, "N/A", "N/A"),
    ]
    # Reports that join on the surrogate key attribute all three lines to the N/A placeholder row.
    assert texts(
        diagnosis_category_spend(warehouse, date(2026, 7, 6)),
        "icd_chapter",
        "total_paid",
    ) == [("last", "300.00")]
    assert texts(checks.orphan_procedure_codes(warehouse)) == [(3, 0, 3)]


def test_rejected_batch_keeps_high_water_mark_and_replay_updates_error_type(
    spark, load, store
):
    source_rows = {
        "member_plan_history": [
            plan_row(effective_date="2024-01-01"),
            plan_row(2, plan_id="B"),
        ],
        "claims": [claim(service_date="2024-06-01")],
    }
    load(6, FACT_CLAIM, **source_rows)
    assert store.snapshot().high_water_mark(FACT_CLAIM) == date(1970, 1, 1)
    assert texts(
        load_audits.dlq_backlog(store.snapshot()), "first_error", "latest_outcome"
    ) == [("MISSING_MEMBER",) * 2]
    source = make_source(spark, **minimal_source(**source_rows))
    with store.transaction() as tx:
        history.backfill_dimensions(tx, source)
        replay.replay_headers(tx, source)
    assert texts(
        load_audits.get_unresolved_dead_letters(store.snapshot()), "error_type"
    ) == [("MISSING_PROVIDER",)]


def test_duplicate_source_member_fails_load(load, store):
    with pytest.raises(ConstraintViolation, match="single_current"):
        load(6, DIM_MEMBER, members=[member(), member(state="QB")])
    assert store.read(DIM_MEMBER).isEmpty()


def test_dimension_load_is_idempotent(spark, store, odd_dir):
    snapshots = []
    for day in (6, 7):
        load_warehouse(spark, odd_dir, store.root, datetime(2026, 7, day), DIMENSIONS)
        snapshots.append([texts(store.read(table)) for table in DIMENSIONS])
    assert snapshots[0] == snapshots[1]


def test_code_matching_placeholder_overwrites_placeholder_row(spark, load, store):
    init_warehouse(spark, store.root)
    assert texts(store.read(DIM_PROCEDURE)) == [
        (-1, "N/A", "Not Applicable", "N/A", True)
    ]
    load(
        6,
        DIM_PROCEDURE,
        procedure_codes=[{"procedure_code": "N/A", "description": "listed"}],
    )
    assert texts(store.read(DIM_PROCEDURE)) == [(-1, "N/A", "listed", None, True)]


def test_load_rejects_run_date_before_previous_run(load):
    load(7, DIM_PROCEDURE)
    with pytest.raises(ValueError, match="cannot be loaded as of"):
        load(6, DIM_PROCEDURE)


def test_incremental_load_reads_past_high_water_mark_and_fails_on_duplicate_claim(
    load, store
):
    assert load(6, FACT_CLAIM, claims=[claim()])[-1] == LoadMetrics(
        "fact_claim", 1, 0, date(1970, 1, 1)
    )
    plans = [plan_row(), plan_row(2, plan_id="B", effective_date="2026-03-01")]
    new_claims = [
        claim("on the mark", processed_date="2026-07-06"),
        claim("old plan", processed_date="2026-07-07", service_date="2026-02-28"),
        claim("new plan", processed_date="2026-07-07", service_date="2026-03-01"),
    ]
    metrics = load(
        7, FACT_CLAIM, claims=[claim(), *new_claims], member_plan_history=plans
    )
    assert metrics[-1] == LoadMetrics("fact_claim", 2, 0, date(2026, 7, 6))
    facts = store.read(FACT_CLAIM).join(store.read(DIM_MEMBER), "member_key")
    assert texts(facts, "claim_id", "plan_id") == [
        ("C1", "A"),
        ("new plan", "B"),
        ("old plan", "A"),
    ]

    reprocessed = [
        claim(processed_date="2026-07-08"),
        claim("bad", member_id="?", processed_date="2026-07-08"),
    ]
    with pytest.raises(ConstraintViolation, match="claim_id breaks unique"):
        load(8, FACT_CLAIM, claims=reprocessed, member_plan_history=plans)
    assert (store.read(FACT_CLAIM).count(), store.read(DEAD_LETTERS).count()) == (3, 0)


def test_load_resumes_from_failed_claim_line_step(load, store):
    claims = [
        claim(processed_date="2026-08-01"),
        claim("early", service_date="2024-12-31"),
    ]
    lines = [
        line(procedure_code=None, units=None, member_amount=None),
        line("early", units=None),
        line("no header"),
    ]
    with pytest.raises(ConstraintViolation, match="paid_amount"):
        load(
            6,
            FACT_CLAIM_LINE,
            claims=claims,
            claim_lines=[*lines, line(line_number=2, paid_amount=None)],
        )
    headers = texts(store.read(FACT_CLAIM))
    assert (
        len(headers),
        store.read(FACT_CLAIM_LINE).count(),
        store.read(DEAD_LETTERS).count(),
    ) == (1, 0, 1)

    metrics = load(6, FACT_CLAIM_LINE, claims=claims, claim_lines=lines)
    assert metrics == [LoadMetrics("fact_claim_line", 1, 1, date(1970, 1, 1))]
    assert load(6, FACT_CLAIM_LINE, claims=claims, claim_lines=lines) == []
    assert texts(store.read(FACT_CLAIM)) == headers
    assert texts(
        store.read(FACT_CLAIM_LINE), "procedure_key", "units", "member_amount"
    ) == [(-1, "1.00", "0.00")]

    dead_letters = to_tuples(store.read(DEAD_LETTERS), "error_type", "source_payload")
    payloads = {error_type: json.loads(payload) for error_type, payload in dead_letters}
    assert payloads["MISSING_MEMBER"] == {
        "claim_id": "early",
        "date_key": 20241231,
        "member_key": None,
        "provider_key": None,
        "service_date": "2024-12-31",
        "processed_date": "2026-02-01",
        "claim_type": "Professional",
        "claim_status": "Paid",
        "denial_reason": None,
        "total_billed": 200,
        "total_allowed": 120,
        "total_paid": 100,
        "member_liability": 20,
        "line_count": 1,
        "error_type": "MISSING_MEMBER",
    }
    assert (
        min(
            payloads["MISSING_CLAIM"].pop(key)
            for key in ("procedure_key", "diagnosis_key")
        )
        > 0
    )
    assert payloads["MISSING_CLAIM"] == {
        "claim_key": None,
        "claim_id": "early",
        "claim_line_number": 1,
        "date_key": 20260115,
        "service_date": "2026-01-15",
        "place_of_service": None,
        "units": None,
        "billed_amount": 200,
        "allowed_amount": 120,
        "paid_amount": 100,
        "member_amount": 20,
        "error_type": "MISSING_CLAIM",
    }


def test_existing_lines_are_skipped_when_claim_is_reprocessed(load, store):
    load(6, FACT_CLAIM_LINE, claims=[claim()], claim_lines=[line()])
    load(9, FACT_CLAIM, claims=[claim("C2", processed_date="2026-07-09")])
    claims = [
        claim(processed_date="2026-07-08"),
        claim("C2", processed_date="2026-07-09"),
    ]
    metrics = load(
        9,
        FACT_CLAIM_LINE,
        claims=claims,
        claim_lines=[line(), line(line_number=2), line("C2")],
    )
    assert metrics[-1] == LoadMetrics("fact_claim_line", 2, 0, date(2026, 7, 6))
    assert texts(
        store.read(FACT_CLAIM_LINE),
        "claim_id",
        "claim_line_number",
        "day(etl_loaded_at)",
    ) == [
        ("C1", 1, 6),
        ("C1", 2, 9),
        ("C2", 1, 9),
    ]


@pytest.mark.parametrize(
    ("job", "open_columns"),
    [(jobs.dead_letter_claims, []), (jobs.dead_letter_lines, ["error_detail"])],
    ids=["claims", "lines"],
)
def test_each_rejected_row_has_one_dead_letter_with_matching_payload(
    spark, odd_dir, job, open_columns
):
    dead_letters = job(spark, odd_dir).toArrow()
    assert_same_rows(
        dead_letters,
        run_reference_sql(odd_dir, job.__name__),
        ["dlq_id", "source_payload", *open_columns],
    )
    assert (
        len({dlq_id for dlq_id in dead_letters["dlq_id"].to_pylist() if dlq_id > 0})
        == dead_letters.num_rows
    )
    for claim_id, error_type, payload in to_tuples(
        dead_letters, "claim_id", "error_type", "source_payload"
    ):
        assert {"claim_id": claim_id, "error_type": error_type}.items() <= json.loads(
            payload
        ).items()


def test_replay_is_idempotent_and_preserves_keys_high_water_mark_and_unresolved_dead_letters(
    spark, load, store
):
    source_rows = {
        "provider_network_history": [
            network_row(),
            network_row(2, "P1", "Out-of-Network", "2026-01-10"),
        ],
        "claims": [
            claim(),
            claim("older", service_date="2025-06-01"),
            claim("lost", member_id="?"),
        ],
        "claim_lines": [
            line("older"),
            line("older", 2, service_date="2099-12-31"),
            line("lost"),
        ],
    }
    load(6, FACT_CLAIM_LINE, **source_rows)
    source = make_source(spark, **minimal_source(**source_rows))
    facts_before = set(to_tuples(store.read(FACT_CLAIM)))
    dlq_before = set(to_tuples(store.read(DEAD_LETTERS)))
    snapshots = []
    for _ in range(2):
        with store.transaction() as tx:
            history.backfill_dimensions(tx, source)
            replay.replay_headers(tx, source)
            replay.replay_lines(tx, source)
        snapshots.append(store.snapshot())

    assert snapshots[0] == snapshots[1]
    assert facts_before < set(to_tuples(store.read(FACT_CLAIM)))
    facts = store.read(FACT_CLAIM).join(store.read(DIM_PROVIDER), "provider_key")
    assert texts(facts, "claim_id", "network_status") == [
        ("C1", "Out-of-Network"),
        ("older", "In-Network"),
    ]
    assert texts(store.read(FACT_CLAIM_LINE), "claim_id", "claim_line_number") == [
        ("older", 1)
    ]
    dlq = store.read(DEAD_LETTERS)
    assert set(to_tuples(dlq)) < dlq_before
    assert texts(dlq.select("claim_id", replay.dead_letter_line_number())) == [
        ("lost", 1),
        ("lost", None),
        ("older", 2),
    ]
    assert store.snapshot().high_water_mark(FACT_CLAIM) == date(2026, 7, 6)
    with pytest.raises(ValueError, match="facts point to"), store.transaction() as tx:
        history.rebuild_dim_member(tx, source)


def test_clustering_preserves_rows_and_range_partitions_files(spark, store, odd_dir):
    load_warehouse(spark, odd_dir, store.root, datetime(2026, 7, 6))
    snapshot_before = store.snapshot()
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), store.transaction() as tx:
        cluster_facts(tx)

    for fact, columns in CLUSTERING_COLUMNS.items():
        assert texts(store.read(fact)) == texts(snapshot_before.read(fact))
        paths = [Path(urlparse(uri).path) for uri in store.read(fact).inputFiles()]
        partition_files = sorted(
            path for path in paths if path.parent.name == "service_year=2026"
        )
        assert (
            len({path.parent for path in partition_files}) == 1 < len(partition_files)
        )
        sort_keys = [
            row
            for path in partition_files
            for row in to_tuples(pq.ParquetFile(path).read(), *columns)
        ]
        assert sort_keys == sorted(sort_keys)
        assert {date_key // 10000 for _, date_key in sort_keys} == {2026}
