import pyarrow.parquet as pq
import pytest

from claimstar.catalog import JOBS
from claimstar.cli import main
from claimstar.schemas.source import CLAIMS
from tests.rows import claim, line, minimal_source, plan_row
from tests.support import make_arrow_table, write_source


@pytest.fixture
def run(spark, capsys):
    def run_command(name, /, **options):
        main(
            [
                name,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_warehouse_load_report_recover_and_query_end_to_end(run, tmp_path):
    rows = minimal_source(
        member_plan_history=[
            plan_row(),
            plan_row(2, plan_id="B", effective_date="2026-01-01"),
        ],
        claims=[claim(), claim("older", service_date="2025-06-01")],
        claim_lines=[line(), line("older")],
    )
    source = write_source(tmp_path / "source", **rows)
    warehouse = tmp_path / "out" / "warehouse"
    run("init", warehouse=warehouse)
    load_output = run(
        "load", source=source, warehouse=warehouse, load_time="2026-07-06"
    )
    assert "fact_claim: 1 rows written, 1 rejected, mark 1970-01-01" in load_output

    nightly_outputs = [
        run("nightly", source=source, output=tmp_path / "out", as_of="2026-07-06")
        for _ in range(2)
    ]
    assert nightly_outputs[0] == nightly_outputs[1]
    assert "top_providers_yoy: 1 rows" in nightly_outputs[0]
    assert "denials_by_specialty: 0 rows" in nightly_outputs[0]
    assert "|2026-01 " in run(
        "serve",
        warehouse=warehouse,
        report="monthly_volume_moving_avg",
        as_of="2026-07-06",
    )
    assert run("rekey", warehouse=warehouse) == "0 claims repointed\n"

    assert "MISSING_MEMBER" in run(
        "report", warehouse=warehouse, name="dlq_summary", as_of="2026-07-06"
    )
    assert (
        run("recover", source=source, warehouse=warehouse)
        == "headers: 1 of 1 recovered\nlines: 1 of 1 recovered\n"
    )
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(CLAIMS.ddl, [claim("streamed")]),
        tmp_path / "inbox" / "1.parquet",
    )
    run("stream", inbox=tmp_path / "inbox", warehouse=warehouse)
    run("cluster", warehouse=warehouse)
    run("refresh", warehouse=warehouse, as_of="2026-07-06")

    statement = "SELECT sum(paid_amount) AS paid FROM mv_monthly_claims_summary"
    assert "|300.00|" in run("sql", warehouse=warehouse, statement=statement)
    assert "Oak" in run(
        "report", warehouse=warehouse, name="top_providers_yoy", as_of="2026-07-06"
    )
    assert "|2026-01 " in run(
        "serve",
        warehouse=warehouse,
        report="monthly_volume_moving_avg",
        as_of="2026-07-06",
    )
    assert (
        run(
            "report", warehouse=warehouse, name="dlq_backlog", as_of="2026-07-06"
        ).count("LOADED")
        == 2
    )
    assert run("unused", warehouse=warehouse).count("/fact_claim/") == 3


def test_job_command_lists_jobs_and_prints_or_saves_results(
    spark, capsys, odd_dir, tmp_path
):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    main(["job", "source_row_counts", "--source", odd_dir])
    assert "|claim_lines" in capsys.readouterr().out
    main(
        [
            "job",
            "source_row_counts",
            "--source",
            odd_dir,
            "--save-to",
            str(tmp_path / "counts"),
        ]
    )
    assert pq.read_table(tmp_path / "counts").num_rows == 9


def test_missing_warehouse_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("report", warehouse=tmp_path, name="quality_report", as_of="2026-07-06")
