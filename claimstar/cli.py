"""Command-line interface: run ``python -m claimstar <command>``, or pass the same arguments to ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from claimstar.catalog import JOBS
from claimstar.plans import history, replay, upkeep
from claimstar.plans.layout import cluster_facts
from claimstar.plans.load import init_warehouse, load_warehouse
from claimstar.plans.run import CALENDAR_RANGE
from claimstar.quality import load_audits
from claimstar.reports import summaries
from claimstar.reports.nightly import REPORTS, run_nightly
from claimstar.runtime.session import build_session
from claimstar.schemas.source import CLAIMS
from claimstar.schemas.star import REPLAY_OUTCOMES, STAR_TABLES
from claimstar.sources.source import Source
from claimstar.sources.store import Snapshot, TableStore
from claimstar.streaming.claims import load_claims
from claimstar.streaming.sink import read_parquet_stream

STORED_TABLES = (*STAR_TABLES, REPLAY_OUTCOMES, *summaries.SUMMARY_TABLES)

PRINTED_REPORTS = REPORTS | {
    "dlq_summary": lambda warehouse, as_of: load_audits.dlq_summary(
        load_audits.get_unresolved_dead_letters(warehouse), as_of
    ),
    "dlq_backlog": lambda warehouse, _: load_audits.dlq_backlog(warehouse),
}

OPTIONS = {
    "source": {"required": True, "help": "folder of the source tables"},
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "output": {"required": True, "help": "folder for the warehouse and the reports"},
    "inbox": {"required": True, "help": "folder in which claim files arrive"},
    "load-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "repeat it to resume a run",
    },
    "as-of": {"required": True, "type": date.fromisoformat, "help": "the report date"},
    "calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "default": CALENDAR_RANGE,
        "metavar": ("FIRST", "LAST"),
    },
    "name": {"required": True, "choices": list(PRINTED_REPORTS)},
    "report": {"required": True, "choices": list(summaries.SUMMARY_REPORTS)},
    "save-to": {
        "help": "write the result as Parquet to this new folder instead of printing it"
    },
    "statement": {"required": True, "help": "a Spark SQL query"},
    "rows": {"type": int, "default": 100, "help": "how many rows to print"},
    "every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "batch-bytes": {"type": int, "help": "the most input to take in one batch"},
}


def _get_published_snapshot(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    warehouse = TableStore(spark, args.warehouse).snapshot()
    if not warehouse.version:
        raise SystemExit(f"there is no warehouse in {args.warehouse}")
    return warehouse


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an empty warehouse."""
    init_warehouse(spark, args.warehouse)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load or update the warehouse."""
    calendar = tuple(args.calendar)
    load_warehouse(
        spark,
        args.source,
        args.warehouse,
        args.load_time,
        calendar=calendar,
        on_published=print,
    )


def nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the warehouse and publish all reports."""
    for name, output in run_nightly(
        spark, args.source, args.output, args.as_of
    ).items():
        print(f"{name}: {output.count()} rows")


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one report."""
    PRINTED_REPORTS[args.name](_get_published_snapshot(spark, args), args.as_of).show(
        args.rows, truncate=False
    )


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one report from the stored summaries. The monthly trend reads its open month from the fact tables."""
    warehouse = _get_published_snapshot(spark, args)
    if not warehouse.holds(summaries.MONTHLY_SUMMARY):
        raise SystemExit(f"{args.warehouse} has no summaries yet; run 'refresh' first")
    summaries.SUMMARY_REPORTS[args.report](warehouse, args.as_of).show(
        args.rows, truncate=False
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the result of a query on the warehouse's tables."""
    _get_published_snapshot(spark, args).create_views(STORED_TABLES)
    spark.sql(args.statement).show(args.rows, truncate=False)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the stored summaries."""
    summaries.refresh_summaries(
        TableStore(spark, _get_published_snapshot(spark, args).root), args.as_of
    )


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the full dimension history and replay the dead-letter queue."""
    source = Source(spark, args.source)
    source.verify()
    with TableStore(
        spark, _get_published_snapshot(spark, args).root
    ).transaction() as tx:
        history.backfill_dimensions(tx, source)
        replay_results = {
            "headers": replay.replay_headers(tx, source),
            "lines": replay.replay_lines(tx, source),
        }
    for name, df in replay_results.items():
        print(
            f"{name}: {df.where('error_type IS NULL').count()} of {df.count()} recovered"
        )


def rekey(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the dimension keys of claims whose member or provider version was expired by a backdated change."""
    with TableStore(
        spark, _get_published_snapshot(spark, args).root
    ).transaction() as tx:
        rekeyed_count = upkeep.rekey_claims(tx)
    print(f"{rekeyed_count} claims repointed")


def cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster the fact tables to improve data skipping."""
    with TableStore(
        spark, _get_published_snapshot(spark, args).root
    ).transaction() as tx:
        cluster_facts(tx)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream claim headers from a landing folder into the warehouse."""
    warehouse = TableStore(spark, _get_published_snapshot(spark, args).root)
    writer = load_claims(
        read_parquet_stream(spark, CLAIMS, args.inbox, args.batch_bytes),
        warehouse,
        datetime.now,
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the current tables do not use."""
    warehouse = TableStore(spark, _get_published_snapshot(spark, args).root)
    for table in STORED_TABLES:
        for folder in warehouse.unused_folders(table):
            print(folder)


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a single job on a source folder; 'job --help' lists the available jobs."""
    result = JOBS[args.job_name](spark, args.source)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.rows, truncate=False)


COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], list[str]] = {
    init: ["warehouse"],
    load: ["source", "warehouse", "load-time", "calendar"],
    nightly: ["source", "output", "as-of"],
    report: ["warehouse", "name", "as-of", "rows"],
    serve: ["warehouse", "report", "as-of", "rows"],
    sql: ["warehouse", "statement", "rows"],
    refresh: ["warehouse", "as-of"],
    recover: ["source", "warehouse"],
    rekey: ["warehouse"],
    cluster: ["warehouse"],
    stream: ["inbox", "warehouse", "every", "batch-bytes"],
    unused: ["warehouse"],
    job: [],
}


def _add_command(
    subparsers, name: str, summary: str, options: Sequence[str]
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=summary, description=summary)
    for option in options:
        parser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimstar", description="A claims warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        _add_command(
            subparsers, command.__name__, command.__doc__, options
        ).set_defaults(command=command)
    job_subparsers = subparsers.choices["job"].add_subparsers(
        required=True, dest="job_name", metavar="name"
    )
    for name, function in JOBS.items():
        _add_command(
            job_subparsers,
            name,
            function.__doc__.splitlines()[0],
            ["source", "save-to", "rows"],
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimstar").setLevel(logging.INFO)
    args.command(build_session(), args)
