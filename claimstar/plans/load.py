"""Warehouse load orchestration: one entry point for initial loads, incremental loads and restarts."""

import logging
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import SparkSession

from claimstar.plans import dimensions, facts
from claimstar.plans.run import CALENDAR_RANGE, LoadMetrics, LoadRun
from claimstar.runtime.execution import bounded_tasks, run_in_parallel
from claimstar.runtime.scratch import get_scratch_root
from claimstar.schemas import source as src
from claimstar.schemas import star
from claimstar.schemas.table import Table
from claimstar.sources.source import Source, compute_source_fingerprint
from claimstar.sources.store import Snapshot, TableStore, Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadStep:
    table: Table
    load: Callable[[Transaction, LoadRun], LoadMetrics]
    reads: Sequence[Table]


# Each stage depends on the previous stages. The steps within a stage are independent.
STAGES = (
    (
        LoadStep(star.DIM_DATE, dimensions.load_dim_date, []),
        LoadStep(star.DIM_PLAN, dimensions.load_dim_plan, [src.PLAN_TYPES]),
        LoadStep(
            star.DIM_DIAGNOSIS, dimensions.load_dim_diagnosis, [src.DIAGNOSIS_CODES]
        ),
        LoadStep(
            star.DIM_PROCEDURE, dimensions.load_dim_procedure, [src.PROCEDURE_CODES]
        ),
        LoadStep(
            star.DIM_MEMBER,
            dimensions.load_dim_member,
            [src.MEMBERS, src.MEMBER_PLAN_HISTORY, src.PLAN_TYPES],
        ),
        LoadStep(
            star.DIM_PROVIDER,
            dimensions.load_dim_provider,
            [src.PROVIDERS, src.PROVIDER_NETWORK_HISTORY],
        ),
    ),
    (LoadStep(star.FACT_CLAIM, facts.load_fact_claim, [src.CLAIMS]),),
    (
        LoadStep(
            star.FACT_CLAIM_LINE,
            facts.load_fact_claim_line,
            [src.CLAIMS, src.CLAIM_LINES],
        ),
    ),
)


def init_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Seed the not-applicable row of every dimension that has not been loaded yet."""
    with TableStore(spark, warehouse_dir).transaction() as tx:
        for table in star.DIMENSIONS:
            if table.not_applicable and not tx.holds(table):
                tx.replace(table, table.not_applicable_row(spark))


def load_warehouse(
    spark: SparkSession,
    source: str | Source,
    warehouse_dir: str,
    load_time: datetime,
    tables: Iterable[Table] = star.STAR_TABLES,
    calendar: tuple[date, date] = CALENDAR_RANGE,
    on_published: Callable[[LoadMetrics], None] = partial(log.info, "%s"),
) -> list[LoadMetrics]:
    """Load ``tables``, and the parent tables they reference, from a ``Source`` or source directory.

    All state is read from the warehouse, so an initial load is just a load into an empty directory.
    Each step commits its tables atomically with the run's ``load_time``. Rerunning with the same
    ``load_time`` therefore resumes an interrupted run: completed steps are skipped, and an
    incomplete step leaves no partial output.

    Returns the metrics of each step that ran. They are also passed to ``on_published`` as soon as
    the step is visible to readers; if the callback raises, the run stops before its next stage.
    """
    store = TableStore(spark, warehouse_dir)
    run = LoadRun(
        Source(spark, source) if isinstance(source, str) else source,
        load_time,
        calendar,
    )
    target_tables = _with_parents(tables)
    snapshot = store.snapshot()
    stages = [
        [
            step
            for step in steps
            if step.table in target_tables
            and _needs_load(snapshot, step.table, load_time)
        ]
        for steps in STAGES
    ]
    source_tables = {
        table for steps in stages for step in steps for table in step.reads
    }
    run.source.verify(source_tables)

    metrics = []
    with bounded_tasks(spark, map(run.source.read, source_tables)):
        for steps in stages:
            metrics += run_in_parallel(
                spark,
                [partial(_run_step, store, step, run, on_published) for step in steps],
            )
    return metrics


def _with_parents(tables: Iterable[Table]) -> set[Table]:
    return {
        required
        for table in tables
        for required in (table, *_with_parents(table.parents.values()))
    }


def _needs_load(warehouse: Snapshot, table: Table, load_time: datetime) -> bool:
    if table.name not in warehouse.progress:
        return True
    last_load_time = datetime.fromisoformat(warehouse.progress[table.name])
    if last_load_time > load_time:
        raise ValueError(
            f"{table.name} was loaded at {last_load_time}, so it cannot be loaded as of {load_time}"
        )
    return last_load_time < load_time


def _run_step(
    store: TableStore,
    step: LoadStep,
    run: LoadRun,
    on_published: Callable[[LoadMetrics], None],
) -> LoadMetrics:
    with store.transaction() as tx:
        metrics = step.load(tx, run)
        tx.progress[step.table.name] = run.load_time.isoformat()
    on_published(metrics)
    return metrics


_scratch_load_lock = threading.Lock()


def get_scratch_warehouse(
    spark: SparkSession, source_dir: str, as_of: date, *tables: Table
) -> Snapshot:
    """Return a snapshot of an initial load of ``tables`` from a source directory, for read-only jobs.

    The warehouse is cached in the application's scratch directory, keyed by date and source fingerprint,
    so reports on the same source share one load and a changed source is reloaded.
    """
    warehouse_dir = f"{get_scratch_root(spark)}/warehouse-{as_of}-{compute_source_fingerprint(spark, source_dir)}"
    with _scratch_load_lock:
        load_warehouse(
            spark, source_dir, warehouse_dir, datetime.combine(as_of, time()), tables
        )
    return TableStore(spark, warehouse_dir).snapshot()
