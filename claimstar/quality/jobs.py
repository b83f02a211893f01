"""Check and audit jobs over a source directory. Jobs that need a warehouse first load it into scratch storage."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from claimstar.defaults import AS_OF, LOAD_TIME
from claimstar.operators.combine import union_all
from claimstar.operators.statistics import compute_column_statistics, count_table_rows
from claimstar.plans import history, replay
from claimstar.plans.load import load_warehouse, get_scratch_warehouse
from claimstar.quality import checks, load_audits, source_audits
from claimstar.schemas.source import CLAIM_LINES, CLAIMS, MEMBERS, SOURCE_TABLES
from claimstar.schemas.star import DEAD_LETTERS, FACT_CLAIM, FACT_CLAIM_LINE
from claimstar.sources.source import Source
from claimstar.sources.store import TableStore


def quality_report(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the seven data quality checks on the loaded warehouse with a 99 percent pass rate threshold."""
    return checks.quality_report(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM_LINE)
    )


def dlq_summary(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count dead letters by error type for claims updated in the last seven days."""
    dead_letters = get_scratch_warehouse(
        spark, source_dir, as_of, FACT_CLAIM_LINE
    ).read(DEAD_LETTERS)
    timestamped = load_audits.with_source_timestamps(
        dead_letters, Source(spark, source_dir).claims, datetime.combine(as_of, time())
    )
    return load_audits.dlq_summary(timestamped, as_of)


def dlq_backlog_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, replay dead letters, and report recovered and unresolved records by error type."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "warehouse")
    load_warehouse(spark, source, store.root, LOAD_TIME, [FACT_CLAIM_LINE])
    with store.transaction() as tx:
        history.backfill_dimensions(tx, source)
        replay.replay_headers(tx, source)
        replay.replay_lines(tx, source)
    return load_audits.dlq_backlog(store.snapshot())


def paid_over_allowed_claims(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the loaded claims that were overpaid, for recovery."""
    return load_audits.overpaid_claims(
        get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM)
    )


def load_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile source claim counts and paid amounts by service month as loaded, rejected or skipped."""
    warehouse = get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM)
    return load_audits.load_reconciliation(warehouse, Source(spark, source_dir).claims)


def high_water_mark_audit(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the claims in the feed that the next incremental load would miss or fail on."""
    warehouse = get_scratch_warehouse(spark, source_dir, as_of, FACT_CLAIM)
    return load_audits.high_water_mark_audit(
        warehouse, Source(spark, source_dir).claim_feed, mark=as_of
    )


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows of each source table, after checking that it has its declared columns."""
    source = Source(spark, source_dir)
    source.verify()
    return count_table_rows({table.name: source.read(table) for table in SOURCE_TABLES})


def table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute and store column statistics for the member, claim and claim line source tables."""
    source = Source(spark, source_dir)
    store = TableStore.in_scratch(spark, "statistics")
    statistics = union_all(
        compute_column_statistics(source.read(table)).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in (MEMBERS, CLAIMS, CLAIM_LINES)
    )
    store.replace(source_audits.TABLE_STATS, statistics)
    return store.read(source_audits.TABLE_STATS)


def source_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source rows that violate a foreign key or a warehouse constraint, before loading."""
    return source_audits.constraint_audit(Source(spark, source_dir))


def orphan_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the procedure and diagnosis codes that would load as not applicable, with their paid amounts."""
    return source_audits.orphan_codes(Source(spark, source_dir))


def history_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the members and providers whose effective-dated history is inconsistent."""
    return source_audits.history_integrity(Source(spark, source_dir))


def provider_anachronistic_claims(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each provider's claims dated before its dimension version starts."""
    return source_audits.claims_before_provider_version(
        Source(spark, source_dir), as_of
    )


def header_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the claims whose header does not equal the roll-up of its lines."""
    source = Source(spark, source_dir)
    return source_audits.header_line_mismatches(source.claims, source.claim_lines)


def duplicate_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find claims resubmitted under a new ID and flag duplicate payments."""
    return source_audits.duplicate_claims(Source(spark, source_dir).claims)
