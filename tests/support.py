"""Test helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimstar.operators.calendar import build_dim_date
from claimstar.plans.run import CALENDAR_RANGE
from claimstar.schemas.source import READABLE_TABLES
from claimstar.schemas.star import DIM_DATE
from claimstar.schemas.table import Table
from claimstar.sources.source import Source
from claimstar.sqltext import load_sql


def make_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. Dates, timestamps and decimals may be strings."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE t ({ddl.replace('timestamp_ntz', 'timestamp').replace('NOT NULL', '')})"
        )
        schema = conn.sql("FROM t").to_arrow_table().schema

    def cast_value(value, data_type: pa.DataType):
        if isinstance(value, str) and pa.types.is_date(data_type):
            return date.fromisoformat(value)
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(value)
        return (
            Decimal(value)
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.table(
        {
            f.name: [cast_value(record.get(f.name), f.type) for record in records]
            for f in schema
        },
        schema,
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(ddl, rows), ddl.replace("NOT NULL", "")
    )


def write_source(output_dir: Path, **rows: list[dict]) -> str:
    """Write every source table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in READABLE_TABLES.items():
        pq.write_table(
            make_arrow_table(table.ddl, rows.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_source(spark: SparkSession, **rows: list[dict]) -> Source:
    """Build an in-memory source. Omitted tables are empty."""
    tables = {
        name: (
            make_df(spark, table.ddl, rows[name])
            if rows.get(name)
            else table.empty(spark)
        )
        for name, table in READABLE_TABLES.items()
    }
    return Source(spark, **tables)


class FakeWarehouse:
    """Test double for a warehouse snapshot. Rows only need the columns relevant to the test."""

    def __init__(self, spark: SparkSession, **rows: list[dict]):
        self.spark, self.rows = spark, rows

    def read(self, table: Table) -> DataFrame:
        if table is DIM_DATE:
            return build_dim_date(self.spark, *CALENDAR_RANGE)
        return make_df(self.spark, table.ddl, self.rows.get(table.name, []))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(source_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in READABLE_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def run_reference_sql(source_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in ``source_dir``."""
    return run_sql(source_dir, load_sql(name))


def to_tuples(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    """Return rows as tuples, preserving order and optionally selecting ``columns``."""
    if isinstance(table, DataFrame):
        table = (table.selectExpr(*columns) if columns else table).toArrow()
    elif columns:
        table = table.select(columns)
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def texts(df: DataFrame, *columns: str) -> list[tuple]:
    """Return sorted rows with dates and decimals as strings, for comparison with literals."""
    rows = [
        tuple(str(v) if isinstance(v, date | Decimal) else v for v in row)
        for row in to_tuples(df, *columns)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, extra_columns: Sequence[str] = ()
) -> None:
    """Assert that column names, types and rows match, ignoring row order and ``extra_columns`` in ``actual``."""
    projected = actual.drop_columns(list(extra_columns))
    if not extra_columns:
        assert projected.column_names == expected.column_names
    assert {f.name: f.type for f in projected.schema} == {
        f.name: f.type for f in expected.schema
    }
    actual_rows = Counter(to_tuples(projected))
    expected_rows = Counter(to_tuples(expected, *projected.column_names))
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``df`` is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def fill_missing_columns(table: Table, rows: DataFrame) -> DataFrame:
    """Add the ``table`` columns missing from ``rows``, using a fixed date for dates and timestamps, otherwise 1."""
    missing_fields = [field for field in table.schema if field.name not in rows.columns]
    temporal_columns = [
        field.name
        for field in missing_fields
        if field.dataType.typeName().startswith(("date", "time"))
    ]
    default_exprs = (
        f"'{'2026-01-01' if field.name in temporal_columns else 1}' AS {field.name}"
        for field in missing_fields
    )
    return table.conform(rows.selectExpr("*", *default_exprs))


def count_shuffle_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
