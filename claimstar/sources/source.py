"""Read an extract of the claims system, stored as a folder of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimstar.runtime.execution import run_in_parallel
from claimstar.runtime.files import HadoopFolder
from claimstar.schemas.source import READABLE_TABLES, SOURCE_TABLES
from claimstar.schemas.table import Table


class SchemaMismatchError(ValueError):
    """A source table is missing a declared column or stores it with a different type."""


def read_source_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}.parquet")


class Source:
    """Expose the source tables as attributes, such as ``source.claims``.

    Tables are read from ``folder`` unless overridden by a DataFrame passed under the table's name,
    so anything Spark can read (a catalog table, a JDBC query) can be used in place of a file.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown_tables := tables.keys() - READABLE_TABLES.keys():
            raise ValueError(f"not source tables: {sorted(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._given = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name not in READABLE_TABLES:
            raise AttributeError(name)
        return self.read(READABLE_TABLES[name])

    def read(self, table: Table) -> DataFrame:
        if table.name in self._given:
            return self._given[table.name]
        if self.folder is None:
            raise LookupError(
                f"the source has neither a folder nor a DataFrame for {table.name}"
            )
        return read_source_table(self.spark, self.folder, table)

    def with_tables(self, **tables: DataFrame) -> Source:
        """Return a copy of this source with the given tables overridden."""
        return Source(self.spark, self.folder, **{**self._given, **tables})

    def verify(self, tables: Iterable[Table] = SOURCE_TABLES) -> None:
        """Validate schemas, raising on missing or mistyped columns that a typed read would mask as nulls."""
        run_in_parallel(self.spark, [partial(self._verify, table) for table in tables])

    def _verify(self, table: Table) -> None:
        if table.name in self._given or self.folder is None:
            actual_types = dict(self.read(table).dtypes)
        else:
            actual_types = dict(
                self.spark.read.parquet(f"{self.folder}/{table.name}.parquet").dtypes
            )
        expected_types = {
            column.name: column.dataType.simpleString() for column in table.schema
        }
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")


def compute_source_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a digest of the source tables' paths, sizes and modification times."""
    listing = HadoopFolder(spark, folder).describe(
        "{" + ",".join(table.name for table in SOURCE_TABLES) + "}.parquet"
    )
    return hashlib.sha256("\n".join(listing).encode()).hexdigest()[:32]


def build_prior_source(source: Source, snapshot_date: date) -> Source:
    """Return the source as of the end of ``snapshot_date``, the day its ``_prior`` tables were captured.

    Members, plans and codes come from those snapshots. Histories and claims are filtered by their own dates.
    """

    def read_prior_reference(table_name: str) -> DataFrame:
        return source.reference_prior.where(f"source_table = '{table_name}'")

    effective_filter = f"effective_date <= DATE '{snapshot_date}'"
    next_day = snapshot_date + timedelta(days=1)
    return source.with_tables(
        plan_types=read_prior_reference("plan_types").selectExpr(
            "code AS plan_id",
            "description AS plan_name",
            "category AS plan_type",
            "annual_deductible",
            "oop_max",
            "CAST(NULL AS timestamp_ntz) AS created_at",
        ),
        diagnosis_codes=read_prior_reference("diagnosis_codes").selectExpr(
            "code AS diagnosis_code", "description", "category AS chapter"
        ),
        procedure_codes=read_prior_reference("procedure_codes").selectExpr(
            "code AS procedure_code", "description", "category"
        ),
        members=source.members_prior,
        member_plan_history=source.member_plan_history.where(effective_filter),
        provider_network_history=source.provider_network_history.where(
            effective_filter
        ),
        claims=source.claims.where(f"processed_date <= DATE '{snapshot_date}'").where(
            f"updated_at IS NULL OR updated_at < TIMESTAMP_NTZ '{next_day}'"
        ),
    )
