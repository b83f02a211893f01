"""Tables synchronized from the source: a full copy, a member directory and a claim line key mapping."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimstar.operators.incremental import skip_loaded
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.operators.scd import classify_changes
from claimstar.runtime.execution import run_in_parallel
from claimstar.schemas.source import MEMBERS, SOURCE_TABLES
from claimstar.schemas.table import Table
from claimstar.sources.source import Source
from claimstar.sources.store import Transaction

# Copies mirror the source as is, including orphaned foreign keys, so they declare no key constraints.
SOURCE_COPIES = {table: Table(table.name, table.ddl) for table in SOURCE_TABLES}

MEMBER_DIRECTORY = Table(
    "member_directory",
    """member_id string NOT NULL, first_name string, last_name string, date_of_birth date,
    gender string, state string, zip_code string, enrollment_date date NOT NULL""",
    unique=MEMBERS.unique,
    merge_key=("member_id",),
)

LINE_KEYS = Table(
    "claim_line_keys",
    "claim_id string NOT NULL, line_number smallint NOT NULL, batch int NOT NULL, claim_line_key bigint NOT NULL",
    unique=(("claim_line_key",),),
)


def copy_source(
    tx: Transaction, source: Source, tables: Iterable[Table] = SOURCE_TABLES
) -> None:
    """Validate that all tables have their declared columns, then overwrite the stored copy of each."""
    tables = list(tables)
    source.verify(tables)
    run_in_parallel(
        tx.spark,
        [
            partial(tx.replace, SOURCE_COPIES[table], source.read(table))
            for table in tables
        ],
    )


def upsert_members(tx: Transaction, members: DataFrame) -> DataFrame:
    """Upsert members into the directory (Type 1), writing only new or changed rows.

    Returns each input ``member_id`` with the ``action`` taken.
    """
    attributes = [
        column for column in MEMBER_DIRECTORY.columns if column != "member_id"
    ]
    changes = classify_changes(
        tx.read(MEMBER_DIRECTORY), members, "member_id", attributes
    )
    tx.upsert(MEMBER_DIRECTORY, changes.where("action <> 'unchanged'"))
    return changes.select("member_id", "action")


def assign_line_keys(tx: Transaction, lines: DataFrame, batch: int) -> int:
    """Assign each new claim line a surrogate key above all previous keys, and return the number assigned."""
    natural_key = ["claim_id", "line_number"]
    new_lines = skip_loaded(lines.select(*natural_key), tx.read(LINE_KEYS), natural_key)
    keyed_lines = assign_surrogate_keys(
        new_lines, "claim_line_key", natural_key, tx.last_key(LINE_KEYS)
    )
    return tx.append(LINE_KEYS, keyed_lines.withColumn("batch", lit(batch)))
