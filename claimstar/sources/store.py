"""Parquet table storage with atomic commits.

Every write goes to a new folder, ``<root>/<table>/_batch=<name>``, and is validated there. A versioned
manifest in ``<root>/_manifests`` then lists the folders that make up each table. Readers use the
latest manifest, so they never see a failed or in-progress write. Open snapshots stay readable
because this module never deletes or overwrites a file.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from claimstar.operators.constraints import (
    ConstraintViolation,
    enforce_keys,
    key_columns,
    build_row_violation_rules,
)
from claimstar.operators.incremental import INITIAL_WATERMARK, build_key_filter
from claimstar.runtime.files import HadoopFolder
from claimstar.runtime.scratch import new_scratch_path
from claimstar.schemas.table import Table

# Every batch adds read overhead, so a table is compacted once it has more than this many.
MAX_BATCHES = 32
# A lookup reads one Parquet page per key, so tables that are queried by key use small pages.
LOOKUP_PAGE_ROWS = 1024
# Even at its fastest level, Zstandard produces much smaller files than Snappy, especially for JSON.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


class ConcurrentWriteError(RuntimeError):
    """Another writer changed a table while a transaction on it was open."""


@dataclass
class Snapshot:
    """A view of the tables at one manifest version.

    ``progress`` holds metadata committed along with the data, such as the last surrogate key
    assigned or a stream's last batch ID. Writers use it to determine where to resume.
    """

    spark: SparkSession
    root: str
    version: int
    batches: dict[str, list[str]]
    progress: dict[str, str | int]
    _scans: dict[tuple, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def holds(self, table: Table) -> bool:
        """Return whether this snapshot contains any batches for ``table``."""
        return bool(self.batches.get(table.name))

    def folders(self, table: Table | str) -> list[str]:
        """Return the table's batch folders, oldest first."""
        name = table if isinstance(table, str) else table.name
        return [self._folder(name, batch) for batch in self.batches.get(name, [])]

    def _folder(self, name: str, batch: str) -> str:
        return f"{self.root}/{name}/_batch={batch}"

    def read(self, table: Table) -> DataFrame:
        """Return the table's rows, or an empty DataFrame if it has never been written."""
        return self._live_rows(table, self.folders(table))

    def matching(self, table: Table, batch: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose ``key`` occurs in ``batch``. ``key`` must be a subset of the merge key, if any."""
        if not self.holds(table):
            return table.empty(self.spark)
        return self._live_rows(table, self.folders(table), build_key_filter(batch, key))

    def _live_rows(
        self,
        table: Table,
        folders: list[str],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        df = row_filter(self._scan(table, folders))
        if table.merge_key and len(folders) > 1:
            # Batch names sort in write order. Read each key from its latest upsert, falling back to the first batch.
            upserts = row_filter(self._scan(table, folders[1:]))
            latest_batches = upserts.groupBy(*table.merge_key).agg(
                expr("max(_batch) AS _newest")
            )
            current = df.join(latest_batches, list(table.merge_key), "left").where(
                "_newest IS NULL OR _newest = _batch"
            )
            return current.selectExpr(*table.columns)
        return df.drop("_batch")

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read batch folders. Batches are immutable, so scans are memoized to avoid listing files again."""
        if (cache_key := (table, *folders)) not in self._scans:
            reader = self.spark.read.schema(f"{table.ddl}, _batch string")
            self._scans[cache_key] = reader.option(
                "basePath", f"{self.root}/{table.name}"
            ).parquet(*folders)
        return self._scans[cache_key]

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key ever written to the table, without scanning it."""
        return self.progress.get(f"last_key:{table.name}", 0)

    def high_water_mark(self, table: Table) -> date:
        """Return the table's latest load date, without scanning it."""
        return date.fromisoformat(
            self.progress.get(f"mark:{table.name}", INITIAL_WATERMARK.isoformat())
        )

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)


class Transaction(Snapshot):
    """A set of writes that are committed atomically. Reads see the transaction's own writes.

    Each write applies the table's types and defaults, enforces its constraints and returns the
    number of rows written. Different tables may be written from different threads.
    """

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table's contents with ``df``."""
        batch, row_count = self._write(table, df, position=0)
        self.batches[table.name] = [batch]
        return row_count

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` without modifying existing rows."""
        if table.merge_key:
            raise ValueError(f"{table.name} takes upserts, not appends")
        return self._add(
            table, df, stored=self.read(table) if self.holds(table) else None
        )

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Upsert ``df`` as a new batch that supersedes existing rows with the same merge key."""
        if not table.merge_key:
            raise ValueError(f"{table.name} declares no merge key")
        row_count = self._add(table, df)
        self.compact(table)
        return row_count

    def thin_out(
        self, table: Table, condition: Column, retain: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Prune rows matching ``condition`` to those that ``retain`` returns, rewriting only affected batches."""
        if table.merge_key:
            raise ValueError(
                f"{table.name} takes upserts, so its batches cannot be rewritten singly"
            )
        if not self.holds(table):
            return
        matching_batches = (
            self._scan(table, self.folders(table))
            .where(condition)
            .select("_batch")
            .distinct()
        )
        if affected_batches := sorted(batch for (batch,) in matching_batches.collect()):
            df = self._live_rows(
                table, [self._folder(table.name, batch) for batch in affected_batches]
            )
            retained = df.where(~condition.eqNullSafe(True)).unionByName(
                retain(df.where(condition))
            )
            unaffected_batches = [
                batch
                for batch in self.batches[table.name]
                if batch not in affected_batches
            ]
            rewritten_batch, _ = self._write(
                table, retained, position=len(unaffected_batches)
            )
            self.batches[table.name] = [*unaffected_batches, rewritten_batch]

    def compact(self, table: Table) -> None:
        """Compact a table with over ``MAX_BATCHES`` batches, skipping the first if it holds most of the rows."""
        folders = self.folders(table)
        if len(folders) <= MAX_BATCHES:
            return
        start_index = int(
            self._scan(table, folders[:1]).count()
            > self._scan(table, folders[1:]).count()
        )
        compacted_batch, _ = self._write(
            table, self._live_rows(table, folders[start_index:]), position=start_index
        )
        self.batches[table.name] = [
            *self.batches[table.name][:start_index],
            compacted_batch,
        ]

    def _add(self, table: Table, df: DataFrame, stored: DataFrame | None = None) -> int:
        existing_batches = self.batches.get(table.name, [])
        batch, row_count = self._write(table, df, len(existing_batches), stored)
        self.batches[table.name] = (
            [*existing_batches, batch] if row_count else existing_batches
        )
        return row_count

    def _write(
        self,
        table: Table,
        df: DataFrame,
        position: int,
        stored: DataFrame | None = None,
    ) -> tuple[str, int]:
        """Write a batch, checking row constraints during the write and key constraints on the written files."""
        batch = f"{position:06d}-{uuid.uuid4().hex}"
        folder = self._folder(table.name, batch)
        rules = build_row_violation_rules(table)
        keys = key_columns(table)
        count_exprs = ", ".join(
            ["count(*)", *(f"count_if({condition})" for condition in rules.values())]
        )
        df = table.conform(df)
        options = dict(_COMPRESSION_OPTIONS)
        if sort_columns := table.merge_key or table.lookup_key:
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
            options["parquet.page.row.count.limit"] = LOOKUP_PAGE_ROWS
        observation = Observation()
        observed = df.observe(
            observation,
            expr(f"array({count_exprs}) AS _counts"),
            expr(f"max(date({table.load_stamp or 'NULL'})) AS _last_day"),
            *(
                expr(f"array(min({column}), max({column})) AS {column}")
                for column in keys
            ),
        )
        observed.write.options(**options).partitionBy(*table.partition_by).parquet(
            folder
        )

        metrics = observation.get
        row_count, *violation_counts = metrics.pop("_counts")
        violations = [
            f"{column} breaks {rule} in {count} rows"
            for (column, rule), count in zip(rules, violation_counts, strict=True)
            if count
        ]
        if violations:
            raise ConstraintViolation(table, violations)
        if row_count and (keys or table.versions_of):
            enforce_keys(
                self._scan(table, [folder]).drop("_batch"),
                table,
                self.read,
                stored,
                metrics,
                row_count,
            )
        if row_count and table.load_stamp:
            self.progress[f"mark:{table.name}"] = max(
                self.high_water_mark(table), metrics["_last_day"]
            ).isoformat()
        if row_count and table.surrogate:
            self.progress[f"last_key:{table.name}"] = max(
                self.last_key(table), *metrics[table.key]
            )
        return batch, row_count


class TableStore:
    """A transactional table store under one root folder. Only one application may write at a time."""

    _publishing = threading.Lock()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = HadoopFolder(spark, f"{self.root}/_manifests")

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """Return a new, empty store in the application's scratch folder."""
        return cls(spark, new_scratch_path(spark, label))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, isolated from later writes."""
        latest_manifest = self._manifests.last_name("*.json")
        if latest_manifest is None:
            return Snapshot(self.spark, self.root, version=0, batches={}, progress={})
        return Snapshot(
            self.spark,
            self.root,
            **json.loads(self._manifests.read_text(latest_manifest)),
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits. Nothing is committed if it raises."""
        base = self.snapshot()
        tx = Transaction(
            self.spark, self.root, base.version, dict(base.batches), dict(base.progress)
        )
        yield tx
        self._publish(base, tx)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite one table in its own transaction."""
        with self.transaction() as tx:
            return tx.replace(table, df)

    def _publish(self, base: Snapshot, tx: Transaction) -> None:
        batch_updates = {
            name: value
            for name, value in tx.batches.items()
            if value != base.batches.get(name)
        }
        progress_updates = {
            name: value
            for name, value in tx.progress.items()
            if value != base.progress.get(name)
        }
        if not batch_updates and not progress_updates:
            return
        with self._publishing:
            latest = self.snapshot()
            if conflicts := [
                name
                for name in batch_updates
                if latest.batches.get(name) != base.batches.get(name)
            ]:
                raise ConcurrentWriteError(
                    f"changed by another writer: {', '.join(conflicts)}"
                )
            manifest = {
                "version": latest.version + 1,
                "batches": latest.batches | batch_updates,
                "progress": latest.progress | progress_updates,
            }
            self._manifests.create_text(
                f"{latest.version + 1:012d}.json", json.dumps(manifest, indent=1)
            )

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's superseded and orphaned batch folders, for a retention job to expire."""
        active_folders = set(self.snapshot().folders(table))
        table_path = f"{self.root}/{table.name}"
        all_folders = (
            f"{table_path}/{name}"
            for name in HadoopFolder(self.spark, table_path).names("_batch=*")
        )
        return [folder for folder in all_folders if folder not in active_folders]
