"""Table definitions: schema, constraints and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints. Parquet does not enforce these by itself.

    Attributes:
        name: Table name, also used as its folder name.
        ddl: Column definitions in Spark DDL; ``NOT NULL`` marks required columns.
        unique: Unique keys, each a tuple of columns. The first is the primary key.
        parents: Foreign keys, mapping each column to the parent table with a column of the same name.
        max_lengths: Maximum length of each string column, in characters.
        defaults: SQL literals used for missing columns and null values.
        versions_of: For an SCD Type 2 dimension, the natural key that has at most one current row.
        not_applicable: For a dimension, the SQL literals of the placeholder row for unknown values.
        partition_by: Partition columns. They must come last in ``ddl``.
        merge_key: Columns on which an upsert matches and replaces existing rows.
        lookup_key: Lookup columns for a table without a merge key. Files are sorted by whichever key is set.
        load_stamp: Load timestamp column. Its latest date is the table's high-water mark.
    """

    name: str
    ddl: str
    unique: tuple[tuple[str, ...], ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    versions_of: str | None = None
    not_applicable: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    merge_key: tuple[str, ...] = ()
    lookup_key: tuple[str, ...] = ()
    load_stamp: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition with the columns of ``df`` and no constraints."""
        return cls(name, ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes))

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    @property
    def key(self) -> str:
        """The primary key column. Only valid for a single-column primary key."""
        (column,) = self.unique[0]
        return column

    @property
    def surrogate(self) -> bool:
        """Whether the primary key is a single integer column."""
        has_single_column_key = bool(self.unique) and len(self.unique[0]) == 1
        return has_single_column_key and isinstance(
            self.schema[self.key].dataType, IntegralType
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df``, applying defaults and casting to the declared types."""
        input_columns = set(df.columns)
        column_exprs = {name: name for name in input_columns}
        for name, default in self.defaults.items():
            column_exprs[name] = (
                f"coalesce({name}, {default})" if name in input_columns else default
            )
        if missing := [name for name in self.columns if name not in column_exprs]:
            raise ValueError(f"rows for {self.name} lack the columns {missing}")
        return self._project(df, column_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's columns."""
        return self._project(spark.range(0), {}).limit(0)

    def not_applicable_row(self, spark: SparkSession) -> DataFrame:
        """Return the dimension's placeholder row for unknown values."""
        return self._project(
            spark.range(0, 1, numPartitions=1), {**self.defaults, **self.not_applicable}
        )

    def _project(self, df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(column.name, 'NULL')} AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            )
        )
