"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from claimstar.runtime.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def spill(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def collect_bin_counts(
    df: DataFrame, bin_idx: Column, num_bins: int, weight: Column | int = 1
) -> np.ndarray:
    """Collect a histogram of ``bin_idx`` over ``[0, num_bins)``, with each row contributing ``weight``."""
    weighted_rows = df.select(
        bin_idx.cast("int").alias("number"), lit(weight).alias("weight")
    )
    bin_totals = (
        weighted_rows.groupBy("number").agg(F.sum("weight").alias("count")).toArrow()
    )
    counts = np.zeros(num_bins, np.int64)
    counts[bin_totals["number"].to_numpy()] = bin_totals["count"].to_numpy()
    return counts


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique surrogate key, in the column named by ``key``, that preserves ``doc_id`` order."""

    rows: DataFrame
    key: str

    @classmethod
    def of(
        cls, docs: DataFrame, ties: Sequence[str] = ("text",), nulls_first: bool = False
    ) -> Corpus:
        """Key documents by ``doc_id``, or generate keys in sort order if any ID is null or duplicated.

        Each row is treated as a separate document. Rows with the same ID are ordered by a hash of the
        ``ties`` columns, and null IDs sort last unless ``nulls_first`` is set.
        """
        key_col = get_unused_column_name(docs, "_doc")
        num_rows, num_distinct_ids = docs.agg(
            count("*"), count_distinct("doc_id")
        ).first()
        if num_rows == num_distinct_ids:
            return cls(docs.withColumn(key_col, col("doc_id").cast("long")), key_col)
        # Materialized keys are stable across retries. Provisional keys let the sort split identical rows across partitions.
        keyed_docs = spill(
            docs.withColumn(key_col, monotonically_increasing_id()), "documents"
        )
        id_order = (
            asc_nulls_first("doc_id") if nulls_first else asc_nulls_last("doc_id")
        )
        sorted_docs = keyed_docs.orderBy(id_order, xxhash64(*ties), key_col)
        return cls(
            spill(
                sorted_docs.withColumn(key_col, monotonically_increasing_id()),
                "documents",
            ),
            key_col,
        )

    def texts(self) -> DataFrame:
        """Select the surrogate key as ``doc``, plus ``doc_id`` and ``text``, replacing null text with an empty string."""
        return self.rows.selectExpr(
            f"{self.key} AS doc",
            "bigint(doc_id) AS doc_id",
            "coalesce(text, '') AS text",
        )

    def annotate(
        self,
        results: DataFrame,
        build_columns: Callable[[Column], Mapping[str, Column]],
    ) -> DataFrame:
        """Left join ``results`` on ``doc`` and add columns built from the result struct, which is null if unmatched."""
        result_col = get_unused_column_name(self.rows, "_found")
        result_structs = results.select(
            col("doc").alias(self.key),
            struct(*results.drop("doc").columns).alias(result_col),
        )
        joined = self.rows.join(result_structs, self.key, "left")
        return joined.withColumns(dict(build_columns(col(result_col)))).drop(
            self.key, result_col
        )
