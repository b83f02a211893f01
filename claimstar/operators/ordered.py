"""Window functions over skewed groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimstar.operators.combine import broadcast_if_small
from claimstar.runtime.scratch import materialize

# A group is skewed if it exceeds half the average row count per core, clamped to these bounds.
MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 2_000_000


@dataclass(frozen=True)
class SkewAwareWindow:
    """Compute running totals and lagged values per group without sending a skewed group to one task.

    Unskewed groups use a plain window. Skewed groups are range-partitioned into slices on the full
    sort order; each slice runs its own window and then applies the carry-over from preceding slices,
    joined from a table with one row per slice. ``order`` must uniquely identify a row in its group,
    and the ``group`` columns must not be null.
    """

    group: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        slice_rows: int | None = None,
    ) -> SkewAwareWindow:
        """Count rows per group and split groups larger than ``slice_rows`` into slices of about that size."""
        group_sizes = df.groupBy(*group).count()
        total_rows, max_group_rows = (
            group_sizes.selectExpr("sum(count)", "max(count)").fillna(0).first()
        )
        if slice_rows is None:
            target_rows = total_rows // (
                2 * df.sparkSession.sparkContext.defaultParallelism
            )
            slice_rows = min(max(target_rows, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
        # Windows sort by this hash first, which is much faster than sorting by ids with a common prefix.
        df = df.withColumn("_group", xxhash64(*group))
        if max_group_rows <= slice_rows:
            return cls(group, order, df.repartition(*group), None)

        hot_groups = materialize(
            group_sizes.where(f"count > {slice_rows}"), "hot-groups"
        )
        hot_group_count, hot_row_count = hot_groups.selectExpr(
            "count(*)", "sum(count)"
        ).first()
        hot_keys = broadcast_if_small(hot_groups.drop("count"), hot_group_count)
        num_slices = math.ceil(hot_row_count / slice_rows)
        partitioned = df.join(hot_keys, list(group), "left_semi").repartitionByRange(
            num_slices, *group, *order
        )
        # Range bounds are sampled, so materialize the slices to keep them stable across repeated reads.
        sliced = materialize(
            partitioned.withColumn("_slice", spark_partition_id()), "slices"
        )
        return cls(
            group,
            order,
            df.join(hot_keys, list(group), "left_anti").repartition(*group),
            sliced,
        )

    def with_previous(self, name: str, value: Column) -> SkewAwareWindow:
        """Add ``value`` from the group's previous row, or null for its first row."""
        whole = self.whole.withColumn(name, lag(value).over(self._window()))
        if self.sliced is None:
            return replace(self, whole=whole)
        last_value = max_by(value, struct(*self.order))
        window = self._window("_slice")
        previous = when(row_number().over(window) == 1, col("_carry")).otherwise(
            lag(value).over(window)
        )
        sliced = self._with_carry(last_value, last("_handed")).withColumn(
            name, previous
        )
        return replace(self, whole=whole, sliced=sliced.drop("_carry"))

    def with_running_total(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the group's running total of ``value``, including the current row. ``value`` must not be null."""
        frame = (Window.unboundedPreceding, Window.currentRow)
        whole = self.whole.withColumn(
            name, F.sum(value).over(self._window().rowsBetween(*frame))
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        running_total = coalesce("_carry", lit(0)) + F.sum(value).over(
            self._window("_slice").rowsBetween(*frame)
        )
        sliced = self._with_carry(F.sum(value), F.sum("_handed"))
        sliced = sliced.withColumn(
            name, running_total.cast(whole.schema[name].dataType)
        )
        return replace(self, whole=whole, sliced=sliced.drop("_carry"))

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        df = (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop("_slice"))
        )
        return df.drop("_group")

    def _window(self, *extra_partition_cols: str) -> WindowSpec:
        return Window.partitionBy("_group", *self.group, *extra_partition_cols).orderBy(
            *self.order
        )

    def _with_carry(self, slice_agg: Column, carry_agg: Column) -> DataFrame:
        """Add ``_carry``: ``carry_agg`` over the preceding slices' ``slice_agg`` values, aliased as ``_handed``."""
        preceding = (
            Window.partitionBy(*self.group)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        per_slice = self.sliced.groupBy(*self.group, "_slice").agg(
            slice_agg.alias("_handed")
        )
        carry_values = per_slice.select(
            *self.group, "_slice", carry_agg.over(preceding).alias("_carry")
        )
        return self.sliced.join(carry_values, [*self.group, "_slice"])
