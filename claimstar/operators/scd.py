"""Slowly changing dimensions: Type 1 overwrites a row, Type 2 adds a new version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from claimstar.functions.dates import open_end_date
from claimstar.operators.combine import union_all
from claimstar.operators.keys import NUM_KEY_BUCKETS, assign_surrogate_keys


def scd1_upsert(
    dim: DataFrame,
    updates: DataFrame,
    natural_key: str,
    surrogate_key: str,
    last_key: int,
    lanes: int = NUM_KEY_BUCKETS,
) -> DataFrame:
    """Return the dimension after a Type 1 upsert of ``updates``, one row per natural key.

    Matched rows keep their ``surrogate_key`` and take every column of ``updates``, including nulls.
    New rows get keys above ``last_key``, generated in ``lanes`` hash buckets. Rows absent from
    ``updates`` are unchanged.
    """
    update_cols = [column for column in updates.columns if column != natural_key]
    new_values = updates.select(natural_key, struct(*update_cols).alias("_new"))
    updated = dim.join(new_values, natural_key, "left").withColumns(
        {
            column: expr(f"if(_new IS NULL, {column}, _new.{column})")
            for column in update_cols
        }
    )
    inserted = assign_surrogate_keys(
        updates.join(dim, natural_key, "left_anti"),
        surrogate_key,
        [natural_key],
        last_key,
        lanes,
    )
    return union_all([updated.drop("_new"), inserted])


def classify_changes(
    existing: DataFrame, updates: DataFrame, key_col: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Label each row of ``updates`` with its ``action``: ``inserted``, ``updated`` or ``unchanged``.

    Only ``compare_cols`` are compared, using null-safe equality.
    """
    values = f"struct({', '.join(compare_cols)})"
    action = f"""CASE WHEN _stored IS NULL THEN 'inserted'
        WHEN _stored <=> {values} THEN 'unchanged' ELSE 'updated' END"""
    joined = updates.join(
        existing.selectExpr(key_col, f"{values} AS _stored"), key_col, "left"
    )
    return joined.withColumn("action", expr(action)).drop("_stored")


def scd2_detect_changes(
    dim: DataFrame, staged: DataFrame, natural_key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the staged rows that need a new version: new rows and those whose tracked columns changed."""
    classified = classify_changes(
        dim.where("is_current"), staged, natural_key, tracked_cols
    )
    return classified.where("action <> 'unchanged'").drop("action")


def scd2_expire_versions(
    dim: DataFrame, changes: DataFrame, natural_key: str
) -> DataFrame:
    """Expire the current version of every changed key on the day before its change takes effect.

    If the change does not have a later start date, the old version ends before it starts. That version
    then covers no days, but it is retained because facts may reference it.
    """
    expiry_dates = changes.selectExpr(
        natural_key, "date_sub(effective_start, 1) AS _last_day"
    )
    updated = dim.join(expiry_dates, natural_key, "left").withColumns(
        {
            "effective_end": expr(
                "if(is_current AND _last_day IS NOT NULL, _last_day, effective_end)"
            ),
            "is_current": expr("is_current AND _last_day IS NULL"),
        }
    )
    return updated.drop("_last_day")


def scd2_create_versions(
    changes: DataFrame, natural_key: str, surrogate_key: str, last_key: int
) -> DataFrame:
    """Create current versions with new surrogate keys from ``changes``, which must include ``effective_start``."""
    versions = changes.withColumns(
        {"effective_end": open_end_date(), "is_current": lit(True)}
    )
    return assign_surrogate_keys(versions, surrogate_key, [natural_key], last_key)


def scd2_backfill_versions(
    dim: DataFrame,
    history: DataFrame,
    natural_key: str,
    surrogate_key: str,
    last_key: int,
) -> DataFrame:
    """Return the part of a full ``history`` that precedes each key's earliest existing version.

    Appending it backfills the dimension without invalidating any existing version or surrogate key.
    """
    first_starts = (
        dim.where(f"{surrogate_key} > 0")
        .groupBy(natural_key)
        .agg(expr("min(effective_start) AS _first"))
    )
    earlier_versions = history.join(first_starts, natural_key).where(
        "effective_start < _first"
    )
    clipped = earlier_versions.withColumns(
        {
            "effective_end": expr("least(effective_end, date_sub(_first, 1))"),
            "is_current": lit(False),
        }
    )
    return assign_surrogate_keys(
        clipped.drop("_first"),
        surrogate_key,
        [natural_key, "effective_start"],
        last_key,
    )
