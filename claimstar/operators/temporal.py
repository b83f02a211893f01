"""Operators for effective-dated rows: deduplication, Type 2 versioning and point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, date_sub, expr, lag, lead, struct

from claimstar.functions.dates import open_end_date
from claimstar.operators.combine import broadcast_if_small

# Keys with more versions than this are joined within 32-day bins rather than against every version.
LONG_HISTORY_THRESHOLD = 32


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key.

    This uses an aggregate rather than a window, so each task emits one row per key and the rows
    of a skewed key are never all shuffled to a single task.
    """
    return _select_row_per_key("max", df, key_cols, order_by)


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key."""
    return _select_row_per_key("min", df, key_cols, order_by)


def _select_row_per_key(
    agg_func: str, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    other_cols = [
        column for column in df.columns if column not in (*key_cols, *order_by)
    ]
    deduped = df.groupBy(*key_cols).agg(
        expr(f"{agg_func}(struct({', '.join([*order_by, *other_cols])})) AS _kept")
    )
    return deduped.select(*key_cols, "_kept.*")


def build_versions_from_states(
    states: DataFrame, key_col: str, order_by: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build Type 2 versions from each key's successive states, which must include ``effective_start``.

    A version starts at the first state and whenever ``tracked_cols`` differ from the previous state.
    It ends the day before the next version starts. ``order_by`` is a date column with at most one
    state per key and date, so window partitions are bounded by the number of dates.
    """
    window = Window.partitionBy(key_col).orderBy(order_by)
    values = struct(*tracked_cols)
    changes = states.withColumn(
        "_same", lag(values).over(window).eqNullSafe(values)
    ).where("NOT _same")
    next_start = lead("effective_start").over(window)
    return changes.drop("_same").withColumns(
        {
            "effective_end": coalesce(date_sub(next_start, 1), open_end_date()),
            "is_current": next_start.isNull(),
        }
    )


def build_versions_from_history(
    history: DataFrame, key_col: str, row_id: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build contiguous versions from an effective-dated history, each valid until ``tracked_cols`` change.

    End dates are ignored. Rows with the same key and date are deduplicated by highest ``row_id``.
    """
    states = history.selectExpr(
        key_col, "effective_date AS effective_start", row_id, *tracked_cols
    )
    daily_states = latest_per_key(states, [key_col, "effective_start"], [row_id]).drop(
        row_id
    )
    return build_versions_from_states(
        daily_states, key_col, "effective_start", tracked_cols
    )


def point_in_time_lookup(
    df: DataFrame,
    versions: DataFrame,
    key_col: str,
    date_col: str,
    binning_threshold: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add the columns of the version in effect on each row's ``date_col``, or nulls if there is none.

    A version covers ``effective_start`` to ``effective_end``; those two columns are not added.
    Versions of a key must not overlap, or a row is returned once per matching version.

    Joining on the key alone compares each row with every version of its key. That is cheapest for
    a typical short history but quadratic for a long one, so long histories are split into 32-day
    bins that become part of the join key. A key's last bin also covers all later dates.
    """
    versions = versions.where("effective_start <= effective_end").withColumnsRenamed(
        {"effective_start": "_start", "effective_end": "_end", key_col: "_key"}
    )
    long_histories = (
        versions.groupBy("_key")
        .agg(
            expr("count(*) AS _versions"),
            expr("shiftright(unix_date(max(_start)), 5) AS _last_bin"),
        )
        .where(f"_versions > {binning_threshold}")
        .selectExpr("_key AS _binned", "_last_bin")
    )
    # This table is usually empty, and Spark optimizes away a join with a relation it knows to be empty.
    key_count = long_histories.count()
    binned_keys = (
        broadcast_if_small(long_histories, key_count)
        if key_count
        else long_histories.where("false")
    )

    def bin_expr(column: str) -> str:
        return f"if(_last_bin IS NULL, 0, least(shiftright(unix_date({column}), 5), _last_bin))"

    # Join on a hash of key and bin; see splittable_join for the rationale.
    probes = df.join(binned_keys, expr(f"{key_col} = _binned"), "left").selectExpr(
        "* EXCEPT (_binned, _last_bin)",
        f"xxhash64({key_col}, {bin_expr(date_col)}) AS _wanted",
    )
    binned_versions = (
        versions.join(binned_keys, expr("_key = _binned"), "left")
        .selectExpr(
            "*", f"explode(sequence({bin_expr('_start')}, {bin_expr('_end')})) AS _bin"
        )
        .selectExpr(
            "* EXCEPT (_binned, _last_bin, _bin)", "xxhash64(_key, _bin) AS _piece"
        )
    )
    join_condition = expr(
        f"_wanted = _piece AND {key_col} = _key AND {date_col} BETWEEN _start AND _end"
    )
    return probes.join(binned_versions, join_condition, "left").drop(
        "_key", "_wanted", "_piece", "_start", "_end"
    )
