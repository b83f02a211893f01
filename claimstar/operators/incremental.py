"""Incremental load operators: watermark and key filters, key lookups and reject classification."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, get

from claimstar.operators.combine import (
    broadcast_if_small,
    is_broadcastable,
    splittable_join,
)

# The high-water mark of an empty table.
INITIAL_WATERMARK = date(1970, 1, 1)
# Maximum number of batch keys pushed down to a table scan as an IN list. The rest become a range predicate.
POINT_LOOKUPS = 512
# Bloom filter sizing: keys per 64-bit word, capped at 16 MB. Beyond the cap, the false positive rate rises.
_KEYS_PER_WORD = 8
_MAX_BLOOM_WORDS = 1 << 21


def is_after_watermark(column: str, watermark: date) -> Column:
    """Return whether a date is strictly after the high-water mark."""
    return expr(f"{column} > DATE '{watermark}'")


def build_key_filter(
    batch: DataFrame, key_cols: Sequence[str], exactly: bool = True, bloom: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the rows whose key occurs in ``batch``.

    The batch's smallest keys are pushed down as an IN list and the rest as a range, so a table sorted by the
    key can skip all other pages. Keys tend to grow over time, so late-arriving rows do not widen the range.
    A small batch is then matched with a broadcast semi join. For a large batch the semi join needs a shuffle;
    ``exactly=False`` skips it and leaves non-matching rows within the range, which suits a table that is about
    to be joined anyway. With ``bloom``, a Bloom filter drops most of them first, at the cost of one more pass
    over the batch.
    """
    leading_key = col(key_cols[0])
    max_key, row_count = batch.select(F.max(leading_key), count("*")).first()
    batch_keys = broadcast_if_small(batch.select(*key_cols).distinct(), row_count)
    smallest_keys = [
        value
        for (value,) in batch.select(leading_key)
        .dropna()
        .distinct()
        .orderBy(leading_key)
        .take(POINT_LOOKUPS + 1)
    ]
    predicate = leading_key.isin(smallest_keys[:POINT_LOOKUPS])
    if len(smallest_keys) > POINT_LOOKUPS:
        predicate |= leading_key.between(smallest_keys[-1], max_key)
    if bloom and not is_broadcastable(row_count):
        predicate &= build_bloom_filter(batch, key_cols, row_count)

    def apply_filter(df: DataFrame) -> DataFrame:
        pruned = df.where(predicate)
        return (
            pruned.join(batch_keys, list(key_cols), "left_semi")
            if exactly or is_broadcastable(row_count)
            else pruned
        )

    return apply_filter


def build_bloom_filter(
    batch: DataFrame, key_cols: Sequence[str], row_count: int
) -> Column:
    """Return a Bloom filter on the keys of ``batch``, sized by ``row_count`` for a few percent false positives."""
    num_words = min(row_count // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
    # Cast to the batch's types, because equal numbers of different widths hash differently.
    key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtype})' for name, dtype in batch.select(*key_cols).dtypes)})"
    word_index = expr(f"int(pmod(shiftright({key_hash}, 18), {num_words}))")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    zero_words = batch.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    word_masks = batch.select(
        word_index.alias("word"), bit_mask.alias("bits")
    ).unionByName(zero_words)
    words = word_masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitset = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return get(bitset, word_index).bitwiseAND(bit_mask) == bit_mask


def skip_loaded(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop the rows whose key is already in ``existing``. Only its key columns are read."""
    return splittable_join(df, existing, key_cols, "left_anti")


def lookup_key(
    df: DataFrame, dim: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Replace ``natural_key`` with the dimension's ``surrogate_key``, which is null if there is no match."""
    return df.join(dim.select(natural_key, surrogate_key), natural_key, "left").drop(
        natural_key
    )


def classify_rejects(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``error_type``: the name of the first rule whose SQL condition is true, or null if none is."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return df.withColumn("error_type", expr(f"CASE {cases} END"))
