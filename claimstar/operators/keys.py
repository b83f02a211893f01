"""Surrogate key generation without a global sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lit, pmod, row_number, xxhash64

# At a trillion rows, each bucket holds about 15 million.
NUM_KEY_BUCKETS = 65_536


def assign_surrogate_keys(
    df: DataFrame,
    surrogate_key: str,
    natural_key: Sequence[str],
    last_key: int = 0,
    num_buckets: int = NUM_KEY_BUCKETS,
) -> DataFrame:
    """Assign every row a unique positive ``surrogate_key`` greater than ``last_key``.

    Rows are hashed into buckets by natural key, and each bucket generates keys with a stride of
    ``num_buckets``. Buckets are independent, so this takes one shuffle and no counting pass, at the
    cost of gaps. The keys depend only on the rows, not on their order or partitioning, so they are
    deterministic across task retries.
    """
    bucket = pmod(xxhash64(*natural_key), lit(num_buckets))
    position = (
        row_number().over(Window.partitionBy(bucket).orderBy(*natural_key)).cast("long")
        - 1
    )
    return df.withColumn(
        surrogate_key, position * num_buckets + bucket + (max(last_key, 0) + 1)
    )


def child_key(parent_key: str, number_col: str) -> Column:
    """Derive a unique positive key from the parent's key and the child's ``smallint`` number.

    Each parent reserves a key range as wide as ``smallint``, so child keys need no shuffle.
    """
    return expr(f"{parent_key} * 65536 + {number_col}")
