"""Sharding by consistent hashing with bounded loads, based on Mirrokni, Thorup and Zadimoghaddam (2018).

Shards own virtual nodes on a hash ring. Each row is assigned to the first node clockwise from its key hash
whose shard has spare capacity. The algorithm is sequential, but all rows on the arc between two nodes share
a probe sequence, so it can be simulated on counts: each arc's rows are split into a few waves, and only the
row count of each (arc, wave) cell is collected to the driver. A row's rank in its cell determines its shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from claimstar.llm.frames import collect_bin_counts, get_unused_column_name
from claimstar.llm.words import concat_ranges

# Arcs are interleaved in waves so that the first arcs do not always use up the shards' capacity.
MIN_WAVES = 8
_ARRIVAL_TIMES = 1 << 30


@dataclass(frozen=True)
class HashRing:
    """A hash ring of virtual node ``tokens`` in clockwise order, with each node's shard in ``owners``."""

    tokens: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, shards: int, virtual_nodes: int) -> HashRing:
        """Build a ring in which each shard's tokens are independent of the shard count."""
        names = (
            f"{shard}:{node}".encode()
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        tokens = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64).view(
            np.int64
        )
        order = np.argsort(tokens)
        return cls(tokens[order], order // virtual_nodes)

    def arcs(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the first node at or after each ring position."""
        return np.searchsorted(self.tokens, positions) % len(self.tokens)


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = 128,
    cell_rows: int = 1_000_000,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based row index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by that
    fraction, and fewer rows are reassigned when shards or rows are added.

    Rows with the same key, including null, hash to the same position and overflow like any others. The ``ties``
    columns break ties and spread these rows over cells of about ``cell_rows`` rows, so set them for skewed keys.
    Rows equal in all these columns are interchangeable. Empty input returns an empty DataFrame.
    """
    if shards < 1 or slack < 0:
        raise ValueError(
            "there must be at least one shard, and slack cannot be negative"
        )
    ring = HashRing.of(shards, virtual_nodes)
    position = xxhash64(key)
    arrival = pmod(xxhash64(lit("arrival"), key, *ties), lit(_ARRIVAL_TIMES))

    @arrow_udf("long")
    def arc_udf(positions: pa.Array) -> pa.Array:
        return pa.array(ring.arcs(positions.to_numpy()))

    wave_counts = np.maximum(
        -(-collect_bin_counts(df, arc_udf(position), len(ring.tokens)) // cell_rows),
        MIN_WAVES,
    )
    cell_offsets = np.cumsum(wave_counts) - wave_counts

    @arrow_udf("long")
    def cell_udf(positions: pa.Array, arrivals: pa.Array) -> pa.Array:
        arcs = ring.arcs(positions.to_numpy())
        return pa.array(
            cell_offsets[arcs]
            + arrivals.to_numpy() * wave_counts[arcs] // _ARRIVAL_TIMES
        )

    cell_sizes = collect_bin_counts(df, cell_udf(position, arrival), wave_counts.sum())
    ranges = _walk_ring(
        ring,
        wave_counts,
        cell_sizes,
        compute_shard_capacities(int(cell_sizes.sum()), shards, slack),
    )

    cell, rank, range_col = (
        get_unused_column_name(df, name) for name in ("_cell", "_rank", "_move")
    )
    ranked = df.withColumn(cell, cell_udf(position, arrival)).withColumn(
        rank,
        row_number().over(Window.partitionBy(cell).orderBy(arrival, key, *ties)) - 1,
    )
    # Small enough to broadcast: one range per cell, plus one for each shard that reaches capacity.
    range_lookup = broadcast(
        df.sparkSession.createDataFrame(ranges).select(struct("*").alias(range_col))
    )
    assigned = ranked.join(
        range_lookup,
        expr(
            f"{cell} = {range_col}.cell AND {rank} >= {range_col}.start AND {rank} < {range_col}.end"
        ),
        "left",
    )
    columns = {
        "shard": expr(f"int({range_col}.shard)"),
        "slot": expr(f"{range_col}.slot + {rank} - {range_col}.start"),
    }
    return assigned.withColumns(columns).drop(cell, rank, range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, with each file holding a sorted, contiguous range of slots."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / shards)] * shards
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def _walk_ring(
    ring: HashRing,
    wave_counts: np.ndarray,
    cell_sizes: np.ndarray,
    capacities: list[int],
) -> pa.Table:
    """Return a table mapping each rank range [``start``, ``end``) of a ``cell`` to a ``shard`` and first ``slot``."""
    arcs = np.repeat(np.arange(len(wave_counts)), wave_counts)
    owners = ring.owners.tolist()
    loads = [0] * len(capacities)
    ranges = []
    for cell in np.argsort(
        concat_ranges(wave_counts) / wave_counts[arcs], kind="stable"
    ).tolist():
        node = int(arcs[cell])
        num_assigned = 0
        cell_size = int(cell_sizes[cell])
        while num_assigned < cell_size:
            shard = owners[node]
            if range_size := min(
                cell_size - num_assigned, capacities[shard] - loads[shard]
            ):
                ranges.append(
                    (cell, num_assigned, num_assigned + range_size, shard, loads[shard])
                )
                num_assigned += range_size
                loads[shard] += range_size
            node = (node + 1) % len(owners)
    return pa.table(
        list(np.array(ranges, np.int64).reshape(-1, 5).T),
        ["cell", "start", "end", "shard", "slot"],
    )
