"""Sorted runs of suffixes: sorting, front coding for the shuffle, and k-way merging.

The merge follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A suffix's start location and its destination bucket, which also receives all of its potential matches.
LOCATION_DTYPE = np.dtype([("doc", "<i8"), ("position", "<i4"), ("home", "<i4")])


def compute_lcp_array(keys: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's longest common prefix (LCP) with the previous row."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def argsort_rows(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically."""
    return np.argsort(
        np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable"
    )


@dataclass(frozen=True)
class SortedRun:
    """Sorted ``keys``, one per row, with their locations (``places``) and LCP array (``shared``)."""

    keys: np.ndarray
    places: np.ndarray
    shared: np.ndarray

    @classmethod
    def sort(cls, keys: np.ndarray, locations: np.ndarray) -> SortedRun:
        order = argsort_rows(keys)
        keys = keys[order]
        return cls(keys, locations[order], compute_lcp_array(keys))

    def take(self, indices: np.ndarray) -> SortedRun:
        """Return a run of the rows at ``indices``, which must be in ascending order."""
        keys = self.keys[indices]
        return SortedRun(keys, self.places[indices], compute_lcp_array(keys))

    def front_coded(self) -> dict[str, bytes]:
        """Serialize the run with front coding, omitting the prefix each key shares with the previous key."""
        tails = self.keys[np.arange(self.keys.shape[1]) >= self.shared[:, None]]
        return {
            "shared": self.shared.astype("<u2").tobytes(),
            "tails": pa.compress(tails, "zstd", asbytes=True),
            "places": self.places.tobytes(),
        }

    @classmethod
    def merge(
        cls, encoded_runs: Sequence[dict[str, bytes]], key_width: int
    ) -> SortedRun:
        """Merge front-coded runs whose keys are ``key_width`` bytes long."""
        keys, lcps, run_indices = bytearray(), [], []
        for key, lcp, run_index in merge_sorted(
            [_decode_run(run, key_width) for run in encoded_runs]
        ):
            keys += key
            lcps.append(lcp)
            run_indices.append(run_index)
        locations = np.empty(len(run_indices), LOCATION_DTYPE)
        locations[np.argsort(run_indices, kind="stable")] = np.frombuffer(
            b"".join(run["places"] for run in encoded_runs), LOCATION_DTYPE
        )
        return cls(
            np.frombuffer(keys, np.uint8).reshape(-1, key_width),
            locations,
            np.array(lcps, np.int64),
        )


def _decode_run(run: dict[str, bytes], key_width: int) -> Iterator[tuple[bytes, int]]:
    lcps = np.frombuffer(run["shared"], "<u2").tolist()
    tails = pa.decompress(
        run["tails"], key_width * len(lcps) - sum(lcps), "zstd", asbytes=True
    )
    key, start = b"", 0
    for lcp in lcps:
        end = start + key_width - lcp
        key, start = key[:lcp] + tails[start:end], end
        yield key, lcp


def merge_sorted(
    runs: Sequence[Iterator[tuple[bytes, int]]],
) -> Iterator[tuple[bytes, int, int]]:
    """Merge sorted runs of fixed-width keys with an LCP-aware loser tree.

    Each run yields ``(key, lcp)``, where ``lcp`` is the length of the prefix shared with the previous key.
    The merge yields ``(key, lcp, run_index)``.

    Each node stores the loser of its comparison and that key's LCP with the winner, so both keys in a
    comparison have a known LCP with the last key yielded. If the LCPs differ, the key with the longer one
    wins without any byte comparison; otherwise only the bytes after the common prefix are compared.
    """
    num_runs, sentinel = len(runs), (b"", -1)
    losers, lcps = [-1] * num_runs, [0] * num_runs
    heads = [b""] * num_runs

    def advance_run(winner: int) -> tuple[int, int]:
        """Propagate a run's next key up the tree, stopping early to fill the first empty node."""
        heads[winner], lcp = next(runs[winner], sentinel)
        node = (winner + num_runs) >> 1
        while node:
            other, other_lcp = losers[node], lcps[node]
            if other < 0:
                losers[node], lcps[node] = winner, lcp
                break
            if other_lcp > lcp:
                losers[node], lcps[node], winner, lcp = winner, lcp, other, other_lcp
            elif other_lcp == lcp >= 0:
                winner_tail = heads[winner][lcp:]
                other_tail = heads[other][lcp:]
                left = int.from_bytes(winner_tail)
                right = int.from_bytes(other_tail)
                lcps[node] = (
                    lcp + len(winner_tail) - (((left ^ right).bit_length() + 7) >> 3)
                )
                if right < left:
                    losers[node], winner = winner, other
            node >>= 1
        return winner, lcp

    min_run, output_lcp = 0, -1
    for run_index in range(num_runs):
        min_run, output_lcp = advance_run(run_index)
    while output_lcp >= 0:
        yield heads[min_run], output_lcp, min_run
        min_run, output_lcp = advance_run(min_run)
