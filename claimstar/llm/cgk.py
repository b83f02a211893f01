"""Locality-sensitive hashing (LSH) for edit distance, with exact verification.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (2016), a random walk over a string. Each step
emits the symbol at the pointer, and a random bit derived from the step and the symbol decides whether the
pointer advances. Walks that share their randomness tend to realign after an edit, so a small edit distance
gives a small Hamming distance between embeddings, and hashes of sampled positions often collide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TRIALS = 1000
_REPETITION_BATCH_SIZE = 4


@dataclass(frozen=True)
class CGKHashFamily:
    """Independent hash functions for windows of nonzero 64-bit symbols.

    ``coins`` and ``weights`` have shape (steps, repetitions). Unsampled steps have zero weight.
    A walk takes two steps per symbol, which on average covers the whole window.
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, width: int, samples: int, repetitions: int, rng: np.random.Generator
    ) -> CGKHashFamily:
        """Generate random hash functions that sample one step from each of ``samples`` segments of the walk."""
        num_steps = 2 * width
        coins, weights = _random_odd_integers(rng, (2, num_steps, repetitions))
        sample_mask = np.zeros((num_steps, repetitions), bool)
        for segment in np.array_split(np.arange(num_steps), min(samples, num_steps)):
            sample_mask[rng.choice(segment, repetitions), np.arange(repetitions)] = True
        return cls(coins, weights * sample_mask)

    @classmethod
    def for_recall(
        cls, width: int, num_edits: int, recall: float, samples: int
    ) -> CGKHashFamily:
        """Add repetitions until the target ``recall`` is met on simulated windows with ``num_edits`` random edits."""
        rng = np.random.default_rng([width, num_edits])
        originals = _random_odd_integers(rng, (_TRIALS, width + num_edits))
        edited = np.array(
            [
                _apply_random_edits(row, num_edits, width, rng)
                for row in originals.tolist()
            ],
            np.uint64,
        )
        families, missed_trials = [], np.arange(_TRIALS)
        while not families or len(missed_trials) > (1 - recall) * _TRIALS:
            families.append(
                cls.draw(
                    width, samples, _REPETITION_BATCH_SIZE if num_edits else 1, rng
                )
            )
            collisions = families[-1].keys(
                originals[missed_trials, :width]
            ) == families[-1].keys(edited[missed_trials])
            missed_trials = missed_trials[~collisions.any(axis=0)]
        return cls(
            np.hstack([family.coins for family in families]),
            np.hstack([family.weights for family in families]),
        )

    @property
    def repetitions(self) -> int:
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash each row of ``windows``, returning an array of shape (repetitions, number of windows)."""
        # Pad each window with a zero sentinel, which stops the pointer from advancing.
        symbols = np.pad(windows, [(0, 0), (0, 1)]).ravel()
        pointers = np.tile(
            np.arange(len(windows)) * (windows.shape[1] + 1), (self.repetitions, 1)
        )
        keys = np.zeros(pointers.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights, strict=True):
            emitted = symbols.take(pointers)
            sampled_indices = weights.nonzero()[0]
            keys[sampled_indices] += (
                emitted[sampled_indices] * weights[sampled_indices, None]
            )
            emitted *= coins[:, None]
            emitted >>= 63
            pointers += emitted.view(np.int64)
        return keys


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1


def _apply_random_edits(
    symbols: list[int], num_edits: int, width: int, rng: np.random.Generator
) -> list[int]:
    """Apply random insertions, substitutions and deletions in place and return the first ``width`` symbols."""
    for position, edit_type, new_symbol in rng.integers(
        [width, 3, 1 << 63], size=(num_edits, 3)
    ).tolist():
        symbols[position : position + (edit_type > 0)] = [new_symbol | 1] * (
            edit_type < 2
        )
    return symbols[:width]


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' bit vectors, 1999)."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        horiz_pos = horiz_pos << 1 & full_mask
        vert_pos = horiz_neg << 1 & full_mask | full_mask ^ (diag_zero | horiz_pos)
        vert_neg = diag_zero & horiz_pos
    return min_distance
