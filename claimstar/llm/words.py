"""Splitting and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in groups of about this size, which keeps a task's arrays small and in cache.
BATCH_BYTES = 1 << 20

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    _SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
# First byte and length in UTF-8 of U+0080 to U+00BF and U+2000 to U+2FFF: spaces, punctuation and symbols.
_MULTIBYTE_PUNCTUATION = ((0xC2, 2), (0xE2, 3))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """View ``data`` as the 64-bit number that starts at each position."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _batch_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        group.append(text.as_py() or b"")
        size += len(group[-1]) + 1
        if size >= BATCH_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


class WordBatch:
    """The words of consecutive texts. Those of text ``i`` are numbered ``bounds[i]`` up to ``bounds[i + 1]``."""

    def __init__(self, texts: list[bytes], joined: bytes):
        """``joined`` is the texts with a space between them, and a space for every byte that is in no word."""
        self._data = b" " + joined + b" " * 8
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = edges[0::2].copy()
        self.lengths = edges[1::2] - self._starts
        self.text_sizes = np.array([len(text) for text in texts])
        self.bounds = np.searchsorted(
            self._starts, np.cumsum([1, *(self.text_sizes + 1)])
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Iterator[WordBatch]:
        """Split at ASCII white space and lower the case of A to Z. A null text has no words."""
        for group in _batch_texts(texts):
            yield cls(group, b" ".join(group).translate(_NORMALIZATION_TABLE))

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Iterator[WordBatch]:
        """Split at white space and punctuation and lower the case of all letters. A null text has no words."""
        for group in _batch_texts(pc.utf8_lower(texts)):
            data = np.frombuffer(
                b" ".join(group).translate(_ALPHANUMERIC_TABLE) + b"  ", np.uint8
            ).copy()
            for first_byte, size in _MULTIBYTE_PUNCTUATION:
                data[np.flatnonzero(data == first_byte)[:, None] + np.arange(size)] = (
                    _SPACE
                )
            yield cls(group, data.tobytes())

    def __len__(self) -> int:
        """The number of texts."""
        return len(self.text_sizes)

    def owners(self) -> np.ndarray:
        """Return the number of each word's text."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def beginnings(self) -> np.ndarray:
        """Return up to eight leading bytes of each word, the first in the lowest bits."""
        return (
            sliding_uint64_view(self._data)[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(
            self.beginnings() + self.lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
        )
        longer = np.flatnonzero(self.lengths > 8)
        if len(longer):
            counts = (self.lengths[longer] - 1) // 8
            word = np.repeat(longer, counts)
            offset = 8 * (concat_ranges(counts) + 1)
            pieces = sliding_uint64_view(self._data)[self._starts[word] + offset]
            pieces &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word] - offset, 8)]
            hashes[longer] += np.add.reduceat(
                mix64(mix64(pieces) + offset.astype(np.uint64)),
                np.cumsum(counts) - counts,
            )
        return hashes
