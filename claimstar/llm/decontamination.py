"""Benchmark contamination detection using word-level fuzzy matching.

Benchmark items and documents are tokenized into words. Each item-sized sliding window of a document is
hashed with CGK locality-sensitive hashing (:mod:`claimstar.llm.cgk`), and collisions with an item are verified
by exact edit distance. The benchmark is shipped to tasks in blocks, so the search only scans the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from claimstar.llm.cgk import CGKHashFamily, substring_edit_distance
from claimstar.llm.frames import Corpus, spill
from claimstar.llm.words import WordBatch, concat_ranges
from claimstar.operators.combine import union_all

# Longer items are indexed in equal chunks, because random walks rarely realign after many edits.
MAX_WINDOW_SIZE = 64
# Items share a window size if their length is at most this multiple of it.
_WINDOW_GROWTH_FACTOR = 1.25
_WINDOW_BATCH_SIZE = 1 << 14
_WALK_BATCH_SIZE = 1 << 15

_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "n_words": pa.int32(), "edits": pa.int32()})
)
_MATCHES_DDL = "array<struct<item_id: long, n_words: int, edits: int>>"


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and tuning parameters for the contamination search.

    Attributes:
        edit_percent: Maximum word insertions, deletions and substitutions, as a percentage of item length.
        line_words: Minimum word count for a line of an item to also be matched on its own.
        recall: Target recall for items with the maximum allowed edits. Exact matches are always found.
        samples: Walk positions sampled per hash. Higher values give fewer false positives but need more walks.
        block_bytes: Approximate size of each benchmark block that is indexed and shipped to tasks.
    """

    edit_percent: int = 15
    line_words: int = 12
    recall: float = 0.98
    samples: int = 5
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if not (0 <= self.edit_percent <= 25 and 0 < self.recall <= 0.995):
            raise ValueError(
                "edit_percent must be between 0 and 25, and recall above 0 and at most 0.995"
            )

    def edits(self, num_words: int) -> int:
        return num_words * self.edit_percent // 100


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Search each full document for benchmark items (``item_id``, ``text``), adding ``matches`` and ``contaminated``.

    Each match holds the ``item_id``, the length ``n_words`` of the matched item or line, and the minimum
    word-level edit distance ``edits``. Case, punctuation and whitespace are ignored.

    Documents and items whose text is null or has no words never match. Duplicate documents get identical
    matches, and duplicate items count once. An empty benchmark flags no documents.
    """
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    if num_blocks <= 1:
        annotated_docs = docs.withColumn(
            "matches", _find_matches(col("text"), items, config)
        )
    else:
        corpus = Corpus.of(docs)
        items = spill(
            items.withColumn(
                "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
            ),
            "items",
        )

        def find_block_matches(block_id: int) -> DataFrame:
            matches = _find_matches(
                col("text"), items.where(col("block") == block_id), config
            )
            return spill(
                corpus.texts().select("doc", explode(matches).alias("match")), "leaks"
            )

        matches_by_doc = (
            union_all(map(find_block_matches, range(num_blocks)))
            .groupBy("doc")
            .agg(expr("sort_array(collect_set(match)) AS all"))
        )
        annotated_docs = corpus.annotate(
            matches_by_doc, lambda result: {"matches": coalesce(result["all"], array())}
        )
    return annotated_docs.withColumn("contaminated", size("matches") > 0)


def _find_matches(text: Column, items: DataFrame, config: SearchConfig) -> Column:
    index = _BenchmarkIndex(items.select("item_id", "text").collect(), config)

    @arrow_udf(_MATCHES_DDL)
    def match(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                matches
                for words in WordBatch.without_punctuation(texts)
                for matches in index.matches(words)
            ],
            _MATCHES_TYPE,
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the result.
    return sort_array(match.asNondeterministic()(text))


class _HashFilter:
    """A fast approximate membership filter for 64-bit hashes. Allows false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = max(len(hashes).bit_length() + 4, 16)
        self._shift = 64 - prefix_bits
        self._held = np.zeros(1 << prefix_bits, bool)
        self._held[hashes >> self._shift] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self._held.take((hashes >> self._shift).view(np.int64))


class _WindowIndex:
    """An LSH index of fixed-width windows, each identified by a (passage index, offset) pair in ``places``."""

    def __init__(
        self,
        passages: list[np.ndarray],
        places: list[tuple[int, int]],
        width: int,
        edits: int,
        config: SearchConfig,
    ):
        self.width, self.edits = width, edits
        self._hashes = CGKHashFamily.for_recall(
            width, edits, config.recall, config.samples
        )
        keys = self._hashes.keys(
            np.array([passages[idx][offset : offset + width] for idx, offset in places])
        ).ravel()
        sort_order = np.argsort(keys)
        self._keys = keys[sort_order]
        self._windows = (sort_order % len(places)).astype(np.int32)
        self._places = places
        self._filter = _HashFilter(keys)
        self._vocabulary = _HashFilter(
            np.unique(np.concatenate([passages[idx] for idx in dict(places)]))
        )

    def collisions(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield (start positions of identical windows, passage index, passage offset) for each hash collision."""
        # Each out-of-vocabulary word costs one edit, so windows with too many are skipped before hashing.
        vocab_cumsum = np.zeros(len(symbols) + 1, np.int32)
        np.cumsum(
            self._vocabulary.passes(symbols) & (symbols != 0), out=vocab_cumsum[1:]
        )
        starts = np.flatnonzero(
            vocab_cumsum[self.width :] - vocab_cumsum[: -self.width]
            >= self.width - self.edits
        )
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            windows = sliding_window_view(symbols, self.width)[batch_starts]
            # Deduplicate windows before hashing, since repetitive text produces many identical ones.
            _, unique_indices, inverse_indices = np.unique(
                windows.view(f"V{8 * self.width}").ravel(),
                return_index=True,
                return_inverse=True,
            )
            for query_idx, window_id in self._look_up(windows[unique_indices]):
                yield batch_starts[inverse_indices == query_idx], *self._places[
                    window_id
                ]

    def _look_up(self, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query window index, indexed window ID) pairs that share a hash."""
        batch_size = _WALK_BATCH_SIZE // self._hashes.repetitions + 1
        for batch_offset in range(0, len(windows), batch_size):
            keys = self._hashes.keys(windows[batch_offset : batch_offset + batch_size])
            candidates = self._filter.passes(keys).nonzero()
            range_starts = np.searchsorted(self._keys, keys[candidates])
            counts = (
                np.searchsorted(self._keys, keys[candidates], side="right")
                - range_starts
            )
            window_ids = self._windows[
                np.repeat(range_starts, counts) + concat_ranges(counts)
            ]
            yield from set(
                zip(
                    np.repeat(batch_offset + candidates[1], counts).tolist(),
                    window_ids.tolist(),
                    strict=True,
                )
            )


class _BenchmarkIndex:
    """A search index for one benchmark block. Its passages are the distinct items and their long lines."""

    def __init__(self, items: list[tuple[int | None, str]], config: SearchConfig):
        self._search = config
        item_ids_by_passage = _map_passages_to_items(items, config.line_words)
        self._passages = [
            np.frombuffer(passage, np.uint64) for passage in item_ids_by_passage
        ]
        self._item_ids = list(item_ids_by_passage.values())

        locations = defaultdict(set)
        max_edits = defaultdict(int)
        for passage_idx, passage in enumerate(self._passages):
            num_chunks = math.ceil(len(passage) / MAX_WINDOW_SIZE)
            width = math.ceil(
                _WINDOW_GROWTH_FACTOR
                ** math.floor(
                    math.log(len(passage) // num_chunks, _WINDOW_GROWTH_FACTOR)
                )
            )
            # By the pigeonhole principle, some chunk has at most its share of the edits. A window at each end covers it.
            max_edits[width] = max(
                max_edits[width], config.edits(len(passage)) // num_chunks
            )
            for start, end in pairwise(
                chunk_idx * len(passage) // num_chunks
                for chunk_idx in range(num_chunks + 1)
            ):
                locations[width] |= {(passage_idx, start), (passage_idx, end - width)}
        self._sizes = [
            _WindowIndex(
                self._passages,
                sorted(locations[width]),
                width,
                max_edits[width],
                config,
            )
            for width in locations
        ]

    def matches(self, words: WordBatch) -> list[list[tuple]]:
        """Return the ``(item_id, n_words, edits)`` matches for each text."""
        # Zero padding lets a window extend past the end of a text, as needed to match an item with deletions,
        # without reaching the next text.
        padding = (
            max((window_index.edits for window_index in self._sizes), default=0) + 1
        )
        symbols = np.insert(words.hashes(), np.repeat(words.bounds, padding), 0)
        bounds = words.bounds + padding * np.arange(1, len(words) + 2)
        matches_by_text = [set() for _ in range(len(words))]
        for (text_idx, passage_idx), starts in self._candidates(
            symbols, bounds
        ).items():
            passage = self._passages[passage_idx].tolist()
            max_edits = self._search.edits(len(passage))
            ranges = _merge_candidate_ranges(
                sorted(starts),
                max_edits,
                len(passage),
                *bounds[text_idx : text_idx + 2],
            )
            edits = min(
                substring_edit_distance(passage, symbols[start:end].tolist())
                for start, end in ranges
            )
            if edits <= max_edits:
                matches_by_text[text_idx] |= {
                    (item_id, len(passage), edits)
                    for item_id in self._item_ids[passage_idx]
                }
        return [list(text_matches) for text_matches in matches_by_text]

    def _candidates(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return the approximate start positions of candidate matches, keyed by (text index, passage index)."""
        candidate_starts = defaultdict(set)
        for window_index in self._sizes:
            for starts, passage_idx, offset in window_index.collisions(symbols):
                text_indices = (
                    np.searchsorted(
                        bounds, starts + window_index.width // 2, side="right"
                    )
                    - 1
                )
                for text_idx, start in zip(
                    text_indices.tolist(), starts.tolist(), strict=True
                ):
                    candidate_starts[text_idx, passage_idx].add(start - offset)
        return candidate_starts


def _map_passages_to_items(
    items: list[tuple[int | None, str]], min_line_words: int
) -> dict[bytes, set[int | None]]:
    """Map the word hashes of each item and long line to the IDs of the items it comes from."""
    entries = [(item_id, text, 1) for item_id, text in items]
    entries += [
        (item_id, line, min_line_words)
        for item_id, text in items
        if "\n" in text
        for line in text.split("\n")
    ]
    hashed_passages = (
        symbols
        for words in WordBatch.without_punctuation(
            pa.array([text for _, text, _ in entries], pa.string())
        )
        for symbols in np.split(words.hashes(), words.bounds[1:-1])
    )
    item_ids_by_passage = defaultdict(set)
    for (item_id, _, min_words), symbols in zip(entries, hashed_passages, strict=True):
        if len(symbols) >= max(min_words, 1):
            item_ids_by_passage[symbols.tobytes()].add(item_id)
    return item_ids_by_passage


def _merge_candidate_ranges(
    positions: list[int], edits: int, length: int, text_start: int, text_end: int
) -> list[list[int]]:
    """Return merged word ranges covering any match that starts near ``positions``, clipped to the text bounds."""
    merged: list[list[int]] = []
    for position in positions:
        start = max(position - 2 * edits, text_start)
        end = min(position + length + 2 * edits, text_end)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
