"""Exact substring deduplication with a sparse suffix array, built by a distributed merge sort.

A window is any substring of the minimum match length. Its seed is its minimizer: the substring of about a
third of that length with the smallest hash. Equal windows therefore have the same seed at the same offset,
and adjacent windows usually share a seed. Only suffixes that start at a seed are sorted (about one in 35),
and only if the seed's hash occurs at least twice in the corpus. Hashes only prune candidates; every match
is verified by comparing bytes.

Tasks sort their suffixes into runs, partition the runs by bucket and front-code them for the shuffle. A
loser tree merges each bucket into its part of the suffix array and longest common prefix (LCP) array, which
are then scanned for duplicates. This follows Bingmann, Sanders and Schimek, "Communication-Efficient String
Sorting" (2020), but hash-partitions by seed since no ordering is needed across seeds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    sequence,
    substring,
    transform,
    when,
)

from claimstar.llm.frames import Corpus, let, get_shuffle_partitions, spill
from claimstar.llm.suffix_runs import (
    LOCATION_DTYPE,
    SortedRun,
    compute_lcp_array,
    argsort_rows,
)
from claimstar.llm.words import concat_ranges, sliding_uint64_view, mix64
from claimstar.operators.combine import splittable_join

# Batch sizes for long texts: windows per hashing step, and spans per suffix extraction step.
_WINDOW_BATCH_SIZE = 1 << 16
_SPAN_BATCH_SIZE = 512
_POSITION_MASK = (1 << 18) - 1

_RUNS_SCHEMA = pa.schema(
    {"bucket": pa.int32()}
    | dict.fromkeys(["shared", "tails", "places", "repeats"], pa.binary())
)
_RUNS_DDL = "bucket int, shared binary, tails binary, places binary, repeats binary"


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, bucket_size: int = 100_000, fan_out: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings are compared as UTF-8 bytes,
    never cross documents, may overlap, and are matched against the original input.

    Adds ``n_bytes`` (the input size), ``removed`` (the ``start`` and exclusive ``end`` of each maximal range
    of removed bytes) and ``kept_bytes``. ``text`` is replaced with the remaining text, dropping any
    character that was only partially removed.

    A task sorts or merges about ``bucket_size`` suffixes at once and writes to at most ``fan_out`` buckets;
    a corpus with more buckets is merged in several levels. Neither setting affects the result.

    A null text stays null and is treated as empty. Among duplicate rows, one counts as the first
    occurrence. Rows with a null id are ordered last, and an empty input produces an empty output.
    """
    if not 9 <= length <= 30_000 or fan_out < 2:
        raise ValueError(
            "length must be between 9 and 30,000 bytes, and fan_out at least 2"
        )
    corpus = Corpus.of(docs)
    texts = corpus.texts().selectExpr("doc", "binary(text) AS text")
    encoder = _WindowEncoder(length, seed=min(max(length // 3, 8), 32))

    spans = spill(
        texts.mapInArrow(encoder.spans, "doc long, seed long, span long"), "spans"
    )
    duplicate_seeds = spill(spans.groupBy("seed").count().where("count > 1"), "seeds")
    num_suffixes = duplicate_seeds.agg(F.sum("count")).first()[0] or 0
    num_buckets = max(
        math.ceil(num_suffixes / bucket_size), 2 * get_shuffle_partitions(docs)
    )
    # Avoid skew: if a seed would overflow a bucket, partition its windows individually by their full content.
    is_hot_seed = col("count") > max(num_suffixes / num_buckets, min(bucket_size, 1024))
    candidate_spans = (
        splittable_join(spans, duplicate_seeds, ["seed"])
        .groupBy("doc")
        .agg(
            collect_list(when(~is_hot_seed, col("span"))).alias("whole"),
            collect_list(when(is_hot_seed, col("span"))).alias("split"),
        )
    )
    # Use a deterministic order so that a retried task produces the same runs.
    candidates = texts.join(
        spill(candidate_spans, "suffixes"), "doc"
    ).sortWithinPartitions("doc")
    repeats = _MergeSort(encoder, num_buckets, bucket_size, fan_out).repeats(candidates)
    return corpus.annotate(
        spill(_maximal_runs(repeats), "repeats"), _build_output_columns
    )


@dataclass(frozen=True)
class _WindowEncoder:
    """Groups windows of ``length`` bytes into spans and encodes them as sort keys.

    A span is a sequence of consecutive windows that share a seed of ``seed`` bytes. It is packed as the
    seed's position and the number of bytes covered before and from that position. Its sort key is the suffix
    at the seed, then the bytes before the seed in reverse, both padded, followed by those two lengths.
    """

    length: int
    seed: int

    @property
    def reach(self) -> int:
        """The maximum byte offset of a seed within its window."""
        return self.length - self.seed

    @property
    def key_width(self) -> int:
        return self.length + self.reach + 4

    def spans(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert texts to rows of (document, seed hash, span)."""
        buffer, num_rows = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
                for seeds, spans in self._spans_of(text.as_py()):
                    buffer.append((np.full(len(spans), doc), seeds, spans))
                    num_rows += len(spans)
                    if num_rows >= _WINDOW_BATCH_SIZE:
                        yield _concat_to_record_batch(buffer, ["doc", "seed", "span"])
                        buffer, num_rows = [], 0
        if buffer:
            yield _concat_to_record_batch(buffer, ["doc", "seed", "span"])

    def _spans_of(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for base in range(0, len(text) - self.length + 1, _WINDOW_BATCH_SIZE):
            hashes = _rolling_hashes(
                text[base : base + _WINDOW_BATCH_SIZE + self.length - 1], self.seed
            )
            minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes))
            covered = 1
            while covered <= self.reach:
                step = min(covered, self.reach + 1 - covered)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            changes = np.flatnonzero(minimizers[1:] != minimizers[:-1])
            first = np.concatenate([[0], changes + 1])
            last = np.concatenate([changes, [len(minimizers) - 1]])
            seed_pos = minimizers[first] & _POSITION_MASK
            yield hashes[seed_pos], (base + seed_pos) << 32 | (
                seed_pos - first
            ) << 16 | (last + self.length - seed_pos)

    def single_windows(self, spans: np.ndarray) -> np.ndarray:
        """Explode spans into one span per window, each anchored at the start of its window."""
        seed_pos, before, after = _unpack_spans(spans)
        counts = before + after - self.length + 1
        return (
            np.repeat(seed_pos - before, counts) + concat_ranges(counts)
        ) << 32 | self.length

    def surroundings(self, text: bytes) -> np.ndarray:
        """Return a view of each position's context: the bytes that a span seeded there could cover."""
        padded = np.frombuffer(bytes(self.reach) + text + bytes(self.length), np.uint8)
        return sliding_window_view(padded, self.reach + self.length)

    def keys(self, contexts: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Build the sort key of each span from its context bytes."""
        _, before, after = _unpack_spans(spans)
        suffixes = contexts[:, self.reach :] * (np.arange(self.length) < after[:, None])
        reversed_prefixes = contexts[:, self.reach - 1 :: -1] * (
            np.arange(self.reach) < before[:, None]
        )
        return np.hstack(
            [
                suffixes,
                reversed_prefixes,
                np.column_stack([before, after]).astype("<u2").view(np.uint8),
            ]
        )

    def drop_copies(self, run: SortedRun) -> tuple[SortedRun, np.ndarray]:
        """Deduplicate spans, keeping the first occurrence. Return the new run and the duplicates' intervals."""
        is_new_key = run.shared < self.key_width
        occurrence_order = np.lexsort(
            (run.places["position"], run.places["doc"], np.cumsum(is_new_key))
        )
        duplicates = occurrence_order[~is_new_key]
        repeats = _build_intervals(
            run.places[duplicates], *_decode_extents(run.keys[duplicates])
        )
        return (
            SortedRun(
                run.keys[is_new_key],
                run.places[occurrence_order[is_new_key]],
                run.shared[is_new_key],
            ),
            repeats,
        )

    def partial_repeats(self, run: SortedRun) -> np.ndarray:
        """Find windows shared by distinct spans and return intervals for all but the first occurrence.

        Two windows with ``offset`` bytes before the seed are equal if their suffixes match on the remaining
        ``length - offset`` bytes and their reversed prefixes match on ``offset`` bytes. Each condition
        corresponds to a contiguous range in a sort order.
        """
        has_neighbour = np.maximum(run.shared, np.roll(run.shared, -1)) >= self.seed
        keys = run.keys[has_neighbour]
        locations = run.places[has_neighbour]
        lcp = run.shared[has_neighbour]
        before, after = _decode_extents(keys)
        reversed_prefixes = keys[:, self.length : -4]
        prefix_order = argsort_rows(reversed_prefixes)
        prefix_lcp = compute_lcp_array(reversed_prefixes[prefix_order])
        prefix_ranks = np.argsort(prefix_order)
        occurrence_order = np.lexsort((locations["position"], locations["doc"]))

        repeated_before, repeated_after = np.zeros((2, len(keys)), np.int64)
        for offset in range(self.reach + 1):
            rows = occurrence_order[
                ((before >= offset) & (after >= self.length - offset))[occurrence_order]
            ]
            group_ids = np.cumsum(lcp < self.length - offset)[rows] << 32
            group_ids |= np.cumsum(prefix_lcp < offset)[prefix_ranks[rows]]
            group_order = np.argsort(group_ids, kind="stable")
            duplicates = rows[group_order[1:][np.diff(group_ids[group_order]) == 0]]
            repeated_before[duplicates] = offset
            repeated_after[duplicates] = np.maximum(
                repeated_after[duplicates], self.length - offset
            )
        # Every window in a span contains its seed, so the duplicate windows form a single interval.
        has_repeat = repeated_after > 0
        return _build_intervals(
            locations[has_repeat],
            repeated_before[has_repeat],
            repeated_after[has_repeat],
        )


@dataclass(frozen=True)
class _MergeSort:
    """Shuffles suffixes to their destination buckets as sorted runs and finds the duplicates in each bucket.

    Each level resolves one base-``fan_out`` digit of the bucket id; ``stride`` is the place value of that
    digit. Spans are deduplicated at every level, keeping the first occurrence, so duplicates never accumulate.
    """

    windows: _WindowEncoder
    buckets: int
    run_size: int
    fan_out: int

    def repeats(self, candidates: DataFrame) -> DataFrame:
        """Return ``doc``, ``start`` and ``end`` of intervals that together cover all duplicate windows."""
        stride = 1
        while stride * self.fan_out < self.buckets:
            stride *= self.fan_out
        runs = self._first_runs(candidates, stride)
        while stride > 1:
            stride //= self.fan_out
            runs = self._merged_runs(runs, stride)

        def find_repeats(bucket: pa.Table) -> pa.Table:
            run, repeats = self._merge(bucket)
            repeats = _merge_intervals(
                np.concatenate([repeats, self.windows.partial_repeats(run)])
            )
            return pa.table(list(repeats.T), ["doc", "start", "end"])

        return runs.groupBy("bucket").applyInArrow(
            find_repeats, "doc long, start long, end long"
        )

    def _first_runs(self, candidates: DataFrame, stride: int) -> DataFrame:
        def build_sorted_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, num_rows = [], 0
            for chunk in self._suffixes(batches):
                buffer.append(chunk)
                num_rows += len(chunk[0])
                if num_rows >= self.run_size:
                    yield self._sort_and_deal(buffer, stride)
                    buffer, num_rows = [], 0
            if buffer:
                yield self._sort_and_deal(buffer, stride)

        return candidates.mapInArrow(build_sorted_runs, _RUNS_DDL)

    def _merged_runs(self, runs: DataFrame, stride: int) -> DataFrame:
        def merge_and_repartition(bucket: pa.Table) -> pa.Table:
            return pa.table(
                self._deal(*self._merge(bucket), bucket["bucket"][0].as_py(), stride)
            )

        return runs.groupBy("bucket").applyInArrow(merge_and_repartition, _RUNS_DDL)

    def _suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield spans with their context bytes, their document and a flag for windows split from a hot seed."""
        for batch in batches:
            for doc, text, *span_lists in zip(
                *(batch[name] for name in ("doc", "text", "whole", "split")),
                strict=True,
            ):
                contexts = self.windows.surroundings(text.as_py())
                for is_split, span_list in enumerate(span_lists):
                    span_list = span_list.values.to_numpy()
                    for start in range(0, len(span_list), _SPAN_BATCH_SIZE):
                        spans = span_list[start : start + _SPAN_BATCH_SIZE]
                        spans = (
                            self.windows.single_windows(spans) if is_split else spans
                        )
                        yield spans, contexts[spans >> 32], np.full(
                            len(spans), doc.as_py()
                        ), np.full(len(spans), bool(is_split))

    def _sort_and_deal(
        self, chunks: list[tuple[np.ndarray, ...]], stride: int
    ) -> pa.RecordBatch:
        spans, contexts, docs, is_split = map(np.concatenate, zip(*chunks, strict=True))
        keys = self.windows.keys(contexts, spans)
        hashes = _row_hashes(keys[:, : self.windows.seed])
        hashes[is_split] = _row_hashes(keys[is_split])
        locations = np.empty(len(spans), LOCATION_DTYPE)
        locations["doc"], locations["position"], locations["home"] = (
            docs,
            spans >> 32,
            hashes % self.buckets,
        )
        source_bucket = (
            int(mix64((docs[:1] ^ spans[:1]).view(np.uint64))[0]) % self.buckets
        )
        return self._deal(
            *self.windows.drop_copies(SortedRun.sort(keys, locations)),
            source_bucket,
            stride,
        )

    def _deal(
        self, run: SortedRun, repeats: np.ndarray, source_bucket: int, stride: int
    ) -> pa.RecordBatch:
        """Partition a run by next-level bucket. Duplicate intervals found so far stay in ``source_bucket``."""
        targets = run.places["home"] // stride * stride + source_bucket % stride
        order = np.argsort(targets, kind="stable")
        partitions = np.split(order, np.flatnonzero(np.diff(targets[order])) + 1)
        rows = [
            {"bucket": targets[part[0]], **run.take(part).front_coded()}
            for part in partitions
            if len(part)
        ]
        return pa.RecordBatch.from_pylist(
            [
                *rows,
                {
                    "bucket": source_bucket,
                    "repeats": _merge_intervals(repeats).tobytes(),
                },
            ],
            _RUNS_SCHEMA,
        )

    def _merge(self, bucket: pa.Table) -> tuple[SortedRun, np.ndarray]:
        rows = bucket.to_pylist()
        merged = SortedRun.merge(
            [row for row in rows if row["places"]], self.windows.key_width
        )
        run, new_repeats = self.windows.drop_copies(merged)
        previous_repeats = np.frombuffer(
            b"".join(row["repeats"] or b"" for row in rows), np.int64
        ).reshape(-1, 3)
        return run, np.concatenate([previous_repeats, new_repeats])


def _concat_to_record_batch(
    chunks: list[tuple[np.ndarray, ...]], names: list[str]
) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*chunks, strict=True)], names
    )


def _rolling_hashes(data: bytes, size: int) -> np.ndarray:
    """Hash the ``size``-byte substring at each position. ``size`` must be at least 8."""
    block_hashes = mix64(sliding_uint64_view(data).copy())
    count = len(data) - size + 1
    hashes = block_hashes[size - 8 :].copy()
    for offset in range(0, size - 8, 8):
        hashes *= 0x9E3779B97F4A7C15
        hashes += block_hashes[offset : offset + count]
    return hashes.view(np.int64)


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for block in (
        np.ascontiguousarray(np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]))
        .view("<u8")
        .T
    ):
        hashes = mix64(hashes + block)
    return hashes


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return spans >> 32, spans >> 16 & 0xFFFF, spans & 0xFFFF


def _decode_extents(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys[:, -4:]).view("<u2").astype(np.int64).T


def _build_intervals(
    places: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [places["doc"], places["position"] - before, places["position"] + after]
    )


def _merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge each document's overlapping or adjacent intervals, giving one row per passage rather than per window."""
    if not len(intervals):
        return intervals
    docs, doc_indices = np.unique(intervals[:, 0], return_inverse=True)
    starts, ends = (
        np.sort(doc_indices << 32 | intervals[:, column]) for column in (1, 2)
    )
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    return np.column_stack([docs[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])


def _maximal_runs(intervals: DataFrame) -> DataFrame:
    """Merge intervals per document. Starts and ends sort separately; a start past the previous end marks a gap."""
    endpoints = intervals.groupBy("doc").agg(
        expr("sort_array(collect_list(int(start))) AS starts"),
        expr("sort_array(collect_list(int(end))) AS ends"),
    )
    return endpoints.selectExpr(
        "doc",
        """zip_with(filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),
                    filter(ends, (end, i) -> coalesce(get(starts, i + 1) > end, true)),
                    (start, end) -> named_struct('start', start, 'end', end)) AS removed""",
    )


def _build_output_columns(found: Column) -> dict[str, Column]:
    removed = found["removed"]
    content = coalesce("text", lit("")).cast("binary")

    def get_segment_before(data: Column, interval_index: Column) -> Column:
        start = coalesce(get(removed, interval_index - 1)["end"], lit(0))
        end = coalesce(get(removed, interval_index)["start"], F.length(data))
        return substring(data, start + 1, end - start).cast("string")

    indices = sequence(lit(0), F.size(removed))
    segments = let(
        content, lambda data: transform(indices, lambda i: get_segment_before(data, i))
    )
    valid_segments = transform(
        segments,
        lambda s: when(is_valid_utf8(s), s).otherwise(
            btrim(make_valid_utf8(s), lit("�"))
        ),
    )
    return {
        "text": when(removed.isNull(), col("text")).otherwise(
            array_join(valid_segments, "")
        ),
        "n_bytes": F.length(content).cast("long"),
        "removed": coalesce(removed, array()),
        "kept_bytes": when(removed.isNull(), content).otherwise(
            array_join(segments, "").cast("binary")
        ),
    }
