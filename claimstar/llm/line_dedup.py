"""Remove exact and near-duplicate lines using only built-in Spark functions.

Near duplicates are found with the partition-based join of Li, Deng, Wang and Feng, "Pass-Join" (2011). Each
line is split into ``edits + 1`` segments, so a near duplicate contains at least one segment unchanged at a
nearby position. Lines are indexed by length and segment, and probe the index at their own and slightly
shorter lengths. Text is fetched only for lines that have a candidate match.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    levenshtein,
    lit,
    ltrim,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from claimstar.llm.edit_distance import common_prefix_length, within_edit_distance
from claimstar.llm.frames import Corpus, let, spill, get_unused_column_name
from claimstar.operators.combine import splittable_join

# Buckets with more lines than this are split into sub-buckets before pairwise comparison.
LARGE_BUCKET_THRESHOLD = 32
# Lines that still share a key are compared in tiles of this size, which can run in separate tasks.
TILE = 256
# A character class with at least this many characters is selective enough without a segment key.
_DISCRIMINATING_CHARS = 16


class _Probe(NamedTuple):
    """A substring that may match ``segment`` of a line ``gap`` characters shorter, offset by ``shift``."""

    gap: int
    segment: int
    shift: int

    def key(self, line: Column, length: Column, edits: int) -> Column:
        indexed_length = length - self.gap
        start, end = (
            floor(indexed_length.cast("long") * boundary / (edits + 1)).cast("int")
            for boundary in (self.segment, self.segment + 1)
        )
        return xxhash64(
            indexed_length,
            lit(self.segment),
            substring(line, start + self.shift + 1, end - start),
        )


def _generate_probes(edits: int) -> Iterator[_Probe]:
    """Yield the probes needed to find every match within ``edits`` edits.

    Shifts are bounded because some unchanged segment has no more edits than segments on either side of it.
    """
    for gap in range(edits + 1):
        for segment in range(edits + 1):
            segments_after = edits - segment
            for shift in range(
                max(-segment, gap - segments_after),
                min(segment, gap + segments_after) + 1,
            ):
                yield _Probe(gap, segment, shift)


def dedup_lines(
    docs: DataFrame, edits: int = 2, length_threshold: int = 24
) -> DataFrame:
    """Remove each line of ``text`` that is within ``edits`` character edits of an earlier line.

    Lines are ordered by ``doc_id``, then line number, and are compared against the original input. Text is
    split on line feeds. Blank lines (ASCII whitespace only) are always kept.

    A few edits can turn a short line into an unrelated one. If both lines are shorter than ``length_threshold``,
    the edit limit is therefore scaled in proportion to the longer line and rounded down: by default, one edit
    from 12 characters and none below that.

    Adds ``n_lines`` (non-blank lines), ``n_exact`` (exact duplicates removed) and ``n_near`` (near duplicates
    removed). Null text stays null and has no lines. Among duplicate rows, one is treated as the earliest. Rows
    with a null id sort last, and empty input returns an empty DataFrame.
    """
    corpus = Corpus.of(docs)
    probes = list(_generate_probes(edits))
    key_cols = [f"key_{i}" for i in range(len(probes))]

    lines = corpus.texts().select(
        "doc", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.where(~_is_blank(col("line"))).withColumn("length", F.length("line"))
    # Slicing ASCII lines as binary avoids scanning the preceding characters and gives the same hashes.
    lines = lines.withColumn(
        "ascii", expr("if(octet_length(line) = length, binary(line), NULL)")
    )
    hashes = (
        when(isnull("ascii"), probe.key(col("line"), col("length"), edits))
        .otherwise(probe.key(col("ascii"), col("length"), edits))
        .alias(key_col)
        for probe, key_col in zip(probes, key_cols, strict=True)
    )
    # Lines are treated as exact duplicates if both the full-line hash and all segment hashes match.
    distinct_lines = (
        lines.select(
            xxhash64("line").alias("id"),
            "length",
            *hashes,
            struct("doc", "number").alias("place"),
        )
        .groupBy("id", "length", *key_cols)
        .agg(F.min("place").alias("place"))
    )
    distinct_lines = spill(distinct_lines, "lines")

    # The shortest line that is allowed k edits can match a line k characters shorter.
    min_length = min(
        (math.ceil(length_threshold * k / edits) - k for k in range(1, edits + 1)),
        default=length_threshold,
    )
    long_lines = distinct_lines.where(col("length") >= min_length)
    segment_cols = [
        key_col
        for probe, key_col in zip(probes, key_cols, strict=True)
        if probe.gap == probe.shift == 0
    ]
    hits = spill(_probe_index(long_lines, segment_cols, key_cols), "hits")
    candidates = spill(
        _attach_line_text(hits.join(long_lines, "id"), corpus.texts(), edits),
        "candidates",
    )
    near_duplicates = _find_near_duplicate_lines(candidates, edits, length_threshold)

    flags = distinct_lines.selectExpr("place", "false AS near").unionByName(
        near_duplicates.selectExpr("place", "true AS near")
    )
    line_numbers_by_doc = flags.groupBy("place.doc").agg(
        expr("collect_list(if(near, NULL, place.number)) AS first"),
        expr("collect_set(if(near, place.number, NULL)) AS near"),
    )
    rebuilt_col = get_unused_column_name(docs, "_rebuilt")
    annotated = corpus.annotate(
        line_numbers_by_doc,
        lambda line_numbers: {rebuilt_col: _rebuild_text(line_numbers)},
    )
    output_cols = {
        name: col(rebuilt_col)[name]
        for name in ("text", "n_lines", "n_exact", "n_near")
    }
    return annotated.withColumns(output_cols).drop(rebuilt_col)


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(string.whitespace)) == ""


def _probe_index(
    lines: DataFrame, segment_cols: list[str], key_cols: list[str]
) -> DataFrame:
    """Return each line's ``id`` with the segment index ``buckets`` it shares with another line."""
    index = lines.select(explode(array(*segment_cols)).alias("bucket"), "id")
    index = index.groupBy("bucket").agg(
        F.min("id").alias("member"), (count("*") > 1).alias("several")
    )
    probes = lines.select(explode(array(*key_cols)).alias("bucket"), "id")
    # Joining on the bitwise complement lets Spark split a skewed bucket, like splittable_join, without widening rows.
    hits = probes.join(
        index.withColumnRenamed("bucket", "indexed"), expr("~bucket = ~indexed")
    )
    hits = hits.where("several OR id <> member")
    # Lines indexed in the same bucket match each other. A bucket's sole member is emitted by the lines that probe it.
    bucket_members = hits.selectExpr(
        "bucket", "explode(if(several, array(id), array(id, member))) AS id"
    )
    return bucket_members.groupBy("id").agg(collect_set("bucket").alias("buckets"))


def _attach_line_text(hits: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Return ``bucket``, ``indexed`` (the bucket's line length), ``place`` and ``line`` for each hit."""
    hits_by_doc = hits.groupBy("place.doc").agg(
        collect_list(struct("place", "buckets")).alias("hits")
    )

    def attach_lines(lines: Column) -> Column:
        return transform(
            "hits", lambda hit: hit.withField("line", lines[hit["place"]["number"]])
        )

    lines = texts.join(hits_by_doc, "doc").select(
        inline(let(split("text", "\n"), attach_lines))
    )
    line, length = col("line"), col("length")
    probe_keys = array(
        *(
            struct(
                probe.key(line, length, edits).alias("bucket"),
                (length - probe.gap).alias("indexed"),
            )
            for probe in _generate_probes(edits)
        )
    )
    candidates = lines.withColumn("length", F.length(line)).select(
        "place", "line", "buckets", inline(probe_keys)
    )
    return candidates.where("array_contains(buckets, bucket)").drop("buckets")


def _is_near_duplicate(
    line: Column, other: Column, edits: int, length_threshold: int
) -> Column:
    max_length = greatest(F.length(line), F.length(other))
    within_scaled_limit = (
        levenshtein(line, other) * length_threshold <= max_length * edits
    )
    return when(max_length < length_threshold, within_scaled_limit).otherwise(
        within_edit_distance(line, other, edits)
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, edits: int, length_threshold: int
) -> DataFrame:
    """Return the ``place`` of each line that is a near duplicate of an earlier line in one of its buckets.

    Comparing against the bucket's earliest line resolves a cluster of near duplicates in one pass. Each remaining
    line is compared with the lines in its sub-buckets (``cells``) until one matches.
    """
    line = col("line")
    bucket_stats = candidates.groupBy("bucket", "indexed").agg(
        count("*").alias("size"),
        F.min(struct("place", "line")).alias("earliest"),
        common_prefix_length(F.min(line), F.max(line)).alias("head"),
        common_prefix_length(F.min(reverse(line)), F.max(reverse(line))).alias("tail"),
    )
    matches_earliest = (col("earliest.place") < col("place")) & _is_near_duplicate(
        line, col("earliest.line"), edits, length_threshold
    )
    sub_buckets = when(
        col("size") > LARGE_BUCKET_THRESHOLD, _sub_bucket_keys(edits)
    ).otherwise(array("bucket"))
    flagged = splittable_join(candidates, bucket_stats, ["bucket", "indexed"]).where(
        "place <> earliest.place"
    )
    flagged = flagged.select(
        "place", "line", matches_earliest.alias("settled"), sub_buckets.alias("cells")
    )
    # A line's buckets mostly yield the same sub-buckets, and a match in any bucket makes further checks unnecessary.
    flagged = flagged.groupBy("place", "line").agg(
        expr("any(settled) AS settled"),
        expr("array_distinct(flatten(collect_list(cells))) AS cells"),
    )
    members = spill(
        flagged.select("place", "line", "settled", explode("cells").alias("cell")),
        "cells",
    )

    tile_counts = (
        members.groupBy("cell")
        .count()
        .where("count > 1")
        .selectExpr("cell", f"ceil(count / {TILE}) AS tiles")
    )
    tiled = splittable_join(members, tile_counts, ["cell"])
    probe_side = tiled.where("NOT settled").selectExpr(
        "cell", "explode(sequence(0, tiles - 1)) AS tile", "place", "line"
    )
    build_side = tiled.selectExpr(
        "cell AS other_cell",
        "pmod(xxhash64(place), tiles) AS other_tile",
        "place AS other_place",
        "line AS other",
    )
    is_match = when(
        expr("other_place < place"),
        _is_near_duplicate(line, col("other"), edits, length_threshold),
    ).otherwise(False)
    matched = probe_side.join(
        build_side,
        expr("cell = other_cell AND tile = other_tile") & is_match,
        "left_semi",
    )
    return members.where("settled").select("place").unionByName(matched.select("place"))


def _sub_bucket_keys(edits: int) -> Column:
    """Return keys that split a large bucket such that near duplicates still share at least one key.

    Keys are derived from the line's core: the line without the bucket's common prefix and suffix. An edit affects
    at most two characters, so if the alphabet is partitioned into ``2 * edits + 1`` classes, two near-duplicate
    cores have the same subsequence in some class. If that subsequence is short, the key also includes a segment
    of the core, since near duplicates share one of those too. Otherwise the key is that class's subsequence of
    the whole line, which is the same across all of the line's buckets.
    """
    affix_length = least(col("head") + col("tail"), col("indexed"))
    gap = F.length("line") - col("indexed")
    n_classes = 2 * edits + 1

    def group_chars_by_class(text: Column) -> Column:
        def partition_codes(codes: Column) -> Column:
            class_ids = sequence(lit(0), lit(n_classes - 1))
            return transform(
                class_ids,
                lambda class_id: F.filter(
                    codes, lambda code: code % n_classes == class_id
                ),
            )

        return let(transform(split(text, ""), F.ascii), partition_codes)

    def build_keys(core: Column, line_classes: Column) -> Column:
        segment_keys = array(
            *(
                when(gap == probe.gap, probe.key(core, F.length(core), edits))
                for probe in _generate_probes(edits)
            )
        )

        def build_class_keys(codes: Column, class_id: Column) -> Column:
            composite_keys = transform(
                array_compact(segment_keys),
                lambda key: xxhash64("bucket", class_id, codes, key),
            )
            class_only_keys = array(xxhash64(class_id, line_classes[class_id]))
            return when(size(codes) < _DISCRIMINATING_CHARS, composite_keys).otherwise(
                class_only_keys
            )

        return flatten(transform(group_chars_by_class(core), build_class_keys))

    core_expr = substring("line", col("head") + 1, F.length("line") - affix_length)
    return let(
        group_chars_by_class(col("line")),
        lambda line_classes: let(
            core_expr, lambda core: build_keys(core, line_classes)
        ),
    )


def _rebuild_text(line_numbers: Column) -> Column:
    """Return the deduplicated text and counts, given line numbers of ``first`` occurrences and ``near`` duplicates."""
    first_indices, near_indices = (
        coalesce(line_numbers[name], array()) for name in ("first", "near")
    )

    def rebuild(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(_is_blank(line), i))
        )
        output_lines = transform(
            sort_array(
                concat(array_except(first_indices, near_indices), blank_indices)
            ),
            lambda i: lines[i],
        )
        n_lines = coalesce(array_size(lines) - array_size(blank_indices), lit(0)).cast(
            "long"
        )
        return struct(
            array_join(output_lines, "\n").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - size(first_indices)).alias("n_exact"),
            size(near_indices).cast("long").alias("n_near"),
        )

    return let(split("text", "\n"), rebuild)
