import random
import string

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, levenshtein

from claimstar.llm import line_dedup
from claimstar.llm.edit_distance import within_edit_distance
from claimstar.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    random_words,
    collect_results,
)


def close(left, right, max_edits):
    """Return whether the edit distance is at most ``max_edits``, recursively trying each edit at the first mismatch."""
    if abs(len(left) - len(right)) > max_edits or not max_edits or left == right:
        return left == right
    mismatch_pos = next(
        (
            pos
            for pos, pair in enumerate(zip(left, right, strict=False))
            if pair[0] != pair[1]
        ),
        None,
    )
    return mismatch_pos is None or any(
        close(left[mismatch_pos + i :], right[mismatch_pos + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(texts, max_edits, length_for_max_edits):
    def get_edit_threshold(line, other):
        return min(
            max_edits, max_edits * max(len(line), len(other)) // length_for_max_edits
        )

    seen, results = set(), []
    for text in texts:
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if not line.strip(" "):
                retained_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(
                close(line, other, get_edit_threshold(line, other)) for other in seen
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(line)
        results.append(("\n".join(retained_lines), n_exact, n_near))
    return results


def test_banded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(1)
    left_texts = [
        "".join(rng.choices("ab😀", k=rng.randrange(rng.choice([6, 90]))))
        for _ in range(3000)
    ]
    right_texts = [
        "".join(apply_random_edits(rng, left, rng.randrange(7), "ab😀"))
        for left in left_texts
    ]
    pairs_df = spark.createDataFrame(
        pa.table({"a": left_texts, "b": right_texts})
    ).repartition(4)
    mismatch_conditions = [
        within_edit_distance(col("a"), col("b"), max_edits)
        != (levenshtein("a", "b") <= max_edits)
        for max_edits in (0, 1, 2, 4)
    ]
    assert tuple(pairs_df.agg(*map(count_if, mismatch_conditions)).first()) == (
        0,
        0,
        0,
        0,
    )


@pytest.mark.parametrize(("edits", "shortest"), [(2, 24), (3, 4)])
def test_dedup_matches_brute_force_with_skewed_buckets(
    spark, monkeypatch, edits, shortest
):
    monkeypatch.setattr(line_dedup, "TILE", 4)
    rng = random.Random(edits)
    base_lines = [
        " ".join(random_words(rng, count)) for count in (1, 2, 3, 4, 4, 5, 9, 9, 20)
    ]
    lines = [
        "".join(apply_random_edits(rng, base, rng.randrange(5), "xyz😀"))
        for base in base_lines * 12 + base_lines[-2:-1] * 250
    ]
    lines += [
        f"Your parcel with the number {''.join(rng.choices(string.digits, k=rng.randint(5, 6)))} left"
        for _ in range(200)
    ]
    lines += [
        f"{base_lines[-1]} {' '.join(random_words(rng, 4))[:12]}" for _ in range(60)
    ] + ["", "  "] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    deduped_df = dedup_lines(
        make_documents(spark, reversed(list(enumerate(texts)))), edits, shortest
    )
    assert collect_results(deduped_df, "text", "n_exact", "n_near") == brute_force(
        texts, edits, shortest
    )


def test_edit_threshold_for_short_lines_scales_with_longer_line(spark):
    # These lines and their misspellings are synthetic test data.
    cases = [
        ("Heti, eror anesti.", "Heti eror anesti.", 1),
        ("abcdefghijklmnopqrstuv", "abcdefg-hijklmno-pqrstuv", 1),
        ("ABCDEFG-HIJKLMNO-PQRSTUV", "ABCDEFGHIJKLMNOPQRSTUV", 1),
        ("Kolo menata", "Kolo menata!", 1),
        ("Sura dinel opa.", "Sure dinel opo.", 0),
        ("Chapter 101", "Chapter 102", 0),
    ]
    docs = make_documents(
        spark, enumerate(f"{first}\n{second}" for first, second, _ in cases)
    )
    assert collect_results(dedup_lines(docs), "n_near") == [
        (n_near,) for _, _, n_near in cases
    ]


def test_handles_edge_cases_and_long_texts(spark):
    rng = random.Random(5)
    long_line = " ".join(random_words(rng, 20_000))
    multiline_text = "\n".join(map(str, range(30_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\na"),
        (3, "a\n\na"),
        (4, long_line),
        (5, multiline_text),
        (None, f"b\nX{long_line[1:-1]}"),
    ]
    assert collect_results(
        dedup_lines(make_documents(spark, rows)),
        "doc_id",
        "text",
        "n_lines",
        "n_exact",
        "n_near",
    ) == [
        (1, None, 0, 0, 0),
        (2, "", 0, 0, 0),
        (3, "", 2, 2, 0),
        (3, "a\n", 2, 1, 0),
        (4, long_line, 1, 0, 0),
        (5, multiline_text, 30_000, 0, 0),
        (None, "b", 2, 0, 1),
    ]


def test_preserves_whitespace_only_lines(spark):
    deduped_df = dedup_lines(
        make_documents(spark, [(1, "\t"), (2, "\t"), (3, "\ta\r\n \t\r\n\ta\r\n \t\r")])
    )
    assert collect_results(deduped_df, "text", "n_lines") == [
        ("\t", 0),
        ("\t", 0),
        ("\ta\r\n \t\r\n \t\r", 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_results(dedup_lines(make_documents(spark, [])), "text") == []


def test_line_in_multiple_skewed_buckets_is_written_once_per_cell(spark, monkeypatch):
    spilled_dfs, original_spill = {}, line_dedup.spill
    monkeypatch.setattr(
        line_dedup,
        "spill",
        lambda df, label: spilled_dfs.setdefault(label, original_spill(df, label)),
    )
    # This line and its corrupted variants are synthetic test data.
    rng = random.Random(7)
    base = " ".join(random_words(rng, 60))
    texts = [
        base[:pos] + "".join(rng.choices("vwxyz", k=3)) + base[pos:]
        for pos in rng.choices(range(len(base)), k=300)
    ]
    deduped_df = dedup_lines(make_documents(spark, enumerate(texts)))
    assert collect_results(deduped_df, "text", "n_exact", "n_near") == brute_force(
        texts, 2, 24
    )
    assert spilled_dfs["cells"].count() < 6 * len(texts)
