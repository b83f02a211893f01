import hashlib
import os
import random
import re

import numpy as np
import pytest

from claimstar.llm import suffix_dedup
from claimstar.llm.jobs import read_table, repeated_passages
from claimstar.llm.suffix_dedup import remove_repeated_passages
from claimstar.llm.suffix_runs import LOCATION_DTYPE, SortedRun
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    random_words,
    collect_results,
)
from tests.support import to_tuples


def brute_force(texts, length):
    """Return the removed byte ranges and the remaining bytes of each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        runs = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed_mask)
        ]
        results.append(
            (
                runs,
                bytes(
                    byte
                    for byte, flag in zip(data, removed_mask, strict=True)
                    if not flag
                ),
            )
        )
    return results


@pytest.mark.parametrize("count", [0, 1, 2, 7, 16])
def test_merging_front_coded_runs_returns_sorted_keys_and_common_prefix_lengths(count):
    rng = np.random.default_rng(count)
    runs = []
    expected = []
    for run_id in range(count):
        keys = rng.integers(0, 3, (rng.integers(1, 60), 6), dtype=np.uint8)
        locations = np.array([(run_id, i, 0) for i in range(len(keys))], LOCATION_DTYPE)
        runs.append(SortedRun.sort(keys, locations).front_coded())
        expected += zip(map(bytes, keys), locations.tolist(), strict=True)
    merged = SortedRun.merge(runs, 6)
    keys = list(map(bytes, merged.keys))
    assert keys == sorted(keys)
    assert sorted(zip(keys, merged.places.tolist(), strict=True)) == sorted(expected)
    assert merged.shared.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *keys], keys, strict=False)
    ]


@pytest.mark.parametrize(
    ("length", "options"), [(100, {}), (30, {"bucket_size": 40, "fan_out": 8})]
)
def test_dedup_matches_brute_force_with_skewed_seeds_and_multiple_levels(
    spark, length, options
):
    rng = random.Random(length)
    shared_passages = [
        " ".join(random_words(rng, 60))[:size]
        for size in (length - 4, length - 1, length, length + 1, 3 * length)
    ]

    def generate_fragment():
        passage = "".join(
            apply_random_edits(
                rng, rng.choice(shared_passages), rng.randrange(2), "xé\0"
            )
        )
        return rng.choice(
            [
                passage,
                passage,
                " ".join(random_words(rng, 5)),
                "ab" * rng.randrange(length),
            ]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(5)))
        for _ in range(150)
    ] + [shared_passages[-1]] * 60
    deduped_df = remove_repeated_passages(
        make_documents(spark, reversed(list(enumerate(texts)))), length, **options
    )
    assert collect_results(deduped_df, "removed", "kept_bytes") == brute_force(
        texts, length
    )


def test_dedup_handles_edge_case_rows_and_long_text(spark):
    rng = random.Random(3)
    passage = " ".join(random_words(rng, 30))
    long_text = " ".join(random_words(rng, 30_000))
    rows = [
        (-1, None),
        (2, ""),
        (3, f"é{passage}é"),
        (3, f"é{passage}é"),
        (4, long_text + long_text[70_000:90_000]),
        (None, f"x©{passage}èy"),
    ]
    deduped_df = remove_repeated_passages(make_documents(spark, rows))
    assert collect_results(deduped_df, "doc_id", "text") == [
        (-1, None),
        (2, ""),
        (3, ""),
        (3, f"é{passage}é"),
        (4, long_text),
        (None, "xy"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_results(remove_repeated_passages(make_documents(spark, [])), "text")
        == []
    )


def test_repeated_passages_job_matches_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            to_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
        ),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(runs),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (runs, kept_bytes) in zip(
            doc_ids, texts, brute_force(texts, 100), strict=True
        )
    ]
    assert sorted(to_tuples(repeated_passages(spark, sample_dir))) == expected


def test_heavily_duplicated_passage_does_not_emit_one_row_per_window(
    spark, monkeypatch
):
    row_counts = []
    merge_runs = suffix_dedup._maximal_runs
    monkeypatch.setattr(
        suffix_dedup,
        "_maximal_runs",
        lambda df: row_counts.append(df.count()) or merge_runs(df),
    )
    texts = [" ".join(random_words(random.Random(4), 40))[:200]] * 1500
    deduped_df = remove_repeated_passages(make_documents(spark, enumerate(texts)))
    assert collect_results(deduped_df, "removed", "kept_bytes") == brute_force(
        texts, 100
    )
    assert row_counts[0] < 3 * len(texts)
