"""Decontamination tests. Benchmark items are synthetic and deliberately corrupted when injected into documents."""

import random
import re

import pytest

from claimstar.llm.cgk import substring_edit_distance
from claimstar.llm.decontamination import SearchConfig, find_contamination
from claimstar.llm.jobs import benchmark_contamination, read_table
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    random_words,
    collect_results,
)
from tests.support import make_df, get_physical_plan, to_tuples

ITEMS_SCHEMA = "item_id long, text string"


def reference_min_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(300):
        pattern = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randrange(90))
        assert substring_edit_distance(pattern, text) == reference_min_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 15_000])
def test_meets_recall_target_at_max_edits_without_false_positives(spark, block_bytes):
    rng = random.Random(2)
    config = SearchConfig(block_bytes=block_bytes)
    vocabulary = random_words(rng, 400)
    items = [rng.choices(vocabulary, k=count) for count in [*range(7, 80), 150, 400]]
    texts, expected = [], []
    for doc_id in range(900):
        item = items[doc_id % len(items)]
        max_edits = config.edits(len(item))
        corrupted_item = apply_random_edits(
            rng,
            item,
            max_edits * (1 if doc_id < 750 else 2),
            vocabulary + random_words(rng, 400),
        )
        words = (
            rng.choices(vocabulary, k=rng.choice([0, 30]))
            + corrupted_item
            + rng.choices(vocabulary, k=rng.choice([0, 30]))
        )
        distance = reference_min_edit_distance(item, words)
        texts.append(" ".join(words))
        expected.append(
            [{"item_id": doc_id % len(items), "n_words": len(item), "edits": distance}]
            * (distance <= max_edits)
        )
    benchmark_df = make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    actual = [
        matches
        for (matches,) in collect_results(
            find_contamination(
                make_documents(spark, enumerate(texts)), benchmark_df, config
            ),
            "matches",
        )
    ]
    assert all(
        matches in ([], expected_matches)
        for matches, expected_matches in zip(actual, expected, strict=True)
    )
    assert sum(map(len, actual)) >= config.recall * sum(map(len, expected))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    question = "Which of the seven bridges over the Öse must a walker cross twice?"
    items = [
        (1, f"{question}\nThe third, as always."),
        (2, None),
        (3, " ?"),
        (4, "two words"),
        (4, "two words"),
        (None, "zzz"),
    ]
    long_text = "filler " * 400_000 + "“Two\xa0WORDS”"
    rows = [
        (1, None),
        (2, ""),
        (3, question.upper()),
        (3, question.upper()),
        (4, "one two"),
        (5, "words zzz"),
        (None, long_text),
    ]
    flagged_df = find_contamination(
        make_documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
    )
    matched_ids = [
        [match["item_id"] for match in matches]
        for (matches,) in collect_results(flagged_df, "matches")
    ]
    assert matched_ids == [[], [], [1], [1], [], [None], [4]]
    assert (
        collect_results(
            find_contamination(
                make_documents(spark, rows[:3]), make_df(spark, ITEMS_SCHEMA, [])
            ),
            "contaminated",
        )
        == [(False,)] * 3
    )
    assert (
        collect_results(
            find_contamination(
                make_documents(spark, []), make_df(spark, ITEMS_SCHEMA, items)
            ),
            "matches",
        )
        == []
    )


def test_job_finds_all_verbatim_matches_without_shuffle(spark, sample_dir):
    def load_normalized_texts(table_name, id_column):
        rows = to_tuples(
            read_table(spark, sample_dir, table_name), id_column, "lower(text)"
        )
        return {
            row_id: f" {' '.join(re.findall(r'[^\W_]+', text))} "
            for row_id, text in rows
        }

    docs = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    report_df = benchmark_contamination(spark, sample_dir)
    item_ids_by_doc = dict(
        to_tuples(report_df.where("contaminated"), "doc_id", "item_ids")
    )
    verbatim_matches = {
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, item in items.items()
        if item in text
    }
    assert verbatim_matches and all(
        item_id in item_ids_by_doc[doc_id] for doc_id, item_id in verbatim_matches
    )
    assert len(item_ids_by_doc) <= 1.1 * len({doc_id for doc_id, _ in verbatim_matches})
    assert "Exchange" not in get_physical_plan(report_df)
