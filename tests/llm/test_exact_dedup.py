import random
from collections import defaultdict

from claimstar.llm import exact_dedup
from claimstar.llm.exact_dedup import ContentHashTable, Group, find_exact_duplicates
from claimstar.llm.frames import spill
from claimstar.llm.jobs import exact_duplicate_groups
from tests.llm.corpora import (
    make_documents,
    random_words,
    collect_results,
    run_reference_sql,
)
from tests.support import assert_same_rows


def test_hash_table_resolves_digest_collisions():
    table = ContentHashTable(capacity=3)
    for doc_id, content in enumerate([b"a", b"b", b"a", b"c", b"b", b"a"]):
        table.add(Group(doc_id, doc_id, doc_id, 1, digest=6, content=content))
    assert [(group.content, group.copies, group.last) for group in table.groups] == [
        (b"a", 3, 5),
        (b"b", 2, 4),
        (b"c", 1, 3),
    ]


def test_oversized_buckets_spill_until_they_fit(spark, monkeypatch):
    spill_labels = []
    monkeypatch.setattr(
        exact_dedup,
        "spill",
        lambda df, label: spill_labels.append(label) or spill(df, label),
    )
    rng = random.Random(1)
    base_texts = [" ".join(random_words(rng, 20)) for _ in range(200)]
    texts = [
        rng.choice(
            [base_texts[0] * 40, rng.choice(base_texts), rng.choice(base_texts).title()]
        )
        for _ in range(600)
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text.encode().lower()].append(doc_id)
    expected = sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )
    result_df = find_exact_duplicates(
        make_documents(spark, enumerate(texts)), table_bytes=4000
    )
    assert (
        collect_results(result_df, "doc_id", "keep_id", "group_size", "kept")
        == expected
    )
    assert len(spill_labels) > 1


def test_handles_edge_cases_and_long_texts(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "É"),
        (3, "É"),
        (4, "é"),
        (5, long_text + "a"),
        (6, long_text + "b"),
        (None, long_text + "A"),
    ]
    assert collect_results(
        find_exact_duplicates(make_documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (None, 5, 2, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_results(find_exact_duplicates(make_documents(spark, [])), "kept") == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicate_groups(spark, sample_dir).toArrow(),
        run_reference_sql(sample_dir, "exact_duplicate_groups"),
    )
