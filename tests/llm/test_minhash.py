import random
from itertools import combinations

import pytest

from claimstar.llm.jobs import near_duplicate_groups
from claimstar.llm.minhash import find_near_duplicates
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    random_words,
    collect_results,
    run_reference_sql,
)
from tests.support import assert_same_rows


def brute_force(texts, shingle_size, threshold_percent):
    tokenized_texts = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in tokenized_texts
    ]
    components = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    ]


@pytest.mark.parametrize(("size", "percent", "crowd"), [(3, 85, 16), (5, 80, 2)])
def test_components_match_brute_force_for_clusters_chains_and_shared_prefixes(
    spark, size, percent, crowd
):
    rng = random.Random(size)
    vocabulary, base, chained_variant = (
        random_words(rng, count) for count in (50, 100, 100)
    )
    base_variant = apply_random_edits(rng, base, 4, vocabulary)
    texts = [
        apply_random_edits(rng, original, rng.randrange(5), vocabulary)
        for original in [base] * 120 + [base_variant] * 40
    ]
    texts += [base[:70] + random_words(rng, 15) for _ in range(30)]
    for _ in range(25):
        texts.append(
            chained_variant := apply_random_edits(rng, chained_variant, 2, vocabulary)
        )
    rng.shuffle(texts)
    boundary_words = random_words(rng, 99 + size)
    texts += [
        boundary_words,
        boundary_words[: percent - 1 + size],
        boundary_words[101 - percent :],
    ]
    texts = [" ".join(words) for words in texts]
    result_df = find_near_duplicates(
        make_documents(spark, enumerate(texts)), size, percent, crowd=crowd
    )
    assert collect_results(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force(texts, size, percent)


def test_handles_edge_cases_and_long_texts(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (1, None),
        (2, " \n"),
        (3, "Two É"),
        (3, "Two É"),
        (4, "two\x0bÉ"),
        (5, "two é"),
        (6, long_text),
        (None, f"{long_text} end"),
    ]
    assert collect_results(
        find_near_duplicates(make_documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 1, 3, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        (5, 1, 5, True),
        (6, 199_996, 6, True),
        (None, 199_997, 6, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_results(find_near_duplicates(make_documents(spark, [])), "kept") == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir).toArrow(),
        run_reference_sql(sample_dir, "near_duplicate_groups"),
    )
