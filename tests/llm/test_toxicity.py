"""Toxicity classifier tests. Texts defined here are synthetic, with placeholder words for insults and threats."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from claimstar.llm.jobs import read_table, train_toxicity_chain
from claimstar.llm.toxicity import _group_by_term, score_toxicity, train_chain
from tests.llm.corpora import make_documents, random_words, collect_results
from tests.support import make_df, to_tuples

LABELS_SCHEMA = "doc_id long, noise int, insult int, threat int, toxic int"
CATEGORIES = ["noise", "insult", "threat", "toxic"]
VOCABULARY = random_words(random.Random(0), 3000)


def generate_labelled_texts(count, seed):
    rng = random.Random(seed)
    for doc_id in range(count):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        words = rng.choices(VOCABULARY, k=rng.randint(10, 120))
        words += [f"Blorg{rng.choice(VOCABULARY)}!"] * insult + [
            rng.choice(["zap", "zonk", "zot"])
        ] * threat
        rng.shuffle(words)
        yield (doc_id, " ".join(words)), (
            doc_id,
            int(rng.random() < 0.2),
            int(insult),
            int(threat),
            int(insult or threat),
        )


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = zip(*generate_labelled_texts(900, seed=1), strict=True)
    edge_case_texts = [texts[0], (None, "zap"), (901, None), (902, "")]
    edge_case_labels = [
        labels[0],
        (None, 1, 1, 1, 1),
        (901, 0, None, 0, None),
        (902, None, None, None, None),
        (999, 0, 1, 1, 1),
    ]
    return train_chain(
        make_documents(spark, [*texts, *edge_case_texts]),
        make_df(spark, LABELS_SCHEMA, [*labels, *edge_case_labels]),
        CATEGORIES,
    )


def test_each_category_generalizes_to_unseen_texts(spark, chain):
    texts, labels = zip(*generate_labelled_texts(500, seed=2), strict=True)
    scores = [
        row
        for (row,) in collect_results(
            score_toxicity(make_documents(spark, texts), chain), "scores"
        )
    ]
    for column, category in enumerate(CATEGORIES[1:], start=2):
        assert (
            np.mean(
                [
                    (row[category] > 0.5) == label_row[column]
                    for row, label_row in zip(scores, labels, strict=True)
                ]
            )
            >= 0.99
        )


def test_final_classifier_uses_earlier_categories_that_are_predictive_out_of_fold(
    chain,
):
    category_weights = chain.weights[:, -len(CATEGORIES) :]
    assert not np.triu(category_weights).any()
    noise, insult, threat, _ = category_weights[-1]
    assert threat > 2 and insult >= 0 and abs(noise) < 1


def test_scoring_handles_edge_case_rows_and_threat_at_end_of_long_text(spark, chain):
    long_text = " ".join(VOCABULARY[:60] * 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, "zap zonk"),
        (3, "zap zonk"),
        (4, long_text),
        (None, f"{long_text} zap zonk"),
    ]
    predictions = collect_results(
        score_toxicity(make_documents(spark, rows), chain), "toxic"
    )
    assert [toxic for (toxic,) in predictions] == [
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    assert (
        collect_results(score_toxicity(make_documents(spark, []), chain), "toxic") == []
    )


def train_chain_with_toxic_texts(spark, toxic_texts, **options):
    texts, labels = zip(*generate_labelled_texts(900, seed=1), strict=True)
    toxic_texts = list(enumerate(toxic_texts, start=len(texts)))
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*labels, *((doc_id, 0, 0, 1, 1) for doc_id, _ in toxic_texts)],
    )
    return train_chain(
        make_documents(spark, [*texts, *toxic_texts]), labels_df, ["toxic"], **options
    )


@pytest.mark.parametrize(
    "endings", [[""] * 400, range(150)], ids=["copies", "near copies"]
)
def test_duplicates_of_long_toxic_text_do_not_displace_other_terms(spark, endings):
    long_text = " ".join(random_words(random.Random(3), 1200))
    chain = train_chain_with_toxic_texts(
        spark, [f"{long_text} zap {ending}" for ending in endings]
    )
    texts, labels = zip(*generate_labelled_texts(500, seed=2), strict=True)
    y_pred = np.array(
        collect_results(score_toxicity(make_documents(spark, texts), chain), "toxic")
    )[:, 0]
    y_true = np.array(labels)[:, -1] == 1
    assert y_pred[y_true].mean() >= 0.95 and y_pred[~y_true].mean() <= 0.005


def test_training_sample_is_deduplicated(spark):
    baseline, with_duplicates = (
        train_chain_with_toxic_texts(spark, ["zap them all"] * count, max_examples=600)
        for count in (1, 5000)
    )
    assert np.array_equal(baseline.terms, with_duplicates.terms) and np.allclose(
        baseline.weights, with_duplicates.weights
    )


def test_chain_trained_without_labels_predicts_non_toxic(spark):
    docs_df = make_documents(spark, [(1, "zap")])
    assert collect_results(
        score_toxicity(
            docs_df,
            train_chain(docs_df, make_df(spark, LABELS_SCHEMA, []), CATEGORIES[-2:]),
        ),
        "toxic",
    ) == [(False,)]


def test_held_out_sample_meets_recall_and_false_positive_thresholds(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, f"{sample_dir}/../sf0.1", name)
        for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs_df, train_toxicity_chain(docs_df, labels_df.where("doc_id % 4 > 0"))
    )
    held_out_df = scored_df.join(
        labels_df.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    y_pred, y_true = np.array(to_tuples(held_out_df, "toxic", "truth")).T
    assert y_pred[y_true].mean() >= 0.9 and y_pred[~y_true].mean() <= 0.005


def test_group_by_term_peak_memory_is_close_to_output_size():
    matrix = np.random.default_rng(0).integers(0, 3, (10_000, 300)).astype(np.float32)
    terms = pa.array([np.flatnonzero(row).astype(np.int32) for row in matrix])
    term_weights = pa.array([row[row > 0] for row in matrix])
    tracemalloc.start()
    features = _group_by_term(
        pa.chunked_array([terms[:700], terms[700:]]),
        pa.chunked_array([term_weights]),
        300,
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * np.count_nonzero(matrix)
    for column, (row_indices, values) in zip(matrix.T, features, strict=True):
        assert np.array_equal(row_indices, np.flatnonzero(column))
        assert np.array_equal(values, column[row_indices])
