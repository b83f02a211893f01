"""Document toxicity scoring with a classifier chain, following Read et al. (2011).

Categories are predicted sequentially by linear models over words and word stems, and each model also takes
the probabilities of the preceding categories as features. Training uses out-of-fold probabilities, so their
weights reflect how reliable they are on unseen text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sha2,
    sqrt,
    transform,
    unhex,
    when,
    xxhash64,
)

from claimstar.llm.frames import spill
from claimstar.llm.logistic import SparseFeature, fit_logistic, sigmoid
from claimstar.llm.words import WordBatch, concat_ranges, sorted_distinct

# Lengths in bytes of the word prefixes used as stems, so that inflected forms share features.
STEM_BYTES = (4, 5, 6)
# A term is selected if its count in positive examples is at least this many standard deviations from expected.
MIN_Z_SCORE = 3.0
_NUM_SHAPE_FEATURES = 4
_EXAMPLE_BATCH_SIZE = 256
_FEATURES_TYPE = pa.struct(
    {
        "shape": pa.list_(pa.float64()),
        "terms": pa.list_(pa.int32()),
        "strengths": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model for each of ``categories``, in chain order.

    Each row of ``weights`` holds coefficients for the shape features, then the sorted hashes in ``terms``,
    then the probabilities of all categories, of which only the preceding ones are used.
    """

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: np.ndarray

    def probabilities(self, words: WordBatch) -> np.ndarray:
        """Return predicted probabilities with one row per category and one column per text."""
        text_indices, term_indices, log_tf = _match_known_terms(words, self.terms)
        shape_features = _compute_shape_features(words)
        probs = np.zeros((len(self.categories), len(words)))
        for label_index, weights in enumerate(self.weights):
            shape_weights, term_weights, chain_weights = np.split(
                weights, [_NUM_SHAPE_FEATURES, _NUM_SHAPE_FEATURES + len(self.terms)]
            )
            term_logits = np.bincount(
                text_indices, term_weights[term_indices] * log_tf, len(words)
            )
            probs[label_index] = sigmoid(
                shape_features @ shape_weights + term_logits + chain_weights @ probs
            )
        return probs


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``scores`` (each category's probability) and ``toxic`` (whether the last one exceeds ``threshold``).

    Each row is scored independently on its full text. Null texts and texts without words score 0.
    """

    @arrow_udf(", ".join(f"`{category}` double" for category in chain.categories))
    def score(texts: pa.Array) -> pa.Array:
        probs = [
            chain.probabilities(words) * (np.diff(words.bounds) > 0)
            for words in WordBatch.without_punctuation(texts)
        ]
        return pa.StructArray.from_arrays(list(np.hstack(probs)), chain.categories)

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on the result.
    scored = docs.withColumn("scores", score.asNondeterministic()("text"))
    return scored.withColumn("toxic", col("scores")[chain.categories[-1]] > threshold)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    num_folds: int = 3,
    penalty: float = 1.5,
) -> ClassifierChain:
    """Train a chain on the 0/1 ``categories`` columns of ``labels``. The last category is the overall label.

    Texts are deduplicated, and at most ``max_examples`` are sampled by hash. Spark counts their terms, and
    every term with an absolute z-score of at least ``MIN_Z_SCORE`` for a category is collected for the fit,
    which uses an L1 (lasso) ``penalty``. Feature selection is also done out of fold.

    A null label excludes an example from that category, and conflicting labels for a text resolve to the
    maximum. Documents and labels with a null or unmatched id are ignored; texts that share an id each get
    its labels. A category without positive examples is never predicted.
    """
    examples = spill(
        _sample_examples(docs, labels, categories, max_examples, num_folds), "examples"
    )
    terms, term_mask = _select_terms(examples, len(categories), num_folds)
    featurized = examples.select(
        "fold", "labels", _extract_features(col("text"), terms).alias("text")
    )
    weights = _fit_chain_weights(featurized.toArrow().flatten(), term_mask, penalty)
    # Arrow's memory pool would otherwise retain the sample's memory for the rest of the application.
    pa.default_memory_pool().release_unused()
    return ClassifierChain(tuple(categories), terms, weights)


def _fit_chain_weights(
    table: pa.Table, term_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit each category's model in order on the featurized examples and return the chain's weights."""
    num_labels = term_mask.shape[0]
    num_folds = term_mask.shape[1] - 1
    num_terms = term_mask.shape[2]

    def column_to_matrix(name: str, width: int) -> np.ndarray:
        return (
            table[name]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, width)
            .T
        )

    all_rows = np.arange(table.num_rows)
    fold_ids = table["fold"].to_numpy()
    features: list[SparseFeature] = [
        (all_rows, values)
        for values in column_to_matrix("text.shape", _NUM_SHAPE_FEATURES)
    ]
    features += _group_by_term(table["text.terms"], table["text.strengths"], num_terms)
    weights = np.zeros((num_labels, len(features) + num_labels))

    for label_index, targets in enumerate(column_to_matrix("labels", num_labels)):
        out_of_fold_probs = np.zeros(table.num_rows)
        # Fold ``num_folds`` is empty, so holding it out trains the final model on all labelled examples.
        for holdout in range(
            0 if label_index + 1 < num_labels else num_folds, num_folds + 1
        ):
            term_penalties = np.where(term_mask[label_index, holdout], penalty, np.inf)
            penalties = np.concatenate(
                [
                    [0],
                    np.full(_NUM_SHAPE_FEATURES - 1, penalty),
                    term_penalties,
                    np.full(label_index, penalty),
                ]
            )
            coefficients, probs = fit_logistic(
                features, penalties, targets, ~np.isnan(targets) & (fold_ids != holdout)
            )
            out_of_fold_probs[fold_ids == holdout] = probs[fold_ids == holdout]
        weights[label_index, : len(coefficients)] = coefficients
        features.append((all_rows, out_of_fold_probs))
    return weights


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    num_folds: int,
) -> DataFrame:
    """Deduplicate texts by digest, then sample up to ``max_examples`` with their labels and fold assignments."""
    label_array = array(
        *(col(f"`{category}`").cast("double") for category in categories)
    )
    labelled = labels.select("doc_id", label_array.alias("labels")).where(
        "exists(labels, label -> label IS NOT NULL)"
    )
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    digest = unhex(sha2("text", 256))
    max_labels = array(
        *(F.max(col("labels")[label_index]) for label_index in range(len(categories)))
    )
    deduplicated = (
        labelled.join(texts.select("doc_id", digest.alias("digest")), "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), max_labels.alias("labels"))
    )
    sampled = texts.join(
        broadcast(deduplicated.orderBy("digest").limit(max_examples)), "doc_id"
    )
    sampled = sampled.groupBy("digest", "labels").agg(
        F.max(when(digest == col("digest"), col("text"))).alias("text")
    )
    return sampled.select(
        "text", "labels", pmod(xxhash64("text"), lit(num_folds)).alias("fold")
    )


def _select_terms(
    examples: DataFrame, num_labels: int, num_folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted term hashes and a mask of those selected for each category and held-out fold."""
    label_folds = [
        (label_index, holdout)
        for label_index in range(num_labels)
        for holdout in range(num_folds + 1)
    ]
    flags = {}
    for label_index, holdout in label_folds:
        flags[f"seen_{label_index}_{holdout}"] = expr(
            f"int(fold <> {holdout} AND labels[{label_index}] IS NOT NULL)"
        )
        flags[f"marked_{label_index}_{holdout}"] = expr(
            f"int(fold <> {holdout} AND labels[{label_index}] <=> 1)"
        )
    flagged = examples.withColumns(flags)
    sums = [F.sum(name).alias(name) for name in flags]
    totals = flagged.agg(*sums).first()

    def compute_z_score(label_index: int, holdout: int) -> Column:
        labelled_col = f"seen_{label_index}_{holdout}"
        positive_col = f"marked_{label_index}_{holdout}"
        rate = ((totals[positive_col] or 0) + 0.5) / ((totals[labelled_col] or 0) + 1)
        return F.abs(col(positive_col) - rate * col(labelled_col)) / sqrt(
            (col(labelled_col) + 1) * rate * (1 - rate)
        )

    counts = (
        flagged.select(*flags, explode(_extract_terms(col("text"))).alias("term"))
        .groupBy("term")
        .agg(*sums)
    )
    z_scores = array(
        *(
            array(
                *(compute_z_score(label_index, fold) for fold in range(num_folds + 1))
            )
            for label_index in range(num_labels)
        )
    )
    scored = counts.select("term", posexplode(z_scores).alias("link", "scores"))
    significant_terms = scored.where(array_max("scores") >= MIN_Z_SCORE)
    is_significant = transform("scores", lambda score: score >= MIN_Z_SCORE)
    selected = spill(
        significant_terms.select("term", "link", is_significant.alias("passes")),
        "terms",
    ).toArrow()

    terms, term_indices = np.unique(selected["term"].to_numpy(), return_inverse=True)
    term_mask = np.zeros((num_labels, num_folds + 1, len(terms)), bool)
    term_mask[selected["link"].to_numpy(), :, term_indices] = (
        pc.list_flatten(selected["passes"]).to_numpy().reshape(-1, num_folds + 1)
    )
    return terms, term_mask


def _term_hashes(words: WordBatch) -> Iterator[np.ndarray]:
    """Yield the word hashes, then the stem hashes for each stem length. Shorter words fall back to the word hash."""
    word_hashes = words.hashes()
    prefixes = words.beginnings()
    yield word_hashes.view(np.int64)
    for size in STEM_BYTES:
        stem_hashes = (prefixes & ((1 << 8 * size) - 1)) * 0xD6E8FEB86659FD93
        yield np.where(words.lengths >= size, stem_hashes, word_hashes).view(np.int64)


def _match_known_terms(
    words: WordBatch, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term indices and log-scaled term frequencies for the ``terms`` found in each text."""
    prefilter = np.zeros(1 << 20, bool)
    prefilter[terms >> 44] = True
    text_indices, pairs = words.owners(), []
    for hashes in _term_hashes(words):
        candidates = np.flatnonzero(prefilter[hashes >> 44])
        term_indices = np.minimum(
            np.searchsorted(terms, hashes[candidates]), len(terms) - 1
        )
        pairs.append(
            (text_indices[candidates] << 32 | term_indices)[
                terms[term_indices] == hashes[candidates]
            ]
        )
    unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return (
        unique_pairs >> 32,
        unique_pairs & 0xFFFFFFFF,
        1 + np.log(counts, dtype=np.float32),
    )


def _compute_shape_features(words: WordBatch) -> np.ndarray:
    """Return an intercept and the roughly centred log word count, log mean word length and letter ratio per text."""
    word_counts = np.diff(words.bounds)
    letter_counts = np.bincount(words.owners(), words.lengths, len(words))
    mean_word_length = (letter_counts + 1) / (word_counts + 1)
    letter_ratio = (letter_counts + 1) / (words.text_sizes + 1)
    return np.column_stack(
        [
            np.ones(len(words)),
            np.log((word_counts + 1) / 256),
            np.log(mean_word_length / 5),
            10 * (letter_ratio - 0.8),
        ]
    )


def _extract_terms(text: Column) -> Column:
    @arrow_udf("array<long>")
    def get_distinct_terms(texts: pa.Array) -> pa.Array:
        rows = []
        for words in WordBatch.without_punctuation(texts):
            hashes = np.column_stack(list(_term_hashes(words)))
            rows += [
                sorted_distinct(text_hashes.ravel())
                for text_hashes in np.split(hashes, words.bounds[1:-1])
            ]
        return pa.array(rows, pa.list_(pa.int64()))

    return get_distinct_terms.asNondeterministic()(text)


def _extract_features(text: Column, terms: np.ndarray) -> Column:
    @arrow_udf("shape array<double>, terms array<int>, strengths array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        rows = []
        for words in WordBatch.without_punctuation(texts):
            text_indices, term_indices, log_tf = _match_known_terms(words, terms)
            split_points = np.searchsorted(text_indices, np.arange(1, len(words)))
            rows += zip(
                _compute_shape_features(words),
                np.split(term_indices.astype(np.int32), split_points),
                np.split(log_tf, split_points),
                strict=True,
            )
        return pa.array(rows, _FEATURES_TYPE)

    return featurize(text)


def _group_by_term(
    terms_by_row: pa.ChunkedArray, values_by_row: pa.ChunkedArray, num_terms: int
) -> list[SparseFeature]:
    """Transpose sparse rows into one sparse column per term, in batches to avoid a full copy or sort."""
    batch_starts, term_counts = range(
        0, len(terms_by_row), _EXAMPLE_BATCH_SIZE
    ), np.zeros(num_terms, np.int64)

    def flatten_batch(lists: pa.ChunkedArray, start: int) -> np.ndarray:
        return pc.list_flatten(lists.slice(start, _EXAMPLE_BATCH_SIZE)).to_numpy()

    for start in batch_starts:
        term_counts += np.bincount(
            flatten_batch(terms_by_row, start), minlength=num_terms
        )
    split_points = np.cumsum(term_counts)
    write_offsets = split_points - term_counts
    rows, values = (
        np.empty(term_counts.sum(), dtype)
        for dtype in (np.min_scalar_type(len(terms_by_row)), np.float32)
    )
    for start in batch_starts:
        terms = flatten_batch(terms_by_row, start)
        lengths = pc.list_value_length(
            terms_by_row.slice(start, _EXAMPLE_BATCH_SIZE)
        ).to_numpy()
        order = np.argsort(terms, kind="stable")
        batch_counts = np.bincount(terms, minlength=num_terms)
        positions = np.repeat(write_offsets, batch_counts) + concat_ranges(batch_counts)
        rows[positions] = np.repeat(start + np.arange(len(lengths)), lengths)[order]
        values[positions] = flatten_batch(values_by_row, start)[order]
        write_offsets += batch_counts
    return list(
        zip(np.split(rows, split_points), np.split(values, split_points), strict=True)
    )[:num_terms]
