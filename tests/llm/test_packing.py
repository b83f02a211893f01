import os
import random
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from claimstar.llm.jobs import packed_sequences, read_table
from claimstar.llm.packing import (
    best_fit,
    pack_best_fit,
    pack_documents,
    build_token_sequences,
)
from tests.llm.corpora import make_documents, random_words
from tests.support import make_df, to_tuples


def validate_bins(packed_df, capacity):
    """Assert that each bin is contiguous, within capacity and has no duplicate non-null source or cluster.

    Return the chunks by ``bin_id`` and the token counts by ``doc_id``.
    """
    bins, token_counts = defaultdict(list), Counter()
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == sum(other.n_tokens for other in bins[chunk.bin_id])
            <= capacity - chunk.n_tokens
        )
        for column in ("source", "cluster_id"):
            assert chunk[column] is None or all(
                chunk[column] != other[column] for other in bins[chunk.bin_id]
            )
        bins[chunk.bin_id].append(chunk)
        token_counts[chunk.doc_id] += chunk.n_tokens
    return bins, token_counts


def test_best_fit_assigns_each_chunk_to_fullest_compatible_bin():
    rng = random.Random(1)
    chunks = [
        (rng.randint(1, 70), 1 << rng.randrange(5) >> 1, 1 << rng.randrange(12))
        for _ in range(500)
    ]
    bins = []
    for chunk, placement in zip(chunks, best_fit(chunks, 100), strict=True):
        candidate_bins = [
            (-used_tokens, bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if (used_tokens := sum(size for size, _, _ in bin_chunks)) + chunk[0] <= 100
            and not any(
                source_mask & chunk[1] or cluster_mask & chunk[2]
                for _, source_mask, cluster_mask in bin_chunks
            )
        ]
        used_tokens, bin_id = min(candidate_bins, default=(0, len(bins)))
        assert placement == (bin_id, -used_tokens)
        bins[bin_id : bin_id + 1] = [[*(bins[bin_id] if candidate_bins else []), chunk]]


def test_pooled_packing_preserves_tokens_with_skewed_and_null_keys(spark):
    rng = random.Random(2)
    rows = [
        (
            i,
            rng.choice(["hot", None, f"s{i % 9}"]),
            rng.choice([0, None, i]),
            rng.randint(1, 250),
        )
        for i in range(1500)
    ]
    rows_without_tokens = [(2000, "a", 1, 0), (2001, "a", 1, None)]
    df = make_df(
        spark,
        "doc_id long, source string, cluster_id long, n_tokens long",
        rows + rows_without_tokens,
    )
    bins, token_counts = validate_bins(pack_best_fit(df, 100, pool_size=400), 100)
    assert token_counts == {doc_id: n_tokens for doc_id, _, _, n_tokens in rows}
    assert token_counts.total() > 0.96 * 100 * len(bins)


def test_merges_half_full_bins_across_pools(spark):
    rows = [(doc_id, None, doc_id, 50) for doc_id in range(400)]
    df = make_df(
        spark, "doc_id long, source string, cluster_id long, n_tokens long", rows
    )
    bins, token_counts = validate_bins(pack_best_fit(df, 100, pool_size=8), 100)
    assert token_counts == dict.fromkeys(range(400), 50)
    assert len(bins) == 200


def test_handles_edge_cases_and_long_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "the cat"),
        (3, "the cat"),
        (4, " " * 1_200_000),
        (None, " cat" * 300_000),
    ]
    _, token_counts = validate_bins(pack_documents(make_documents(spark, rows)), 2048)
    assert token_counts == {1: 1, 2: 1, 3: 6, 4: 1_200_001, None: 300_001}
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_custom_cluster_column_separates_documents_in_same_cluster(spark):
    docs = make_documents(
        spark, enumerate(["the cat", "the cat sat", "a cat sat", "dog", "dog"])
    )
    docs = docs.selectExpr("*", "if(doc_id < 3, 'cats', NULL) AS family")
    bins, _ = validate_bins(pack_documents(docs, cluster="family"), 2048)
    doc_ids_per_bin = sorted(
        sorted(chunk.doc_id for chunk in chunks) for chunks in bins.values()
    )
    assert doc_ids_per_bin == [[0], [1, 3, 4], [2]]
    assert (
        sorted(
            sorted(ids)
            for (ids,) in to_tuples(
                build_token_sequences(docs, cluster="family"), "doc_ids"
            )
        )
        == doc_ids_per_bin
    )


def test_job_packs_all_sample_tokens_with_high_utilization(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = to_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    bins, token_counts = validate_bins(packed_sequences(spark, sample_dir), 2048)
    assert token_counts == {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in texts
    }
    assert token_counts.total() > 0.98 * 2048 * len(bins)


def test_sequences_contain_all_document_chunks(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    rng, capacity = random.Random(3), 64
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(40)))) for doc_id in range(60)
    ]
    rows += [
        (60, None),
        (61, "the cat"),
        (61, "The Cat"),
        (61, "the cat"),
        (None, " cat" * 5000),
    ]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            tokenizer.token_to_id("<|endoftext|>"),
        )
        expected.update(
            (doc_id, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        )

    actual = Counter()
    for _, tokens, doc_ids, offsets in to_tuples(
        build_token_sequences(make_documents(spark, rows), capacity)
    ):
        assert len(tokens) <= capacity and doc_ids.count(61) <= 1
        ends = [*offsets[1:], len(tokens)]
        actual.update(
            (doc_id, tuple(tokens[start:end]))
            for doc_id, start, end in zip(doc_ids, offsets, ends, strict=True)
        )
    assert actual == expected
    assert build_token_sequences(make_documents(spark, [])).collect() == []
