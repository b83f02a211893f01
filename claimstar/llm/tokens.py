"""Text tokenization with a published byte-pair encoding (BPE) vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that this family of byte-level vocabularies applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer overflows its stack on unbroken runs of about a million characters, so runs are split at this length.
MAX_RUN_LENGTH = 100_000


def token_count(text: Column, vocabulary: str | None = None) -> Column:
    """Return the number of tokens in a text, or 0 if it is null.

    ``vocabulary`` is the path to a ``.tiktoken`` file and defaults to the one in ``TOKENIZER_DIR``. It is
    read on the driver and shipped to executors in the UDF closure.
    """
    vocab_bytes = _read_vocabulary(vocabulary)

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _build_encoding(vocab_bytes)
        for texts in batches:
            counts = [
                sum(
                    len(encoding.encode_ordinary(chunk))
                    for chunk in _split_text(value.as_py() or "")
                )
                for value in texts
            ]
            yield pa.array(counts, pa.int64())

    return count(text)


def token_ids(text: Column, vocabulary: str | None = None) -> Column:
    """Return the token ids counted by :func:`token_count`, plus an EOS token (the first id past the vocabulary)."""
    vocab_bytes = _read_vocabulary(vocabulary)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _build_encoding(vocab_bytes)

        def encode_text(text: str) -> np.ndarray:
            return np.fromiter(
                chain(
                    *map(encoding.encode_ordinary, _split_text(text)),
                    [encoding.n_vocab],
                ),
                np.int32,
            )

        for texts in batches:
            yield pa.array(
                [encode_text(value.as_py() or "") for value in texts],
                pa.list_(pa.int32()),
            )

    return encode(text)


def _read_vocabulary(path: str | None) -> bytes:
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    ).read_bytes()


def _build_encoding(vocab_bytes: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocab_bytes.splitlines())
    }
    return tiktoken.Encoding(
        "listed", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _split_text(text: str) -> Iterator[str]:
    start = 0
    if len(text) > MAX_RUN_LENGTH:
        for run in re.finditer(r"\s+|\S+", text):
            for end in range(run.start() + MAX_RUN_LENGTH, run.end(), MAX_RUN_LENGTH):
                yield text[start:end]
                start = end
    yield text[start:]
