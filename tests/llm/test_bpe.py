"""Tests for BPE encoding, using tiktoken as the reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from martkit.llm import bpe
from martkit.llm.queries import MULTILINGUAL_RANKS_FILE, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE))


def build_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_random_rank_order(seed):
    rng = random.Random(seed)
    merged_tokens = {
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))): None for _ in range(70)
    }
    random_vocab = bpe.Vocabulary(
        [bytes([byte]) for byte in range(256)] + list(merged_tokens)
    )
    words = ["".join(rng.choices("aabc", k=rng.randint(1, 40))) for _ in range(200)]
    ids = bpe.apply_bpe_merges(pa.array(words), random_vocab)
    encoding = build_tiktoken_encoding(random_vocab)
    assert ids.to_list().to_pylist() == [
        encoding.encode_ordinary(word) for word in words
    ]


@pytest.mark.parametrize("shared_words", [0, 10_000])
def test_encode_matches_tiktoken_and_round_trips(session, vocabulary, shared_words):
    rng = random.Random(1)
    alphabet = [*" \n\t\r\x0b\x1c\x85\xa0  　aAé'sà1²٣.😀漢́", "'ll", " the"]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(alphabet, k=40))) for n in range(300)
    ]
    encoded_df = bpe.encode(documents(session, rows), vocabulary, shared_words)
    actual = [
        (
            row.doc_id,
            row.n_tokens,
            np.frombuffer(row.ids, "<u4").tolist(),
            row.decoded.decode(),
        )
        for row in encoded_df.withColumn(
            "decoded", bpe.decode("ids", vocabulary)
        ).collect()
    ]
    expected_ids = build_tiktoken_encoding(vocabulary).encode_ordinary_batch(
        [text or "" for _, text in rows]
    )
    expected = [
        (doc_id, len(ids), ids, text or "")
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_encode_handles_empty_input_and_null_text(no_docs, vocabulary):
    assert bpe.encode(no_docs, vocabulary).isEmpty()
    null_text_df = documents(no_docs.sparkSession, [(1, None)])
    assert sort_rows(bpe.encode(null_text_df, vocabulary).collect()) == [(1, 0, b"")]


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary([b"a"])
