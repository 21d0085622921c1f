"""Tests for similarity digests."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm import digests
from martkit.llm.digests import (
    MIN_VOTES,
    WINDOW_BYTES,
    SimilarityHasher,
    digest_similarity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.tables import create_df


@pytest.fixture(scope="module")
def digester(odd_docs) -> SimilarityHasher:
    return SimilarityHasher.fit(odd_docs)


def test_entropy_levels_match_shannon_entropy_per_window():
    text = (generate_text(1, 40) + "a" * 40 + "größe").encode()
    _, levels = digests._compute_window_entropy(pa.array([b"before " * 9, text]))
    for start in range(len(text) - WINDOW_BYTES + 1):
        counts = Counter(text[start : start + WINDOW_BYTES]).values()
        entropy = -sum(
            count / WINDOW_BYTES * math.log(count / WINDOW_BYTES, WINDOW_BYTES)
            for count in counts
        )
        assert levels[63 + start] == pytest.approx(1023 * (1 - entropy), abs=1.01)


def test_selects_windows_meeting_min_votes_as_features():
    ranks = np.append(
        np.random.default_rng(1).integers(0, 40, 900), [1024] * (WINDOW_BYTES - 1)
    )
    votes = Counter(
        min(
            range(max(end - WINDOW_BYTES, 0), end), key=lambda position: ranks[position]
        )
        for end in range(1, len(ranks) + 1)
    )
    expected = [
        position for position, count in sorted(votes.items()) if count >= MIN_VOTES
    ]
    assert digests._select_popular_windows(ranks.astype(np.uint16)).tolist() == expected


def test_similarity_approximates_shared_text_fraction(session, digester):
    text = generate_text(1, 3000)
    other = generate_text(2, 3000)
    rows = [
        (n, text, text[: len(text) * n // 4] + other[len(other) * n // 4 :])
        for n in range(5)
    ]
    pairs_df = create_df(session, rows, "quarters int, text string, mixed string")
    scored_df = digester.compare(pairs_df, "text", ["mixed"])
    scored_df = scored_df.withColumn(
        "swapped", digest_similarity("mixed_digest", "text_digest")
    )
    for row in scored_df.collect():
        assert row.mixed_likeness == pytest.approx(row.quarters / 4, abs=0.1)
        assert row.swapped == pytest.approx(row.mixed_likeness)


def test_digest_is_independent_of_other_rows_in_batch(odd_docs, digester):
    batch_results = odd_docs.select("text", digester.digest()).collect()
    assert len(batch_results) == len(EDGE_CASE_ROWS)
    for text, digest in batch_results:
        assert (
            digest
            == digests._compute_digests(digester.ranks, pa.array([text or ""]))[
                0
            ].as_py()
        )
        assert bool(digest) == bool(text)


def test_empty_texts_match_only_other_empty_texts(session, digester):
    rows = [
        (0, None, "", "mine"),
        (1, "", "x", "mine"),
        (2, "x", "x", "mine"),
        (3, "x", "y", ""),
    ]
    pairs_df = create_df(
        session, rows, "number int, a string, b string, b_likeness string"
    )
    scored_df = digester.compare(pairs_df, "a", ["b"]).select("number", "b_likeness")
    assert dict(scored_df.collect()) == {0: 1, 1: 0, 2: 1, 3: 0}


def test_empty_input_returns_no_rows(no_docs):
    assert no_docs.select(SimilarityHasher.fit(no_docs).digest()).isEmpty()
