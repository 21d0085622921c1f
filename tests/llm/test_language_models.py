"""Tests for the PPM (prediction by partial matching) and unigram models against reference code."""

import math
from collections import Counter, defaultdict

import pytest

from martkit.llm.counting import compute_document_totals
from martkit.llm.ppm import PpmModel
from martkit.llm.unigram import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    tokenize_lowercase,
    generate_text,
)

TRAINING_ROWS = [(n, generate_text(n, 60).title()) for n in range(30)] + EDGE_CASE_ROWS[
    :8
]


class ReferencePpm:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for ngram, count in self.grams(text).items():
                for start in range(order + 1):
                    self.trie[ngram[start:-1]][ngram[-1]] += count

    def grams(self, text: str | None) -> Counter:
        data = b"\xff" * self.order + b" ".join(tokenize_lowercase(text)) + b"\xff"
        return Counter(
            data[i : i + self.order + 1] for i in range(len(data) - self.order)
        )

    def chance(self, ngram: bytes) -> float:
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            symbol_counts = {
                s: n for s, n in self.trie[ngram[start:-1]].items() if s not in excluded
            }
            total = sum(symbol_counts.values()) + len(symbol_counts)
            if ngram[-1] in symbol_counts:
                return escape_prob * symbol_counts[ngram[-1]] / total
            escape_prob *= len(symbol_counts) / total if symbol_counts else 1
            excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.chance(ngram)) for ngram, n in self.grams(text).items()
        )


def assert_close(actual, expected) -> None:
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:-1] == expected_row[:-1] and actual_row[-1] == pytest.approx(
            expected_row[-1], rel=1e-9
        )


def test_reference_ppm_probabilities_sum_to_one():
    reference = ReferencePpm([text for _, text in TRAINING_ROWS], 3)
    for context in (b"kal", b"zzz", b"zka"):
        assert sum(
            reference.chance(context + bytes([n])) for n in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("training", "order", "broadcast_keys"),
    [(TRAINING_ROWS, 4, 50), (TRAINING_ROWS, 0, 0), ([], 6, 50)],
)
def test_ppm_scores_match_reference(odd_docs, training, order, broadcast_keys):
    model = PpmModel.fit(documents(odd_docs.sparkSession, training), order)
    scored_df = model.score(odd_docs, broadcast_keys).select(
        "doc_id", "log_probability"
    )
    reference = ReferencePpm([text for _, text in training], order)
    assert_close(
        scored_df.collect(),
        [(doc_id, reference.score(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("training", [TRAINING_ROWS + EDGE_CASE_ROWS[-1:], []])
def test_unigram_model_counts_words_and_end_of_text_tokens(odd_docs, training):
    counts = Counter(
        token for _, text in training for token in [*tokenize_lowercase(text), None]
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )
    model = UnigramModel.fit(documents(odd_docs.sparkSession, training))
    totals_df = compute_document_totals(odd_docs, model.token_values(broadcast_keys=20))
    actual_df = totals_df.select(
        "doc_id", "n_tokens", "n_known", model.log_probability()
    )
    assert model.tokens == counts.total()
    assert_close(actual_df.collect(), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert PpmModel.fit(no_docs).score(no_docs).isEmpty()
