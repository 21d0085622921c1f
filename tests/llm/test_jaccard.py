"""Tests for the Jaccard self-join, using brute-force pairwise comparison as the reference."""

import random
from collections import Counter

import numpy as np
import pytest

from martkit.llm.divide_skip import InvertedIndex, merge_skip
from martkit.llm.jaccard import drop_near_duplicates, jaccard_components
from martkit.llm.ragged import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    tokenize_lowercase,
    generate_text,
    replace_words,
    brute_force_clusters,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = tokenize_lowercase(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


@pytest.mark.parametrize("threshold", [1, 2, 5, 9, 13])
def test_merge_skip_matches_brute_force_counts(threshold):
    rng = random.Random(threshold)
    posting_lists = [
        sorted(rng.sample(range(60), rng.randrange(55))) for _ in range(12)
    ]
    counts = Counter(set_id for postings in posting_lists for set_id in postings)
    assert merge_skip(posting_lists, threshold) == sorted(
        x for x in counts.items() if x[1] >= threshold
    )


def test_search_returns_eligible_sets_meeting_min_overlap():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.zipf(1.4, 60) % 50) for _ in range(80)]
    index = InvertedIndex(
        RaggedArray.of_lengths(np.concatenate(sets), list(map(len, sets)))
    )
    for query in sets:
        min_overlaps = rng.integers(8, 16, 80)
        eligible = rng.random(80) < 0.8
        overlaps = np.array([len(np.intersect1d(query, other)) for other in sets])
        expected = np.flatnonzero(eligible & (overlaps >= min_overlaps))
        assert (
            index.search(np.append(query, 99), min_overlaps, eligible).tolist()
            == expected.tolist()
        )


@pytest.mark.parametrize(
    ("size", "percent", "tile_sets"), [(3, 90, 16), (5, 80, 200), (1, 40, 200)]
)
def test_components_and_degrees_match_brute_force(spark, size, percent, tile_sets):
    rng = random.Random(1)
    texts = [generate_text(0, 150)] + [
        generate_text(n, rng.choice([1, 2, 12, 80, 200])) for n in range(1, 40)
    ]
    for i in range(260):
        source = texts[0] if i % 3 == 0 else rng.choice(texts)
        edited = replace_words(source, rng.randint(25, 200), rng.randrange(100))
        texts.append(
            rng.choice([edited, edited.upper(), f"{edited} {generate_text(i, 4)}"])
        )
    unique_words = [f"w{i}" for i in range(99 + size)]
    texts += [
        " ".join(unique_words[: num_shingles + size - 1])
        for num_shingles in (100, percent)
    ]
    rng.shuffle(texts)

    sets = [shingles(text, size) for text in texts]
    expected = list(
        zip(range(len(sets)), map(len, sets), *brute_force_clusters(sets, percent))
    )
    docs_df = documents(spark, list(enumerate(texts)))
    assert (
        sort_rows(jaccard_components(docs_df, size, percent / 100, tile_sets).collect())
        == expected
    )


def test_assigns_component_to_every_edge_case_row(odd_docs):
    duplicate_roots = {7: 7, -(2**63): -(2**63), 2**63 - 1: -(2**63)}
    expected = [
        (
            doc_id,
            len(shingles(text, 5)),
            duplicate_roots.get(doc_id, doc_id),
            int(doc_id in duplicate_roots),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(jaccard_components(odd_docs).collect()) == sort_rows(expected)


def test_keeps_one_row_per_cluster_even_for_identical_rows(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (7, 13)]
    assert deduped_df.columns == odd_docs.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert jaccard_components(no_docs).isEmpty()
