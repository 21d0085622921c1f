"""Tests for decontamination using latent semantic analysis. All benchmark items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm.decontamination import (
    MatchRules,
    weighted_lcs_overlap,
    drop_contaminated_docs,
    find_contamination,
    flag_contaminated_docs,
)
from martkit.llm.latent import PASSAGE_WORDS, TERM_TYPE, fit_latent_space
from martkit.llm.line_dedup import drop_repeated_lines
from martkit.llm.segmentation import segment_words
from martkit.llm.staging import store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    replace_words,
)
from tests.tables import create_df

ITEMS_SCHEMA = "item_id long, text string"


def embed_passage(passage: str, seed: int) -> str:
    return f"{generate_text(seed, seed % 50)} {passage} {generate_text(-seed - 1, 37)}"


def test_weighted_lcs_matches_reference_implementation():
    rng = np.random.default_rng(1)
    idf = np.append(0, 1 + rng.random(7)).astype(np.float32)
    passages = rng.integers(0, 8, (30, 9))
    candidates = rng.integers(0, 8, (30, 14))
    for passage, candidate, overlap in zip(
        passages, candidates, weighted_lcs_overlap(passages, candidates, idf)
    ):
        dp = np.zeros((10, 15))
        for i, j in np.ndindex(9, 14):
            match_weight = idf[passage[i]] * (passage[i] == candidate[j])
            dp[i + 1, j + 1] = max(dp[i, j + 1], dp[i + 1, j], dp[i, j] + match_weight)
        assert overlap == pytest.approx(dp[-1, -1] / idf[passage].sum(), abs=1e-4)


def test_randomised_svd_finds_leading_singular_vectors(session):
    rng, vocab_size = np.random.default_rng(1), 121
    topic_offsets = 30 * rng.integers(0, 4, (200, 1))
    passages = (1 + topic_offsets + rng.integers(0, 30, (200, PASSAGE_WORDS))).astype(
        TERM_TYPE
    )
    corpus_df = create_df(
        session, [(row.tobytes(),) for row in passages[:100]], "terms binary"
    )
    space = fit_latent_space(corpus_df, passages[100:], vocab_size, rank=4)

    tfidf = (
        np.array([np.bincount(row, minlength=vocab_size) for row in passages])
        * space.idf
    )
    exact_basis = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    ).Vh[:4, 1:]
    fitted_basis = np.linalg.qr(space.term_vectors[1:] / space.idf[1:, None]).Q
    assert np.linalg.svd(exact_basis @ fitted_basis).S.min() > 0.98


def test_detects_exact_and_edited_copies_with_more_items_than_dimensions(session):
    rng = random.Random(1)
    items = [(n, generate_text(1000 + n, rng.randint(10, 90))) for n in range(300)]
    rows = [
        (n, embed_passage(text.upper().replace(" ", ", ", 3), n)) for n, text in items
    ]
    rows += [
        (1000 + n, embed_passage(replace_words(text, 7, 3), 400 + n))
        for n, text in items
    ]
    rows += [(2000 + n, generate_text(2000 + n, 300)) for n in range(300)]
    matches_df = find_contamination(
        documents(session, rows), create_df(session, items, ITEMS_SCHEMA)
    )
    matched_pairs = {(row.doc_id, row.item_id) for row in matches_df.collect()}
    exact_pairs = {(n, n) for n, _ in items}
    edited_pairs = {(1000 + n, n) for n, _ in items}
    assert exact_pairs <= matched_pairs <= exact_pairs | edited_pairs
    assert len(matched_pairs & edited_pairs) >= 0.95 * len(edited_pairs)


def test_loose_paraphrase_matches_only_when_answer_is_present(session):
    question = " ".join(f"term{n}" for n in range(30))
    paraphrase = replace_words(replace_words(question, 5), 5, 2)
    rows = [
        (1, embed_passage(f"{paraphrase} It is Forty-Two.", 1)),
        (2, embed_passage(paraphrase, 2)),
    ]
    rows += [
        (3, embed_passage("forty two", 3)),
        *((n, generate_text(n, 500)) for n in range(4, 300)),
    ]
    benchmark_df = create_df(
        session, [(7, question, "forty two")], f"{ITEMS_SCHEMA}, answer string"
    )
    matches_df = find_contamination(documents(session, rows), benchmark_df)
    assert sort_rows(matches_df.select("doc_id", "item_id", "answer").collect()) == [
        (1, 7, True)
    ]


def test_detects_13_gram_overlap_at_any_offset(session):
    items = [
        (n, generate_text(1000 + n, length))
        for n, length in enumerate([13, 20, 32, 33, 59, 90])
    ]
    ngrams = [
        (item_id, " ".join(text.split()[i : i + 13]))
        for item_id, text in items
        for i in range(len(text.split()) - 12)
    ]
    rows = [
        (n, embed_passage(ngram, n) if n % 3 else ngram)
        for n, (_, ngram) in enumerate(ngrams)
    ]
    matches_df = find_contamination(
        documents(session, rows), create_df(session, items, ITEMS_SCHEMA)
    )
    expected = [(n, item_id) for n, (item_id, _) in enumerate(ngrams)]
    assert sort_rows(matches_df.select("doc_id", "item_id").collect()) == expected


def test_ngram_must_be_contiguous_in_one_text_and_matches_all_items_containing_it(
    session,
):
    words = [f"term{n}" for n in range(13)]
    ngram = " ".join(words)
    head = " ".join(words[:7])
    tail = " ".join(words[7:])
    items = [(1, embed_passage(ngram, 20)), (2, embed_passage(ngram, 41))]
    items += [
        (3, f"a {generate_text(3, 50)} {head}"),
        (4, f"{tail} {generate_text(4, 50)}"),
    ]
    texts = [head, tail] * 20 + [
        f"{head} other {tail}",
        " ".join(words[1:]),
        f"{head},\n{tail}",
    ]
    matches_df = find_contamination(
        documents(session, list(enumerate(texts))),
        create_df(session, items, ITEMS_SCHEMA),
    )
    assert sort_rows(matches_df.select("doc_id", "item_id").collect()) == [
        (42, 1),
        (42, 2),
    ]


def test_detects_item_suffix_after_line_deduplication(session):
    item = generate_text(900, 52, 13)
    rows = [
        (1, item),
        (2, f"{generate_text(2, 30)}\n{item} {generate_text(3, 40)}"),
        (3, generate_text(4, 80)),
    ]
    deduped_df = store(
        drop_repeated_lines(documents(session, rows).select("doc_id", "text"))
    )
    remaining_text = deduped_df.where("doc_id = 2").first().text
    assert [line in remaining_text for line in item.splitlines()] == [
        False,
        False,
        False,
        True,
    ]
    clean_df = drop_contaminated_docs(
        deduped_df, create_df(session, [(1, item)], ITEMS_SCHEMA)
    )
    assert [row.doc_id for row in clean_df.collect()] == [3]


def test_segments_unspaced_scripts_by_character():
    expected = {
        "「GPU𠮷は、２台」ok。End": ["gpu", "𠮷", "は", "２", "台", "ok", "end"],
        "": [],
        "ที่นี่abc": ["ที่", "นี่", "abc"],
        "Größe，한국어\u3000हिन्दी… 😀": ["größe", "한국어", "हिन्दी", "😀"],
    }
    data, (starts, lengths, offsets) = segment_words(pa.array(list(expected)))
    words = [
        data[start : start + length].tobytes().decode()
        for start, length in zip(starts, lengths)
    ]
    assert [words[start:end] for start, end in zip(offsets, offsets[1:])] == [
        *expected.values()
    ]


def test_detects_unspaced_items_and_logs_skipped_short_item_count(session, caplog):
    chinese = "一列火车每小时行驶八十公里，三个半小时以后它离开出发的车站有多远？"
    japanese = "りんごが三つあります。二つ食べると、いくつ残りますか。"
    thai = "แม่น้ำสายใดยาวที่สุดในประเทศไทย"
    items = [
        (1, chinese),
        (2, japanese),
        (3, thai),
        (4, "火车"),
        (5, "two words"),
        (6, None),
    ]
    rows = [
        (1, f"请看下题{chinese}答案见后"),
        (2, f"問題{japanese.replace('、', '')}以上"),
    ]
    rows += [(3, f"คำถาม{thai}ครับ"), (4, embed_passage(chinese[14:27], 4))]
    rows += [
        (5, "今天的火车很准时，我们在车站吃了午饭。"),
        (6, embed_passage("two words", 6)),
    ]
    benchmark_df = create_df(session, items, ITEMS_SCHEMA)
    matches_df = find_contamination(
        documents(session, rows), benchmark_df, MatchRules(block_bytes=200)
    )
    assert sort_rows(matches_df.select("doc_id", "item_id").collect()) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 1),
    ]
    assert (
        "3 benchmark items have under 5 words and are not searched for"
        in caplog.messages
    )


def test_handles_edge_case_docs_and_benchmark_split_into_blocks(session, odd_docs):
    suffix = " ".join(EDGE_CASE_ROWS[14][1].split()[-40:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, EDGE_CASE_ROWS[8][1]),
        (None, EDGE_CASE_ROWS[10][1]),
    ]
    items += [
        (5, EDGE_CASE_ROWS[6][1]),
        (4, EDGE_CASE_ROWS[6][1]),
        (6, None),
        (7, ""),
        (8, "x"),
    ]
    benchmark_df = create_df(session, items, ITEMS_SCHEMA)
    flags = flag_contaminated_docs(
        odd_docs, benchmark_df, MatchRules(block_bytes=900)
    ).collect()
    contaminated = [
        (row.doc_id, row.n_items, row.item_id) for row in flags if row.contaminated
    ]
    assert len(flags) == len(EDGE_CASE_ROWS)
    assert sort_rows(contaminated) == [
        (7, 2, 4),
        (7, 2, 4),
        (8, 1, 2),
        (9, 1, 1),
        (None, 1, None),
    ]

    clean_df = drop_contaminated_docs(odd_docs, benchmark_df)
    expected = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (6, 7, 8, 10, 14)
    ]
    assert clean_df.columns == odd_docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_empty_inputs_have_no_contamination(session, odd_docs, no_docs):
    assert flag_contaminated_docs(
        no_docs, create_df(session, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    ).isEmpty()
    assert drop_contaminated_docs(
        odd_docs, create_df(session, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
