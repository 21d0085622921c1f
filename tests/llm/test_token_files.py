"""Test Huffman coding and check token files against the reference tokenizer's IDs."""

from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from martkit.llm.huffman import HuffmanCode, decode_blocks
from martkit.llm.queries import TOKENIZER_FILE, resolve_tokenizer_path
from martkit.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 1, 2, 5, 13, 40])
    min_total_bits = min(
        counts @ lengths
        for lengths in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**length for length in lengths) <= 1
    )
    lengths = HuffmanCode.from_counts(counts, max_bits).lengths
    assert lengths.max() <= max_bits and counts @ lengths == min_total_bits


def test_codes_are_canonical():
    payload, _ = HuffmanCode(np.array([3, 0, 1, 3, 2])).encode(
        np.array([2, 4, 0, 3]), 4
    )
    assert payload == bytes([0b0_10_110_11, 0b1_0000000])


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="5 ids"):
        HuffmanCode.from_counts(np.ones(5, int), 2)


@pytest.mark.parametrize("kinds", [1, 2, 3000])
def test_blocks_decode_independently(kinds):
    ids = np.random.default_rng(1).zipf(1.3, 10_000) % kinds
    code = HuffmanCode.from_counts(np.bincount(ids), 12)
    payload, checkpoints = code.encode(ids, 64)
    table = code.decoding_table()
    assert (
        decode_blocks(payload, checkpoints, 64, table).ravel()[: len(ids)] == ids
    ).all()
    assert (
        decode_blocks(payload, checkpoints[[70]], 64, table) == ids[70 * 64 : 71 * 64]
    ).all()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_files_store_all_token_ids_in_doc_id_order(session, tmp_path, name):
    rows = EDGE_CASE_ROWS + [
        (100 - n, generate_text(n, 30) + " <|endoftext|>") for n in range(40)
    ]
    no_coalesce_session = session.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    write_token_files(
        documents(no_coalesce_session, rows),
        resolve_tokenizer_path(name),
        str(tmp_path),
        end_id=2,
    )
    stored_rows = read_token_files(session, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        (doc_id, [*encoding.ids, 2]) for (doc_id, _), encoding in zip(rows, encodings)
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)

    stored_rows.sort(key=lambda row: row.start)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]


def test_empty_table_round_trips(no_docs, tmp_path):
    write_token_files(
        no_docs, resolve_tokenizer_path(TOKENIZER_FILE), str(tmp_path), end_id=2
    )
    assert read_token_files(no_docs.sparkSession, str(tmp_path)).isEmpty()
