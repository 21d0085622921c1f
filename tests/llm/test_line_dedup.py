"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from martkit.llm.line_dedup import drop_repeated_lines
from martkit.llm.minhash import MinHash
from martkit.llm.minhash_arrays import ArrayMinHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    replace_words,
    brute_force_clusters,
)
from tests.tables import create_df


@pytest.fixture(params=[MinHash, ArrayMinHash])
def minhash(request) -> MinHash:
    return request.param()


def shingles(line: str) -> set[str]:
    line = line.strip(" ")
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def test_keeps_one_line_per_near_duplicate_cluster(spark, minhash):
    rng = random.Random(1)
    lines = [generate_text(seed, rng.randint(1, 60)) for seed in range(60)] + [
        "😀 ok " + generate_text(99, 20)
    ]
    for i in range(400):
        source = lines[0] if i % 3 == 0 else rng.choice(lines)
        lines.append(replace_words(source, rng.randint(14, 90), rng.randrange(30)))
    rng.shuffle(lines)
    cluster_ids, _ = brute_force_clusters([shingles(line) for line in lines], 80)

    rows, expected = [], []
    for start in range(0, len(lines), 7):
        line_ids = range(start, min(start + 7, len(lines)))
        retained_lines = [lines[i] for i in line_ids if cluster_ids[i] == i]
        rows.append((start, "\n".join(lines[i] for i in line_ids)))
        expected.append(
            (start, "\n".join(retained_lines), len(line_ids) - len(retained_lines))
        )
    result = drop_repeated_lines(documents(spark, rows), minhash)
    assert (
        sort_rows(result.select("doc_id", "text", "lines_removed").collect())
        == expected
    )


def test_lsh_banding_has_high_recall_at_similarity_threshold(session, minhash):
    rows = []
    for seed in range(1500):
        line = generate_text(seed, 5 + seed % 80)
        truncated = line[: 7 + -(-4 * (len(line) - 7) // 5)]
        rows += [(2 * seed, line), (2 * seed + 1, truncated)]
    signatures = minhash.signatures(
        create_df(session, rows, "line_id long, line string")
    )
    buckets = {row.line_id: set(row.buckets) for row in signatures.collect()}
    assert (
        sum(bool(buckets[n] & buckets[n + 1]) for n in range(0, 3000, 2)) >= 0.99 * 1500
    )
    assert not any(buckets[n] & buckets[n + 2] for n in range(2998))


@pytest.mark.parametrize("bands", [12, 20])
def test_buckets_depend_only_on_shingle_set(session, bands):
    pattern = "😀 é " + generate_text(7, 6)
    rows = [
        (shift, (pattern * 4)[shift : 2 * shift + 2 * len(pattern)])
        for shift in range(14)
    ]
    lines_df = create_df(session, rows, "line_id long, line string")
    signatures = MinHash(bands=bands).signatures(lines_df.union(lines_df)).collect()
    assert len(signatures) == len(rows) and {row.copies for row in signatures} == {2}
    assert len({tuple(row.buckets) for row in signatures}) == 1


def test_preserves_all_edge_case_rows(odd_docs, minhash):
    extra_rows = [(20, "same\n\n same \n \r\nsame"), (21, "x")]
    result = drop_repeated_lines(
        odd_docs.union(documents(odd_docs.sparkSession, extra_rows)), minhash
    )
    expected = [
        (doc_id, text, 0) for doc_id, text in EDGE_CASE_ROWS if doc_id != 2**63 - 1
    ]
    expected += [(2**63 - 1, "", 9), (20, "same\n\n \r", 2), (21, "", 1)]
    assert result.columns == odd_docs.columns
    actual = result.select("doc_id", "text", "lines_removed").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_no_rows_and_uses_no_python_udfs(no_docs, capsys):
    result = drop_repeated_lines(no_docs)
    result.explain()
    assert result.isEmpty() and "Python" not in capsys.readouterr().out
