"""Test the LLM corpus queries on the sample tables."""

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from martkit.llm import queries, staging
from martkit.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from tests.llm.corpus import documents, sort_rows, generate_text


def table(data_dir: str, name: str, key: str = "doc_id") -> dict[int, dict]:
    return {
        row[key]: row for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    return table(sample_dir, "documents")


def held_out(result_df, docs: dict, fold: int, num_folds: int) -> list:
    rows = result_df.collect()
    expected = {n: zlib.crc32(str(n).encode()) % num_folds == fold for n in docs}
    assert (
        len(rows) == len(docs)
        and {row.doc_id: row.held_out for row in rows} == expected
    )
    return [row for row in rows if row.held_out]


def test_near_duplicate_components_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(NEAR_DUPLICATE_COMPONENTS).fetchall()
    actual = queries.near_duplicate_components(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_benchmark_leaks_are_consistent_with_ngram_overlap(spark, sample_dir, docs):
    def extract_ngrams(text: str, n: int) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n: int) -> set[int]:
        items = table(sample_dir, "benchmark", "item_id").values()
        benchmark_ngrams = set().union(
            *(extract_ngrams(item["text"], n) for item in items)
        )
        return {
            doc_id
            for doc_id, doc in docs.items()
            if extract_ngrams(doc["text"], n) & benchmark_ngrams
        }

    leaks_df = queries.benchmark_leaks(spark, sample_dir).where("contaminated")
    assert (
        set()
        < find_overlapping_doc_ids(15)
        <= {row.doc_id for row in leaks_df.collect()}
        <= find_overlapping_doc_ids(5)
    )


def test_toxicity_true_positives_outnumber_errors_on_held_out_labels(
    spark, sample_dir, docs
):
    labels = table(sample_dir, "labels")
    rows = held_out(queries.toxicity_scores(spark, sample_dir), docs, 0, 5)
    outcomes = [
        (labels[r.doc_id]["toxic"], r.predicted) for r in rows if r.doc_id in labels
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + outcomes.count((0, 1))


def test_language_identification_is_accurate_on_held_out_documents(
    spark, sample_dir, docs
):
    rows = held_out(queries.predicted_languages(spark, sample_dir), docs, 2, 4)
    assert sum(row.lang_pred == docs[row.doc_id]["lang"] for row in rows) >= 0.98 * len(
        rows
    )


def test_held_out_texts_have_low_median_bits_per_byte(spark, sample_dir, docs):
    rows = held_out(queries.language_model_scores(spark, sample_dir), docs, 2, 7)
    assert sorted(row.bits_per_byte for row in rows)[len(rows) // 2] < 3
    assert all(
        row.score < 0 and row.base_score < 0 and row.n_known <= row.n_tokens
        for row in rows
    )


def test_bpe_round_trip_is_lossless(spark, sample_dir, docs):
    decoded_df = queries.bpe_round_trip(spark, sample_dir).select(
        "doc_id", "decoded_sha256"
    )
    expected = {
        n: hashlib.sha256(doc["text"].encode()).hexdigest() for n, doc in docs.items()
    }
    assert dict(decoded_df.collect()) == expected


def test_line_deduplication_uses_no_python_udfs(spark, tmp_path, monkeypatch, capsys):
    line = generate_text(1, 30)
    original_materialize = staging.materialize
    rows = [(1, line), (2, f"{line}!\nanother line")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def explain_and_materialize(df, **options):
        df.explain()
        return original_materialize(df, **options)

    monkeypatch.setattr(staging, "materialize", explain_and_materialize)
    result = explain_and_materialize(queries.deduplicated_lines(spark, str(tmp_path)))
    assert sorted(result.select("doc_id", "text").collect()) == [
        (1, line),
        (2, "another line"),
    ]
    assert not re.search("InArrow|InPandas|EvalPython", capsys.readouterr().out)
