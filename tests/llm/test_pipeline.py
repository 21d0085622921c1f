"""Tests for the corpus pipeline. The toxic word and the benchmark item are synthetic."""

import weakref
from types import SimpleNamespace

import pytest

import corpus_pipeline
from martkit.llm import bpe, toxicity
from martkit.llm.kneser_ney import LikelihoodRatio
from martkit.llm.queries import MULTILINGUAL_RANKS_FILE, resolve_tokenizer_path
from martkit.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.tables import create_df

BENCHMARK_ITEM = generate_text(900, 30)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_inputs(rows: list[tuple], labels: list[tuple]) -> str:
        tables = {
            "documents": documents(spark, rows).selectExpr(
                "*", "bigint(length(text)) AS n_chars"
            ),
            "labels": create_df(spark, labels, "doc_id long, toxic int"),
            "benchmark": create_df(
                spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_only_targeted_documents(spark, folder_of):
    clean_rows = [(n, generate_text(n, 80, 20)) for n in range(100, 300)]
    toxic_rows = [
        (n, f"zorp {generate_text(n, 40)} zorp {generate_text(-n, 40)} zorp")
        for n in range(300, 340)
    ]
    duplicate_line_row = (
        400,
        f"{clean_rows[0][1].splitlines()[0]}!\n{generate_text(400, 30)}",
    )
    near_duplicate_row = (401, clean_rows[1][1].replace("\n", " ") + " more")
    contaminated_row = (
        402,
        f"{generate_text(402, 50)} {BENCHMARK_ITEM} {generate_text(403, 50)}",
    )
    rows = [
        *EDGE_CASE_ROWS,
        *clean_rows,
        *toxic_rows,
        duplicate_line_row,
        near_duplicate_row,
        contaminated_row,
    ]
    data_dir = folder_of(rows, [(n, int(n >= 300)) for n in range(100, 340)])

    docs_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids[name] = sorted(row.doc_id for row in removed_df.collect())
    assert removed_ids == {
        "toxicity": list(range(300, 340)),
        "line_dedup": [2**63 - 1],
        "jaccard_join": [7, 401],
        "decontamination": [402],
    }
    assert docs_df.where("doc_id = 400").first().text == generate_text(400, 30)
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()

    tokens = bpe.Vocabulary.read(
        resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE)
    ).tokens.to_pylist()
    encoded = corpus_pipeline.encode(spark, docs_df, data_dir).collect()
    decoded = [
        (row.doc_id, b"".join(tokens[n] for n in row.token_ids).decode())
        for row in encoded
    ]
    assert sort_rows(decoded) == sort_rows(
        (row.doc_id, row.text or "") for row in docs_df.collect()
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    result = corpus_pipeline.run(spark, folder_of([], []))
    assert result.columns == ["doc_id", "n_tokens", "token_ids"] and result.isEmpty()


def test_toxicity_stage_keeps_one_model_in_memory_at_a_time(
    spark, folder_of, monkeypatch
):
    data_dir = folder_of(
        [(n, generate_text(n, 30)) for n in range(40)], [(n, n % 2) for n in range(40)]
    )
    model_refs = []
    live_model_counts = []
    original_fit = LikelihoodRatio.fit

    def spy_fit(counts, min_evidence):
        live_model_counts.append(sum(ref() is not None for ref in model_refs))
        model = original_fit(counts, min_evidence)
        model_refs.append(weakref.ref(model))
        return model

    monkeypatch.setattr(toxicity, "LikelihoodRatio", SimpleNamespace(fit=spy_fit))
    corpus_pipeline.remove_toxic(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert live_model_counts == [0] * 5
