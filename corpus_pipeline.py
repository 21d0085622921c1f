"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains
``labels`` and ``benchmark``. Every stage except the last preserves the columns of ``docs``.
Null and empty texts pass every filter and produce rows with no tokens, rows with a null id get no
special handling, and empty input produces empty output. Duplicate rows that contain words are
reduced to a single row by the near-duplicate stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe
from martkit.llm.decontamination import drop_contaminated_docs
from martkit.llm.jaccard import drop_near_duplicates
from martkit.llm.line_dedup import drop_repeated_lines
from martkit.llm.queries import (
    MULTILINGUAL_RANKS_FILE,
    resolve_tokenizer_path,
    train_toxicity_model,
)
from martkit.llm.staging import store
from martkit.sources.raw import RawTables
from martkit.sources.scratch import release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a classifier trained on the labelled documents."""
    return docs.where(train_toxicity_model(docs, sf_dir).score() < 0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop any documents that become blank as a result."""
    removed_count_col = "_" * max(map(len, docs.columns)) + "removed"
    deduped_df = drop_repeated_lines(docs, removed=removed_count_col)
    is_changed = F.col(removed_count_col) > 0
    filtered_df = deduped_df.where(~is_changed | F.col("text").rlike(r"[^ \t\r\n]"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        filtered_df = filtered_df.withColumn(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col("n_chars"))
        )
    return filtered_df.drop(removed_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item."""
    return drop_contaminated_docs(docs, RawTables(spark, sf_dir).read("benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE))
    return bpe.encode(docs, vocabulary, packed=False).withColumnRenamed(
        "ids", "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = RawTables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
