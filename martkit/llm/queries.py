"""Queries that apply each operator to the raw tables in a folder, using production parameters.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text). Queries that train a model hold
out one fold, assigned by the checksum of ``doc_id``, to measure performance on unseen texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe
from martkit.llm.chat import format_conversations
from martkit.llm.counting import compute_document_totals
from martkit.llm.decontamination import flag_contaminated_docs
from martkit.llm.jaccard import jaccard_components
from martkit.llm.language import LanguageModel
from martkit.llm.line_dedup import drop_repeated_lines
from martkit.llm.minhash import MinHash
from martkit.llm.ppm import PpmModel
from martkit.llm.token_files import read_token_files, write_token_files
from martkit.llm.toxicity import ToxicityModel
from martkit.llm.unigram import UnigramModel
from martkit.sources.raw import RawTables
from martkit.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 2


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on four of the five label folds, holding out fold 0."""
    labels = RawTables(docs.sparkSession, data_dir).read("labels")
    return ToxicityModel.fit(docs, labels.where(~is_in_fold(0, 5)))


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that is an earlier snapshot of another."""
    return format_conversations(RawTables(spark, data_dir).read("conversations"))


def huffman_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write Huffman-coded token files and return each document's offset, length and checksum."""
    folder = create_scratch_folder(spark, "tokens").path
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        _read_documents(spark, data_dir), tokenizer_path, folder, END_OF_DOCUMENT_ID
    )
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that copy or paraphrase a benchmark item."""
    return flag_contaminated_docs(
        _read_documents(spark, data_dir), RawTables(spark, data_dir).read("benchmark")
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text"), minhash
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score in [0, 1] and its predicted label."""
    docs = _read_documents(spark, data_dir)
    score = train_toxicity_model(docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", is_in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored_df.selectExpr("*", "int(score >= 0.5) AS predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under the PPM model and the unigram baseline."""
    docs = _read_documents(spark, data_dir)
    is_held_out = is_in_fold(2, 7)
    baseline = UnigramModel.fit(docs.where(~is_held_out))
    model = PpmModel.fit(docs.where(~is_held_out))
    return compute_document_totals(
        docs, baseline.token_values(), model.symbol_values()
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(baseline.tokens).cast("long").alias("train_tokens"),
        baseline.log_probability().alias("base_score"),
        F.col("log_probability").alias("score"),
        F.expr("-log_probability * log2(10) / n_symbols AS bits_per_byte"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by cosine similarity; mark weak matches ``rejected``."""
    docs = _read_documents(spark, data_dir)
    is_held_out = is_in_fold(2, 4)
    prediction = LanguageModel.fit(docs.where(~is_held_out)).identify()
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.nearest AS lang_pred",
        "found.cosine AS score",
        "found.lang != found.nearest AS rejected",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(
        resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir)
    )
    return bpe.encode_and_decode(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_components(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("documents")
