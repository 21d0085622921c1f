"""Read and write Huffman-coded token id files, ordered by document.

An output folder contains three Parquet tables:

``code``
    The code length (``bits``) of each ``token_id``, which determines the canonical Huffman code.
``frames``
    Batches of whole documents: ``doc_ids``, token counts (``doc_tokens``) and a coded ``payload``.
    ``checkpoints`` holds the bit offset of every block of ``block_tokens`` ids, so blocks can be
    decoded independently. ``shard_offset`` is the frame's token offset within its ``shard``.
``shards``
    The global token offset of each shard, ``shard_start``. This table is written last, so a folder
    without it is incomplete and cannot be read.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martkit.llm.batches import (
    select_id_and_text,
    map_arrow_batches,
    slice_batches,
    sum_over_slices,
)
from martkit.llm.huffman import HuffmanCode, decode_blocks
from martkit.llm.ragged import RaggedArray
from martkit.llm.staging import store
from martkit.llm.word_table import ID_TYPE, encode_by_words, concat_words
from martkit.operators.joins import join_dimension
from martkit.session import setting
from martkit.sources.scratch import release_materialized

_CODE_SCHEMA = "token_id long, bits long"
_SHARD_SCHEMA = "shard long, shard_start long"
_FRAME_SCHEMA = """
    shard long, shard_offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    block_tokens long, checkpoints array<long>, payload binary"""

_FRAME_BYTES = 1 << 20

# Keep row groups small: readers load a whole row group into memory, and by default writers only
# check its size periodically.
_FRAME_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 16


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    max_bits: int = 20,
    block_tokens: int = 256,
) -> None:
    """Tokenize each row, append ``end_id``, and write the ids to a new folder sorted by ``doc_id``.

    All files share one Huffman code built from corpus-wide token counts. Special token strings are
    treated as ordinary text. An empty or null text yields only ``end_id``. No rows are dropped:
    null ids sort first, and rows with duplicate ids are ordered by checksum. Empty input produces
    a folder that reads back as an empty DataFrame.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = "<u2" if vocab_size <= 1 << 16 else ID_TYPE
    terminated_ids = F.concat("ids", F.lit(np.array(end_id, id_type).tobytes()))
    # The row id breaks ties, so many identical rows can still be spread across shards.
    tokenized = _tokenize(docs, definition, id_type).select(
        "doc_id",
        terminated_ids.alias("ids"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Use zstd because token ids have too few repeated sequences for Snappy to compress.
    with setting(docs.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
        tokenized = store(tokenized)

    def count_ids(packed_ids: pa.Array) -> np.ndarray:
        return np.bincount(
            RaggedArray.from_binary(packed_ids, id_type).values, minlength=vocab_size
        )

    counts = sum_over_slices(tokenized, "ids", count_ids, (vocab_size,))
    code = HuffmanCode.from_counts(counts.astype(np.int64), max_bits)
    code_lengths = pa.table(
        {"token_id": np.arange(vocab_size), "bits": code.lengths.astype(np.int64)}
    )
    docs.sparkSession.createDataFrame(code_lengths).coalesce(1).write.parquet(
        f"{folder}/code"
    )

    sort_keys = ["doc_id", F.crc32("ids"), "row"]
    shards = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = shards.select(F.spark_partition_id().alias("shard"), "doc_id", "ids")
    frames = map_arrow_batches(
        shards, partial(_encode_frames, code, id_type, block_tokens), _FRAME_SCHEMA
    )
    frames.write.options(**_FRAME_PARQUET_OPTIONS).parquet(f"{folder}/frames")
    release_materialized(tokenized)
    _compute_shard_offsets(docs.sparkSession, folder).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids include the end-of-document id and are packed as little-endian unsigned 32-bit integers.
    """
    code_lengths = (
        spark.read.schema(_CODE_SCHEMA)
        .parquet(f"{folder}/code")
        .toArrow()
        .sort_by("token_id")
    )
    code = HuffmanCode(code_lengths["bits"].to_numpy())
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(f"{folder}/frames")
    frames = join_dimension(
        frames, spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards"), ["shard"]
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_arrow_batches(frames, partial(_decode_frames, code), schema)


def _tokenize(docs: DataFrame, definition: str, id_type: str) -> DataFrame:
    """Return ``doc_id`` and packed ``ids``, encoding by distinct word if the tokenizer allows."""
    config = json.loads(definition)
    if _is_plain_byte_level(config):
        vocabulary = config["model"]["vocab"]
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        return encode_by_words(
            docs, partial(_make_word_encoder, definition, token_bytes), id_type
        )

    def encode_full_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _make_text_encoder(definition)
        for batch in slice_batches(batches):
            ids = encode(batch["text"])
            packed_ids = ids.holding(ids.values.astype(id_type)).to_binary()
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})

    return map_arrow_batches(
        select_id_and_text(docs), encode_full_texts, "doc_id long, ids binary"
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer never merges across words and preserves the input bytes exactly."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
        and "merges" in model
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )


def _make_word_encoder(
    definition: str, token_bytes: np.ndarray
) -> Callable[[pa.Array], RaggedArray]:
    """Build an encoder that concatenates words, then splits the resulting ids by byte length.

    This amortizes the tokenizer's per-string overhead, which costs as much as encoding a word.
    """
    encode = _make_text_encoder(definition)

    def encode_words(words: pa.Array) -> RaggedArray:
        ids = encode(concat_words(words, _WORDS_PER_STRING)).values
        token_offsets = np.append(0, np.cumsum(token_bytes[ids]))
        return RaggedArray(
            ids, token_offsets.searchsorted(RaggedArray.from_binary(words).offsets)
        )

    return encode_words


def _make_text_encoder(definition: str) -> Callable[[pa.Array], RaggedArray]:
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: pa.Array) -> RaggedArray:
        id_chunks, lengths = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL].to_pylist()
            ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), ID_TYPE))
            lengths += map(len, ids)
        return RaggedArray.of_lengths(
            np.concatenate(id_chunks), np.array(lengths, np.int64)
        )

    return encode


def _encode_frames(
    code: HuffmanCode,
    id_type: str,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for batch in slice_batches(batches, "ids", _FRAME_BYTES):
        ids = RaggedArray.from_binary(batch["ids"], id_type)
        payload, checkpoints = code.encode(ids.values, block_tokens)
        yield pa.record_batch(
            {
                "shard": [batch["shard"][0].as_py()],
                "shard_offset": [shard_offset],
                "n_tokens": [len(ids.values)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_tokens": [ids.lengths()],
                "block_tokens": [block_tokens],
                "checkpoints": [checkpoints],
                "payload": [payload],
            }
        )
        shard_offset += len(ids.values)


def _decode_frames(
    code: HuffmanCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoding_table = code.decoding_table()
    for batch in slice_batches(batches, "payload"):
        for frame in batch.to_pylist():
            checkpoints = np.array(frame["checkpoints"])
            blocks = decode_blocks(
                frame["payload"], checkpoints, frame["block_tokens"], decoding_table
            )
            ids = blocks.ravel()[: frame["n_tokens"]].astype(ID_TYPE, copy=False)
            ids = RaggedArray.of_lengths(ids, frame["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                    "start": frame["shard_start"]
                    + frame["shard_offset"]
                    + ids.offsets[:-1],
                    "n_tokens": ids.lengths(),
                    "ids": ids.to_binary(),
                }
            )


def _compute_shard_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shard's starting token offset as a running total of shard sizes.

    The unpartitioned window only processes one row per shuffle partition.
    """
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(f"{folder}/frames")
    shard_sizes = frames.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shard_sizes.select(
        "shard", (running_total - F.col("n_tokens")).alias("shard_start")
    )
