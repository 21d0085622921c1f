"""Tokenize a corpus by encoding its distinct words instead of its full text.

Byte-level tokenizers never merge a non-whitespace character with the whitespace that follows it.
A text can therefore be split at those boundaries into words, each keeping its leading whitespace,
and concatenating the words' token ids gives the token ids of the text.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import (
    BATCH_BYTES,
    select_id_and_text,
    map_arrow_batches,
    release_memory,
    slice_batches,
)
from martkit.llm.counting import BROADCAST_KEY_BYTES, get_most_frequent
from martkit.llm.ragged import RaggedArray
from martkit.llm.staging import store
from martkit.llm.texts import is_ascii_whitespace
from martkit.sources.scratch import release_materialized

ID_TYPE = "<u4"

MAX_SHARED_WORDS = 1_000_000

# Non-ASCII code points that Unicode classifies as whitespace.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES
]

# Called once per task to create an encoder that maps each string to its token ids.
EncoderFactory = Callable[[], Callable[[pa.Array], RaggedArray]]

# Maps each output column's "name type" DDL to a function that builds it from a batch's token ids.
OutputConverters = Mapping[str, Callable[[RaggedArray], pa.Array]]
PACKED_IDS_OUTPUT = {"ids binary": RaggedArray.to_binary}


def encode_by_words(
    docs: DataFrame,
    make_encoder: EncoderFactory,
    id_type: str = ID_TYPE,
    shared_words: int = MAX_SHARED_WORDS,
    outputs: OutputConverters = PACKED_IDS_OUTPUT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and the ``outputs`` built from ``id_type`` ids.

    Up to ``shared_words`` of the most frequent words are encoded once and broadcast. Each batch
    encodes its remaining distinct words locally, so the texts are never shuffled. The choice of
    broadcast words does not affect the result.
    """
    docs = select_id_and_text(docs)

    def encode_shared_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if chunks := [batch["word"] for batch in batches]:
            words = pa.concat_arrays(chunks)
            yield pa.record_batch(
                {"word": words, "ids": _pack_ids(make_encoder()(words), id_type)}
            )

    counts = store(_find_recurring_words(docs))
    frequent_words = get_most_frequent(counts, shared_words).select("word")
    shared_table = map_arrow_batches(
        frequent_words, encode_shared_words, "word string, ids binary"
    ).toArrow()
    cached_words, cached_ids = (
        column.combine_chunks() for column in shared_table.columns
    )
    del shared_table
    release_memory()
    release_materialized(counts)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder()
        for batch in slice_batches(batches, limit=BATCH_BYTES):
            words, offsets = _split_words(batch["text"])
            words = words.dictionary_encode()
            dict_indices = pc.index_in(cached_words, words.dictionary)
            cache_hits = dict_indices.drop_null().to_numpy()
            cache_misses = np.delete(np.arange(len(words.dictionary)), cache_hits)
            uncached_ids = _pack_ids(
                encode(words.dictionary.take(cache_misses)), id_type
            )
            id_lookup = pa.concat_arrays(
                [cached_ids.filter(dict_indices.is_valid()), uncached_ids]
            )
            id_lookup = id_lookup.take(
                np.argsort(np.concatenate([cache_hits, cache_misses]))
            )
            ids_by_word = RaggedArray.from_binary(
                id_lookup.take(words.indices), id_type
            )
            ids = RaggedArray(ids_by_word.values, ids_by_word.offsets[offsets])
            columns = [
                batch["doc_id"],
                ids.lengths(),
                *(convert(ids) for convert in outputs.values()),
            ]
            yield pa.record_batch(
                columns,
                ["doc_id", "n_tokens", *(field.split()[0] for field in outputs)],
            )

    schema = ", ".join(["doc_id long", "n_tokens long", *outputs])
    return map_arrow_batches(docs, encode_texts, schema)


def concat_words(words: pa.Array, words_per_string: int) -> pa.Array:
    """Concatenate words into fewer strings, joining only where a tokenizer will split them again."""
    rows = RaggedArray.from_binary(words)
    is_string_boundary = ~_find_word_breaks(rows.values)[rows.offsets]
    is_string_boundary[::words_per_string] = True
    return (
        RaggedArray(rows.values, rows.offsets[is_string_boundary])
        .to_binary()
        .view(pa.string())
    )


def _pack_ids(ids: RaggedArray, id_type: str) -> pa.Array:
    return ids.holding(ids.values.astype(id_type)).to_binary()


def _find_recurring_words(docs: DataFrame) -> DataFrame:
    """Return candidate words to broadcast, with the ``count`` of batches in which each repeats."""

    def extract_repeated_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=BATCH_BYTES):
            words, counts = _split_words(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch({"word": words.filter(pc.greater(counts, 1))})

    words = map_arrow_batches(
        docs.select("text"), extract_repeated_words, "word string"
    )
    return (
        words.where(F.octet_length("word") <= BROADCAST_KEY_BYTES)
        .groupBy("word")
        .count()
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, also returning each text's offset into that array."""
    rows = RaggedArray.from_binary(texts)
    is_boundary = _find_word_breaks(rows.values)
    is_boundary[rows.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = RaggedArray(rows.values, word_offsets).to_binary().view(pa.string())
    return words, np.searchsorted(word_offsets, rows.offsets)


def _find_word_breaks(data: np.ndarray) -> np.ndarray:
    """Mark offsets where ASCII whitespace follows a character that is definitely not whitespace."""
    is_break = np.zeros(len(data) + 1, bool)
    is_break[1:-1] = is_ascii_whitespace(data[1:]) & (data[:-1] > 0x20)
    multibyte_breaks = np.flatnonzero(is_break[1:] & (data >= 0x80)) + 1
    suffixes = data[multibyte_breaks - 2].astype(int) << 8 | data[multibyte_breaks - 1]
    is_break[multibyte_breaks[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    return is_break
