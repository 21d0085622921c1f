"""Vectorized word splitting, n-gram extraction and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkit.llm.ragged import RaggedArray

# Pads the start and end of a text for n-gram extraction. This byte never occurs in valid UTF-8.
BOUNDARY_BYTE = b"\xff"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges within a batch. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, spans: Spans) -> RaggedArray:
    """Return a 64-bit hash of each non-empty span's bytes, grouped by text."""
    starts, lengths, offsets = spans
    chunks = sliding_int_view(data, "<u8")
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_indices = RaggedArray.counting((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[tail_indices.owners()]
    byte_offsets = 8 * (tail_indices.values + 1)
    tail_chunks = (
        chunks[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += tail_indices.holding(
        mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64))
    ).sums()
    return RaggedArray(hashes, offsets)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: 0x20 and 0x09 to 0x0D."""
    return (data == 0x20) | (data - 0x09 <= 4)


def lower_ascii(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each text with ASCII letters lowercased."""
    rows = RaggedArray.from_binary(texts)
    return rows.holding(rows.values + (rows.values - ord("A") < 26) * np.uint8(32))


def find_runs(texts: RaggedArray, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes where ``mask`` is true, never crossing a text boundary."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[texts.offsets] = True
    padded = np.concatenate([[False], mask, [False]])
    starts = np.flatnonzero(padded[1:] & (is_boundary | ~padded[:-1]))
    ends = np.flatnonzero(padded[:-1] & (is_boundary | ~padded[1:]))
    return Spans(starts, ends - starts, np.searchsorted(starts, texts.offsets))


def words(texts: pa.Array) -> tuple[np.ndarray, Spans]:
    """Split texts on ASCII whitespace, returning the ASCII-lowercased bytes and word spans."""
    lowered = lower_ascii(texts)
    return lowered.values, find_runs(lowered, ~is_ascii_whitespace(lowered.values))


def hash_word_shingles(texts: pa.Array, size: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``size``-word shingles, sorted as signed integers.

    A text with at least one but fewer than ``size`` words yields a single shingle.
    """
    word_hashes = hash_spans(*words(texts))
    words_remaining = np.repeat(
        word_hashes.offsets[1:], word_hashes.lengths()
    ) - np.arange(len(word_hashes.values))
    shingles = mix64(word_hashes.values)
    for shift in range(1, size):
        shingles[:-shift] += word_hashes.values[shift:] * (
            words_remaining[:-shift] > shift
        )
        shingles = mix64(shingles)
    is_complete = words_remaining >= np.repeat(
        np.minimum(word_hashes.lengths(), size), word_hashes.lengths()
    )
    return word_hashes.holding(shingles.view(np.int64)).where(is_complete).tally()[0]


def normalize_text(texts: pa.Array, digits: bool = True) -> RaggedArray:
    """Lowercase texts and replace punctuation, symbol and control character bytes with spaces.

    Only the ASCII, Latin-1 and General Punctuation blocks are covered.
    """
    rows = RaggedArray.from_binary(pc.utf8_lower(texts))
    data = rows.values
    keep_mask = (data - ord("a") < 26) | (data >= 0x80)
    if digits:
        keep_mask |= data - ord("0") < 10
    latin1_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] <= 0x81]
    keep_mask[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return rows.holding((data - 0x20) * keep_mask + 0x20)


def collapse_whitespace(texts: RaggedArray) -> RaggedArray:
    """Trim each text and collapse runs of ASCII whitespace to a single space."""
    is_space = is_ascii_whitespace(texts.values)
    starts, _, offsets = find_runs(texts, ~is_space)
    has_previous_word = np.ones(len(starts) + 1, bool)
    has_previous_word[offsets] = False
    keep_mask = ~is_space
    keep_mask[starts[has_previous_word[:-1]] - 1] = True
    return texts.holding(np.maximum(texts.values, is_space * np.uint8(0x20))).where(
        keep_mask
    )


def extract_byte_ngrams(texts: RaggedArray, size: int) -> RaggedArray:
    """Return the n-gram ending at each byte and at the end marker, as a big-endian integer.

    Each n-gram has ``size`` bytes, at most 7. A text of n bytes yields n + 1 n-grams.
    """
    padded = pc.binary_join_element_wise(
        BOUNDARY_BYTE * (size - 1), texts.to_binary(), BOUNDARY_BYTE, b""
    )
    padded = RaggedArray.from_binary(padded)
    is_valid_start = np.ones(len(padded.values), bool)
    is_valid_start[padded.offsets[1:, None] - np.arange(1, size)] = False
    ngrams = sliding_int_view(padded.values, ">u8") >> 8 * (8 - size)
    return RaggedArray.of_lengths(
        ngrams.view(np.int64)[is_valid_start], texts.lengths() + 1
    )
