"""Word segmentation for any script, including those written without spaces."""

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from martkit.llm.ragged import RaggedArray
from martkit.llm.texts import Spans, normalize_text, sliding_int_view, find_runs

_SEPARATORS = regex.compile(r"[\p{P}\p{Z}\p{Variation_Selector}]|(?=\p{S})[　-〿＀-￯]")

# Unicode line-breaking class SA covers Thai, Lao, Khmer, Burmese and related scripts.
_UNSPACED_SCRIPTS = regex.compile(
    r"[\p{Ideographic}\p{scx=Han}\p{scx=Hiragana}\p{scx=Katakana}\p{sc=Bopomofo}\p{sc=Yi}"
    r"\p{sc=Javanese}\p{sc=Balinese}\p{lb=SA}]"
)

_OTHER, _SEPARATOR, _UNSPACED_LETTER, _UNSPACED_MARK = range(4)


def segment_words(texts: pa.Array) -> tuple[np.ndarray, Spans]:
    """Split texts on whitespace and punctuation, returning the lowercased bytes and word spans.

    In scripts without spaces, each character plus its combining marks counts as one word.
    """
    normalized = normalize_text(texts)
    data = normalized.values
    in_word = normalized.values != 0x20
    # Unspaced scripts and their punctuation use three or four UTF-8 bytes per character.
    char_starts = np.flatnonzero(data >= 0xE0)
    char_ends = char_starts + 3 + (data[char_starts] >= 0xF0)
    indices, unique_codes = pd.factorize(
        sliding_int_view(data, ">u4")[char_starts] >> 8 * (char_starts + 4 - char_ends)
    )
    char_classes = np.array(
        [_classify_character(code) for code in unique_codes.tolist()], np.uint8
    )[indices]

    is_separator = char_classes == _SEPARATOR
    in_word[char_starts[is_separator, None] + np.arange(3)] = in_word[
        char_ends[is_separator] - 1
    ] = False
    is_letter = char_classes == _UNSPACED_LETTER
    is_mark = char_classes == _UNSPACED_MARK
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[char_starts[is_letter]] = is_boundary[
        char_ends[is_letter | is_mark]
    ] = True
    is_boundary[char_starts[is_mark]] = False
    is_boundary[normalized.offsets] = True
    starts, lengths, _ = find_runs(
        RaggedArray(data, np.flatnonzero(is_boundary)), in_word
    )
    return data, Spans(starts, lengths, starts.searchsorted(normalized.offsets))


@lru_cache(1 << 16)
def _classify_character(code: int) -> int:
    """Classify a character given its UTF-8 bytes as a big-endian integer."""
    character = code.to_bytes(4).lstrip(b"\0").decode()
    if _SEPARATORS.match(character):
        return _SEPARATOR
    if not _UNSPACED_SCRIPTS.match(character):
        return _OTHER
    return _UNSPACED_MARK if regex.match(r"\p{M}", character) else _UNSPACED_LETTER
