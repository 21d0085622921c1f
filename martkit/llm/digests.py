"""Similarity digests built from statistically improbable byte windows, based on Roussev (2010).

Each window is ranked by how rare its entropy level is in the corpus. A window is selected as a
feature if it is the rarest in enough of its neighbourhoods. Features are inserted into a sequence
of Bloom filters, and the similarity of two texts is their filters' bit overlap beyond chance. Only
a single histogram is shuffled.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import (
    map_arrow_batches,
    iter_slice_bounds,
    sliced_udf,
    sum_over_slices,
    sanitize_text,
)
from martkit.llm.ragged import RaggedArray
from martkit.llm.texts import Spans, hash_spans, mix64

# Window size in bytes, and also the number of windows per neighbourhood. Must be a power of two.
WINDOW_BYTES = 32
MIN_VOTES = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_ENTROPY_LEVELS = 1024

# Fixed-point change in sum(c * log2(c)) over a window's byte counts when one count is incremented.
# The sum decreases as entropy increases, and its maximum maps to the last level.
_BYTE_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_TERMS = _BYTE_COUNTS * np.log2(np.maximum(_BYTE_COUNTS, 1))
_ENTROPY_DELTAS = np.diff(
    np.round(_ENTROPY_TERMS / _ENTROPY_TERMS[-1] * (_ENTROPY_LEVELS - 1) * 1024)
).astype(np.int32)

# Windows below 10% of the maximum entropy are just runs of repeated bytes, so they rank last.
_LOW_ENTROPY_LEVEL = _ENTROPY_LEVELS * 9 // 10

_FILTER_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityHasher:
    """Compute similarity digests from a ranking of entropy levels, rarest first.

    Digests are only comparable if they were computed with the same ranking.
    """

    ranks: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Rank entropy levels by corpus frequency, breaking ties in favour of higher entropy."""
        texts = docs.select(sanitize_text().alias("text"))
        counts = sum_over_slices(
            texts, "text", _count_entropy_levels, (_ENTROPY_LEVELS,)
        )
        counts[_LOW_ENTROPY_LEVEL:] = np.inf
        return cls(np.argsort(np.argsort(counts, kind="stable")))

    def digest(self, text_col: Column | str = "text") -> Column:
        """Return the text's Bloom filters, base64-encoded.

        A digest is about 1/12 the size of the text, with a minimum of one filter. Identical texts
        have identical digests. A text shorter than one window yields a single feature. An empty or
        null text yields an empty digest.
        """
        return sliced_udf(partial(_compute_digests, self.ranks), "string")(
            sanitize_text(text_col)
        )

    def compare(
        self, df: DataFrame, text_col: str, other_cols: Sequence[str]
    ) -> DataFrame:
        """Compute digests and score the similarity of ``text_col`` to each of ``other_cols``.

        Each of these columns is replaced by ``<name>_digest``, and ``<name>_likeness`` is added for
        each of ``other_cols``. Existing columns with those names are overwritten.
        """
        ranks = self.ranks
        text_cols = [text_col, *other_cols]
        output_cols = {f"{name}_digest": F.lit("") for name in text_cols}
        output_cols |= {f"{name}_likeness": F.lit(0.0) for name in other_cols}
        df = df.drop(*output_cols).withColumns(
            {name: sanitize_text(name) for name in text_cols}
        )
        schema = df.drop(*text_cols).withColumns(output_cols).schema

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                digests = [
                    _compute_digests_in_slices(ranks, batch[name]) for name in text_cols
                ]
                scores = [
                    _compute_similarities(digests[0], other) for other in digests[1:]
                ]
                passthrough_cols = batch.drop_columns(text_cols).columns
                yield pa.record_batch(passthrough_cols + digests + scores, schema.names)

        return map_arrow_batches(df, compare_batches, schema)


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Return a symmetric similarity score between 0 and 1 for two digests.

    Each filter is paired with its best match in the other digest. The overlap is normalised so that
    chance overlap scores 0 and full overlap scores 1, then averaged over the filters of both
    digests, weighted by their set bits. Identical digests score 1. A null digest is treated as
    empty and scores 0 against any non-empty digest.
    """
    return F.arrow_udf(_compute_similarities, "double")(first, second)


def _compute_window_entropy(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the texts, padded to at least one window, and the entropy level at each byte offset.

    Windows that extend past the end of their text get the sentinel level ``_ENTROPY_LEVELS``.
    """
    rows = RaggedArray.from_binary(texts)
    pad_lengths = np.where(
        rows.lengths() > 0, np.maximum(WINDOW_BYTES - rows.lengths(), 0), 0
    )
    if pad_lengths.any():
        padded = np.insert(rows.values, np.repeat(rows.offsets[1:], pad_lengths), 0xFF)
        rows = RaggedArray.of_lengths(padded, rows.lengths() + pad_lengths)
    data = np.append(rows.values, np.zeros(WINDOW_BYTES, np.uint8))
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    deltas = _ENTROPY_DELTAS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(equal_after[:-WINDOW_BYTES])
    levels = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 : -1] >> 10
    levels[rows.offsets[1:][rows.lengths() > 0, None] - np.arange(1, WINDOW_BYTES)] = (
        _ENTROPY_LEVELS
    )
    return rows, levels


def _count_entropy_levels(texts: pa.Array) -> np.ndarray:
    return np.bincount(_compute_window_entropy(texts)[1], minlength=_ENTROPY_LEVELS)[
        :_ENTROPY_LEVELS
    ]


def _select_popular_windows(ranks: np.ndarray) -> np.ndarray:
    """Return the windows that are the leftmost rarest in at least ``MIN_VOTES`` neighbourhoods."""
    # Each key packs a rank (high bits) and the distance to its window (low bits). The sliding
    # minimum doubles its span at each step until it covers a full neighbourhood.
    keys = np.append(
        np.full(WINDOW_BYTES - 1, _ENTROPY_LEVELS, np.uint16), ranks
    ) * np.uint16(WINDOW_BYTES)
    for step in range(WINDOW_BYTES.bit_length() - 1):
        keys = np.minimum(
            keys[: -(1 << step)], keys[1 << step :] + np.uint16(1 << step)
        )
    distances = keys & np.uint16(WINDOW_BYTES - 1)
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = distances[1:] + np.uint16(1) != distances[:-1]
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1][np.diff(boundaries) >= MIN_VOTES]
    return run_starts + distances[run_starts] - (WINDOW_BYTES - 1)


def _compute_digests(level_ranks: np.ndarray, texts: pa.Array) -> pa.Array:
    rows, levels = _compute_window_entropy(texts)
    starts = _select_popular_windows(
        np.append(level_ranks, _ENTROPY_LEVELS).astype(np.uint16).take(levels)
    )
    spans = Spans(
        starts, np.full(len(starts), WINDOW_BYTES), starts.searchsorted(rows.offsets)
    )
    features = hash_spans(rows.values, spans)
    dedup_keys = mix64(features.values) + features.owners().astype(np.uint64)
    is_first = np.zeros(len(dedup_keys), bool)
    is_first[np.unique(dedup_keys, return_index=True)[1]] = True
    features = features.where(is_first)

    row_filters = RaggedArray.counting(-(-features.lengths() // FEATURES_PER_FILTER))
    feature_positions = RaggedArray.counting(features.lengths()).values
    filter_idx = (
        row_filters.offsets[features.owners()]
        + feature_positions // FEATURES_PER_FILTER
    )
    bits = np.zeros((len(row_filters.values), FILTER_BITS), bool)
    hashes = mix64(features.values)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    packed = RaggedArray(np.packbits(bits), row_filters.offsets * (FILTER_BITS // 8))
    return pa.array(
        [base64.b64encode(packed[row]) for row in range(len(rows))], pa.string()
    )


def _compute_digests_in_slices(level_ranks: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_digests(level_ranks, texts[start:end])
            for start, end in iter_slice_bounds(texts)
        ]
    )


def _compute_similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    pairs = zip(first.fill_null("").to_pylist(), second.fill_null("").to_pylist())
    return pa.array([_likeness(*pair) for pair in pairs], pa.float64())


def _likeness(first: str, second: str) -> float:
    if first == second or not first or not second:
        return float(first == second)
    first_filters, second_filters = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in (first, second)
    )
    second_bits = np.bitwise_count(second_filters).sum(axis=1, dtype=float)
    second_max_scores = np.zeros(len(second_filters))
    matched_bits, total_bits = 0.0, second_bits.sum()
    chunk_size = max(_FILTER_PAIR_BATCH_SIZE // len(second_filters), 1)
    for start in range(0, len(first_filters), chunk_size):
        chunk = first_filters[start : start + chunk_size, None]
        first_bits = np.bitwise_count(chunk).sum(axis=2, dtype=float)
        expected_overlap = first_bits * second_bits / FILTER_BITS
        cutoff = expected_overlap + 2 * np.sqrt(expected_overlap)
        excess = np.maximum(
            np.bitwise_count(chunk & second_filters).sum(axis=2) - cutoff, 0
        )
        matched_bits += (
            (first_bits * excess / np.maximum(first_bits - cutoff, 1)).max(axis=1).sum()
        )
        scores = excess / np.maximum(second_bits - cutoff, 1)
        second_max_scores = np.maximum(second_max_scores, scores.max(axis=0))
        total_bits += first_bits.sum()
    return min(
        float((matched_bits + second_max_scores @ second_bits) / total_bits), 1.0
    )
