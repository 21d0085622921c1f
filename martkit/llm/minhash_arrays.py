"""MinHash whose work on single characters is done by numpy inside the tasks.

Compiled SQL has to allocate every shingle that it cuts. Here a batch's shingles are hashed in a few
passes over one array, at the price of Python workers on the executors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import (
    map_arrow_batches,
    iter_slice_bounds,
    slice_batches,
    sanitize_text,
)
from martkit.llm.minhash import MinHash
from martkit.llm.ragged import RaggedArray
from martkit.llm.texts import mix64

# The hashes of so many bytes of lines stay in the processor's cache.
_SLICE_BYTES = 1 << 16

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class ArrayMinHash(MinHash):
    """The same shingles, bands and threshold. Shingles are compared as 64-bit hashes."""

    def signatures(self, lines: DataFrame) -> DataFrame:
        bands = [f"band_{number}" for number in range(self.bands)]
        buckets = partial(
            _compute_lsh_buckets, self.shingle_chars, self.bands, self.rows
        )

        def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slice_batches(batches, "line"):
                columns = [part["line_id"], *buckets(part["line"])]
                yield pa.record_batch(columns, ["line_id", *bands])

        schema = ", ".join(f"{name} long" for name in ["line_id", *bands])
        signed = map_arrow_batches(
            lines.select("line_id", sanitize_text("line").alias("line")), sign, schema
        )
        counted = signed.groupBy(signed.columns).agg(F.count("*").alias("copies"))
        return counted.select("line_id", "copies", F.array(bands).alias("buckets"))

    def similar(self, pairs: DataFrame, first: str, second: str) -> DataFrame:
        size, least = self.shingle_chars, self._fraction()

        def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slice_batches(batches, first, _SLICE_BYTES):
                side_by_side = np.arange(2 * len(part)).reshape(2, -1).T.ravel()
                lines = pa.concat_arrays([part[first], part[second]]).take(side_by_side)
                sets = _hash_shingles(lines, size).tally()[0]
                both = RaggedArray(sets.values, sets.offsets[::2])
                either = both.tally()[0].lengths()
                shared = both.lengths() - either
                is_similar = shared * least.denominator >= either * least.numerator
                yield part.drop_columns([first, second]).filter(is_similar)

        valid = pairs.withColumns(
            {name: sanitize_text(name) for name in (first, second)}
        )
        return map_arrow_batches(valid, confirm, pairs.drop(first, second).schema)


def _hash_shingles(lines: pa.Array, size: int) -> RaggedArray:
    """The hash of each shingle of each line. A short line is padded with what is no character."""
    text = RaggedArray.from_binary(lines).values.tobytes().decode()
    chars = RaggedArray.of_lengths(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), pc.utf8_length(lines)
    )
    missing = np.maximum(size - chars.lengths(), 0)
    if missing.any():
        padded = np.insert(
            chars.values, np.repeat(chars.offsets[1:], missing), 0x110000
        )
        chars = RaggedArray.of_lengths(padded, chars.lengths() + missing)
    hashes, width = chars.values.astype(np.uint64), 1
    while width < size:
        step = min(width, size - width)
        earlier = hashes[:-step] * _ODD_MULTIPLIER
        earlier ^= earlier >> 32
        hashes = np.add(earlier, hashes[step:], out=earlier)
        width = width + step
    is_whole = np.ones(len(chars.values), bool)
    is_whole[chars.offsets[1:, None] - np.arange(1, size)] = False
    return RaggedArray.of_lengths(
        mix64(hashes[is_whole[: len(hashes)]]), chars.lengths() - size + 1
    )


def _compute_lsh_buckets(
    size: int, bands: int, rows: int, lines: pa.Array
) -> np.ndarray:
    """A row for each band, with each line's bucket in it."""
    count = bands * rows
    empty = np.iinfo(np.uint64).max
    minima = np.full((len(lines), count), empty, np.uint64)
    for start, stop in iter_slice_bounds(lines, _SLICE_BYTES):
        shingles = _hash_shingles(lines[start:stop], size)
        bins = (shingles.values.view(np.int64) & 0xFFFF) * count >> 16
        np.minimum.at(
            minima[start:stop].ravel(),
            shingles.owners() * count + bins,
            shingles.values,
        )

    filled = minima.copy()
    line, vacant = np.nonzero(minima == empty)
    orders = np.random.default_rng(0).permuted(
        np.tile(np.arange(count), (count, 1)), axis=1
    )
    for lenders in orders.T:
        filled[line, vacant] = borrowed = minima[line, lenders[vacant]]
        line = line[borrowed == empty]
        vacant = vacant[borrowed == empty]
    buckets = np.arange(bands, dtype=np.uint64)[:, None]
    for row in filled.T.reshape(rows, bands, -1):
        buckets = mix64(buckets + row)
    return buckets.view(np.int64)
