"""MinHash over the character shingles of short strings, using only DataFrame functions."""

import random
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of bins an empty bin probes before falling back to the minimum across all bins.
_DENSIFICATION_ROUNDS = 5

# The aggregation visits every bin for each row, so batch shingles to amortise that cost.
_SHINGLES_PER_ROW = 12

_PARITY_WORDS = 16
PARITY_COLUMNS = [f"parity_{word}" for word in range(_PARITY_WORDS)]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding lines whose shingle Jaccard similarity is at least ``threshold``.

    A shingle is ``shingle_chars`` code points, or the whole line if it is shorter. Two lines are
    candidates only if all ``rows`` minima match in at least one of the ``bands``. With the
    defaults, recall is 99.8% at the threshold and nearly 100% above it.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 12
    rows: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_chars, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive and threshold above 0 and at most 1"
            )

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Return the count (``copies``) and LSH ``buckets`` of the ``line`` for each ``line_id``.

        Uses one-permutation hashing with densification (Li, Owen and Zhang, 2012; Shrivastava,
        2017). Each shingle is hashed once into a bin, with one bin per signature value, and each
        empty bin is filled from other bins using its own probe sequence.
        """
        minima = self._minima(lines)
        bin_cols = minima.columns[2:]
        rng = random.Random(0)
        densified = [
            F.coalesce(name, *rng.choices(bin_cols, k=_DENSIFICATION_ROUNDS), "least")
            for name in bin_cols
        ]
        buckets = [
            F.xxhash64(F.lit(band), *densified[band :: self.bands])
            for band in range(self.bands)
        ]
        minima = minima.withColumn("least", F.array_min(F.array(bin_cols)))
        return minima.select("line_id", "copies", F.array(buckets).alias("buckets"))

    def shingles(self, line_col: str) -> Column:
        """Return the 64-bit hashes of all shingles in a line, in order."""
        shingle_bytes = 4 * self.shingle_chars

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1), _last_shingle_start(encoded, shingle_bytes), F.lit(4)
            )
            return F.transform(
                starts, lambda pos: F.xxhash64(F.substring(encoded, pos, shingle_bytes))
            )

        # All shingles share a lambda argument, whereas a column would be copied for each one.
        return F.transform(F.array(F.encode(line_col, "UTF-32")), hash_shingles)[0]

    def similar(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Keep pairs whose exact Jaccard similarity meets the threshold, and drop both line columns."""
        # Emit the shingles from a generator so that Spark does not recompute them at each use.
        shingle_pair = F.struct(
            self.shingles(left_col).alias("_ours"),
            self.shingles(right_col).alias("_theirs"),
        )
        shingled = pairs.select("*", F.inline_outer(F.array(shingle_pair)))
        with_overlap = shingled.selectExpr(
            "*",
            "explode_outer(array(bigint(size(array_intersect(_ours, _theirs))))) AS _shared",
        )
        threshold = self._fraction()
        # Counting duplicate shingles gives an upper bound on the union size, which usually avoids
        # building the union.
        union_sizes = (
            "size(_ours) - _shared + size(_theirs)",
            "size(array_union(_ours, _theirs))",
        )
        predicates = [
            f"_shared * {threshold.denominator} >= ({n}) * {threshold.numerator}L"
            for n in union_sizes
        ]
        return with_overlap.where(" OR ".join(predicates)).select(
            pairs.drop(left_col, right_col).columns
        )

    def parities(self, lines: DataFrame) -> DataFrame:
        """Return ``line_id``, shingle set ``size`` and ``PARITY_COLUMNS`` for deduplicated input lines.

        Each distinct shingle flips one parity bit, so the Hamming distance between two lines'
        parities is a lower bound on the number of shingles in which they differ.
        """
        shingles = lines.select(
            "line_id",
            F.explode(F.array_distinct(self.shingles("line"))).alias("shingle"),
        )
        bits = shingles.selectExpr(
            "line_id", f"shingle & {64 * _PARITY_WORDS - 1} AS bit"
        )
        words = [
            F.expr(
                f"bit_xor(shiftleft(1L, bit)) FILTER (WHERE shiftright(bit, 6) = {word})"
            )
            for word in range(_PARITY_WORDS)
        ]
        words = [
            F.zeroifnull(word).alias(name) for word, name in zip(words, PARITY_COLUMNS)
        ]
        return bits.groupBy("line_id").agg(F.count("*").alias("size"), *words)

    def may_be_similar(self, left_alias: str, right_alias: str) -> Column:
        """Return a cheap prefilter over two aliases of ``parities``, with no false negatives."""
        threshold = self._fraction()
        hamming_distance = " + ".join(
            f"bit_count({left_alias}.{c} ^ {right_alias}.{c})" for c in PARITY_COLUMNS
        )
        min_difference = (
            f"greatest({hamming_distance}, abs({left_alias}.size - {right_alias}.size))"
        )
        limit = f"({left_alias}.size + {right_alias}.size) * {threshold.denominator - threshold.numerator}"
        return F.expr(
            f"{min_difference} * {threshold.denominator + threshold.numerator} <= {limit}"
        )

    def _minima(self, lines: DataFrame) -> DataFrame:
        """Return ``line_id``, ``copies`` and one column per bin with its minimum hash (null if empty).

        A hash's high bits hold its bin index, so XOR with a bin's prefix makes that bin's hashes
        the smallest. Shingles are exploded into rows because Spark generates code for loops over
        rows but not over arrays. A line's last row is padded with duplicate shingles, which do not
        affect the minima.
        """
        shingle_bytes = 2 * self.shingle_chars
        num_bins = self.bands * self.rows
        low_bits = 63 - num_bins.bit_length()
        encoded = lines.select(
            "line_id", _encode_fixed_width(F.col("line")).alias("narrow")
        )
        encoded = encoded.withColumn(
            "last", _last_shingle_start(F.col("narrow"), shingle_bytes)
        )
        exploded = encoded.selectExpr(
            "*", f"explode(sequence(1, last, {2 * _SHINGLES_PER_ROW})) AS at"
        )
        hashes = {}
        for i in range(_SHINGLES_PER_ROW):
            shingle = f"substring(narrow, least(at + {2 * i}, last), {shingle_bytes})"
            hashes[f"hash_{i}"] = (
                F.expr(f"xxhash64({shingle}) & {2**low_bits - 1}") * num_bins
            )
        bin_mask = " | ".join(
            f"shiftleft(1L, int(shiftright({name}, {low_bits})))" for name in hashes
        )
        exploded = exploded.withColumns(hashes).withColumn("bins", F.expr(bin_mask))

        def min_hash_in_bin(bin_index: int) -> Column:
            prefix = bin_index << low_bits
            xor_distances = ", ".join(f"{name} ^ {prefix}L" for name in hashes)
            is_hit = f"bins & shiftleft(1L, {bin_index}) != 0"
            min_hash = F.expr(f"min(least({xor_distances})) FILTER (WHERE {is_hit})")
            # With more than 64 bins the mask bits collide, so exclude hashes from other bins.
            bin_min = (
                min_hash if num_bins <= 64 else F.when(min_hash < 2**low_bits, min_hash)
            )
            return bin_min.alias(f"min_{bin_index}")

        copies = F.expr("count(*) FILTER (WHERE at = 1) AS copies")
        return exploded.groupBy("line_id").agg(
            copies, *map(min_hash_in_bin, range(num_bins))
        )

    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _last_shingle_start(encoded: Column, shingle_bytes: int) -> Column:
    """Return the 1-based start of the last ``shingle_bytes`` bytes, or 1 if the input is shorter."""
    return F.greatest(F.length(encoded) - (shingle_bytes - 1), F.lit(1))


def _encode_fixed_width(line: Column) -> Column:
    """Encode the line with two bytes per character, so shingles can be sliced without scanning it.

    Characters outside the Basic Multilingual Plane keep only their UTF-16 low surrogate.
    """
    utf16 = F.encode(line, "UTF-16BE")
    without_high_surrogates = F.unhex(
        F.regexp_replace(F.hex(utf16), "(?:D[89AB]..)?(....)", "$1")
    )
    is_ascii = F.length(utf16) == 2 * F.octet_length(line)
    return F.when(is_ascii | (F.length(utf16) == 2 * F.length(line)), utf16).otherwise(
        without_high_surrogates
    )
