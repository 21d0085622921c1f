"""Ratios, durations and deterministic hash buckets."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10_000
MICROS_PER_SECOND = 1_000_000


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, treating a zero denominator as one. Nulls propagate."""
    return numerator / F.when(denominator == 0, 1).otherwise(denominator)


def to_decimal_literal(fraction: float) -> str:
    """Format a fraction as a SQL decimal literal to avoid floating-point error at thresholds."""
    return f"{Decimal(str(fraction)):f}BD"


def micros_of_day(time: Column) -> Column:
    """Return the microseconds since midnight for a ``timestamp_ntz`` column.

    Uses interval arithmetic because ``timestampdiff`` depends on the session time zone.
    """
    since_midnight = time - time.cast("date").cast("timestamp_ntz")
    return (since_midnight * MICROS_PER_SECOND).cast("bigint")


def weekday_from_sunday(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def hash_bucket(salt: str, unit_id: Column) -> Column:
    """Return a bucket in ``[0, BUCKETS)`` that depends only on the salt and the unit id.

    MD5 is used so that an application server in any language can compute the same bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), unit_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS


def fraction_to_bucket_count(fraction: float) -> int:
    """Convert a fraction between 0 and 1 to the corresponding number of buckets."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return round(fraction * BUCKETS)


def murmur3_hash64(*columns: str) -> Column:
    """Combine two differently seeded Murmur3 hashes of the columns into a non-null 64-bit id.

    A single 32-bit hash is likely to collide after only tens of thousands of values.
    """
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return F.expr(
        f"shiftleft(bigint(hash(1, {hash_args})), 32) | (hash(2, {hash_args}) & {2**32 - 1}L)"
    )
