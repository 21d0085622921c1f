"""Activity bitmaps: one bit per day, with the most recent day as the most significant bit."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_WIDTH = 63


def dates_to_bitmap(
    dates_col: str, as_of: date, width: int, days: int | None = None
) -> Column:
    """Pack the array column ``dates_col`` into ``width`` bits, with ``as_of`` as the highest bit.

    If ``days`` is less than ``width``, only the last ``days`` days are included. Dates outside the
    window are ignored.
    """
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"a bitmap has 1 to {MAX_WIDTH} bits, not {width}")
    max_age = (width if days is None else min(days, width)) - 1
    age_expr = f"datediff(DATE '{as_of}', day)"
    bit_expr = f"if({age_expr} BETWEEN 0 AND {max_age}, shiftleft(1L, {width - 1} - {age_expr}), 0L)"
    return F.expr(f"aggregate({dates_col}, 0L, (bits, day) -> bits | {bit_expr})")


def is_active_within(bitmap: Column, days: int, width: int) -> Column:
    """Return whether any bit is set for the most recent ``days`` days."""
    return F.shiftright(bitmap, max(width - days, 0)) > 0


def to_bit_string(bitmap: Column, width: int) -> Column:
    """Format the bitmap as a binary string, zero-padded to ``width`` digits."""
    return F.lpad(F.bin(bitmap), width, "0")
