"""Rule-based labelling. Rules are evaluated in order and the first match wins."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first (label, condition) pair whose condition is true."""
    case_expr = None
    for label, condition in rules:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return (
        F.lit(default).cast("string")
        if case_expr is None
        else case_expr.otherwise(default)
    )


def classify_by_thresholds(
    value: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose threshold the value strictly exceeds. Nulls get the default."""
    return first_matching_label(
        ((label, value > threshold) for label, threshold in thresholds.items()), default
    )


def classify_referrer(referrer: Column, channels: Mapping[str, str]) -> Column:
    """Return the channel of the first substring in ``channels`` that the referrer contains.

    Matching is ASCII case-insensitive. Null referrers map to ``Direct``, unmatched to ``Other``.
    """
    rules = [
        (channel, referrer.rlike("(?i)" + re.escape(substring)))
        for substring, channel in channels.items()
    ]
    return first_matching_label([("Direct", referrer.isNull()), *rules], "Other")


def contains_code(text: Column, code: str) -> Column:
    """Return whether the text contains ``code`` as a substring, or false for null text."""
    return F.coalesce(text.contains(code), F.lit(False))
