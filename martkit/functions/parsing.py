"""Strict parsers for raw strings. Malformed input returns null instead of raising an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts are far more lenient, accepting e.g. a bare year or a time zone suffix.
TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IP_PATTERN = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

MINUTES_PATTERN = r"\A\d+(?::\d+)?\z"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with up to six fractional digits, as ``timestamp_ntz``."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Parse the date from a timestamp string in the format that ``parse_time`` accepts."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("date"))


def parse_ip(text: Column) -> Column:
    """Convert a dotted-decimal IPv4 address without leading zeros to an integer."""
    ip_int = F.substring_index(text, ".", 1).cast("bigint")
    for position in (2, 3, 4):
        octet = F.substring_index(F.substring_index(text, ".", position), ".", -1)
        ip_int = F.shiftleft(ip_int, 8) + octet.cast("bigint")
    return F.when(text.rlike(IP_PATTERN), ip_int)


def parse_minutes(text: Column) -> Column:
    """Parse ``minutes:seconds`` or ``minutes`` as fractional minutes."""
    colon = F.lit(":")
    minutes = F.split_part(text, colon, F.lit(1)).try_cast("double")
    seconds = F.split_part(text, colon, F.lit(2)).try_cast("double")
    return F.when(text.rlike(MINUTES_PATTERN), minutes + F.zeroifnull(seconds) / 60)


def url_origin(url: Column) -> Column:
    """Extract the authority after a URL's first ``://``, lowercasing only ASCII letters."""
    authority = F.get(F.regexp_extract_all(url, F.lit("://([^/?#]*)")), 0)
    return F.translate(authority, string.ascii_uppercase, string.ascii_lowercase)
