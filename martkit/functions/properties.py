"""Build and parse key-value properties as JSON objects and ``map<string,string>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "martkit.end-of-text"


def to_json_object(*columns: str) -> Column:
    """Serialize the columns to a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def to_property_map(*columns: str) -> Column:
    """Build a map from column names to their values cast to string."""
    entries = ", ".join(f"'{name}', CAST({name} AS string)" for name in columns)
    return F.expr(f"map({entries})")


def parse_property_map(text: Column) -> Column:
    """Parse a well-formed JSON object as ``map<string,string>``, or return null for other input.

    ``from_json`` ignores trailing content after the first value, so the input is wrapped in an
    array and followed by a sentinel that is only reached if there is no trailing content. For
    duplicate keys, the first value is kept.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":""}}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    # Bind the parsed value to a lambda variable so the JSON is not re-parsed at each reference.
    return F.get(F.transform(F.array(parsed), _extract_map_before_sentinel), 0)


def _extract_map_before_sentinel(maps: Column) -> Column:
    properties = F.get(maps, 0)
    keys = F.array_distinct(F.map_keys(properties))
    is_valid = (F.size(maps) == 2) & F.map_contains_key(F.get(maps, 1), _SENTINEL_KEY)
    return F.when(
        is_valid,
        F.map_from_arrays(keys, F.transform(keys, lambda key: properties[key])),
    )
