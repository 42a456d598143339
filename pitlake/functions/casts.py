"""Strict parsing of strings into typed values.

Spark's casts are lenient: they accept ``2025`` as a date and ``NaN`` or ``1d`` as a double. These functions require
the exact format of the target type and treat anything else as malformed.
"""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

# Accepted format for each type. Time-of-day values remain strings because Parquet tables have no type for them.
TYPE_PATTERNS = {
    "int": r" *[+-]?[0-9]+ *",
    "bigint": r" *[+-]?[0-9]+ *",
    "double": r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *",
    "boolean": r"(?i:true|false)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "time": r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "timestamp": r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?",
}


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _normalize_timestamp(text: Column) -> Column:
    """Fill in the missing parts of an ISO 8601 string, defaulting to midnight, zero seconds and UTC."""
    with_time = F.regexp_replace(text, r"\A.{10}\z", "$0T00:00")
    with_seconds = F.regexp_replace(with_time, r"\A.{16}(?!:)", "$0:00")
    return F.regexp_replace(with_seconds, r"\A.{19}[.\d]*\z", "$0Z")


def parsed(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``, returning null for malformed values."""
    if sql_type == "string":
        return text
    if sql_type not in TYPE_PATTERNS:
        raise ValueError(
            f"Cannot read text as {sql_type}; known types: string, {', '.join(TYPE_PATTERNS)}"
        )
    is_valid = matches(text, TYPE_PATTERNS[sql_type])
    match sql_type:
        case "time":
            return F.when(is_valid, text)
        case "timestamp":
            return F.when(is_valid, _normalize_timestamp(text).try_cast(sql_type))
        case "double":
            is_valid &= F.abs(text.try_cast(sql_type)) <= sys.float_info.max
    return F.when(is_valid, text.try_cast(sql_type))


def parsed_or_fail(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``, failing the query on malformed values."""
    parse_error = F.raise_error(F.concat(F.lit(f"Not a valid {sql_type}: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed(text, sql_type), parse_error))


def nullify_markers(
    text: Column, null_markers: Iterable[str] = (NULL_MARKER,)
) -> Column:
    """Replace values that equal one of ``null_markers`` with null."""
    return F.when(~text.isin(*null_markers), text)
