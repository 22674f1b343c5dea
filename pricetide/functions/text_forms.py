"""Strict parsing of raw strings into typed values.

Spark's casts are too permissive for a warehouse load: they trim whitespace and accept `12.5d`, `NaN` or
a date without a time. These parsers return null unless the entire string matches the type's format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from pricetide.functions.numbers import is_finite

INTEGER_PATTERN = r"-?[0-9]++"
FLOAT_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_TIME_OF_DAY_PATTERN = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME_OF_DAY_PATTERN

# Narrower patterns that always cast successfully: numbers of limited length, and dates valid in every year.
SIMPLE_INTEGER_PATTERN = r"-?[0-9]{1,18}+"
SIMPLE_FLOAT_PATTERN = r"-?[0-9]{1,99}+(?:\.[0-9]++)?+"
_SIMPLE_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
SIMPLE_TIMESTAMP_PATTERN = (
    rf"[1-9][0-9]{{3}}-(?:{_SIMPLE_MONTH_DAY_PATTERN})" + _TIME_OF_DAY_PATTERN
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Anchoring with `$` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return when(text != "", text)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_float(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a finite double."""
    value = text.try_cast("double")
    return when(is_full_match(text, FLOAT_PATTERN) & is_finite(value), value)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid UTC timestamp in YYYY-MM-DDTHH:MM:SSZ format."""
    return when(is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp"))
