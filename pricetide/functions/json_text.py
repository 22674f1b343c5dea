"""Strict JSON parsing that distinguishes strings from other values.

`from_json` ignores trailing content after the first value and, with a string schema, returns the same
result for `"7"` and `7`; `parse_json` also ignores trailing content and rejects duplicate keys. Two
preprocessing steps work around this. First, every string is prefixed with a space, so a decoded item
starts with a space if and only if it was a string. Second, the value is wrapped in an array and followed
by a sentinel, which the parser reaches only if the input was exactly one value. The sentinel has no
leading space, so no payload can collide with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    when,
)

from pricetide.functions.binding import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'


def _decode(
    text: Column, schema: str, sentinel: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse `text` into a struct with a `value` field. Return null unless it is one strict JSON value of `schema`."""
    wrapped = concat(
        lit("["), regexp_replace(text, _STRING_TOKEN, '" $1'), lit(f",{sentinel}]")
    )
    return bind(
        from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS),
        lambda pair: when(
            (size(pair) == 2) & is_sentinel(get(pair, 1)),
            struct(get(pair, 0).alias("value")),
        ),
    )


def is_strict_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Never returns null."""
    return _decode(text, "string", '"end"', lambda last: last == "end").isNotNull()


def parse_json_rows(text: Column) -> Column:
    """Parse a JSON array of arrays into rows of items, or return null for other input. A `null` row stays null."""
    return _decode(
        text,
        "array<array<string>>",
        '[["end"]]',
        lambda last: get(get(last, 0), 0) == "end",
    )["value"]


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object into an array of (key, value) items, keeping duplicate keys. Return null for other input."""
    members = _decode(
        text,
        "map<string,string>",
        '{"end":0}',
        lambda last: map_contains_key(last, "end"),
    )
    return map_entries(members["value"])


def is_string(item: Column) -> Column:
    """Check whether a decoded item was a JSON string. Other items hold their JSON text."""
    return item.startswith(" ")


def string_value(item: Column) -> Column:
    """Return the value of a decoded JSON string, or null for any other item."""
    return when(is_string(item), substr(item, lit(2)))
