"""Strict parsing of a single CSV line. `from_csv` repairs malformed quoting instead of reporting it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from pricetide.functions.text_forms import is_full_match

# A field is either fully double-quoted, with inner quotes escaped by doubling, or contains no quotes.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(line, rf"{_FIELD}(?:,{_FIELD})*+"), transform(fields, _unquote)
    )
