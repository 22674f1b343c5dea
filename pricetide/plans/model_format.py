"""Column expressions to validate, decode and encode model topic messages.

A payload is a JSON array of rows like `["000123", 0.2, 0.05, ...]`. A complete row has a string
customer id followed by at least ten items: the multipliers for products 00 to 09. Other rows and extra
items are ignored, and if a customer has several complete rows the last is used. Non-array JSON is treated
as an empty model. The decoding expressions read the `payload` column and are built once.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    forall,
    get,
    json_array_length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from pricetide.functions.binding import bind
from pricetide.functions.json_text import (
    is_strict_json,
    is_string,
    parse_json_rows,
    string_value,
)
from pricetide.functions.numbers import is_finite
from pricetide.functions.text_forms import FLOAT_PATTERN, is_full_match

MODEL_PRODUCTS = tuple(f"{number:02d}" for number in range(10))
_NUM_PRODUCTS = len(MODEL_PRODUCTS)


def _build_fast_path_pattern() -> str:
    """Build a regex for arrays of flat rows without escapes or huge numbers. Any match is a valid payload.

    This covers nearly all traffic and is several times cheaper than parsing. Other payloads are parsed and validated.
    """
    space = r"[ \t\r\n]*+"
    comma = f"{space},{space}"
    string = r'"[^"\\\x00-\x1f]*+"'
    number = (
        r"-?+(?:0|[1-9][0-9]{0,99}+)(?:\.[0-9]{1,99}+)?+(?:[eE][-+]?+[0-9]{1,2}+)?+"
    )
    scalar = f"(?:{number}|{string}|true|false|null)"
    complete_row = f'{string}(?:{comma}(?:{number}|"{number}")){{{_NUM_PRODUCTS}}}+(?:{comma}{scalar})*+'
    short_row = f"{scalar}(?:{comma}{scalar}){{0,{_NUM_PRODUCTS - 1}}}+"
    row_without_id = f'(?!"){scalar}(?:{comma}{scalar})*+'
    # Try the most common form of complete row first, as it takes the regex engine far fewer steps.
    common_row = string + r", ?+[0-9]\.[0-9]{1,99}+" * _NUM_PRODUCTS
    row = rf"\[(?:{common_row}\]|{space}(?:{complete_row}|{short_row}|{row_without_id}|){space}\])"
    return rf"{space}\[{space}(?:{row}(?:{comma}{row})*+)?+{space}\]{space}"


_FAST_PATH_PATTERN = _build_fast_path_pattern()

# A valid payload is flat if its rows have no nested values and no string contains an escape, bracket or comma.
# Its complete rows can then be extracted by regex. Group 1: the id through the last multiplier. Group 2: the id.
_FLAT_PAYLOAD_PATTERN = (
    r'\s*+\[(?:[\s,]*+\[(?:[^\[\]{"]++|"[^"\\\[\],]*+")*+\])*+\s*+\]\s*+'
)
_FLAT_COMPLETE_ROW_PATTERN = rf'\[\s*+"(([^"]*+)"\s*+(?:,[^,\]]++){{{_NUM_PRODUCTS}}}+)'


def _is_complete_row(row: Column) -> Column:
    return (size(row) > _NUM_PRODUCTS) & is_string(get(row, 0))


def _extract_multipliers(row: Column) -> Column:
    """Cast a row's multipliers to doubles.

    The cast ignores the leading space that marks a string, so numeric strings are converted too.
    """
    return F.slice(row, 2, _NUM_PRODUCTS).try_cast("array<double>")


def _has_invalid_multiplier(row: Column) -> Column:
    multipliers_csv = array_join(F.slice(row, 2, _NUM_PRODUCTS), ",", "null")
    has_valid_format = is_full_match(
        multipliers_csv,
        rf" ?{FLOAT_PATTERN}(?:, ?{FLOAT_PATTERN}){{{_NUM_PRODUCTS - 1}}}",
    )
    return _is_complete_row(row) & ~(
        has_valid_format & forall(_extract_multipliers(row), is_finite)
    )


@cache
def model_fault() -> Column:
    """Return the payload's validation error (`malformed`, `bad_row` or `bad_multiplier`), or null if it is valid."""
    payload = col("payload")

    def validate_rows(rows: Column) -> Column:
        parse_error = when(~is_strict_json(payload), "malformed").when(
            payload.rlike(r"\A\s*\["), "bad_row"
        )
        return (
            when(rows.isNull(), parse_error)
            .when(exists(rows, lambda row: row.isNull()), "bad_row")
            .when(exists(rows, _has_invalid_multiplier), "bad_multiplier")
        )

    return when(is_full_match(payload, _FAST_PATH_PATTERN), None).otherwise(
        bind(parse_json_rows(payload), validate_rows)
    )


def _parse_flat_row(text: Column) -> Column:
    multipliers = split(
        replace(substring_index(text, ",", -_NUM_PRODUCTS), lit('"')), ","
    )
    customer_id = substring_index(text, '"', 1)
    return struct(
        customer_id.alias("customer_id"),
        multipliers.try_cast("array<double>").alias("multipliers"),
    )


def _parse_json_row(row: Column) -> Column:
    return struct(
        string_value(row[0]).alias("customer_id"),
        _extract_multipliers(row).alias("multipliers"),
    )


def _choose_parser(regex_result: Column, json_result: Column) -> Column:
    return when(
        is_full_match(col("payload"), _FLAT_PAYLOAD_PATTERN), regex_result
    ).otherwise(json_result)


def _parse_complete_rows() -> Column:
    return transform(
        F.filter(coalesce(parse_json_rows(col("payload")), array()), _is_complete_row),
        _parse_json_row,
    )


def payload_row_count() -> Column:
    """Count the rows in a valid payload, complete or not. Returns 0 if it is not an array."""
    return coalesce(json_array_length("payload"), lit(0)).cast("bigint")


@cache
def full_row_customers() -> Column:
    """Extract the customer id of each complete row in a valid payload, including duplicates."""
    return _choose_parser(
        regexp_extract_all("payload", lit(_FLAT_COMPLETE_ROW_PATTERN), 2),
        _parse_complete_rows()["customer_id"],
    )


def customer_count() -> Column:
    """Count the distinct customers in a valid payload's model."""
    return size(array_distinct(full_row_customers())).cast("bigint")


@cache
def decode_model() -> Column:
    """Decode a valid payload into an array of (`customer_id`, `multipliers`), one entry per customer."""

    def with_recency(row: Column, position: Column) -> Column:
        customer_id, multipliers = (
            row[name].alias(name) for name in ("customer_id", "multipliers")
        )
        return struct(customer_id, (-position).alias("recency"), multipliers)

    def deduplicate_by_customer(entries: Column) -> Column:
        latest_entries = F.filter(
            entries,
            lambda entry, i: ~entry["customer_id"].eqNullSafe(
                get(entries, i - 1)["customer_id"]
            ),
        )
        return transform(latest_entries, lambda entry: entry.dropFields("recency"))

    flat_rows = transform(
        regexp_extract_all("payload", lit(_FLAT_COMPLETE_ROW_PATTERN), 1),
        _parse_flat_row,
    )
    return bind(
        sort_array(
            transform(_choose_parser(flat_rows, _parse_complete_rows()), with_recency)
        ),
        deduplicate_by_customer,
    )


def encode_row(customer_id: Column, multipliers: Column) -> Column:
    """Encode one complete row as JSON. Ids and doubles round-trip exactly."""
    row_prefix = regexp_replace(to_json(array(customer_id)), r"\]\z", ",")
    return concat(row_prefix, substr(to_json(multipliers), lit(2)))


def encode_payload(rows: Column) -> Column:
    """Build a message payload from an array of encoded rows."""
    return concat(lit("["), array_join(rows, ","), lit("]"))
