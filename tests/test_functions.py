"""Tests for column expressions against Python's parsing and arithmetic. Malformed inputs are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from pricetide.functions import draws, numbers, text_forms, utc
from pricetide.functions.csv_text import split_csv_line
from pricetide.functions.json_text import is_strict_json
from pricetide.sources.local import create_local_dataframe
from tests.support import at


def evaluate(spark, function, values, value_type="string") -> list:
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {value_type}"
    )
    return (
        df.select(function(col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            text_forms.parse_integer,
            {
                "007": 7,
                "-0": 0,
                str(2**63 - 1): 2**63 - 1,
                str(-(2**63)): -(2**63),
                "0" * 30 + "1": 1,
            },
            ["", " 1", "1\n", "+1", "3.0", "1e2", "٣", str(2**63)],
        ),
        (
            text_forms.parse_float,
            {"18.50": 18.5, "-185E-1": -18.5, "7": 7.0, "1e-999": 0.0},
            [
                "",
                ".5",
                "1.",
                "1,5",
                "NaN",
                "Infinity",
                "1e999",
                "12.5d",
                "0x10",
                "1.5\n",
            ],
        ),
        (
            text_forms.parse_timestamp,
            {
                "2024-02-29T23:59:59Z": at("2024-02-29 23:59:59"),
                "1582-10-10T00:00:00Z": at("1582-10-10"),
            },
            [
                "2023-02-29T00:00:00Z",
                "2024-07-01T24:00:00Z",
                "2024-07-01T00:00:60Z",
                "2024-07-01",
                "now",
            ],
        ),
    ],
)
def test_parsers_require_full_format_match(spark, parse, accepted, refused):
    assert evaluate(spark, parse, accepted) == list(accepted.values())
    assert evaluate(spark, parse, [*refused, None]) == [None] * (len(refused) + 1)


def test_simple_timestamp_pattern_matches_exactly_the_dates_of_a_non_leap_year():
    days = {f"2023-{month:02d}-{day:02d}" for month in range(20) for day in range(40)}
    matched = {
        day
        for day in days
        if re.fullmatch(text_forms.SIMPLE_TIMESTAMP_PATTERN, f"{day}T23:59:59Z")
    }
    assert matched == {
        str(date(2023, 1, 1) + timedelta(offset)) for offset in range(365)
    }


def test_csv_split_unescapes_quotes_and_rejects_malformed_quoting(spark):
    fields_by_line = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","""",""': ["a,b", '"', ""],
        '"x\ny",z\\': ["x\ny", "z\\"],
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",c': None,
        '"open,c': None,
    }
    assert evaluate(spark, split_csv_line, fields_by_line) == list(
        fields_by_line.values()
    )


def test_long_csv_field_is_not_truncated(spark):
    assert evaluate(spark, split_csv_line, ['"' + 'a""' * 200_000 + '",b']) == [
        ['a"' * 200_000, "b"]
    ]


def test_strict_json_requires_exactly_one_valid_value(spark):
    valid = ["null", " 1 ", '"end"', '{"a":1,"a":2}', "[[],{}]"]
    invalid = [
        None,
        "",
        "1 2",
        "1,2",
        "[1]]",
        '1,"end"]',
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        '"a\tb"',
        "[1] // no",
    ]
    assert evaluate(spark, is_strict_json, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_to_cents_rounds_exact_binary_value(spark):
    rng = random.Random(1)
    half_cents = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 100
        for digits in range(1, 12)
        for _ in range(200)
    ]
    prices = [
        2.675,
        1.005,
        0.125,
        0.375,
        5e-324,
        1e9,
        *half_cents,
        *[math.nextafter(price, 0) for price in half_cents],
    ]
    assert evaluate(spark, numbers.to_cents, prices, "double") == [
        round(Fraction(price) * 100) for price in prices
    ]


def test_stable_sum_preserves_cents_when_large_amounts_cancel(spark):
    amounts = [("a", 1e15), ("a", 0.01), ("a", -1e15), ("b", math.inf), ("b", 1.5)]
    grouped = create_local_dataframe(
        spark, amounts, "key string, amount double"
    ).groupBy("key")
    assert dict(grouped.agg(numbers.stable_sum(col("amount"))).collect()) == {
        "a": 0.01,
        "b": math.inf,
    }


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(
        spark, lambda value: numbers.zero_pad(value, 6), [7, 1234567], "bigint"
    ) == ["000007", "1234567"]


def test_date_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        at("2024-07-01 00:00"),
        at("2024-06-30 23:59:59.999999"),
        at("1969-12-31 23:59:59.5"),
    ]
    assert evaluate(spark, utc.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    mondays = [date(2024, 7, 1), date(2024, 6, 24), date(1969, 12, 29)]
    assert evaluate(spark, utc.week_start, timestamps, "timestamp") == mondays
    period_starts = [at("2024-07-01"), at("2024-06-30 23:54"), at("1969-12-31 23:54")]
    assert (
        evaluate(spark, lambda ts: utc.floor_time(ts, 360), timestamps, "timestamp")
        == period_starts
    )


def test_draws_are_uniform_and_independent_across_salts(spark):
    draws_df = spark.range(18_000).select(
        draws.uniform_int(1, 3, "one", "id"), draws.uniform_int(1, 3, "other", "id")
    )
    counts = Counter(map(tuple, draws_df.collect()))
    assert set(counts) == {(x, y) for x in (1, 2, 3) for y in (1, 2, 3)}
    assert all(abs(count - 2_000) < 5 * math.sqrt(2_000) for count in counts.values())


def test_portable_draws_are_reproducible_outside_spark(spark):
    keys = ["000007", "7", "", "é "]
    expected = [
        5 + int(hashlib.md5(f"label|{key}".encode()).hexdigest()[:8], 16) % 96
        for key in keys
    ]
    assert (
        evaluate(
            spark, lambda key: draws.portable_uniform_int(5, 100, "label", key), keys
        )
        == expected
    )
