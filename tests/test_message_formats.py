"""Fuzz the model and sale decoders against Python's JSON parser using randomly corrupted synthetic payloads."""

from __future__ import annotations

import json
import math
import random
import re

from pyspark.sql.functions import struct, when

from pricetide.plans import model_format, sale_format
from pricetide.sources.local import create_local_dataframe

NOISE_FRAGMENTS = [
    *'[]{}",:\\ \n\t.-+eE019',
    "null",
    "true",
    "NaN",
    '""',
    "[]",
    "\\u0041",
    "é",
    "\x00",
    "1e999",
    "'",
]


class JsonObjectPairs(tuple):
    """The key-value pairs of a JSON object, preserving duplicate keys."""


def parse(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        text, parse_constant=reject_constant, object_pairs_hook=JsonObjectPairs
    )


def corrupt_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.choice([0, 1, 1, 2])):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(NOISE_FRAGMENTS)])
            + text[position + rng.choice([0, 1]) :]
        )
    return text


def decode_all(spark, payloads: list[str], decode_expr) -> list:
    messages = create_local_dataframe(
        spark, list(enumerate(payloads)), "number int, payload string"
    ).repartition(4)
    return [
        row.asDict(True)["result"]
        for row in sorted(
            messages.select("number", decode_expr.alias("result")).collect()
        )
    ]


def is_multiplier(value) -> bool:
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", value
    )
    return bool(type(value) in (int, float) or is_numeric_string) and math.isfinite(
        float(value)
    )


def judge_model(payload: str) -> dict:
    try:
        value = parse(payload)
    except ValueError:
        return {"fault": "malformed", "content": None}
    rows = value if isinstance(value, list) else []
    if not all(isinstance(row, list) for row in rows):
        return {"fault": "bad_row", "content": None}
    full_rows = [row for row in rows if len(row) >= 11 and isinstance(row[0], str)]
    if not all(is_multiplier(item) for row in full_rows for item in row[1:11]):
        return {"fault": "bad_multiplier", "content": None}
    latest_multipliers = {row[0]: list(map(float, row[1:11])) for row in full_rows}
    model = [
        {"customer_id": customer, "multipliers": latest_multipliers[customer]}
        for customer in sorted(latest_multipliers)
    ]
    return {
        "fault": None,
        "content": {
            "listed": len(rows),
            "ids": [row[0] for row in full_rows],
            "model": model,
        },
    }


def validate_with_spark(spark, payloads: list[str]) -> list[dict]:
    content = struct(
        model_format.payload_row_count().alias("listed"),
        model_format.full_row_customers().alias("ids"),
        model_format.decode_model().alias("model"),
    )
    error = model_format.model_fault()
    return decode_all(
        spark,
        payloads,
        struct(error.alias("fault"), when(error.isNull(), content).alias("content")),
    )


def test_model_validation_and_decoding_match_strict_parser(spark):
    rng = random.Random(11)
    customers = ["000001", "000002", "7", "", " 7 "] * 4 + [
        "a,b",
        "[x]",
        'q"',
        "{",
        "é",
        7,
        None,
        ["000001"],
    ]
    multipliers = [
        0,
        1,
        0.25,
        -2.5,
        1e-7,
        1e22,
        0.1 + 0.2,
        10**25,
        "0.5",
        "007",
        "-1E+2",
    ]

    def make_row() -> list:
        extras = rng.choice(
            [[]] * 8 + [[None, "x"], [{"a": []}], [["000009", *[0.5] * 10]]]
        )
        return [
            rng.choice(customers),
            *rng.choices(multipliers, k=rng.choice([10, 10, 10, 9, 0])),
            *extras,
        ]

    def make_payload() -> str:
        format_options = rng.choice(
            [
                {},
                {"separators": (",", ":")},
                {"indent": 1},
                {"separators": (" , ", ":")},
            ]
        )
        return json.dumps(
            [make_row() for _ in range(rng.randint(0, 4))],
            ensure_ascii=rng.random() < 0.5,
            **format_options,
        )

    payloads = [corrupt_text(rng, make_payload()) for _ in range(6_000)]
    expected_results = list(map(judge_model, payloads))
    assert {result["fault"] for result in expected_results} == {
        None,
        "malformed",
        "bad_row",
        "bad_multiplier",
    }
    for text, actual, expected in zip(
        payloads, validate_with_spark(spark, payloads), expected_results, strict=True
    ):
        assert actual == expected, text


def test_large_model_payload_is_fully_parsed(spark):
    rows = [[f"{i:06d}", *[i / 7] * 10] for i in range(20_000)]
    payloads = [
        json.dumps(rows),
        json.dumps([*rows, ["\\", [[]]]]),
        json.dumps([*rows, ["last", *[None] * 10]]),
    ]
    assert validate_with_spark(spark, payloads) == list(map(judge_model, payloads))


def reference_parse_sale(payload: str) -> dict | None:
    try:
        members = parse(payload)
    except ValueError:
        return None
    if not isinstance(members, JsonObjectPairs):
        return None
    sale_members = [
        member for member in members if member[0] in sale_format.SALE_FIELDS
    ]
    sale = dict(sale_members)
    if not len(sale_members) == len(sale) == 4:
        return None
    has_ids = all(
        isinstance(sale[name], str) and sale[name]
        for name in ("customer_id", "product_id")
    )
    has_price = type(sale["product_price"]) in (int, float) and math.isfinite(
        sale["product_price"]
    )
    has_quantity = (
        type(sale["order_quantity"]) is int
        and -(2**63) <= sale["order_quantity"] < 2**63
    )
    return (
        sale | {"product_price": float(sale["product_price"])}
        if has_ids and has_price and has_quantity
        else None
    )


def test_sale_validation_and_decoding_match_strict_parser(spark):
    rng = random.Random(12)

    def make_payload() -> str:
        members = [
            ("customer_id", rng.choice(["000000", "7", " ", 'q"\\', "é"])),
            ("product_id", rng.choice(["00", "00", "3", 3])),
            (
                "product_price",
                rng.choice([25, 70.83404999999999, -0.0, 1e-7, 10**30, "2.5"]),
            ),
            ("order_quantity", rng.choice([1, 0, -3, 2**63 - 1, 2**63, 1.0])),
        ]
        members += rng.choice([[]] * 5 + [[("note", {"product_id": [1]})], members[:1]])
        members = rng.choice([members, members, rng.sample(members, len(members))])
        return (
            "{"
            + ", ".join(
                f'"{key}": {json.dumps(value, ensure_ascii=False)}'
                for key, value in members
            )
            + "}"
        )

    payloads = [corrupt_text(rng, make_payload()) for _ in range(8_000)]
    for text, actual in zip(
        payloads, decode_all(spark, payloads, sale_format.decode_sale()), strict=True
    ):
        assert actual == reference_parse_sale(text), text


def test_canonical_and_near_canonical_sale_decoding_matches_strict_parser(spark):
    rng = random.Random(13)

    def make_payload() -> str:
        sale = {
            "tick_id": rng.choice([0, -5, 79]),
            "customer_id": rng.choice(
                ["000007", " ", "", "a,b:}", "$1", "product_id", 'q"', "é\U0001f600"]
            ),
            "product_id": rng.choice(["00", "3", "order_quantity"]),
            "model_msg_id": rng.choice([None, 0, -(2**63)]),
            "product_price": rng.choice(
                [0, -25, rng.uniform(0, 100), -0.0, -0.5, 1e-7, 10**15 - 1]
            ),
            "order_quantity": rng.choice([1, 0, -3, 10**15 - 1, 2**63]),
        }
        omitted_fields = rng.choice(
            [(), ("model_msg_id",), ("tick_id", "model_msg_id")]
        )
        members = {
            name: value for name, value in sale.items() if name not in omitted_fields
        }
        return json.dumps(
            members, ensure_ascii=False, separators=rng.choice([(",", ":"), None])
        )

    payloads = [corrupt_text(rng, make_payload()) for _ in range(8_000)]
    payloads += [
        "",
        '{"customer_id":"7","product_id":"00","product_price":-0,"order_quantity":-0}',
    ]
    messages = create_local_dataframe(
        spark, [(text,) for text in [*payloads, None]], "payload string"
    )
    decoded = {
        row["payload"]: row["sale"]
        for row in sale_format.decode_sale_messages(messages).toArrow().to_pylist()
    }
    assert decoded == {None: None} | {
        text: reference_parse_sale(text) for text in payloads
    }
    assert str(decoded[payloads[-1]]["product_price"]) == "0.0"
