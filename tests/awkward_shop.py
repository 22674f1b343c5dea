"""A small edge-case test dataset. All names, addresses and corrupted text are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_INTEGER = pa.int64()
_FLOAT = pa.float64()
_DATE = pa.date32()
_FIELD_STRUCT = pa.struct(
    {"name": _TEXT, "type": _TEXT, "mode": _TEXT, "description": _TEXT}
)

ARROW_SCHEMAS = {
    "customer_master": dict(
        customer_id=_TEXT,
        customer_name=_TEXT,
        customer_email=_TEXT,
        created_at=_TIMESTAMP,
        seed=_INTEGER,
    ),
    "discount_offers": dict(
        offer_id=_INTEGER,
        offer_date=_DATE,
        customer_id=_TEXT,
        product_id=_TEXT,
        randomized=pa.bool_(),
        discounted=pa.bool_(),
        order_quantity=_INTEGER,
    ),
    "product_catalog": dict(product_id=_TEXT, product_name=_TEXT, product_price=_FLOAT),
    "order_lines": dict(
        order_id=_TEXT,
        customer_id=_TEXT,
        product_id=_TEXT,
        product_price=_FLOAT,
        order_quantity=_INTEGER,
        order_date=_TIMESTAMP,
    ),
    "table_specs": dict(
        spec_id=_INTEGER,
        dataset_name=_TEXT,
        table_name=_TEXT,
        field_specs=pa.list_(_FIELD_STRUCT),
    ),
    "customer_feed": dict(
        row_id=_INTEGER,
        load_date=_DATE,
        customer_id=_TEXT,
        customer_name=_TEXT,
        customer_email=_TEXT,
        created_at=_TEXT,
        seed=_TEXT,
    ),
    "product_feed": dict(
        row_id=_INTEGER,
        load_date=_DATE,
        product_id=_TEXT,
        product_name=_TEXT,
        product_price=_TEXT,
    ),
    "order_feed": dict(line_id=_INTEGER, load_date=_DATE, csv_line=_TEXT),
    "campaign_ticks": dict(tick_id=_INTEGER, tick_ts=_TIMESTAMP, day_factor=_INTEGER),
    "campaign_model": dict(customer_id=_TEXT, product_id=_TEXT, multiplier=_FLOAT),
    "model_messages": dict(
        msg_id=_INTEGER, publish_ts=_TIMESTAMP, arrival_ts=_TIMESTAMP, payload=_TEXT
    ),
    "sale_messages": dict(msg_id=_INTEGER, publish_ts=_TIMESTAMP, payload=_TEXT),
}

SEEDS = {
    "000000": 101,
    "000001": 100,
    "000002": 500,
    "000003": -1,
    "000004": -300,
    "000005": 2**62,
    "1000000": 75,
    "7": 74,
    "000007 ": 125,
    "é\U0001f600": 200,
    "é￿": 200,
    'quo"te\\': 1001,
    "": 0,
}
NAMES = [
    'a, "b"',
    " outer ",
    "back\\slash\\",
    "two\nlines",
    "cr\rand\r\nboth",
    "",
    "#hash",
    "Ünï code",
    '"',
    "\ttab",
]
EMAILS = [
    None,
    "",
    " ",
    "A@x.test",
    " a@X.test ",
    "É@x.test",
    "é@x.test",
    "none@x.test",
    "b@x.test\t",
    "b@x.test",
]
PRICES = {
    "00": 10.0,
    "01": 18.5,
    "03": 33.33,
    "09": 0.0,
    "10": 99.99,
    "7": -4.0,
    "é": 2.675,
}


def _to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(ARROW_SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    customer_ids = [*SEEDS, *["000000"] * 8, "1", "00002", "999999", "12a"]
    product_ids = [*PRICES, *PRICES, "3", "product_03", "31", "007"]
    prices = [
        2.675,
        1.005,
        0.125,
        0.375,
        -2.675,
        0.0,
        10.0,
        18.5,
        9.25,
        33.33,
        1e9,
        2e9,
        nan,
        inf,
        -inf,
    ]
    timestamps = [
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        "2024-02-08",
        "2024-04-20 02:00",
        "2024-05-26 23:30",
    ]
    timestamps += [
        "2024-06-02 23:59:59",
        "2024-06-03",
        "2024-06-03 23:40",
        "2024-06-04 00:10",
        "2024-06-04 00:40",
    ]
    lines = []
    for order_number in range(90):
        customer_id, ts = rng.choice(customer_ids), at(rng.choice(timestamps))
        for _ in range(rng.randint(1, 5)):
            if rng.random() < 0.08:
                customer_id, ts = rng.choice(customer_ids), at(rng.choice(timestamps))
            quantity = rng.choice([1, 1, 1, 2, 3, 0, -2, 50])
            lines.append(
                (
                    f"{order_number:09d}",
                    customer_id,
                    rng.choice(product_ids),
                    rng.choice(prices),
                    quantity,
                    ts,
                )
            )
    lines.append(("huge", "999998", "31", 1e9, 2**40, at("2024-02-01")))
    lines += [("booked", "000000", "00", 1.0, 1, at(ts)) for ts in timestamps[-3:]]
    return lines + rng.choices(lines, k=40)


def _generate_order_feed(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    def to_csv_line(line: tuple, quoted: bool) -> str:
        fields = [
            *line[:3],
            repr(line[3]),
            str(line[4]),
            f"{line[5]:%Y-%m-%dT%H:%M:%SZ}",
        ]
        return ",".join(
            '"' + field.replace('"', '""') + '"' if quoted else field
            for field in fields
        )

    valid_line = "900,000001,01,18.5,2,2024-07-01T10:00:00Z"
    header = "order_id,customer_id,product_id,product_price,order_quantity,order_date"
    replacements = [
        ("18.5", text)
        for text in [
            "18.50",
            "1.85e1",
            "NaN",
            "1e999",
            ".5",
            "1.",
            '"18,5"',
            "",
            '""',
            "-0",
        ]
    ]
    replacements += [
        (",2,", f",{text},")
        for text in ["02", "2.0", " 2", "+2", "٢", str(2**63), str(-(2**63))]
    ]
    replacements += [
        ("07-01T10", text) for text in ["02-30T10", "02-29T10", "07-01T24", "07-01 10"]
    ]
    replacements += [
        ("900", text)
        for text in [
            '9"00',
            '"9"00',
            '"9""00"',
            '"9,\n00"',
            '"900',
            ' "900"',
            "9\n00",
            "9,00",
        ]
    ]
    edge_cases = [
        None,
        "",
        " ",
        header,
        f'"order_id",{header[9:]}',
        valid_line + ",",
        valid_line + "\n",
        valid_line + "\r",
        ",,,,,",
    ]
    edge_cases += [valid_line.replace(*replacement) for replacement in replacements]
    redelivered = [
        to_csv_line(line, rng.random() < 0.5) for line in rng.sample(lines, 25)
    ]
    corrected = [
        to_csv_line((*line[:3], 7.5, 4, at("2024-06-10")), True)
        for line in rng.sample(lines, 25)
    ]
    lines_by_day = {
        1: [header, valid_line, valid_line],
        2: [header, ""],
        3: edge_cases + redelivered,
        4: corrected + redelivered,
    }
    rows = [
        (date(2024, 7, day), text)
        for day, csv_lines in lines_by_day.items()
        for text in csv_lines
    ]
    rng.shuffle(rows)
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_customer_feed(rng: random.Random) -> list[tuple]:
    timestamps = ["2024-06-30T23:59:59Z"] * 12 + [
        None,
        "",
        "2024-06-30",
        "2023-02-29T00:00:00Z",
        "2024-06-30T23:59:60Z",
    ]
    seeds = ["101", "0101", "-5", "400"] * 4 + [None, "", "1e2", "7\n"]
    rows = [
        (0, date(2024, 7, 9), "clean", "Only Record", "", "0001-01-01T00:00:00Z", "-0")
    ]
    for row_id in range(1, 150):
        customer_id = rng.choice([*list(SEEDS)[3:], "new", "000009", None])
        values = (
            rng.choice(NAMES[:2] * 4 + NAMES),
            rng.choice(EMAILS),
            rng.choice(timestamps),
            rng.choice(seeds),
        )
        rows.append((row_id, date(2024, 7, rng.randint(1, 5)), customer_id, *values))
    return rows


def _generate_product_feed(rng: random.Random) -> list[tuple]:
    load_dates = [
        date(2024, 2, 1),
        date(2024, 2, 5),
        date(2024, 2, 9),
        date(2024, 6, 3),
        date(2024, 7, 1),
    ]
    prices = [
        "18.5",
        "18.50",
        "185e-1",
        "10",
        "33.33",
        "0",
        "-1",
        "$1",
        "Infinity",
        "1d",
        None,
    ]
    product_ids = ["00", "01", "03", "3", "31", "40", "", None]
    names = ["x", "X", "x", ""]
    return [
        (
            i,
            rng.choice(load_dates),
            rng.choice(product_ids),
            rng.choice(names),
            rng.choice(prices),
        )
        for i in range(90)
    ]


def _generate_model_messages(rng: random.Random) -> list[tuple]:
    def make_row(customer_id) -> list:
        return [
            customer_id,
            *rng.choices([0, 0.01, 0.05, 0.5, 1, 2.5, -0.5, 1e-7, "0.25"], k=10),
        ]

    def make_payload() -> str:
        rows = [
            make_row(rng.choice([*SEEDS, "000000", "000000", "stranger"]))
            for _ in range(rng.randint(1, 7))
        ]
        rows += rng.choice(
            [
                [],
                [],
                [[]],
                [make_row("000002")[:10]],
                [make_row(2)],
                [[*make_row("000002"), None, {"a": [1]}]],
            ]
        )
        return json.dumps(
            rows, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    valid_payload = json.dumps([make_row("000002")])
    edge_cases = [
        None,
        "",
        "[]",
        "null",
        '{"a":1,"a":2}',
        '"text"',
        "7",
        valid_payload + " x",
        valid_payload[:-1],
        "[[1,]]",
        "[NaN]",
    ]
    edge_cases += [
        valid_payload.replace('"', "'"),
        valid_payload[:-1] + ",null]",
        valid_payload[:-1] + ',"[1]"]',
    ]
    invalid_multipliers = [None, True, "NaN", " 1", [1], "1e999"]
    edge_cases += [
        json.dumps([[*make_row("000002")[:10], value], make_row("000002")])
        for value in invalid_multipliers
    ]
    offsets = [
        0,
        0,
        59.999999,
        60,
        61,
        180,
        540,
        900.000001,
        2400,
        2400,
        3599.5,
        3600,
        3700,
        4500,
        4560,
    ]
    messages = []
    for i, payload in enumerate(edge_cases + [make_payload() for _ in range(45)]):
        publish_ts = at("2024-07-15 23:00") + timedelta(seconds=rng.choice(offsets))
        delay = timedelta(seconds=rng.choice([0, 0, 0, 0, 0, 0.000001, 60, 4000]))
        messages.append((i * 37 % 101, publish_ts, publish_ts + delay, payload))
    return messages + rng.choices(messages, k=12)


def _generate_sale_messages(rng: random.Random) -> list[tuple]:
    def make_payload() -> str:
        fields = [
            ("customer_id", rng.choice(["000000", "000000", "000002", 'quo"te\\'])),
            ("product_id", rng.choice(["00", "00", "01", "unknown"])),
            ("product_price", rng.choice([1, 2.5, 0, -3.25, 1e-7])),
            ("order_quantity", rng.choice([1, 1, 2, 0, -1])),
            ("extra", {"customer_id": [1]}),
        ]
        return json.dumps(dict(rng.sample(fields, 5)), indent=rng.choice([None, 1]))

    valid_payload = '{"customer_id":"000000","product_id":"00","product_price":2.5,"order_quantity":1}'
    replacements = [
        ("2.5", '"2.5"'),
        ("2.5", "NaN"),
        ("2.5", "1e999"),
        (":1}", ":1.0}"),
        (":1}", ":1e0}"),
        (":1}", ':"1"}'),
    ]
    replacements += [
        ('"00"', "0"),
        ('"00"', '""'),
        ("}", ',"product_id":"00"}'),
        ("}", ',"a":1,"a":2}'),
    ]
    replacements += [("}", ",}"), ("}", "}}")]
    replacements += [
        (":1}", f":{2**63}}}"),
        ("customer_id", "customer\\u005fid"),
        ("customer_id", " customer_id"),
    ]
    edge_cases = [
        None,
        "",
        "null",
        f"[{valid_payload}]",
        *[valid_payload.replace(*replacement) for replacement in replacements],
    ]
    offsets = [
        0,
        0,
        360,
        720.000001,
        1000,
        3240,
        3540,
        3600,
        3900,
        4200,
        6000,
        6000.000001,
        90000,
    ]
    messages = [
        (
            msg_id,
            at("2024-06-03 23:00")
            + timedelta(seconds=rng.choice(offsets) - rng.choice([0, 0, 1200])),
            payload,
        )
        for msg_id, payload in enumerate(
            edge_cases + [make_payload() for _ in range(90)] + [valid_payload] * 20
        )
    ]
    return messages + rng.choices(messages, k=25)


def _generate_table_specs() -> list[tuple]:
    def make_field(name="id", dtype="STRING", mode=None, description=None) -> dict:
        return {"name": name, "type": dtype, "mode": mode, "description": description}

    specs = [
        ("shop", "items", [make_field(dtype="string")]),
        (
            "shop",
            "items",
            [
                make_field(mode="REQUIRED", description="it's \\ `odd`"),
                make_field("select", "FLOAT", None, ""),
            ],
        ),
        ("shop", "items", [make_field("other", "INTEGER")]),
        ("default", "order", [make_field("at", "TIMESTAMP", "NULLABLE")]),
        ("shop", "tail\n", [make_field()]),
        ("Shop", "upper", [make_field()]),
        ("shop", "twice", [make_field(), make_field()]),
        ("shop", "hollow", [None]),
        ("shop", "nothing", None),
        ("shop", "moody", [make_field(mode="")]),
    ]
    return [(spec_id, *spec) for spec_id, spec in enumerate(specs)][::-1]


def _generate_discount_offers(rng: random.Random) -> list[tuple]:
    product_ids = ["00"] * 20 + ["01", "retired"]
    quantities = [0, 0, 1, 5, None]
    offers = [
        (
            offer_id,
            date(2024, 5, 1),
            "000000",
            rng.choice(product_ids),
            offer_id % 3 > 0,
            offer_id % 2 > 0,
            rng.choice(quantities),
        )
        for offer_id in range(80)
    ]
    return offers + offers[:9]


def build_edge_case_tables() -> dict[str, pa.Table]:
    """Build all input tables deterministically from a fixed seed."""
    rng = random.Random(7)
    signup_times = [
        "2023-12-31 23:59:59.5",
        "2024-01-01",
        "2024-02-01 01:00",
        "2024-06-20",
    ]
    multipliers = [
        0.0,
        0.01,
        0.0125,
        0.1,
        0.5,
        0.5,
        1.0,
        2.0,
        2.5,
        -0.5,
        1e-300,
    ] * 3 + [None, nan, inf, -inf]
    lines = _generate_order_lines(rng)
    tick_times = [
        "22:00",
        "23:01",
        "23:01",
        "23:01:59.999999",
        "23:04",
        "23:41",
        "23:59:59",
    ]
    tick_timestamps = [at(f"2024-07-15 {time}") for time in tick_times]
    tick_timestamps += [at("2024-07-16"), at("2024-07-16 00:16"), at("2024-07-17")]
    rows_by_table = {
        "customer_master": [
            (
                customer_id,
                NAMES[i % len(NAMES)],
                EMAILS[i % len(EMAILS)],
                at(signup_times[i % len(signup_times)]),
                seed,
            )
            for i, (customer_id, seed) in enumerate(SEEDS.items())
        ],
        "product_catalog": [
            (product_id, name, price)
            for (product_id, price), name in zip(PRICES.items(), NAMES[1:])
        ],
        "order_lines": lines,
        "table_specs": _generate_table_specs(),
        "customer_feed": _generate_customer_feed(rng),
        "product_feed": _generate_product_feed(rng),
        "order_feed": _generate_order_feed(rng, lines),
        "campaign_ticks": list(
            zip(range(-1, 9), tick_timestamps, [10, 10, 8, 2, -5, 0, 1, 9, 25, 10])
        ),
        "campaign_model": [
            (customer_id, product_id, rng.choice(multipliers))
            for customer_id in [*list(SEEDS)[1:], "stranger"]
            for product_id in [*PRICES, "02", "product_03"]
            if customer_id == "000002" or rng.random() < 0.6
        ],
        "model_messages": _generate_model_messages(rng),
        "sale_messages": _generate_sale_messages(rng),
        "discount_offers": _generate_discount_offers(rng),
    }
    return {name: _to_arrow_table(name, rows) for name, rows in rows_by_table.items()}


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> None:
    """Write the tables to `output_dir` as Parquet files. If `empty` is set, write only their schemas."""
    for name, table in build_edge_case_tables().items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
