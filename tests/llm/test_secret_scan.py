"""Tests for minimum-cost segmentation and secret scan findings. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import queries
from pricetide.llm.guess_cost import (
    MATCH_PENALTY_BITS,
    GuessCostEstimator,
    brute_force_bits,
)
from pricetide.llm.secret_scan import common_words, scan_secrets
from tests.llm.texts import make_documents_df
from tests.support import collect_rows

GUESSER = GuessCostEstimator(["horse", "battery", "bat", "staple"])
FRAGMENTS = [
    "horse",
    "B4t",
    "tery",
    "1987",
    "04-12-",
    "asdf",
    "zaq1",
    "789",
    "abab",
    "x",
    "_",
    "Q",
    "%",
    "İ",
]
HEX = "9f3c71e0b8a54d26c0de47b1"
ACCESS = "AKIA" + "MADEUP0123456789"


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join))
@settings(max_examples=300, deadline=None, database=None)
def test_segmentation_has_minimum_cost(value):
    patterns = list(GUESSER.patterns(value))

    @cache
    def min_cost_from(start: int) -> float:
        steps = [
            (end, (end - start) * brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        steps += [(match.end, match.bits) for match in patterns if match.start == start]
        return min(
            (bits + MATCH_PENALTY_BITS + min_cost_from(end) for end, bits in steps),
            default=0.0,
        )

    bits, matches = GUESSER.cheapest(value)
    assert (
        bits
        == pytest.approx(min_cost_from(0))
        == sum(match.bits + MATCH_PENALTY_BITS for match in matches)
    )
    assert "".join(value[match.start : match.end] for match in matches) == value


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("horse_battery24.12.1987", ["word", "word", "date"]),
        ("zxcvbnm", ["walk"]),
        ("k9#k9#k9#k9#", ["repeat"]),
        ("stapleK7%vq", ["word", "brute_force"]),
    ],
)
def test_detects_each_pattern_kind(value, kinds):
    assert [match.kind for match in GUESSER.cheapest(value)[1]] == kinds


def test_context_rules_report_high_entropy_values_and_ignore_placeholders_and_prose(
    spark,
):
    expected_findings = {
        'pwd = "k7 %Vq;2mz!"': [("quoted", "k7 %Vq;2mz!")],
        "the passphrase is Xk7%vq2mz, she said": [("stated", "Xk7%vq2mz")],
        "run --password Xk7vq2mz now": [("flag", "Xk7vq2mz")],
        "Authorization: Bearer Xk7vq2mzP0aa91Lr": [("header", "Xk7vq2mzP0aa91Lr")],
        "db://ann:Xk7%vq2mz@host.invalid": [("url", "Xk7%vq2mz")],
        "password=Xk7vq2%mz": [("assign", "Xk7vq2"), ("stated", "Xk7vq2%mz")],
    }
    benign = [
        "pwd: changeme",
        "the password is incorrect.",
        'pwd="${DB_PW}"',
        "db://a:password@host",
        "pwd=xxxxxxxxxx",
    ]
    docs_df = make_documents_df(spark, [*expected_findings, *benign, None, ""])
    for row in scan_secrets(docs_df, ["incorrect"]).collect():
        findings = [
            (secret.kind, row.text[secret.value_start : secret.value_end])
            for secret in row.secrets
        ]
        assert findings == expected_findings.get(row.text, [])


def test_common_words_returns_most_frequent_words_in_corpus(spark):
    assert common_words(
        make_documents_df(spark, ["Über bbb über", None, "aaa, bbb ÜBER ccc aaa"]), 3
    ) == ["über", "aaa", "bbb"]


def collect_secret_values(docs_df) -> list[list[str]]:
    rows = scan_secrets(docs_df).orderBy("doc_id").collect()
    return [
        [row.text[secret.value_start : secret.value_end] for secret in row.secrets]
        for row in rows
    ]


@pytest.mark.parametrize("copies", [1, 1_000])
def test_reports_alphabetic_password_regardless_of_duplicate_count(spark, copies):
    password = "xkqzvbnwplrt"  # Synthetic test credential.
    leaks = [
        f"the password is {password}",
        f"db://app:{password}@host",
        f"--password {password}",
    ] * copies
    prose = ["the password is incorrect", "an incorrect answer"]
    assert collect_secret_values(make_documents_df(spark, leaks + prose)) == [
        [password]
    ] * len(leaks) + [[], []]


def test_reports_password_despite_near_duplicates_and_mentions_without_context(spark):
    password = "xkqzvbnwplrt"  # Synthetic test credential.
    leaks = [
        f"{i}: the password is {password}, so type {password.upper()}"
        for i in range(50)
    ]
    assert collect_secret_values(
        make_documents_df(spark, [*leaks, f"the pasword is {password}"])
    ) == [[password]] * 50 + [[]]


def test_common_words_counts_duplicate_documents_once(spark):
    assert common_words(make_documents_df(spark, ["aaa"] * 5 + ["bbb ccc", "bbb"])) == [
        "bbb",
        "aaa",
        "ccc",
    ]


def test_reports_high_confidence_patterns_in_order_with_code_point_offsets(
    spark, tmp_path
):
    spans_by_text = {
        f"😀 API_Key' : '{HEX}' {ACCESS}": "assign:2:38,hex:14:38,access:40:60",
        f"token=short {HEX[1:]} {ACCESS[:-1]} {HEX.upper()} toKen:\tchangeme ſecret=changeme": "",
        "passwd=secret=changeme": "assign:0:22",
        None: "",
    }
    make_documents_df(spark, spans_by_text).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(
        queries.document_secrets(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(spans_by_text.values())
    ]


def test_scores_long_value_without_truncation(spark):
    random_hex = random.Random(11).randbytes(50_000).hex()
    random_row, repeated_row = (
        scan_secrets(make_documents_df(spark, [random_hex, "ab" * 50_000]), [])
        .orderBy("doc_id")
        .collect()
    )
    assert (
        random_row.secrets[0].guess_bits > 390_000
        and repeated_row.secrets[0].guess_bits < 30
    )


def test_peak_memory_is_bounded_for_long_repetitive_value():
    value = "ab" * 2_500
    tracemalloc.start()
    try:
        _, matches = GUESSER.cheapest(value)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [match.kind for match in matches] == ["repeat"] and peak_bytes < 100 * len(
        value
    )
