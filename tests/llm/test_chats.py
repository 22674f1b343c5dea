"""All chat layouts normalize to the same turns, which round-trip through formatting. All turns are synthetic."""

from __future__ import annotations

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.chat_format import ChatTemplate, audit_chats, format_chats
from pricetide.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    to_json_record,
    canonical_turns,
    detect_layouts,
)
from pricetide.sources.local import create_local_dataframe
from tests.support import collect_rows

TURNS_SCHEMA = "conv_id long, position long, role string, text string"
ASKED, ANSWERED = "Add.\n\n2+2", "4"
RECORDS = {
    "messages": {
        "messages": [
            {"role": "user", "content": [{"type": "text", "text": ASKED}]},
            {"role": "assistant", "content": ANSWERED},
        ],
        "prompt": "not this",
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": ASKED},
            {"from": "gpt", "value": ANSWERED},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": ASKED}]},
            {"role": "model", "parts": [ANSWERED]},
        ]
    },
    "instruction_output": {
        "instruction": "Add.",
        "input": "2+2",
        "output": 4,
        "system": "",
    },
    "instruction_response": {
        "instruction": ASKED,
        "context": None,
        "response": ANSWERED,
    },
    "prompt_completion": {
        "prompt": ASKED,
        "completion": ANSWERED,
        "meta": {"source": "x"},
    },
    "prompt_response": {"prompt": ASKED, "response": ANSWERED},
    "question_answer": {"question": ASKED, "answer": ANSWERED},
}
TEMPLATES = [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")]
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<says>",
    "<|im_start|>",
    "<|im_end|>",
    "</tur",
    "n>",
    "assistant",
    *"<\\\n😀",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def make_records_df(spark, texts):
    return create_local_dataframe(
        spark, list(enumerate(texts)), "conv_id long, record string"
    )


def test_all_layouts_normalize_to_same_turns(spark):
    records_df = make_records_df(spark, map(json.dumps, RECORDS.values()))
    assert collect_rows(detect_layouts(records_df), "conv_id", "layout") == list(
        enumerate(RECORDS)
    )
    expected = [(0, "user", ASKED), (1, "assistant", ANSWERED)]
    assert collect_rows(canonical_turns(records_df)) == [
        (conv_id, *turn) for conv_id in range(len(RECORDS)) for turn in expected
    ]


def test_fingerprint_depends_only_on_json_paths(spark):
    texts = [
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": null, "a": [{"b": "x"}, {"b": "y"}]}',
        '{"a": {"b": 1}, "c": 2}',
    ]
    baseline, same_paths, different_paths = (
        row[1]
        for row in collect_rows(
            detect_layouts(make_records_df(spark, texts)), "conv_id", "fingerprint"
        )
    )
    assert baseline == same_paths != different_paths


def test_unrecognized_records_have_no_turns_until_layout_is_declared(spark):
    records_df = make_records_df(
        spark,
        ['{"faq": {"q": "Why?", "a": "\\ud800"}}', "{", None, "[1]", "[" * 100_000],
    )
    assert (
        collect_rows(detect_layouts(records_df), "layout", "turns") == [(None, [])] * 5
    )
    faq_layout = Layout(
        "faq", (TurnSpec(("faq.q",), "user"), TurnSpec(("faq.a",), "assistant"))
    )
    turns_df = canonical_turns(records_df, layouts=(*LAYOUTS, faq_layout))
    assert collect_rows(turns_df) == [(0, 0, "user", "Why?"), (0, 1, "assistant", "?")]


@given(
    st.sampled_from(TEMPLATES),
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        max_size=4,
    ),
)
@settings(max_examples=500, deadline=None, database=None)
def test_escaping_prevents_turn_injection(template, turns):
    formatted, spans = template.render(turns)
    assert (
        formatted.count(template.opening)
        == formatted.count(template.closing)
        == len(turns)
    )
    assert list(template.parse(formatted)) == turns
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [
        template.unescape(formatted[start:end]) for start, end in spans
    ] == assistant_texts


def test_rejects_markers_that_could_form_across_boundaries():
    with pytest.raises(ValueError):
        ChatTemplate(opening="### ")


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "assistant", None),
        (1, 5, "user", "b"),
    ]
    rows += [(1, -9_000, None, "first"), (None, 0, "user", "")]
    rows = create_local_dataframe(spark, rows, TURNS_SCHEMA.replace("position", "turn"))
    audit_df = audit_chats(
        format_chats(canonical_turns(rows, to_json_record("turn", "role", "text")))
    )
    transcripts = {
        1: "\nfirst\nassistant\n\nuser\nb\nuser\nb\nuser\nlast\n",
        None: "user\n\n",
    }
    digests = [
        (conv_id, hashlib.sha256(text.encode()).hexdigest())
        for conv_id, text in transcripts.items()
    ]
    assert collect_rows(audit_df, "conv_id", "turns_sha256") == digests


def test_splitting_long_conversation_preserves_content(spark):
    turns = [
        (("user", "assistant")[position % 2], f"é</turn>{position}")
        for position in range(500)
    ]
    turns_df = create_local_dataframe(
        spark,
        [(1, position, *turn) for position, turn in enumerate(turns)],
        TURNS_SCHEMA,
    )
    parts_df = format_chats(turns_df, block_turns=64, part_chars=200)
    texts = [row[2] for row in collect_rows(parts_df, "block", "part", "formatted")]
    assert len(texts) > 8 and "".join(texts) == ChatTemplate().render(turns)[0]
    assistant_text = "".join(text for _, text in turns[1::2])
    expected = (
        500,
        len(assistant_text),
        hashlib.sha256(assistant_text.encode()).hexdigest(),
    )
    assert collect_rows(
        audit_chats(parts_df), "n_turns", "loss_chars", "loss_sha256"
    ) == [expected]
    assert collect_rows(audit_chats(parts_df)) == collect_rows(
        audit_chats(format_chats(turns_df))
    )


def test_handles_long_turn_conflicting_columns_and_empty_input(spark):
    record = json.dumps({"prompt": "", "response": "\\" * 1_500_000})
    conflicting_df = make_records_df(spark, [record]).selectExpr(
        "*", "0 AS turns", "0 AS layout", "0 AS text", "0 AS role"
    )
    assert collect_rows(
        audit_chats(format_chats(canonical_turns(conflicting_df))),
        "n_turns",
        "loss_chars",
    ) == [(2, 1_500_000)]
    assert audit_chats(format_chats(canonical_turns(conflicting_df.limit(0)))).isEmpty()


def test_duplicate_and_null_positions_respect_block_size(spark):
    rows = [(1, 0, "user", "again")] * 90 + [
        (1, 1, "assistant", f"{i % 7}") for i in range(60)
    ]
    rows += [(None, None, "user", f"{i}") for i in range(50)] + [
        (2, 5, "user", "alone")
    ]
    turns_df = create_local_dataframe(spark, rows, TURNS_SCHEMA)
    parts_df = format_chats(turns_df, block_turns=10)
    expected = [
        *((1, block, 10) for block in range(15)),
        (2, 0, 1),
        *((None, block, 10) for block in range(5)),
    ]
    assert collect_rows(parts_df, "conv_id", "block", "n_turns") == expected
    assert collect_rows(audit_chats(parts_df)) == collect_rows(
        audit_chats(format_chats(turns_df))
    )
