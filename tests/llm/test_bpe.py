"""Tree-based BPE encoding matches whole-text encoding for any chunk boundaries, and decoding restores the text."""

from __future__ import annotations

import hashlib
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import bpe, queries
from pricetide.llm.corpus import read_corpus_table
from pricetide.sources.local import create_local_dataframe
from tests.llm.texts import make_documents_df
from tests.support import collect_rows

FRAGMENTS = [
    *"  \n\t\r'stlaeb019.=-!é漢😀́ \x00\x1c",
    "'ll",
    "'re",
    " the",
    "ab",
    "\n\n",
    "<|endoftext|>",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 41, 150])
)
TEXTS = st.lists(REPEATED_FRAGMENTS | st.text(max_size=4), max_size=60).map("".join)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def codec(vocabulary) -> bpe.TreeCodec:
    return bpe.TreeCodec(vocabulary.ranks.value, leaf_size=7)


@given(TEXTS, TEXTS, TEXTS)
@settings(max_examples=200, deadline=None, database=None)
def test_join_matches_concatenation_and_satisfies_monoid_laws(
    codec, whole_text_encoder, text_a, text_b, text_c
):
    ids_a, ids_b, ids_c = map(
        whole_text_encoder.encode_ordinary, (text_a, text_b, text_c)
    )
    expected = whole_text_encoder.encode_ordinary(text_a + text_b + text_c)
    assert (
        codec.join(codec.join(ids_a, ids_b), ids_c)
        == codec.join(ids_a, codec.join(ids_b, ids_c))
        == expected
    )
    assert codec.join([], expected) == codec.join(expected, []) == expected


@given(TEXTS)
@settings(max_examples=100, deadline=None, database=None)
def test_small_leaf_size_matches_whole_text_encoding_and_round_trips(
    codec, whole_text_encoder, text
):
    ids = codec.encode(text)
    assert ids == whole_text_encoder.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("unit", ["a", "ha", "0", ".", " ", "\n", "漢"])
def test_join_expands_window_when_boundary_splits_repeated_run(
    codec, whole_text_encoder, unit
):
    left, right = unit * 1_001, unit * 3_002 + "x"
    joined = codec.join(
        whole_text_encoder.encode_ordinary(left),
        whole_text_encoder.encode_ordinary(right),
    )
    assert joined == whole_text_encoder.encode_ordinary(left + right)


def test_round_trip_handles_null_empty_and_long_texts(
    spark, vocabulary, whole_text_encoder
):
    texts = [None, "", "it's <|endoftext|> é😀  \n x", "naïve words, " * 100_000]
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, texts), vocabulary), vocabulary
    )
    expected = [whole_text_encoder.encode_ordinary(text or "") for text in texts]
    assert collect_rows(decoded_df, "doc_id", "n_tokens", "token_ids", "decoded") == [
        (doc_id, len(ids), pack_token_ids(ids), (texts[doc_id] or "").encode())
        for doc_id, ids in enumerate(expected)
    ]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    invalid_df = create_local_dataframe(
        spark, [(None,), (b"\x01\x02",), (pack_token_ids([2**31]),)], "token_ids binary"
    )
    assert collect_rows(bpe.decode(invalid_df, vocabulary), "decoded") == [(None,)] * 3


def test_sample_documents_round_trip(spark, small, whole_text_encoder):
    expected = []
    for doc_id, text in collect_rows(
        read_corpus_table(spark, small, "documents"), "doc_id", "text"
    ):
        ids = whole_text_encoder.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_rows(queries.token_round_trip(spark, small)) == expected
