"""Tests for per-section token counts against a character-level reference, under every allocation rule."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetide.llm import queries
from pricetide.llm.corpus import read_corpus_table
from pricetide.llm.token_counts import ALLOCATION_RULES, count_tokens, concat_fields
from pricetide.sources.local import create_local_dataframe
from tests.support import collect_rows

SECTIONED_DOCS_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: long, end: long>>"


def brute_force_token_counts(
    encoder, text: str, bounds: list[tuple[int, int]], rule: str
) -> tuple[list[float], list[int], int]:
    byte_to_char = [
        pos for pos, character in enumerate(text) for _ in character.encode()
    ]
    token_lengths = map(len, encoder.decode_tokens_bytes(encoder.encode_ordinary(text)))
    counts = [0.0] * len(bounds)
    crossing_counts = [0] * len(bounds)
    n_outside = 0
    for start, end in pairwise(accumulate(token_lengths, initial=0)):
        char_positions = set(byte_to_char[start:end])
        overlaps = {
            index: size
            for index, span in enumerate(bounds)
            if (size := len(char_positions & set(range(*span))))
        }
        n_outside += not overlaps
        for index, size in overlaps.items():
            section_by_rule = {
                "first": min(overlaps),
                "last": max(overlaps),
                "largest": max(overlaps, key=overlaps.get),
            }
            counts[index] += (
                size / sum(overlaps.values())
                if rule == "shared"
                else index == section_by_rule[rule]
            )
            crossing_counts[index] += len(overlaps) > 1
    return counts, crossing_counts, n_outside


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_counts_match_brute_force_for_random_section_boundaries(
    spark, vocabulary, whole_text_encoder, rule
):
    rng, rows = random.Random(1), []
    for doc_id in range(60):
        text = "".join(
            rng.choices(
                [" international", "é", "😀", "漢", " the", "\n", "𐍈", "."],
                k=rng.randrange(30),
            )
        )
        offsets = sorted(rng.choices(range(len(text) + 1), k=12))
        rows.append(
            (
                doc_id,
                text,
                [("part", *span) for span in pairwise(offsets) if rng.random() < 0.8],
            )
        )
    counts_df = count_tokens(
        create_local_dataframe(spark, rows, SECTIONED_DOCS_SCHEMA),
        vocabulary,
        sections=col("sections"),
        rule=rule,
    )
    for row in counts_df.collect():
        bounds = [section[1:] for section in rows[row.doc_id][2]]
        counts, crossing_counts, n_outside = brute_force_token_counts(
            whole_text_encoder, row.text, bounds, rule
        )
        assert [section.n_tokens for section in row.sections] == pytest.approx(counts)
        assert [section.n_crossing for section in row.sections] == crossing_counts
        assert (row.n_outside, row.n_tokens) == (
            n_outside,
            round(sum(counts) + n_outside),
        )


def test_fields_are_encoded_together_with_nulls_as_empty(spark, vocabulary):
    docs_df = create_local_dataframe(
        spark, [("inter", None, "national")], "title string, note string, body string"
    )
    (row,) = count_tokens(
        docs_df, vocabulary, *concat_fields(docs_df.columns, "\n")
    ).collect()
    assert [tuple(section)[:3] for section in row.sections] == [
        ("title", 0, 5),
        ("note", 6, 6),
        ("body", 7, 15),
    ]
    assert row.sections[1].n_tokens == 0 and row.n_outside == 2


def test_normalizes_overlapping_out_of_range_and_null_sections(spark, vocabulary):
    sections = [("late", 4, 99), None, ("open", 1, None), ("early", -3, 7)]
    docs_df = create_local_dataframe(
        spark,
        [(0, "one two three", sections), (1, "one", None), (2, None, sections)],
        SECTIONED_DOCS_SCHEMA,
    )
    normalized, null_sections, null_text = (
        count_tokens(docs_df, vocabulary, sections=col("sections"))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(section) for section in normalized.sections] == [
        ("early", 0, 7, 2.0, 0),
        ("late", 7, 13, 1.0, 0),
    ]
    assert (null_sections.sections, null_sections.n_outside, null_text.n_tokens) == (
        [],
        1,
        0,
    )


def test_sentence_token_counts_and_lengths_sum_to_document_totals(
    spark, small, whole_text_encoder
):
    per_document = queries.sentence_token_counts(spark, small).groupBy("doc_id")
    totals_df = per_document.agg(
        F.sum("n_tokens"), F.sum(col("end_char") - col("start_char"))
    )
    docs = collect_rows(read_corpus_table(spark, small, "documents"), "doc_id", "text")
    assert collect_rows(totals_df) == [
        (doc_id, len(whole_text_encoder.encode_ordinary(text)), len(text))
        for doc_id, text in docs
    ]
