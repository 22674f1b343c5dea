"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.substring_dedup import remove_repeated_passages
from pricetide.llm.suffix_automaton import build_automaton, repeated_spans
from pricetide.sources.local import create_local_dataframe
from tests.llm.texts import make_documents_df, apply_random_edits, generate_words
from tests.support import collect_rows


def brute_force_removed_positions(texts: list[list], window: int) -> list[set[int]]:
    seen, removed = set(), []
    for text in texts:
        removed.append(set())
        for start in range(len(text) - window + 1):
            if (ngram := tuple(text[start : start + window])) in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=25), max_size=4),
    st.integers(1, 5),
)
@settings(max_examples=400, deadline=None, database=None)
def test_automaton_repeated_spans_match_brute_force(texts, window):
    passages = [((doc_id, 0), text) for doc_id, text in enumerate(texts)]
    automaton = build_automaton(passages)
    actual = [
        {
            pos
            for span in repeated_spans(automaton, *passage, window)
            for pos in range(*span)
        }
        for passage in passages
    ]
    assert actual == brute_force_removed_positions(texts, window)


def generate_repeated_passage_corpus() -> list[list[str]]:
    """Generate exact and near duplicates, excerpts of varying length around the window size,
    periodic text, and a passage shared by 30 documents.
    """
    rng = random.Random(4)
    source = generate_words(rng, 900)
    boilerplate = generate_words(rng, 45)
    texts = [source, source, *(apply_random_edits(rng, source, 25) for _ in range(6))]
    texts += [
        [
            *generate_words(rng, 9),
            *source[pos : pos + 15 + pos % 11],
            *generate_words(rng, 9),
        ]
        for pos in range(0, 880, 29)
    ]
    texts += [
        [
            *generate_words(rng, rng.randrange(40)),
            *boilerplate,
            *generate_words(rng, rng.randrange(40)),
        ]
        for _ in range(30)
    ]
    texts += [
        (generate_words(rng, period) * 30)[: 20 + period + extra]
        for period in (1, 2, 7, 13)
        for extra in (-1, 0, 5)
    ]
    texts += [generate_words(rng, 1_500, choices=2), ["loop"] * 700]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("window", "shard_words", "broadcast_words"),
    [(20, 100_000, 10**6), (20, 600, 10**6), (20, 600, 0), (2, 9_000, 0)],
)
def test_deduplication_is_independent_of_sharding(
    spark, window, shard_words, broadcast_words
):
    texts = generate_repeated_passage_corpus()
    docs_df = make_documents_df(spark, map(" ".join, texts))
    deduped_df = remove_repeated_passages(
        docs_df, window, shard_words, broadcast_words
    ).orderBy("doc_id")
    for row, text, removed in zip(
        deduped_df.collect(),
        texts,
        brute_force_removed_positions(texts, window),
        strict=True,
    ):
        assert {pos for span in row.removed for pos in range(*span)} == removed
        assert row.text.split() == [
            word for pos, word in enumerate(text) if pos not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(text), len(removed))


def test_splits_only_on_ascii_whitespace_and_preserves_remaining_text(spark):
    texts = ["a b c", " x\ta\x0bb\r\nc  é\n", "a b c", "A b c", None, ""]
    assert collect_rows(
        remove_repeated_passages(make_documents_df(spark, texts), 3),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    ) == [
        (0, "a b c", 3, 0),
        (1, " x\té\n", 5, 3),
        (2, "a b c", 2, 0),
        (3, "A b c", 3, 0),
        (4, "", 0, 0),
        (5, "", 0, 0),
    ]


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "z a b c"),
        (2, "k l m n"),
        (None, "p q r"),
        (3, "p q r"),
    ]
    deduped_df = remove_repeated_passages(
        create_local_dataframe(spark, rows, "doc_id int, text string"), 3
    )
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, "z "),
        (3, "p q r"),
    ]
