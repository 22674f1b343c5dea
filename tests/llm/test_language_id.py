"""Test character models against the Kneser-Ney formula, and language identification on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from pricetide.llm import kneser_ney, queries
from pricetide.llm.character_models import TableBackedModels, BroadcastModels
from pricetide.llm.corpus import read_corpus_table
from pricetide.llm.language_id import (
    MAX_BROADCAST_NGRAMS,
    drop_rejected,
    identify_language,
    is_held_out,
    train_language_models,
)
from pricetide.sources.local import create_local_dataframe
from tests.llm.texts import make_documents_df
from tests.support import assert_rows_equal, collect_rows


def reference_ngram_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_ngram_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else kneser_ney.DEFAULT_DISCOUNT
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def extract_trigrams(text: str) -> list[str]:
    normalized = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [normalized[start : start + 3] for start in range(len(normalized) - 2)]


def count_broadcast_entries(models: BroadcastModels | TableBackedModels) -> int:
    if isinstance(models, BroadcastModels):
        return sum(len(model[-1][0][0]) for model in models.broadcast.value)
    return models.broadcast.value[1][:, :-1].size


@pytest.mark.parametrize("broadcast_ngrams", [MAX_BROADCAST_NGRAMS, 10, 0])
def test_cross_entropy_matches_interpolated_kneser_ney(spark, broadcast_ngrams):
    train_texts = ["The cat sat on the mat.", "Thé other cat, 2 hats!"]
    eval_texts = ["that cat", "Zebra — 漢字 at 9"]
    train_df = make_documents_df(spark, train_texts).withColumn("lang", lit("xx"))
    models = train_language_models(train_df, order=3, broadcast_ngrams=broadcast_ngrams)
    counts = Counter(ngram for text in train_texts for ngram in extract_trigrams(text))
    for text, cross_entropy in collect_rows(
        identify_language(make_documents_df(spark, eval_texts), models),
        "text",
        "cross_entropy",
    ):
        expected = np.mean(
            [
                -math.log2(reference_ngram_probability(counts, ngram))
                for ngram in extract_trigrams(text)
            ]
        )
        assert cross_entropy == pytest.approx(expected, rel=1e-5)


def test_chunked_extraction_preserves_ngrams(monkeypatch):
    texts = ["Ab cd", "", "12", "efghijk lm, nopq"]
    monkeypatch.setattr(kneser_ney, "_GRAMS_AT_ONCE", 4)
    actual = [
        (text_idx, "".join(map(chr, chunk.distinct[ngram_idx])))
        for chunk in kneser_ney.extract_ngrams(pa.array(texts), 3)
        for ngram_idx, text_idx in zip(chunk.gram_at, chunk.text_at)
    ]
    assert actual == [
        (text_idx, ngram)
        for text_idx, text in enumerate(texts)
        for ngram in extract_trigrams(text)
    ]


def test_held_out_documents_are_identified_and_kept(spark, medium):
    true_labels = dict(
        collect_rows(read_corpus_table(spark, medium, "documents"), "doc_id", "lang")
    )
    rows = queries.document_languages(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 < row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        len(rows) == len(true_labels)
        and np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
        > 0.99
    )
    assert np.mean([row.rejected for row in held_out]) < 0.01


def test_held_out_labels_have_no_effect(spark, small, tmp_path):
    docs_df = read_corpus_table(spark, small, "documents")
    mislabelled_df = docs_df.withColumn(
        "lang", when(is_held_out(), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        collect_rows(queries.document_languages(spark, data_dir))
        for data_dir in (small, str(tmp_path))
    )
    assert before == after


@pytest.mark.parametrize("broadcast_ngrams", [2_000_000, 4_000])
def test_rejects_outliers_and_non_alphabetic_texts_at_any_broadcast_limit(
    spark, medium, broadcast_ngrams
):
    docs_df = read_corpus_table(spark, medium, "documents")
    models = train_language_models(docs_df, broadcast_ngrams=broadcast_ngrams)
    assert 0 < count_broadcast_entries(models.characters) <= broadcast_ngrams
    # Synthetic outliers: random noise and a sentence in a script absent from the training data.
    outliers = [
        "".join(random.Random(2).choices("bcdfgjkqvwxz ", k=500)),
        "Это язык, которого модель не видела. " * 9,
    ]
    typical_doc = docs_df.filter("length(text) > 1000").first()
    eval_df = make_documents_df(
        spark, [typical_doc.text, *outliers, None, "", "12 + 3 ́"]
    )
    predictions = [
        row[1:]
        for row in collect_rows(
            identify_language(eval_df, models), "doc_id", "lang_pred", "rejected"
        )
    ]
    assert (
        predictions[0] == (typical_doc.lang, False)
        and predictions[3:] == [("und", True)] * 3
    )
    assert all(lang != "und" and rejected for lang, rejected in predictions[1:3])
    assert collect_rows(drop_rejected(eval_df, models)) == [(0, typical_doc.text)]


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    train_df = create_local_dataframe(
        spark,
        [("b", "same"), ("a", "same"), (None, "other"), ("c", None)],
        "lang string, text string",
    )
    eval_df = make_documents_df(spark, ["same"])
    assert collect_rows(
        identify_language(eval_df, train_language_models(train_df)),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]
    undetermined_df = identify_language(
        eval_df, train_language_models(train_df.limit(0))
    )
    assert collect_rows(undetermined_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, False)
    ]


def test_table_backed_models_match_broadcast_models(spark, small):
    docs_df = read_corpus_table(spark, small, "documents").select(
        "doc_id", "text", "lang"
    )
    # Synthetic edge cases: two languages with identical non-BMP text, plus null, blank, duplicate and very long rows.
    edge_case_rows = [
        (-1, "𐐨𐐩𐐪 𐐩𐐪", "twin b"),
        (-2, "𐐨𐐩𐐪 𐐩𐐪", "twin a"),
        (None, None, None),
        (-3, "", "en"),
        (-3, "", "en"),
    ]
    long_text = "".join(random.Random(3).choices("abcdefghij ", k=2_200_000))
    docs_df = docs_df.union(
        create_local_dataframe(
            spark,
            [*edge_case_rows, (-4, long_text, None)],
            "doc_id long, text string, lang string",
        )
    )
    eval_df = docs_df.withColumns(
        {name: lit(name) for name in ("content", "row", "lang_bits", "score", "a.b")}
    )
    broadcast_models = train_language_models(docs_df)
    table_models = train_language_models(docs_df, broadcast_ngrams=6_000)
    assert isinstance(broadcast_models.characters, BroadcastModels) and isinstance(
        table_models.characters, TableBackedModels
    )
    assert (table_models.usual_bits, table_models.tolerance) == (
        broadcast_models.usual_bits,
        broadcast_models.tolerance,
    )
    columns = (
        "doc_id lang_pred rejected n_scored score cross_entropy content row".split()
    )
    expected_df, actual_df = (
        identify_language(eval_df, models)
        for models in (broadcast_models, table_models)
    )
    assert sorted(actual_df.dtypes) == sorted(expected_df.dtypes)
    assert_rows_equal(
        collect_rows(actual_df, *columns), collect_rows(expected_df, *columns)
    )
    assert identify_language(eval_df.limit(0), table_models).isEmpty()
