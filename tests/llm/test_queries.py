"""Test corpus queries and pipeline stages against reference SQL, edge cases, empty input and executor loss."""

from __future__ import annotations

import random
import re

import duckdb
import pytest
from pyspark.sql.functions import asc_nulls_last, col, create_map, lit, when

import corpus_pipeline
from pricetide.llm import cli, queries
from pricetide.llm.corpus import read_corpus_table, exclude_keys
from pricetide.sources.local import create_local_dataframe
from tests.llm.texts import make_documents_df, generate_words
from tests.support import (
    assert_rows_equal,
    checked_writes,
    get_physical_plan,
    collect_rows,
)

QUERIES_WITH_REFERENCE_SQL = [
    "exact_copies",
    "repeated_passages",
    "near_copy_components",
    "document_licenses",
    "document_secrets",
]
JVM_ONLY_QUERIES = ["exact_copies", "document_licenses", "benchmark_contamination"]
EDGE_CASE_IDS = [1, 1, 2, 3, 4, 4, 5, None]
# The document IDs that each query should return for the edge-case corpus.
EXPECTED_IDS_BY_QUERY = {
    "token_round_trip": EDGE_CASE_IDS,
    "document_languages": EDGE_CASE_IDS,
    "sentence_token_counts": EDGE_CASE_IDS,
    "repeated_passages": [1, 2, 3, 4, 5],
    "near_copy_components": [1, 2, 3, 4, 5],
    "document_licenses": EDGE_CASE_IDS,
    "benchmark_contamination": [1, 2, 3, 4, 5, None],
    "document_secrets": EDGE_CASE_IDS,
    "exact_copies": EDGE_CASE_IDS,
}
CONFLICTING_COLUMN_NAMES = """
    row key hash words at count size score rejected lang_pred n_tokens token_ids decoded sections secrets spans
    n_rows unique rest bytes c0 set_aside item_id component_id kept a.b
""".split()


def assert_matches_sql(result_df, data_dir: str, query_name: str) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')"
    )
    expected = connection.sql(queries.reference_sql(query_name)).to_arrow_table()
    assert_rows_equal(
        collect_rows(result_df, *expected.column_names), collect_rows(expected)
    )


def write_corpus(data_dir, docs_df, benchmark_texts) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_documents_df(docs_df.sparkSession, benchmark_texts).toDF(
        "item_id", "text"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write a corpus with nulls, duplicate rows and IDs, empty and very long texts, and conflicting column names."""
    long_text = " ".join(generate_words(random.Random(12), 200_000))
    texts = ["same text", "same text", None, "", "one text", "another", long_text, "x"]
    rows = [
        (doc_id, text, ("en", None)[i % 2], None)
        for i, (doc_id, text) in enumerate(zip(EDGE_CASE_IDS, texts))
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs_df = docs_df.select(
        "*",
        *(
            create_map(lit(name), lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )
    return write_corpus(tmp_path_factory.mktemp("odd"), docs_df, [None, ""])


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    docs_df = create_local_dataframe(spark, [], "doc_id long, text string, lang string")
    return write_corpus(tmp_path_factory.mktemp("empty"), docs_df, [])


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium, name):
    assert_matches_sql(getattr(queries, name)(spark, medium), medium, name)


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_QUERY)
def test_query_handles_edge_cases_and_empty_input_without_cross_joins(
    spark, odd_corpus, empty_corpus, name
):
    plans = []
    with checked_writes(plans.append):
        result_df = getattr(queries, name)(spark, odd_corpus)
    assert [
        doc_id for (doc_id,) in collect_rows(result_df, "doc_id")
    ] == EXPECTED_IDS_BY_QUERY[name]
    forbidden_operators = "CartesianProduct|NestedLoopJoin" + (
        "|Python|Arrow|Pandas|RDD" if name in JVM_ONLY_QUERIES else ""
    )
    assert not re.search(
        forbidden_operators, "".join([*plans, get_physical_plan(result_df)])
    )
    assert getattr(queries, name)(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, 4, 4, 5, None]),
        ("exact_dedup", [1, 2, 4, 4, 5, None]),
        ("jaccard_join", EDGE_CASE_IDS),
        ("decontamination", EDGE_CASE_IDS),
        ("bpe_encoding", EDGE_CASE_IDS),
    ],
)
def test_stage_handles_edge_case_rows(spark, odd_corpus, name, kept):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus).orderBy(
        asc_nulls_last("doc_id")
    )
    output_rows = result_df.collect()
    input_rows = docs_df.collect()
    assert [row.doc_id for row in output_rows] == kept
    if name == "bpe_encoding":
        assert all(row.round_trips for row in output_rows)
    else:
        assert result_df.dtypes == docs_df.dtypes and all(
            row in input_rows for row in output_rows
        )


def test_cli_exposes_all_queries_and_writes_output(spark, small, tmp_path, monkeypatch):
    assert set(cli.named_queries()) == set(EXPECTED_IDS_BY_QUERY)
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["exact_copies", "--data", small, "--output", f"{tmp_path}/copies"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/copies"), small, "exact_copies")


def test_pipeline_returns_no_rows_for_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_each_pipeline_stage_drops_its_injected_document(spark, small, tmp_path):
    rng = random.Random(13)
    english_df = read_corpus_table(spark, small, "documents").where("lang = 'en'")
    english_words = [
        word
        for (text,) in collect_rows(english_df, "text")
        for word in text.split()
        if word.isalpha()
    ]
    *clean_texts, benchmark_text = (
        " ".join(rng.choices(english_words, k=120)) for _ in range(201)
    )
    # Synthetic texts to drop: an unseen script, an exact duplicate, a near duplicate and a benchmark excerpt.
    injected_texts = [
        "Это язык, которого модель не видела. " * 9,
        clean_texts[0],
        f"{clean_texts[1]} the end",
        f"{benchmark_text[:300]} of it",
    ]
    docs_df = make_documents_df(spark, clean_texts + injected_texts).withColumn(
        "lang", when(col("doc_id") < len(clean_texts), "en")
    )
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs_df, [benchmark_text])
    )
    assert collect_rows(encoded_df, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id in range(len(clean_texts))
    ]


@pytest.mark.parametrize("broadcast_keys", [10, 0])
def test_exclude_keys_gives_same_result_with_and_without_broadcast(
    spark, broadcast_keys
):
    filtered_df = exclude_keys(
        make_documents_df(spark, "abc"),
        col("doc_id"),
        spark.range(1, 2),
        broadcast_keys,
    )
    assert collect_rows(filtered_df) == [(0, "a"), (2, "c")]


def test_exclude_keys_handles_mixed_integer_types_and_skew_without_broadcast(spark):
    rows = [(None, "a"), (2, "b"), (2, "b"), (3, "c"), *[(1, "hot")] * 20_000]
    docs_df = create_local_dataframe(spark, rows, "doc_id int, text string")
    filtered_df = exclude_keys(
        docs_df, col("doc_id"), spark.range(1, 9, 2), broadcast_keys=0
    )
    assert collect_rows(filtered_df) == [(2, "b"), (2, "b"), (None, "a")]
