"""Queries that run each corpus operator on a full table in a data directory and return flat columns."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from pricetide.llm import bpe
from pricetide.llm.corpus import read_corpus_table
from pricetide.llm.decontamination import flag_contaminated
from pricetide.llm.exact_dedup import find_exact_duplicates
from pricetide.llm.jaccard_join import similar_components
from pricetide.llm.language_id import (
    identify_language,
    is_held_out,
    train_language_models,
)
from pricetide.llm.licenses import scan_licenses
from pricetide.llm.secret_scan import HIGH_CONFIDENCE_PATTERNS, scan_secrets
from pricetide.llm.substring_dedup import remove_repeated_passages
from pricetide.llm.token_counts import count_tokens


def reference_sql(query: str) -> str:
    """Load a query's DuckDB reference SQL, which reads the same tables and covers the columns expressible in SQL."""
    return (Path(__file__).parent / "sql" / f"{query}.sql").read_text()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), bpe.Vocabulary.load(spark)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of all of them, flagging the holdout set."""
    docs = _read_documents(spark, data_dir)
    models = train_language_models(docs.filter(~is_held_out()))
    return identify_language(docs.select("doc_id", "text"), models).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence. A document without text yields one row with a null sentence."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), bpe.Vocabulary.load(spark)
    )
    return token_counts.select(
        "doc_id",
        col("n_tokens").alias("doc_tokens"),
        posexplode_outer("sections").alias("sentence", "section"),
    ).select(
        "doc_id",
        "doc_tokens",
        "sentence",
        col("section.start").alias("start_char"),
        col("section.end").alias("end_char"),
        coalesce(col("section.n_tokens").cast("long"), lit(0)).alias("n_tokens"),
        coalesce("section.n_crossing", lit(0)).alias("n_crossing"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, linking those that share most of their shingles."""
    return similar_components(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, from name mentions alone (`base`) and combined with template matches.

    The score is 1 if a license is mentioned by name, otherwise the highest template containment, or 0 with no match.
    """

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    has_mentions = size("mentions") > 0
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        format_labels("mentions.label").alias("base_labels"),
        format_labels(concat("mentions.label", "matches.label")).alias("labels"),
        greatest(has_mentions.cast("double"), array_max("matches.containment")).alias(
            "score"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark passages in each document, tolerating a few changed words."""
    return flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the high-confidence findings (`base`)."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    high_confidence_kinds = [pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS]
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_by_kind(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        array_max("secrets.guess_bits").alias("most_guess_bits"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, choosing the document with the largest id as the one to keep."""
    return find_exact_duplicates(_read_documents(spark, data_dir), keep="largest")
