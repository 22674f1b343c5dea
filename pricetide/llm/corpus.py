"""Corpus table loading, plus column expressions and joins shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    translate,
)

from pricetide.operators.hot_keys import lookup_join
from pricetide.operators.membership import probably_among, surely_not_among

# Maximum number of ids or digests to broadcast when filtering a corpus without a shuffle.
MAX_BROADCAST_KEYS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `benchmark` or `conversations` from a data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row of `doc_id`, `text` and `n_rows` per id, for operators that compare documents by id.

    Rows with a null id are dropped. Rows that share an id are merged into one document, keeping the
    lexicographically greatest text.
    """
    return (
        docs.filter(col("doc_id").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(or_empty("text")).alias("text"), count("*").alias("n_rows"))
    )


def exclude_keys(
    docs: DataFrame,
    key: Column,
    excluded_keys: DataFrame,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows whose `key` is not in `excluded_keys`, a single-column DataFrame of distinct values.

    Up to `broadcast_keys` keys are broadcast, so no text is shuffled. Above that, a Bloom filter lets most rows
    skip the anti join, and only possible matches are shuffled.
    """
    wrapped = docs.select(struct("*").alias("row"), key.alias("key"))
    excluded_keys = excluded_keys.toDF("key").select(
        col("key").try_cast(wrapped.schema["key"].dataType)
    )
    if excluded_keys.count() <= broadcast_keys:
        return wrapped.join(broadcast(excluded_keys), "key", "left_anti").select(
            "row.*"
        )
    false_positives = lookup_join(
        probably_among(wrapped, excluded_keys, "key"),
        excluded_keys,
        ["key"],
        "left_anti",
    )
    return (
        surely_not_among(wrapped, excluded_keys, "key")
        .unionByName(false_positives)
        .select("row.*")
    )
