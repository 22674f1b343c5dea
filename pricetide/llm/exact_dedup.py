"""Exact deduplication using a 128-bit content hash and only DataFrame functions.

The hash only identifies candidates. The full text is also part of the grouping key, so different texts are never
treated as duplicates even if their hashes collide. Map-side aggregation combines duplicates before the shuffle,
so a text with a billion copies is shuffled only once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from pricetide.functions.binding import with_columns_once
from pricetide.llm.corpus import or_empty
from pricetide.operators.hot_keys import lookup_join
from pricetide.operators.membership import FILTER_WORDS, probably_among
from pricetide.sources.scratch import stage, stepwise


def content_hash(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest of the UTF-8 encoded text."""
    return unhex(md5(text))


def _keeps_smallest(keep: str) -> bool:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be smallest or largest")
    return keep == "smallest"


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Group identical texts and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    `keep` selects the smallest or largest id in each group as its `keep_id`. Texts are not normalized, except
    that null equals empty. Repeated rows are each counted and get the same result. A row with a null id is kept
    only if every id in its group is null; `keep_id` is then null. Other columns are not read, and empty input
    produces empty output.

    A Bloom filter of the duplicate hashes, at most `filter_words` words in size, selects the texts to shuffle
    and compare. A false positive forms a singleton group, so the filter size does not affect the result.
    """
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    hashed = with_columns_once(texts, hash=content_hash("text"))
    group_aggs = [
        (F.min if _keeps_smallest(keep) else F.max)("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    ]
    fingerprint_cols = ["doc_id", "hash", sha2("text", 256).alias("text_sha256")]
    with stepwise(docs.sparkSession) as keep_result:
        fingerprints = stage(hashed.select(*fingerprint_cols))
        duplicate_hashes = fingerprints.groupBy("hash").count().filter("count > 1")
        candidates = probably_among(hashed, duplicate_hashes, "hash", filter_words)
        groups = stage(candidates.groupBy("hash", "text").agg(*group_aggs).drop("text"))

        collisions = stage(
            groups.groupBy("hash").count().filter("count > 1").select("hash")
        )
        if collisions.isEmpty():
            members = lookup_join(fingerprints, groups, ["hash"], "left")
        else:
            non_colliding_rows = lookup_join(
                fingerprints, collisions, ["hash"], "left_anti"
            )
            colliding_rows = stage(
                lookup_join(hashed, collisions, ["hash"], "left_semi").select(
                    *fingerprint_cols, "text"
                )
            )
            members = lookup_join(
                non_colliding_rows, groups, ["hash"], "left"
            ).unionByName(
                lookup_join(
                    colliding_rows,
                    colliding_rows.groupBy("text").agg(*group_aggs),
                    ["text"],
                ).drop("text")
            )
        keep_id = coalesce("keep_id", "doc_id")
        return keep_result(
            members.select(
                "doc_id",
                keep_id.alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                keep_id.eqNullSafe(col("doc_id")).alias("kept"),
                "text_sha256",
            )
        )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Deduplicate by text in a single shuffle, returning the full row that `find_exact_duplicates` marks as kept.

    Ties on id are broken deterministically by the remaining columns, so exactly one row is kept per text.
    """
    columns = docs.columns
    renamed = docs.toDF(*(f"c{index}" for index in range(len(columns))))
    id_col, text_col = (f"c{columns.index(name)}" for name in ("doc_id", "text"))
    payload = struct(
        col(text_col).isNotNull().alias("has_text"),
        *(name for name in renamed.columns if name != text_col),
    )
    agg_fn, null_rank = (
        (min_by, isnull) if _keeps_smallest(keep) else (max_by, isnotnull)
    )
    return (
        renamed.groupBy(
            content_hash(or_empty(text_col)).alias("hash"),
            or_empty(text_col).alias("bytes"),
        )
        .agg(
            agg_fn(payload, struct(null_rank(id_col), id_col, to_json(payload))).alias(
                "rest"
            )
        )
        .select("rest.*", when(col("rest.has_text"), col("bytes")).alias(text_col))
        .select(*renamed.columns)
        .toDF(*columns)
    )
