"""License scanning as an exact set-similarity join of text blocks with templates, using only DataFrame functions.

A token is a word bigram. A block contains a template if it has at least a given percentage of the template's
tokens, so matching tolerates rewrapping, punctuation and a few changed words. Blocks overlap by 50% and are
sized per template, so that any passage up to 25% longer than the template fits entirely within one block.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Tokens are
ordered by ascending corpus frequency. A block and a template form a candidate pair only if their prefixes share
a token, and the pair must pass the length and positional filters before the sets are intersected.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    array_min,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    dense_rank,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pricetide.functions.binding import with_columns_once
from pricetide.llm.corpus import ascii_lower, or_empty
from pricetide.llm.license_templates import NAMES, TEMPLATES
from pricetide.sources.local import array_literal
from pricetide.sources.scratch import stage, stepwise

# Applied after ASCII lowercasing: matches a run of digits, letters a-z and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT_PERCENT = 80
# Bounds broadcast size, since every broadcast table is derived from the template tokens.
MAX_TEMPLATE_TOKENS = 1_000_000
_MIN_STRIDE = 16

LabelledTexts = Sequence[tuple[str, str]]
_TEMPLATE_SCHEMA = "struct<template: int, label: string, stride: int, needed: int, tokens: array<string>>"
_MATCHES_SCHEMA = "array<struct<first_word: long, end_word: long, label: string, containment: double>>"


def tokenize(text: str) -> list[str]:
    """Split a license name or template into words, using the same rule as for documents."""
    return re.findall(WORD, text.encode().lower().decode())


def block_stride(n_words: int) -> int:
    """Return the block stride for a template of `n_words` words. Each block is two strides long."""
    stride = _MIN_STRIDE
    while 4 * stride < 5 * n_words:
        stride *= 2
    return stride


def _template_tokens(
    spark: SparkSession, templates: LabelledTexts, percent: int
) -> DataFrame:
    """Return one row per template and distinct `token`, with the minimum overlap (`needed`) and block `stride`."""
    entries = []
    for template_id, (label, text) in enumerate(templates):
        words = tokenize(text)
        tokens = sorted({" ".join(pair) for pair in pairwise(words)})
        if not tokens:
            raise ValueError(f"a template needs two words or more: {text!r}")
        min_overlap = -(-percent * len(tokens) // 100)
        stride = block_stride(len(words))
        entries.append(
            {
                "template": template_id,
                "label": label,
                "stride": stride,
                "needed": min_overlap,
                "tokens": tokens,
            }
        )
    if sum(len(entry["tokens"]) for entry in entries) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_TOKENS} template tokens at a time"
        )
    templates_df = spark.range(1, numPartitions=1).select(
        inline(array_literal(entries, _TEMPLATE_SCHEMA))
    )
    return templates_df.withColumn("token", explode("tokens")).drop("tokens")


def _find_mentions(names: LabelledTexts) -> Column:
    """Return every occurrence of a license name in `words`, as (first_word, label) structs."""

    def find_name(label: str, name_words: list[str]) -> Column:
        def matches_at(position: Column) -> Column:
            return reduce(
                operator.and_,
                (
                    get("words", position + k) == word
                    for k, word in enumerate(name_words)
                ),
            )

        positions = F.filter(sequence(lit(0), size("words") - 1), matches_at)
        positions = when(array_contains("words", name_words[-1]), positions).otherwise(
            array()
        )
        return transform(
            positions,
            lambda pos: struct(
                pos.cast("long").alias("first_word"), lit(label).alias("label")
            ),
        )

    empty_mentions = array().cast("array<struct<first_word: long, label: string>>")
    return sort_array(
        concat(
            empty_mentions, *(find_name(label, tokenize(name)) for label, name in names)
        )
    )


def _find_token_occurrences(
    docs: DataFrame, vocabulary: DataFrame, names: LabelledTexts
) -> DataFrame:
    """Scan the text once, returning a row for the start of each document and for each template token occurrence."""
    texts = docs.select(monotonically_increasing_id().alias("row"), "doc_id", "text")
    tokenized = with_columns_once(
        texts, words=regexp_extract_all(ascii_lower(or_empty("text")), lit(WORD), 0)
    )
    position = col("at")
    return (
        tokenized.select(
            "row",
            "doc_id",
            "words",
            size("words").alias("n_words"),
            _find_mentions(names).alias("mentions"),
        )
        .withColumn(
            "at", explode(sequence(lit(0), greatest(col("n_words") - 2, lit(0))))
        )
        .withColumn(
            "pair", concat(get("words", position), lit(" "), get("words", position + 1))
        )
        .drop("words")
        .join(broadcast(vocabulary), col("pair") == col("token"), "left")
        .filter((position == 0) | col("token").isNotNull())
        .select(
            "row",
            "doc_id",
            "n_words",
            when(position == 0, col("mentions")).alias("mentions"),
            "at",
            "token",
        )
    )


def _match_templates(occurrences: DataFrame, template_tokens: DataFrame) -> DataFrame:
    """Return (`row`, `match`) for every block that contains a template. `template_tokens` must include `rank`."""
    ranks = sort_array(collect_set("rank"))
    min_overlap = col("needed")
    templates = template_tokens.groupBy("template", "label", "stride", "needed").agg(
        ranks.alias("wanted")
    )
    template_prefix = F.slice("wanted", 1, size("wanted") - min_overlap + 1)
    prefix_index = templates.select(
        "template", "stride", "needed", explode(template_prefix).alias("rank")
    )

    stride_min_overlap = (
        F.min("needed").over(Window.partitionBy("stride")).alias("least_needed")
    )
    token_strides = template_tokens.select(
        "token", "rank", "stride", stride_min_overlap
    ).distinct()
    stride_index = floor(col("at") / col("stride"))
    blocks = (
        occurrences.join(broadcast(token_strides), "token")
        .withColumn("block", explode(array(stride_index - 1, stride_index)))
        .filter("block >= 0")
        .groupBy("row", "stride", "least_needed", "block")
        .agg(ranks.alias("held"), collect_list(struct("at", "rank")).alias("places"))
        .filter(size("held") >= col("least_needed"))
    )
    block_prefix = F.slice("held", 1, size("held") - col("least_needed") + 1)
    length_filter = size("held") >= min_overlap
    positional_filter = size("held") - col("position") >= min_overlap
    candidates = (
        blocks.select(
            "row",
            "stride",
            "held",
            "places",
            posexplode(block_prefix).alias("position", "rank"),
        )
        .join(broadcast(prefix_index), ["stride", "rank"])
        .filter(length_filter & positional_filter)
        .join(broadcast(templates.select("template", "label", "wanted")), "template")
    )
    intersection = col("common")
    matched_positions = F.filter(
        "places", lambda occurrence: array_contains(intersection, occurrence["rank"])
    )["at"]
    match = struct(
        array_min(matched_positions).cast("long").alias("first_word"),
        (array_max(matched_positions) + 2).cast("long").alias("end_word"),
        "label",
        (size(intersection) / size("wanted")).alias("containment"),
    )
    return (
        with_columns_once(candidates, common=array_intersect("held", "wanted"))
        .filter(
            (size(intersection) >= min_overlap)
            & (array_min(intersection) == col("rank"))
        )
        .select("row", match.alias("match"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    names: LabelledTexts = NAMES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, license name `mentions` and template `matches` for every row.

    A mention is (first_word, label). A match is (first_word, end_word, label, containment) for a block that
    contains at least `percent` percent of a template's tokens. Word offsets are zero-based and end-exclusive.
    The text is read once, and only tokens that appear in a template are shuffled.

    Rows are scanned independently, even with duplicate or null ids. Null or empty text yields zero words and
    empty arrays. Other columns are not read, and an empty input returns an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    with stepwise(docs.sparkSession) as stage_result:
        template_tokens = _template_tokens(docs.sparkSession, templates, percent)
        scanned = stage(
            _find_token_occurrences(
                docs, template_tokens.select("token").distinct(), names
            )
        )
        occurrences = scanned.filter(col("token").isNotNull()).select(
            "row", "at", "token"
        )
        frequency_window = Window.orderBy(asc_nulls_first("count"), "token")
        token_counts = template_tokens.join(
            broadcast(occurrences.groupBy("token").count()), "token", "left"
        )
        ranked = stage(
            token_counts.withColumn("rank", dense_rank().over(frequency_window))
        )
        matches = (
            _match_templates(occurrences, ranked)
            .groupBy("row")
            .agg(sort_array(collect_set("match")).alias("matches"))
        )
        return stage_result(
            scanned.filter("at = 0")
            .join(matches, "row", "left")
            .select(
                "doc_id",
                col("n_words").cast("long").alias("n_words"),
                "mentions",
                coalesce("matches", array().cast(_MATCHES_SCHEMA)).alias("matches"),
            )
        )
