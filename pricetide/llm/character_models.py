"""Per-language character n-gram models, estimated from counts of any size without pruning.

Small counts are collected to the driver, where the models are estimated and then broadcast. Larger counts are
estimated by Spark into a model table. The costs of the most frequent n-grams under the full models are then
broadcast as a sorted hash array, and only the remaining n-grams are joined with the table. Both strategies
produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    inline,
    lit,
    log2,
    map_from_entries,
    sha2,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from pricetide.llm.batches import slice_batches, with_computed_columns
from pricetide.llm.corpus import or_empty
from pricetide.llm.kneser_ney import (
    ALPHABET_SIZE,
    DEFAULT_DISCOUNT,
    NgramBatch,
    estimate_model,
    hash_ngrams,
    extract_ngrams,
    surprisals,
)
from pricetide.operators.hot_keys import lookup_join
from pricetide.sources.scratch import stage, stepwise

_PARTIAL_SCORES_SCHEMA = "content binary, bits array<double>, n_scored long, rare array<struct<gram: string, times: long>>"


def as_strings(ngrams: np.ndarray) -> np.ndarray:
    """Convert rows of code points to strings that Spark can group and join on."""
    return np.ascontiguousarray(ngrams).view(f"U{ngrams.shape[1]}").ravel()


def _as_code_points(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    return np.array(ngrams.to_pylist(), f"U{order}").view(np.uint32).reshape(-1, order)


def _accumulate_scores(
    bits: np.ndarray,
    n_scored: np.ndarray,
    ngrams: NgramBatch,
    costs: Iterable[np.ndarray],
) -> None:
    """Add a batch to the per-text totals in place, given the per-language costs of its distinct n-grams."""
    starts = np.flatnonzero(np.diff(ngrams.text_at, prepend=-1))
    text_indices = ngrams.text_at[starts]
    n_scored[text_indices] += np.diff(starts, append=len(ngrams.text_at))
    for lang_index, cost in enumerate(costs):
        bits[text_indices, lang_index] += np.add.reduceat(cost[ngrams.gram_at], starts)


@dataclass(frozen=True)
class BroadcastModels:
    """One model per language in `names`, broadcast in full."""

    names: list[str]
    order: int
    broadcast: Broadcast

    def with_bits(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Add `lang_bits`, the per-language cost in bits of the text's `n_scored` characters, without a shuffle."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Iterator[tuple]]:
            for batch in batches:
                bits = np.zeros((len(batch), len(self.names)))
                n_scored = np.zeros(len(batch), np.int64)
                for ngrams in extract_ngrams(batch["text"], self.order):
                    _accumulate_scores(
                        bits,
                        n_scored,
                        ngrams,
                        surprisals(self.broadcast.value, ngrams.distinct),
                    )
                yield zip(bits.tolist(), n_scored.tolist())

        return with_computed_columns(
            docs,
            score_batches,
            "lang_bits array<double>, n_scored long",
            text=or_empty(text_col),
        )


@dataclass(frozen=True)
class TableBackedModels:
    """One model per language in `names`, stored in `table`. The costs of the most frequent n-grams are broadcast."""

    names: list[str]
    order: int
    broadcast: Broadcast
    table: DataFrame

    def with_bits(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Add `lang_bits` and `n_scored` as `BroadcastModels` does. Texts are deduplicated before the table join."""
        content_hash = unhex(sha2(or_empty(text_col), 256)).alias("content")
        lang_indices = range(len(self.names))
        with stepwise(docs.sparkSession) as materialize:
            texts = docs.select(content_hash, or_empty(text_col).alias("text"))
            partial_scores = stage(self._common_part(texts).dropDuplicates(["content"]))
            rare_ngrams = partial_scores.select("content", inline("rare"))
            costs = stage(
                _compute_ngram_costs(
                    rare_ngrams.select("gram").distinct(),
                    self.table,
                    self.names,
                    self.order,
                )
            )
            rare_scores = (
                lookup_join(rare_ngrams, costs, ["gram"])
                .groupBy("content")
                .agg(
                    array(
                        *(F.sum(col("times") * col("bits")[i]) for i in lang_indices)
                    ).alias("rest")
                )
            )
            bits = coalesce(
                zip_with("bits", "rest", lambda common, rare: common + rare), "bits"
            )
            totals = materialize(
                partial_scores.join(rare_scores, "content", "left").select(
                    "content", bits.alias("lang_bits"), "n_scored"
                )
            )
        row = struct(
            *(
                f"`{name.replace('`', '``')}`"
                for name in docs.drop("lang_bits", "n_scored").columns
            )
        )
        wrapped = docs.select(row.alias("row"), content_hash)
        return lookup_join(wrapped, totals, ["content"]).select(
            "row.*", "lang_bits", "n_scored"
        )

    def _common_part(self, texts: DataFrame) -> DataFrame:
        """Score each text's common n-grams into `bits`, and list its `rare` n-grams with their counts."""
        n_languages = len(self.names)
        order = self.order
        broadcast_costs = self.broadcast

        def score_common_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys, costs = broadcast_costs.value
            for batch in slice_batches(batches):
                bits = np.zeros((len(batch), n_languages))
                n_scored = np.zeros(len(batch), np.int64)
                rare_chunks = [
                    (
                        np.empty(0, np.int64),
                        np.empty(0, f"U{order}"),
                        np.empty(0, np.int64),
                    )
                ]
                for ngrams in extract_ngrams(batch["text"], order):
                    hashes = hash_ngrams(ngrams.distinct)
                    key_indices = np.searchsorted(keys, hashes)
                    is_common = keys[key_indices] == hashes
                    _accumulate_scores(
                        bits,
                        n_scored,
                        ngrams,
                        (cost[key_indices] * is_common for cost in costs),
                    )
                    is_rare = ~is_common[ngrams.gram_at]
                    pair_ids = (
                        ngrams.text_at[is_rare].astype(np.int64) * len(hashes)
                        + ngrams.gram_at[is_rare]
                    )
                    pair_ids, counts = np.unique(pair_ids, return_counts=True)
                    rare_chunks.append(
                        (
                            pair_ids // len(hashes),
                            as_strings(ngrams.distinct)[pair_ids % len(hashes)],
                            counts,
                        )
                    )
                text_indices, *field_arrays = map(np.concatenate, zip(*rare_chunks))
                rare_ngrams = pa.ListArray.from_arrays(
                    np.searchsorted(text_indices, np.arange(len(batch) + 1)),
                    pa.StructArray.from_arrays(field_arrays, ["gram", "times"]),
                )
                yield pa.record_batch(
                    dict(
                        content=batch["content"],
                        bits=list(bits),
                        n_scored=n_scored,
                        rare=rare_ngrams,
                    )
                )

        return texts.mapInArrow(score_common_ngrams, _PARTIAL_SCORES_SCHEMA)


def _build_model_table(counts: DataFrame, order: int) -> DataFrame:
    """Build the per-language `values` for each n-gram `width` and character `run`, matching `estimate_model`.

    A run of `width` characters stores its discounted probability. A run one character shorter is a context and
    stores its backoff weight. Each context's window is bounded by the alphabet size, and the broadcast discounts
    have one row per language.
    """
    count, discount = col("seen"), col("discount")
    n1 = count_if(count == 1)
    n2 = count_if(count == 2)
    estimated_discount = when(
        (n1 > 0) & (n2 > 0), try_divide(n1, n1 + 2 * n2)
    ).otherwise(DEFAULT_DISCOUNT)
    context_window = Window.partitionBy("lang", "context")
    levels = []
    for width in range(order, 0, -1):
        if width < order:
            by_suffix = counts.groupBy(
                "lang", substring("gram", 2, width).alias("gram")
            )
            counts = stage(by_suffix.agg(F.count("*").alias("seen")))
        discounts = counts.groupBy("lang").agg(estimated_discount.alias("discount"))
        ngrams = counts.join(F.broadcast(discounts), "lang").withColumn(
            "context", substring("gram", 1, width - 1)
        )
        discounted_probs = ngrams.select(
            "lang", "gram", (count - discount) / F.sum(count).over(context_window)
        )
        backoff_weights = ngrams.groupBy("lang", "context").agg(
            F.max(discount) * F.count("*") / F.sum(count)
        )
        levels.append(
            discounted_probs.union(backoff_weights)
            .toDF("lang", "run", "value")
            .withColumn("width", lit(width))
        )
    by_language = map_from_entries(
        collect_list(struct("lang", col("value").cast("float")))
    )
    return (
        reduce(DataFrame.union, levels)
        .groupBy("width", "run")
        .agg(by_language.alias("values"))
    )


def _compute_ngram_costs(
    ngrams: DataFrame, model_table: DataFrame, languages: list[str], order: int
) -> DataFrame:
    """Compute `bits`, the per-language surprisal of each distinct `gram`'s last character given its context."""
    widths = range(1, order + 1)
    lookup_keys = [
        struct(
            lit(width).alias("width"),
            substring("gram", order - width + 1, length).alias("run"),
        )
        for width in widths
        for length in (width, width - 1)
    ]
    matches = lookup_join(
        ngrams.select("gram", inline(array(*lookup_keys))),
        model_table,
        ["width", "run"],
    )
    values_by_key = map_from_entries(
        collect_list(struct(array("width", F.length("run")), "values"))
    )

    def compute_surprisal(language: Column) -> Column:
        def get_value(width: int, length: int, default: float) -> Column:
            return coalesce(
                try_element_at(try_element_at("found", lit([width, length])), language),
                lit(default),
            )

        probability = lit(1 / ALPHABET_SIZE)
        for width in widths:
            probability = (
                get_value(width, width, 0.0)
                + get_value(width, width - 1, 1.0) * probability
            )
        return -log2(probability)

    ngram_values = matches.groupBy("gram").agg(values_by_key.alias("found"))
    return ngram_values.select(
        "gram", transform(lit(languages), compute_surprisal).alias("bits")
    )


def _most_frequent_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent n-grams. A count histogram sets the cutoff to avoid a global sort."""
    bucketed = stage(
        counts.groupBy("gram").agg(floor(4 * log2(F.sum("seen"))).alias("grade"))
    )
    histogram = dict(sorted(bucketed.groupBy("grade").count().collect(), reverse=True))
    top_buckets = [
        bucket
        for bucket, running_total in zip(histogram, accumulate(histogram.values()))
        if running_total <= limit
    ]
    return bucketed.filter(col("grade").isin(top_buckets)).select("gram")


def estimate_models(
    counts: DataFrame,
    order: int,
    broadcast_ngrams: int,
    materialize: Callable[[DataFrame], DataFrame] = stage,
) -> BroadcastModels | TableBackedModels:
    """Estimate models from (`lang`, `gram`, `seen`) counts. `materialize` stores the model table, if one is needed.

    At most `broadcast_ngrams` (language, n-gram) pairs are collected and broadcast.
    """
    sc = counts.sparkSession.sparkContext
    ngrams_per_language = dict(counts.groupBy("lang").count().collect())
    languages = sorted(ngrams_per_language)
    if sum(ngrams_per_language.values()) <= broadcast_ngrams:
        local_counts = counts.toArrow()
        by_language = (
            local_counts.filter(pc.equal(local_counts["lang"], language))
            for language in languages
        )
        models = [
            estimate_model(
                _as_code_points(group["gram"], order), group["seen"].to_numpy()
            )
            for group in by_language
        ]
        return BroadcastModels(languages, order, sc.broadcast(models))
    model_table = materialize(_build_model_table(counts, order))
    common_ngrams = _compute_ngram_costs(
        _most_frequent_ngrams(counts, broadcast_ngrams // len(languages)),
        model_table,
        languages,
        order,
    ).toArrow()
    keys, sort_indices = np.unique(
        hash_ngrams(_as_code_points(common_ngrams["gram"], order)), return_index=True
    )
    costs = (
        pc.list_flatten(common_ngrams["bits"])
        .to_numpy()
        .reshape(-1, len(languages))[sort_indices]
        .T
    )
    # Append the maximum hash as a sentinel so that searchsorted always returns a valid index.
    cost_lookup = np.append(keys, np.uint64(2**64 - 1)), np.pad(costs, [(0, 0), (0, 1)])
    return TableBackedModels(languages, order, sc.broadcast(cost_lookup), model_table)
