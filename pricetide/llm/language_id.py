"""Language identification using one character model per language, with calibrated rejection.

Each text is assigned the language whose model has the lowest cross-entropy (bits per character) on the full text.
It is rejected if that cross-entropy is far above the language's baseline. The baselines and tolerance are calibrated
on labelled texts held out from a trial model, so that the false rejection rate on them stays within a chosen limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    crc32,
    create_map,
    get,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from pricetide.functions.binding import bind
from pricetide.llm.batches import slice_batches, use_small_batches
from pricetide.llm.character_models import (
    TableBackedModels,
    BroadcastModels,
    as_strings,
    estimate_models,
)
from pricetide.llm.kneser_ney import extract_ngrams
from pricetide.sources.scratch import stage, stepwise

UNDETERMINED = "und"
ORDER = 4
# Models with at most this many n-grams (about 24 bytes each) are broadcast in full.
MAX_BROADCAST_NGRAMS = 2_000_000
FALSE_REJECTION_RATE = 0.001
# Lower bound on the tolerance, in bits per character, even if the calibration texts have little variance.
MIN_TOLERANCE = 1.0
# Text length at which sampling noise affects cross-entropy about as much as topic and style do.
_NOISY_LENGTH = 100
_CALIBRATION_ONE_IN = 8
_STEPS_PER_BIT = 50


@dataclass(frozen=True)
class LanguageModels:
    """The result of `train_language_models`. Rejection is disabled for languages missing from `usual_bits`."""

    characters: BroadcastModels | TableBackedModels
    usual_bits: dict[str, float] = field(default_factory=dict)
    tolerance: float = MIN_TOLERANCE

    def excess(self) -> Column:
        """Return a scored text's cross-entropy above its language's baseline, scaled down for short texts."""
        entries = [lit(item) for entry in self.usual_bits.items() for item in entry]
        baseline = try_element_at(
            create_map(*entries).cast("map<string, double>"), col("lang_pred")
        )
        return (col("cross_entropy") - baseline) / sqrt(
            1 + try_divide(lit(_NOISY_LENGTH), "n_scored")
        )


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as a holdout set for measuring accuracy. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, both over all texts and over the trial model's training split."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, is_calibration in set(
                zip(batch["lang"].to_pylist(), batch["set_aside"].to_pylist())
            ):
                group = batch.filter(
                    pc.and_(
                        pc.equal(batch["lang"], lang),
                        pc.equal(batch["set_aside"], is_calibration),
                    )
                )
                for ngrams in (
                    ngrams
                    for chunk in slice_batches([group])
                    for ngrams in extract_ngrams(chunk["text"], order)
                ):
                    counts = np.bincount(ngrams.gram_at)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": as_strings(ngrams.distinct),
                            "seen": counts,
                            "seen_in_trial": counts * (not is_calibration),
                        }
                    )

    return (
        labelled.mapInArrow(
            count_partition, "lang string, gram string, seen long, seen_in_trial long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"), F.sum("seen_in_trial").alias("seen_in_trial"))
    )


def _score_documents(docs: DataFrame, models: LanguageModels, text: str) -> DataFrame:
    languages = lit(models.characters.names).cast("array<string>")
    bits = col("lang_bits")
    min_bits = when(col("n_scored") > 0, array_min(bits))
    normalizer = bind(
        min_bits,
        lambda best: aggregate(
            bits, lit(0.0), lambda acc, x: acc + F.pow(2.0, best - x)
        ),
    )
    return models.characters.with_bits(docs, text).withColumns(
        {
            "lang_pred": coalesce(
                get(languages, array_position(bits, min_bits).cast("int") - 1),
                lit(UNDETERMINED),
            ),
            "score": coalesce(try_divide(lit(1.0), normalizer), lit(0.0)),
            "cross_entropy": try_divide(min_bits, "n_scored"),
        }
    )


def _calibrate_models(
    models: LanguageModels, calibration_docs: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Return the models with per-language baselines and the smallest tolerance that meets `false_rejection_rate`."""
    scores = stage(
        _score_documents(calibration_docs.select("text"), models, "text")
        .drop("text", "lang_bits")
        .dropna()
    )
    mean_bits = F.round(
        F.sum(col("cross_entropy") * col("n_scored")) / F.sum("n_scored"), 4
    )
    models = replace(
        models, usual_bits=dict(scores.groupBy("lang_pred").agg(mean_bits).collect())
    )
    histogram = sorted(
        scores.groupBy(ceil(models.excess() * _STEPS_PER_BIT)).count().collect(),
        reverse=True,
    )
    rejection_budget = math.floor(
        false_rejection_rate * sum(count for _, count in histogram)
    )
    for bucket, count in histogram:
        rejection_budget -= count
        if rejection_budget < 0:
            return replace(
                models, tolerance=max(bucket / _STEPS_PER_BIT, MIN_TOLERANCE)
            )
    return models


def train_language_models(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = ORDER,
    broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Train on the full text of every labelled row that contains a letter. With no such rows, no language is learned.

    Spark counts all n-grams of `order` characters, and none are pruned. `broadcast_ngrams` limits how many are
    broadcast and does not affect results. `false_rejection_rate` is the fraction of in-distribution texts that may
    be rejected. The calibration split is by content hash, so duplicates cannot leak into the trial model.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), col(text).alias("text")
    ).dropna()
    labelled = labelled.withColumn(
        "set_aside", pmod(xxhash64("text"), lit(_CALIBRATION_ONE_IN)) == 0
    )
    with stepwise(spark) as stage_result:
        counts = stage(_count_ngrams(labelled, order))
        trial_counts = counts.select(
            "lang", "gram", col("seen_in_trial").alias("seen")
        ).filter("seen > 0")
        trial = LanguageModels(estimate_models(trial_counts, order, broadcast_ngrams))
        trial = _calibrate_models(
            trial, labelled.filter("set_aside"), false_rejection_rate
        )
        trial.characters.broadcast.unpersist()
        return replace(
            trial,
            characters=estimate_models(
                counts.drop("seen_in_trial"), order, broadcast_ngrams, stage_result
            ),
        )


def identify_language(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, its `cross_entropy` over `n_scored` characters, and `rejected`.

    `lang_bits` holds the text's total surprisal under each language, ordered by language name. No rows are dropped.
    Rejected texts still get the closest language, and ties are broken by name. Texts that are null or have no
    letters are labelled `und`, score 0 and are rejected. If no language was learned, all other texts are also `und`
    but are not rejected. Existing columns with these names are overwritten.
    """
    exceeds_tolerance = coalesce(models.excess() > models.tolerance, lit(False))
    return _score_documents(docs, models, text).withColumn(
        "rejected", (col("n_scored") == 0) | exceeds_tolerance
    )


def drop_rejected(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Drop the rows that `identify_language` rejects, leaving the input columns unchanged."""
    wrapped = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return identify_language(wrapped, models).filter(~col("rejected")).select("row.*")
