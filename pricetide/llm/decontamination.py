"""Detect benchmark contamination in training text using spaced seeds and only DataFrame functions.

A document is contaminated if one of its word windows matches a window of a benchmark item up to a few word
substitutions. A seed is a hash of the words at a mask's 1 positions, so a substitution at a 0 position does not
change it. Training and benchmark seeds are joined, and the windows around each hit are compared.

The masks are lossless in the sense of Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration" (2005):
wherever the substitutions occur, at least one mask placement avoids them all, so there are no false negatives.

A common phrase can produce a seed shared by thousands of items and much of the corpus, so hits are never joined
to every item with the same seed. Each distinct window around a hit is verified once, and only against benchmark
windows that also share a pigeonhole key (`comb`): a hash of evenly spaced words spanning the whole window.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from pricetide.functions.binding import with_columns_once
from pricetide.llm.corpus import or_empty, exclude_keys
from pricetide.operators.hot_keys import hot_keys, lookup_join
from pricetide.session import get_shuffle_partitions
from pricetide.sources.scratch import stage, stepwise

_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese"
).split()
# The kana prolonged sound and voicing marks are not assigned to a specific script.
_UNSPACED_SCRIPT_CLASSES = (
    "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS) + r"ーｰﾞﾟ"
)
# None of these scripts starts before the Thai block, so the first range lets most text skip the slow script lookup.
_UNSPACED = rf"[[^\x00-෿]&&[\p{{L}}\p{{N}}]&&[{_UNSPACED_SCRIPT_CLASSES}]]"
WORD = rf"[[\p{{L}}\p{{M}}\p{{N}}]&&[^{_UNSPACED}]]+|{_UNSPACED}\p{{M}}*"
# Broadcast up to this many benchmark seeds (48 bytes each) so the corpus can be scanned without a shuffle.
MAX_BROADCAST_SEEDS = 4_000_000
_CHUNK_WORDS = 512
# Shorter word sequences are likely to match by chance.
_MIN_DISTINCTIVE_WORDS = 8


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive words with at most `substitutions` mismatches.

    An item shorter than the window must match in full, with as many substitutions as the masks are guaranteed
    to tolerate at that length. `short_masks` apply only to these items: the defaults allow two substitutions
    for 10 or more words, and one for 8 or 9. Items with fewer than `shortest` words are ignored because they
    would match by chance. `shortest` can be as low as 1; items under 8 words must then match exactly.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111001011")
    shortest: int = _MIN_DISTINCTIVE_WORDS
    short_masks: tuple[str, ...] = ("101111", "1100111")

    def __post_init__(self):
        masks = (*self.masks, *self.short_masks)
        if not all(
            mask[:1] == mask[-1:] == "1" and set(mask) <= {"0", "1"} for mask in masks
        ):
            raise ValueError("a mask is made of ones and zeros, with a one at each end")
        if (
            self.tolerated(self.window) < self.substitutions
            or self.tolerated(self.shortest) < 0
        ):
            raise ValueError("these masks would miss overlaps of this kind")

    def masks_for(self, length: int) -> list[str]:
        """Return the masks for a window of `length` words, or one contiguous mask if an item is too short for any."""
        is_short = 0 < length < self.window
        masks = (
            (*self.masks, *self.short_masks)
            if is_short and length >= _MIN_DISTINCTIVE_WORDS
            else self.masks
        )
        usable_masks = [mask for mask in masks if len(mask) <= length]
        return ["1" * length] if is_short and not usable_masks else usable_masks

    def tolerated(self, length: int) -> int:
        """Return the maximum substitutions in `length` words that always leave a seed intact, or -1 if no mask fits."""
        seeds = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask in self.masks_for(length)
            for shift in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            if any(
                all(seed.intersection(mismatches) for seed in seeds)
                for mismatches in combinations(range(length), count)
            ):
                return count - 1
        return self.substitutions


def _with_words(df: DataFrame) -> DataFrame:
    """Replace `text` with `words`, an array of lowercase alphanumeric tokens.

    In scripts written without spaces, each character and its combining marks form one token.
    """
    words = regexp_extract_all(lower(or_empty("text")), lit(WORD), 0)
    return with_columns_once(df, words=words).drop("text")


def _with_seeds(df: DataFrame, masks: list[str]) -> DataFrame:
    """Explode `words` into one `seed` row per `mask` index and position `at` where that mask fits."""
    pos, hashes = col("at"), col("hashes")
    seeds = [
        when(
            pos + len(mask) <= size(hashes),
            xxhash64(lit(index), *(hashes[pos + k] for k in _set_bit_positions(mask))),
        )
        for index, mask in enumerate(masks)
    ]
    return (
        df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .select("*", explode(sequence(lit(0), size(hashes) - 1)).alias("at"))
        .select(*df.columns, "at", posexplode(array(*seeds)).alias("mask", "seed"))
        .filter(col("seed").isNotNull())
    )


def _split_into_chunks(df: DataFrame, rule: OverlapRule, stride: int) -> DataFrame:
    """Split `words` into chunks with an `offset` every `stride` words, overlapping so each window fits in one."""
    max_offset = greatest(size("words") - rule.window, lit(0))
    return (
        df.filter(size("words") >= min(rule.shortest, rule.window))
        .select("*", explode(sequence(lit(0), max_offset, lit(stride))).alias("offset"))
        .withColumn(
            "words", F.slice("words", col("offset") + 1, stride + rule.window - 1)
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct benchmark window's `words`, the `items` containing it, and their digest (`holders`)."""
    windows = _split_into_chunks(
        _with_words(benchmark.select("item_id", "text")), rule, 1
    )
    return (
        windows.groupBy("words")
        .agg(sort_array(collect_set(struct("item_id"))).alias("items"))
        .withColumn("holders", unhex(sha2(to_json("items"), 256)))
    )


def _required_masks(tests: DataFrame, rule: OverlapRule) -> list[str]:
    """Return the masks these windows require, so short-item masks are only applied to the corpus when needed."""
    lengths = [length for (length,) in tests.select(size("words")).distinct().collect()]
    return sorted(
        {mask for length in (rule.window, *lengths) for mask in rule.masks_for(length)}
    )


def _build_benchmark_seeds(
    tests: DataFrame, rule: OverlapRule, masks: list[str]
) -> DataFrame:
    """Return each distinct `seed` with bounds on its offset within a benchmark window and on that window's length."""
    lengths_by_mask = [
        [length for length in range(rule.window + 1) if mask in rule.masks_for(length)]
        for mask in masks
    ]
    return (
        _with_seeds(tests, masks)
        .filter(array_contains(lit(lengths_by_mask)[col("mask")], size("words")))
        .groupBy("seed")
        .agg(
            F.min("at").alias("least_shift"),
            F.max("at").alias("most_shift"),
            F.min(size("words")).alias("least_length"),
            F.max(size("words")).alias("most_length"),
        )
    )


def _find_seed_hits(
    texts: DataFrame,
    wanted: DataFrame,
    rule: OverlapRule,
    masks: list[str],
    broadcast_seeds: int,
) -> DataFrame:
    """Return the training seeds found in `wanted`, with their position `at` in the `words` chunk starting at `offset`."""
    chunks = _split_into_chunks(_with_words(texts), rule, _CHUNK_WORDS)
    if wanted.count() <= broadcast_seeds:
        return _with_seeds(chunks, masks).join(broadcast(wanted), "seed")
    chunks = stage(chunks.withColumn("chunk", monotonically_increasing_id()))
    return chunks.join(
        lookup_join(
            _with_seeds(chunks, masks).select("chunk", "at", "seed"), wanted, ["seed"]
        ),
        "chunk",
    )


def _find_candidate_passages(hits: DataFrame) -> DataFrame:
    """Return each distinct `passage` that a hit aligns with a benchmark window, with its word span per `key`."""
    start = col("at") - col("shift")
    length = col("length")
    return (
        hits.withColumn("shift", explode(sequence("least_shift", "most_shift")))
        .withColumn("length", explode(sequence("least_length", "most_length")))
        .filter((start >= 0) & (start + length <= size("words")))
        .groupBy(
            "key", concat_ws(" ", F.slice("words", start + 1, length)).alias("passage")
        )
        .agg(
            F.min(col("offset") + start).cast("long").alias("first_word"),
            F.max(col("offset") + start + length).cast("long").alias("end_word"),
        )
    )


def _with_pigeonhole_keys(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode `words` into one row per pigeonhole key (`comb`).

    The keys cover disjoint positions and outnumber the allowed substitutions, so at least one is unaffected.
    """
    stride = rule.substitutions + 1
    word_groups = (
        [get("words", pos) for pos in range(start, rule.window, stride)]
        for start in range(stride)
    )
    keys = [
        xxhash64(lit(index), size("words"), *words)
        for index, words in enumerate(word_groups)
    ]
    return windows.withColumn("comb", explode(F.slice(array(*keys), 1, size("words"))))


def _with_windows(
    passages: DataFrame, tests: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join each passage's `words` to every benchmark `window` that shares a pigeonhole key.

    To avoid skew, passages with a hot key are salted and the matching windows are replicated per salt. Variants
    of a widely quoted passage are then verified across all tasks instead of in one.
    """
    keyed_passages = _with_pigeonhole_keys(
        passages.withColumn("words", split("passage", " ")), rule
    )
    n_salts = when(
        col("comb").isin(hot_keys(keyed_passages, "comb")),
        get_shuffle_partitions(tests.sparkSession),
    ).otherwise(1)
    replicated_windows = _with_pigeonhole_keys(tests, rule).withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    salted_passages = keyed_passages.withColumn(
        "salt", pmod(xxhash64("passage"), n_salts).cast("int")
    )
    return salted_passages.join(
        replicated_windows.withColumnRenamed("words", "window"), ["comb", "salt"]
    )


def _find_verified_passages(
    docs: DataFrame,
    tests: DataFrame,
    rule: OverlapRule,
    key: Column | str,
    broadcast_seeds: int,
) -> DataFrame:
    """Return the candidate passages that overlap, with a `matches` array bounded by the benchmark size."""
    tests = tests.select("words", "holders")
    texts = docs.select(key, "text").toDF("key", "text")
    masks = _required_masks(tests, rule)
    candidates = stage(
        _find_candidate_passages(
            _find_seed_hits(
                texts,
                stage(_build_benchmark_seeds(tests, rule, masks)),
                rule,
                masks,
                broadcast_seeds,
            )
        )
    )
    mismatches = F.filter("window", lambda word, pos: word != get("words", pos))
    max_substitutions = lit(
        [rule.tolerated(length) for length in range(rule.window + 1)]
    )[size("window")]
    verified = (
        _with_windows(stage(candidates.select("passage").distinct()), tests, rule)
        .withColumn("substitutions", size(mismatches))
        .filter(
            (size("words") == size("window"))
            & (col("substitutions") <= max_substitutions)
        )
        .groupBy("passage")
        .agg(collect_set(struct("holders", "substitutions")).alias("matches"))
    )
    return lookup_join(candidates, stage(verified), ["passage"])


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    key: Column | str = "doc_id",
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per overlapping pair of document `key` and benchmark `item_id`.

    `first_word` and `end_word` (zero-based, end exclusive) span all of the pair's overlaps in the document, and
    `substitutions` is the minimum across them. Case and punctuation are ignored. A window shared by several
    items is verified once and reported for each. Null, empty and short texts produce no overlaps, nor does an
    empty benchmark. Rows with the same key, including null, are aggregated together. Other columns are not read.
    """
    overlap_aggs = [
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("substitutions").cast("long").alias("substitutions"),
    ]
    with stepwise(docs.sparkSession) as keep_result:
        tests = stage(_build_benchmark_windows(benchmark, rule))
        # Aggregate a shared passage's many windows into one row before exploding by item.
        overlaps = stage(
            _find_verified_passages(docs, tests, rule, key, broadcast_seeds)
            .select("key", "first_word", "end_word", inline("matches"))
            .groupBy("key", "holders")
            .agg(*overlap_aggs)
        )
        with_items = lookup_join(
            overlaps, tests.select("holders", "items").distinct(), ["holders"]
        )
        return keep_result(
            with_items.select("*", inline("items"))
            .groupBy("key", "item_id")
            .agg(*overlap_aggs)
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per `doc_id` with a `contaminated` flag, `n_items` and its earliest `find_overlaps` match."""
    overlap_cols = ["first_word", "item_id", "end_word", "substitutions"]
    overlap_summary = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.min(struct(*overlap_cols)).alias("first"))
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(overlap_summary, col("doc_id").eqNullSafe(col("key")), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "first.item_id",
            "first.first_word",
            "first.end_word",
            "first.substitutions",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item, matching by content rather than id. Columns are unchanged."""
    text_hash = unhex(sha2(or_empty("text"), 256))
    with stepwise(docs.sparkSession) as keep_result:
        tests = stage(_build_benchmark_windows(benchmark, rule))
        contaminated_keys = keep_result(
            _find_verified_passages(docs, tests, rule, text_hash, MAX_BROADCAST_SEEDS)
            .select("key")
            .distinct()
        )
    return exclude_keys(docs, text_hash, contaminated_keys)
