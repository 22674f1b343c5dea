"""Detect credentials in text so they can be excluded from training data, and estimate how hard each is to guess.

Three high-confidence patterns are always reported. Context patterns only suggest a credential: after "the password
is", in a URL, or after a command-line flag. Their values are reported only if the guess cost is high, which separates
real secrets from placeholders and ordinary prose. The estimator's dictionary is built from corpus-wide word counts
in Spark, so that common words have a low guess cost in every language in the corpus. Candidate values are excluded
from those counts; otherwise a leaked password would become a low-cost dictionary word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    xxhash64,
)

from pricetide.functions.binding import with_columns_once
from pricetide.llm.batches import with_computed_columns
from pricetide.llm.corpus import or_empty
from pricetide.llm.guess_cost import MAX_WORD_LENGTH, GuessCostEstimator
from pricetide.operators.membership import probably_among, surely_not_among
from pricetide.sources.scratch import stage, stepwise

DICTIONARY_WORDS = 30_000
# About a hundred million guesses.
MIN_GUESS_BITS = 27.0


class SecretPattern(NamedTuple):
    """A regex whose `value` group must capture at least `shortest` characters."""

    kind: str
    shortest: int
    pattern: str


HIGH_CONFIDENCE_PATTERNS = (
    SecretPattern(
        "assign",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[\w+/.=-]+)""",
    ),
    SecretPattern("access", 20, r"(?P<value>AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", 24, r"(?P<value>[0-9a-f]{24,})"),
)

_CREDENTIAL_NAME = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key)"
_BARE_VALUE = r"""(?P<value>[^\s"'`<>(){}\[\],;]+)"""
CONTEXT_PATTERNS = (
    SecretPattern(
        "quoted",
        6,
        rf"""{_CREDENTIAL_NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*["'](?P<value>[^"'\n]+)["']""",
    ),
    SecretPattern(
        "stated",
        6,
        rf"""{_CREDENTIAL_NAME}(?:["']?[ \t]*(?:=>|:=|[:=])| is:? )[ \t]*["']?{_BARE_VALUE}""",
    ),
    SecretPattern("flag", 6, rf"--{_CREDENTIAL_NAME} +{_BARE_VALUE}"),
    SecretPattern(
        "header", 12, r"(?i:authorization: *basic|bearer) +(?P<value>[\w+/.~=-]+)"
    ),
    SecretPattern("url", 6, r"://[^\s:/@]*:(?P<value>[^\s/@]+)@"),
)

_SECRET_PATTERNS = (*HIGH_CONFIDENCE_PATTERNS, *CONTEXT_PATTERNS)
_KIND_ORDER = [pattern.kind for pattern in _SECRET_PATTERNS]
_PREFILTER_REGEX = "|".join(
    pattern.pattern.replace("?P<value>", "?:") for pattern in _SECRET_PATTERNS
)
_LETTERS = re.compile(r"[^\W\d_]+")
# Matches variable references and placeholders, which refer to a secret without containing it.
_VARIABLE = re.compile(
    r"\$[A-Z_]+|\$?\{.*\}|<.*>|%\w+%|(?:os|process|self|config|settings)\.[\w.]+"
)
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, value_start: long, value_end: long, "
    "guess_bits: double, made_of: string>>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    value_end: int
    guess_bits: float
    made_of: str


def _iter_matches(text: str, pattern: SecretPattern) -> Iterator[re.Match]:
    return (
        match
        for match in re.finditer(pattern.pattern, text, re.ASCII)
        if len(match["value"]) >= pattern.shortest
    )


def _prefilter_texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    """Yield each text in the batch, or None if no pattern can match it."""
    candidate_mask = pc.match_substring_regex(
        batch["text"], _PREFILTER_REGEX
    ).to_pylist()
    return (
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(batch["text"], candidate_mask)
    )


def _distinct_texts(docs: DataFrame, text: str) -> DataFrame:
    """Deduplicate `text`, shuffling only the texts that pass a Bloom filter of the duplicate hashes."""
    hashed = with_columns_once(
        docs.select(or_empty(text).alias("text")), hash=xxhash64("text")
    )
    duplicate_hashes = stage(hashed.groupBy("hash").count().filter("count > 1"))
    deduplicated = probably_among(hashed, duplicate_hashes, "hash").distinct()
    return (
        surely_not_among(hashed, duplicate_hashes, "hash")
        .unionByName(deduplicated)
        .select("text")
    )


def _split_prose_and_values(text: str) -> tuple[str, str]:
    """Return (prose words, distinct words in candidate values). Every occurrence of a value word is removed from prose."""
    values = (
        match["value"]
        for pattern in _SECRET_PATTERNS
        for match in _iter_matches(text, pattern)
    )
    value_words = {word for value in values for word in _LETTERS.findall(value.lower())}
    return " ".join(
        word for word in _LETTERS.findall(text.lower()) if word not in value_words
    ), " ".join(value_words)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Return each `word`, its `count` in prose, and the number of texts with it in a candidate value (`in_values`)."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            yield [
                _split_prose_and_values(candidate) if candidate else (None, None)
                for candidate in _prefilter_texts(batch)
            ]

    split_df = with_computed_columns(
        texts, split_texts, "prose string, values string", text=col("text")
    )
    parts = create_map(lit(False), coalesce("prose", "text"), lit(True), col("values"))
    return (
        split_df.select(explode(parts).alias("is_value", "text"))
        .select(
            "is_value",
            explode(regexp_extract_all(lower("text"), lit(r"\p{L}{3,}"), 0)).alias(
                "word"
            ),
        )
        .filter(length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(
            count_if(~col("is_value")).alias("count"),
            count_if("is_value").alias("in_values"),
        )
    )


def common_words(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS, text: str = "text"
) -> list[str]:
    """Return the top `max_words` lowercase prose words across the distinct texts, by descending frequency.

    A text with a word in a candidate credential adds to that word's credential count, never its prose count. Words whose
    credential count is higher are excluded, so a few near-duplicates missing the context cannot make a password common.

    A histogram of the counts prunes rare words first, so that not every task has to send its own top-k list.
    """
    with stepwise(docs.sparkSession):
        counts = stage(
            _word_counts(_distinct_texts(docs, text))
            .filter("count >= in_values")
            .drop("in_values")
        )
        log2_bucket = floor(log2("count"))
        histogram = dict(
            sorted(counts.groupBy(log2_bucket).count().collect(), reverse=True)
        )
        cutoffs = (
            bucket
            for bucket, cumulative in zip(histogram, accumulate(histogram.values()))
            if cumulative >= max_words
        )
        candidates = counts.filter(log2_bucket >= next(cutoffs, 0))
        return [
            row.word
            for row in candidates.orderBy(desc("count"), "word")
            .limit(max_words)
            .collect()
        ]


def _scan_text(
    text: str, estimator: GuessCostEstimator, min_guess_bits: float
) -> list[Finding]:
    def score_match(pattern: SecretPattern, match: re.Match) -> Finding:
        bits, segments = estimator.cheapest(match["value"])
        composition = "+".join(
            kind for kind, _ in groupby(segment.kind for segment in segments)
        )
        return Finding(
            pattern.kind, *match.span(), *match.span("value"), bits, composition
        )

    findings = [
        score_match(pattern, match)
        for pattern in HIGH_CONFIDENCE_PATTERNS
        for match in _iter_matches(text, pattern)
    ]
    reported_end_by_start = dict(
        sorted((finding.value_start, finding.value_end) for finding in findings)
    )
    for pattern in CONTEXT_PATTERNS:
        for match in _iter_matches(text, pattern):
            start, end = match.span("value")
            if reported_end_by_start.get(start, 0) < end and not _VARIABLE.fullmatch(
                match["value"]
            ):
                finding = score_match(pattern, match)
                if finding.guess_bits >= min_guess_bits:
                    findings.append(finding)
                    reported_end_by_start[start] = end
    return sorted(
        findings, key=lambda finding: (finding.start, _KIND_ORDER.index(finding.kind))
    )


def scan_secrets(
    docs: DataFrame,
    words: Sequence[str] | None = None,
    min_guess_bits: float = MIN_GUESS_BITS,
    text: str = "text",
) -> DataFrame:
    """Add a `secrets` column with each text's findings, sorted by start offset and then by pattern order.

    A finding has its `kind`, the `start` and `end` of the full match, the `value_start` and `value_end` of the
    credential itself (code point offsets, end-exclusive), its `guess_bits` and its segment kinds (`made_of`).
    Matches of each kind are leftmost and non-overlapping, and regex character classes are ASCII. `words` is the
    guess cost estimator's dictionary and defaults to the `common_words` of these texts.

    Rows are not dropped or repartitioned. Texts are shuffled only to build the default dictionary, and only if they
    may be duplicates. Null or empty text has no findings. An existing `secrets` column is overwritten.
    """
    dictionary = docs.sparkSession.sparkContext.broadcast(
        common_words(docs, text=text) if words is None else words
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        estimator = GuessCostEstimator(dictionary.value)
        for batch in batches:
            yield [
                (_scan_text(candidate, estimator, min_guess_bits) if candidate else [],)
                for candidate in _prefilter_texts(batch)
            ]

    return with_computed_columns(
        docs, scan_batches, _FINDINGS_SCHEMA, text=or_empty(text)
    )
