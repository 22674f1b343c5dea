"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pricetide.sources.local import create_local_dataframe


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )


def generate_words(rng: random.Random, count: int, choices: int = 100_000) -> list[str]:
    """Sample `count` random words from a vocabulary of size `choices`."""
    return [f"w{rng.randrange(choices)}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with up to `n_edits` random substitutions, deletions or insertions."""
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return edited
