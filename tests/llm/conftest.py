"""Tokenizer fixtures shared across test modules."""

from __future__ import annotations

import pytest
import tiktoken

from pricetide.llm.bpe import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def whole_text_encoder(vocabulary) -> tiktoken.Encoding:
    """Return a reference encoder that tokenizes the entire text at once, without building a tree."""
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks.value,
        special_tokens={},
    )
