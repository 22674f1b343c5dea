"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: the empty list is the identity, and `join` combines the encodings of two texts into the
encoding of their concatenation. A text is recursively split in half, the leaves are encoded directly, and
adjacent results are joined back up the tree. A join re-encodes only a window of tokens around the boundary.

Why a window is enough: a token list is the encoding of its text if and only if no token crosses a split pattern
boundary and every adjacent pair within a pre-token re-encodes on its own to the same two tokens (see Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). Each split depends only on the four characters before it
and the two after it, so both conditions are local. If re-encoding leaves the window's outermost `MARGIN` tokens
unchanged, every position in the spliced list takes its context from a valid encoding, so the whole list is
valid.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.llm.batches import with_computed_columns
from pricetide.llm.corpus import or_empty

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern that the byte-level rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_SIZE = 1024
# This many tokens span at least eight characters, even if each token is one byte of a four-byte character.
MARGIN = 32
# Token IDs are stored contiguously in this dtype so that training data loaders can memory-map them.
TOKEN_ID = np.dtype("<u4")


def is_continuation(byte: int) -> bool:
    """Return whether `byte` is a UTF-8 continuation byte."""
    return byte & 0xC0 == 0x80


class TreeCodec:
    """Encodes and decodes texts of any length, in leaves of at most `leaf_size` characters or tokens."""

    def __init__(self, ranks: dict[bytes, int], leaf_size: int = LEAF_SIZE):
        self._leaves = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._inside_character = {
            rank for token, rank in ranks.items() if is_continuation(token[0])
        }
        self._leaf_size = leaf_size

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf_size:
            return self._leaves.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Merge the encodings of two texts into the encoding of their concatenation."""
        lookbehind = lookahead = MARGIN + 8
        while True:
            start = max(len(left) - lookbehind, 0)
            end = min(lookahead, len(right))
            while start > 0 and left[start] in self._inside_character:
                start -= 1
            while end < len(right) and right[end] in self._inside_character:
                end += 1
            window = self._leaves.encode_ordinary(
                self._leaves.decode(left[start:] + right[:end], "strict")
            )
            left_unchanged = (
                start == 0 or window[:MARGIN] == left[start : start + MARGIN]
            )
            right_unchanged = (
                end == len(right) or window[-MARGIN:] == right[end - MARGIN : end]
            )
            if left_unchanged and right_unchanged:
                return left[:start] + window + right[end:]
            lookbehind *= 1 if left_unchanged else 2
            lookahead *= 1 if right_unchanged else 2

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token IDs to bytes. Raises `KeyError` for an ID that is not in the vocabulary."""
        if len(ids) <= self._leaf_size:
            return self._leaves.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@dataclass(frozen=True)
class Vocabulary:
    """A published tokenizer's BPE ranks, broadcast once to each executor. Their size is that of the rank file."""

    ranks: Broadcast
    leaf_size: int = LEAF_SIZE

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, leaf_size: int = LEAF_SIZE
    ) -> Vocabulary:
        """Load and broadcast a rank file. Defaults to the multilingual file in `TOKENIZER_DIR`."""
        if leaf_size < 1:
            raise ValueError("leaf_size must be at least 1")
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls(spark.sparkContext.broadcast(ranks), leaf_size)

    def codec(self) -> TreeCodec:
        return TreeCodec(self.ranks.value, self.leaf_size)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids`, packed as little-endian unsigned 32-bit integers, and `n_tokens`. Does not shuffle.

    All rows are kept, including duplicates. Null or empty text yields no tokens, special token strings are
    encoded as ordinary text, and existing columns with these names are replaced.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        codec = vocabulary.codec()
        for batch in batches:
            encodings = map(codec.encode, batch["text"].to_pylist())
            yield [(np.array(ids, TOKEN_ID).tobytes(), len(ids)) for ids in encodings]

    return with_computed_columns(
        docs, encode_batches, "token_ids binary, n_tokens long", text=or_empty(text_col)
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token IDs into a binary `decoded` column; cast it to a string to get the text.

    The result is null if the input is null, is truncated mid-ID, or contains an out-of-vocabulary ID.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        codec = vocabulary.codec()

        def try_decode(packed: bytes | None) -> bytes | None:
            if packed is None or len(packed) % TOKEN_ID.itemsize:
                return None
            try:
                return codec.decode(np.frombuffer(packed, TOKEN_ID).tolist())
            except KeyError:
                return None

        for batch in batches:
            yield [(try_decode(packed),) for packed in batch["packed"].to_pylist()]

    return with_computed_columns(
        encoded, decode_batches, "decoded binary", packed=col(token_ids_col)
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    def round_trip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        codec = vocabulary.codec()
        for batch in batches:
            encodings = map(codec.encode, batch["text"].to_pylist())
            yield [
                (np.array(ids, TOKEN_ID).tobytes(), len(ids), codec.decode(ids))
                for ids in encodings
            ]

    return with_computed_columns(
        docs,
        round_trip_batches,
        "token_ids binary, n_tokens long, decoded binary",
        text=or_empty(text_col),
    )
