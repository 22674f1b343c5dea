"""Count tokens per document and attribute them to its fields or sections.

Encoding each section separately gives counts that do not sum to the document's, because tokens can cross
section boundaries. Instead, each document is encoded once, every token is mapped to its character span, and
token spans are matched to section spans by binary search. A token that overlaps several sections is allocated
by one of the `ALLOCATION_RULES`, so section counts plus unallocated tokens always sum to the document total.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, lit, struct

from pricetide.llm.batches import with_computed_columns
from pricetide.llm.bpe import Vocabulary, is_continuation
from pricetide.llm.corpus import or_empty

ALLOCATION_RULES = {
    "largest": "wholly to the section that holds most of its characters; the earlier one on a tie",
    "first": "wholly to the first section that it touches",
    "last": "wholly to the last section that it touches",
    "shared": "to each section in proportion to the characters that it holds",
}

# A sentence ends at its terminal punctuation or the end of its line, and includes trailing whitespace.
SENTENCES = re.compile(r"(?=[\s\S])(?P<sentence>[^.!?\n]*[.!?]*\s*)")

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_outside long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: double, n_crossing: long>>"
)


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the named columns concatenated with `separator`, and each column's section of that text."""
    sections, start = [], lit(0)
    for field in fields:
        end = start + F.length(or_empty(field))
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *map(or_empty, fields)), array(*sections)


def _character_tables(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return, by token id, how many characters start in the token and how many have at least one byte in it."""
    chars_started, chars_spanned = np.zeros((2, max(ranks.values()) + 1), np.int64)
    ids = list(ranks.values())
    continuations = bytes(filter(is_continuation, range(256)))
    chars_started[ids] = [len(token.translate(None, continuations)) for token in ranks]
    chars_spanned[ids] = chars_started[ids] + [
        is_continuation(token[0]) for token in ranks
    ]
    return chars_started, chars_spanned


def _normalize_sections(
    sections: list[dict | None] | None, length: int
) -> list[tuple[str, int, int]]:
    """Sort the sections, clip them to the text, and trim any overlap with earlier sections."""
    valid_sections = [
        section
        for section in sections or []
        if section and None not in (section["start"], section["end"])
    ]
    normalized, last_end = [], 0
    for section in sorted(
        valid_sections, key=lambda section: (section["start"], section["end"])
    ):
        start = min(max(section["start"], last_end), length)
        last_end = min(max(section["end"], start), length)
        normalized.append((section["name"], start, last_end))
    return normalized


def _allocate_tokens(
    tokens: np.ndarray, sections: np.ndarray, rule: str
) -> tuple[list[float], list[int], int]:
    """Return per-section token counts and crossing-token counts, and the number of tokens outside all sections.

    `tokens` and `sections` are sorted 2 x N arrays with starts in row 0 and ends in row 1. Sections must not overlap.
    """
    first_token = np.searchsorted(tokens[1], sections[0], "right")
    tokens_per_section = np.where(
        sections[0] < sections[1],
        np.searchsorted(tokens[0], sections[1], "left") - first_token,
        0,
    )
    section = np.repeat(np.arange(len(tokens_per_section)), tokens_per_section)
    token = np.arange(len(section)) + np.repeat(
        first_token - (np.cumsum(tokens_per_section) - tokens_per_section),
        tokens_per_section,
    )
    sections_per_token = np.bincount(token, minlength=tokens.shape[1])

    is_crossing = sections_per_token[token] > 1
    section = section[is_crossing]
    token = token[is_crossing]
    overlap = np.minimum(tokens[1, token], sections[1, section]) - np.maximum(
        tokens[0, token], sections[0, section]
    )
    if rule == "shared":
        share = overlap / np.bincount(token, overlap)[token]
    else:
        priority = {"largest": -overlap, "first": section, "last": -section}[rule]
        priority_order = np.lexsort((section, priority, token))
        share = np.zeros(len(token))
        share[priority_order] = np.diff(token[priority_order], prepend=-1) != 0
    n_crossing = np.bincount(section, minlength=len(tokens_per_section))
    counts = (
        tokens_per_section
        - n_crossing
        + np.bincount(section, share, len(tokens_per_section))
    )
    return counts.tolist(), n_crossing.tolist(), int((sections_per_token == 0).sum())


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: Column | str = "text",
    sections: Column | re.Pattern = SENTENCES,
    rule: str = "largest",
) -> DataFrame:
    """Add `n_tokens`, `n_outside` (tokens that overlap no section) and the `sections` with their counts.

    `sections` is either an array of (name, start, end) in code points with an exclusive end, as returned by
    `concat_fields`, or a regex where each match is a section named after its last matched named group. Each
    section gets `n_tokens` and `n_crossing`, the number of tokens it shares with an adjacent section.

    All rows are preserved and there is no shuffle. Null text is treated as empty. Sections missing a bound are
    ignored, empty sections have no tokens, and overlaps go to the earlier section. Existing columns with the
    same names as the output columns are replaced.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    pattern = sections if isinstance(sections, re.Pattern) else None
    extra_inputs = {} if pattern else {"sections": sections.cast(_SECTIONS_SCHEMA)}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
        codec = vocabulary.codec()
        chars_started, chars_spanned = _character_tables(vocabulary.ranks.value)

        def count_row_tokens(row: dict) -> tuple:
            if pattern:
                row_sections = [
                    (match.lastgroup, *match.span())
                    for match in pattern.finditer(row["text"])
                ]
            else:
                row_sections = _normalize_sections(row["sections"], len(row["text"]))
            names, starts, ends = zip(*row_sections) if row_sections else ((), (), ())
            ids = np.array(codec.encode(row["text"]), np.int64)
            token_ends = np.cumsum(chars_started[ids])
            tokens = np.stack([token_ends - chars_spanned[ids], token_ends])
            counts, n_crossing, n_outside = _allocate_tokens(
                tokens, np.array([starts, ends], np.int64), rule
            )
            return (
                len(ids),
                n_outside,
                list(zip(names, starts, ends, counts, n_crossing)),
            )

        for batch in batches:
            yield map(count_row_tokens, batch.to_pylist())

    return with_computed_columns(
        docs, process_batches, _COUNTS_SCHEMA, text=or_empty(text), **extra_inputs
    )
