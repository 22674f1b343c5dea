"""Estimate how many guesses an attacker who knows common password patterns would need to find a value.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). A value is segmented into words,
dates, repeats, keyboard walks and brute-force spans. Each segment costs the base-2 logarithm of its guess
count, and dynamic programming finds the minimum-cost segmentation in time linear in the value's length.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import comb, inf, log2
from operator import attrgetter
from typing import NamedTuple

# Passwords and placeholders that are tried first, ordered from most to least common.
COMMON_PASSWORDS = """
    password 123456 admin qwerty secret changeme letmein welcome test root default example token key api pass user
    your my the here none null true false undefined string value placeholder redacted dummy sample todo insert
    replace me login guest master access iloveyou monkey dragon football baseball sunshine princess shadow superman
    batman trustno1 hello love hunter summer winter spring autumn
""".split()
# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
# Common leetspeak substitutions and word separators.
LEET_SUBSTITUTIONS = str.maketrans("@4310$57!", "aaeiossti")
SEPARATORS = ("_", "-", ".", " ")

MAX_WORD_LENGTH = 24
MAX_WALK_LENGTH = 24
# Per-segment cost of choosing among the five match kinds.
MATCH_PENALTY_BITS = log2(5)

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_SHIFTED = set("".join(SHIFTED_KEYBOARD))
_NEIGHBOURS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

_DAY = r"(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)[0-9]{2}"
# Date formats and the size of each format's search space.
_DATE_PATTERNS = [
    (re.compile(rf"(?=(?P<date>{pattern}))"), count)
    for pattern, count in (
        (_YEAR, 200),
        (rf"{_YEAR}(?P<mark>[-/._]?){_MONTH}(?P=mark){_DAY}", 200 * 366 * 5),
        (rf"{_DAY}(?P<mark>[-/._]?){_MONTH}(?P=mark){_YEAR}", 200 * 366 * 5),
        (rf"{_MONTH}(?P<mark>[-/._]?){_DAY}(?P=mark){_YEAR}", 200 * 366 * 5),
        (rf"(?:{_DAY}{_MONTH}|{_MONTH}{_DAY})[0-9]{{2}}", 100 * 366 * 2),
    )
]
_REPEAT = re.compile(rf"(.{{1,{MAX_WORD_LENGTH}}}?)\1++", re.DOTALL)
# Character classes and their sizes. Brute force must try every class that a value uses.
_CHARACTER_CLASSES = [
    (re.compile(pattern), size)
    for pattern, size in (
        ("[0-9]", 10),
        ("[a-f]", 6),
        ("[g-z]", 20),
        ("[A-F]", 6),
        ("[G-Z]", 20),
        ("[^0-9a-zA-Z]", 33),
    )
]


class PatternMatch(NamedTuple):
    start: int
    end: int
    kind: str
    bits: float


def _variation_bits(n_changed: int, length: int) -> float:
    """Return the cost in bits of guessing which characters in a segment are uppercased, shifted or substituted."""
    return 1 + log2(comb(length, n_changed)) if n_changed else 0.0


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost in bits per character, based on the character classes in `value`."""
    return log2(
        max(
            sum(size for pattern, size in _CHARACTER_CLASSES if pattern.search(value)),
            10,
        )
    )


def _step_direction(char: str, next_char: str) -> tuple[int, int] | int | None:
    """Return the code point or keyboard direction between two characters, or None if they are not adjacent."""
    if abs(ord(next_char) - ord(char)) == 1:
        return ord(next_char) - ord(char)
    if char in _KEY_POSITIONS and next_char in _KEY_POSITIONS:
        delta = (
            _KEY_POSITIONS[next_char][0] - _KEY_POSITIONS[char][0],
            _KEY_POSITIONS[next_char][1] - _KEY_POSITIONS[char][1],
        )
        return delta if delta in _NEIGHBOURS else None
    return None


def _walk_bits(length: int, n_turns: int, n_shifted: int) -> float:
    n_paths = (
        len(_SHIFTED)
        * length
        * comb(length - 2, n_turns - 1)
        * len(_NEIGHBOURS) ** n_turns
    )
    return log2(n_paths) + _variation_bits(n_shifted, length)


def _find_walks(value: str) -> Iterator[PatternMatch]:
    step_by_pair = {pair: _step_direction(*pair) for pair in set(pairwise(value))}
    steps = [step_by_pair[pair] for pair in pairwise(value)]
    for start in range(len(steps)):
        n_turns = 0
        n_shifted = int(value[start] in _SHIFTED)
        for pos in range(start, min(start + MAX_WALK_LENGTH - 1, len(steps))):
            if steps[pos] is None:
                break
            n_turns += pos == start or steps[pos] != steps[pos - 1]
            n_shifted += value[pos + 1] in _SHIFTED
            length = pos + 2 - start
            if length >= 3:
                yield PatternMatch(
                    start, pos + 2, "walk", _walk_bits(length, n_turns, n_shifted)
                )


def _merge_by_start(*sources: Iterator[PatternMatch]) -> Iterator[PatternMatch]:
    return heapq.merge(*sources, key=attrgetter("start"))


def _find_dates(value: str) -> Iterator[PatternMatch]:
    def find_matches(pattern: re.Pattern, count: int) -> Iterator[PatternMatch]:
        return (
            PatternMatch(*match.span("date"), "date", log2(count))
            for match in pattern.finditer(value)
        )

    return _merge_by_start(
        *(find_matches(pattern, count) for pattern, count in _DATE_PATTERNS)
    )


class GuessCostEstimator:
    """Estimates guess cost using a ranked dictionary: common passwords, then `words` (lowercase, most likely first)."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = dict.fromkeys(
            word for word in (*COMMON_PASSWORDS, *words) if len(word) <= MAX_WORD_LENGTH
        )
        self._bits = {word: log2(rank) for rank, word in enumerate(ranked_words, 1)}
        self._beginnings = {
            word[:end] for word in ranked_words for end in range(1, len(word) + 1)
        }

    def _words(self, value: str, normalized: str) -> Iterator[PatternMatch]:
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value)
                and (word := normalized[start:end]) in self._beginnings
            ):
                if word in self._bits:
                    n_changed = sum(
                        raw_char != word_char
                        for raw_char, word_char in zip(value[start:end], word)
                    )
                    bits = self._bits[word] + _variation_bits(n_changed, len(word))
                    yield PatternMatch(start, end, "word", bits)
                    if value.startswith(SEPARATORS, end):
                        yield PatternMatch(
                            start, end + 1, "word", bits + log2(len(SEPARATORS))
                        )
                end += 1

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        for match in _REPEAT.finditer(value):
            unit_bits, _ = self.cheapest(match[1])
            yield PatternMatch(
                *match.span(),
                "repeat",
                unit_bits + log2(len(match[0]) // len(match[1])),
            )

    def patterns(self, value: str) -> Iterator[PatternMatch]:
        """Return all word, date, repeat and walk matches, ordered by start position. Matches may overlap."""
        lowered = "".join(char.lower()[0] for char in value)
        word_matches = [
            self._words(value, normalized)
            for normalized in dict.fromkeys(
                (lowered, lowered.translate(LEET_SUBSTITUTIONS))
            )
        ]
        return _merge_by_start(
            *word_matches, _find_dates(value), self._repeats(value), _find_walks(value)
        )

    def cheapest(self, value: str) -> tuple[float, list[PatternMatch]]:
        """Return the minimum cost of `value` in bits and the corresponding segments, in order.

        Matches are streamed rather than stored, since dozens may start at each character.
        """
        # Best segmentation so far for each end position: its cost, and the start and kind of its last segment.
        costs = array("d", [0.0]) + array("d", [inf]) * len(value)
        starts = array("q", [0]) * len(costs)
        kinds = [""] * len(costs)

        def update_best(start: int, end: int, kind: str, bits: float) -> None:
            if (cost := costs[start] + bits + MATCH_PENALTY_BITS) < costs[end]:
                costs[end], starts[end], kinds[end] = cost, start, kind

        matches = self.patterns(value)
        bits_per_char = brute_force_bits(value)
        match = next(matches, None)
        # The optimal start of a brute-force span does not depend on where it ends.
        span_start, span_offset = 0, inf
        for pos in range(len(value)):
            while match and match.start == pos:
                update_best(*match)
                match = next(matches, None)
            if costs[pos] - pos * bits_per_char < span_offset:
                span_start = pos
                span_offset = costs[pos] - pos * bits_per_char
            update_best(
                span_start,
                pos + 1,
                "brute_force",
                (pos + 1 - span_start) * bits_per_char,
            )

        segments, end = [], len(value)
        while end:
            segments.append(
                PatternMatch(
                    starts[end],
                    end,
                    kinds[end],
                    costs[end] - costs[starts[end]] - MATCH_PENALTY_BITS,
                )
            )
            end = starts[end]
        return costs[-1], segments[::-1]
