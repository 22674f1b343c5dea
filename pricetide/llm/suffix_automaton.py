"""Build a word-level suffix automaton for a reference shard and compute matching statistics against it.

The construction is from Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
It takes time and memory linear in the shard size, and matching takes time linear in the stream length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

# (document id, index of the passage's first word in that document)
Origin = tuple[int, int]


class Automaton(NamedTuple):
    """Per-state transitions (`moves`), suffix link, longest string length, and first end position in the shard.

    `origins` lists the shard's passages in order. `places` holds their start offsets, then the last one's end offset.
    """

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]
    origins: list[Origin]
    places: list[int]


def build_automaton(passages: Iterable[tuple[Origin, Sequence[bytes]]]) -> Automaton:
    """Build an automaton from passages already sorted by origin. Matches never cross passage boundaries."""
    shard, origins, offsets = [], [], [0]
    for origin, words in passages:
        shard += [*words, None]
        origins.append(origin)
        offsets.append(len(shard))

    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [-1]
    last = 0
    for position, word in enumerate(shard):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(position + 1)
        first_ends.append(position)
        while (
            state >= 0
            and (next_state := transitions[state].setdefault(word, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[next_state] == lengths[state] + 1:
            links[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(transitions[next_state].copy())
        links.append(links[next_state])
        lengths.append(lengths[state] + 1)
        first_ends.append(first_ends[next_state])
        links[next_state] = links[last] = clone
        while state >= 0 and transitions[state].get(word) == next_state:
            transitions[state][word] = clone
            state = links[state]
    return Automaton(transitions, links, lengths, first_ends, origins, offsets)


def repeated_spans(
    automaton: Automaton, origin: Origin, words: Sequence[bytes], window: int
) -> list[list[int]]:
    """Return a document's maximal [start, end) word spans covered by windows with an earlier occurrence in the shard.

    `words` is the document's passage at `origin`. The scan tracks the length of the match ending at each word,
    and the state for its last `window` words, which records their first occurrence.
    """
    transitions, links, lengths, first_ends, origins, offsets = automaton
    rank = bisect_left(origins, origin)
    in_shard = origins[rank : rank + 1] == [origin]
    spans: list[list[int]] = []
    state = match_length = 0
    for position, word in enumerate(words):
        while state and word not in transitions[state]:
            state = links[state]
            match_length = lengths[state]
        state = transitions[state].get(word, 0)
        match_length = match_length + 1 if state else 0
        if match_length < window:
            continue
        while lengths[links[state]] >= window:
            state = links[state]
        if first_ends[state] < offsets[rank] + position * in_shard:
            end = origin[1] + position + 1
            if spans and spans[-1][1] >= end - window:
                spans[-1][1] = end
            else:
                spans.append([end - window, end])
    return spans
