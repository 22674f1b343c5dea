"""An R-tree over count vectors, self-joined to find candidate pairs of similar sets.

A set's tokens are hashed into `GROUPS` buckets, and the bucket counts are its coordinates. The overlap of two
sets is at most the sum of their element-wise minima, and the upper corners of two bounding boxes bound that sum
for all points inside them. See Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree
Structure Indexes" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

GROUPS = 128
FAN_OUT = 4
_PAIR_BATCH_SIZE = 2048


def count_vector(tokens: np.ndarray) -> bytes:
    """Encode the count vector of a set of 64-bit hashes, using the smallest integer type that fits."""
    counts = np.bincount((tokens >> 32) % GROUPS, minlength=GROUPS)
    return counts.astype(np.min_scalar_type(counts.max()).newbyteorder("<")).tobytes()


def decode_count_vector(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, f"<u{len(encoded) // GROUPS}")


class Entries(NamedTuple):
    """Sets to be paired. A pair is eligible only if its sets have the same `block` and a different `label`.

    `size` is a set's token count, and `rest` is an additional upper bound on its overlap with any set in its block.
    """

    block: np.ndarray
    label: np.ndarray
    size: np.ndarray
    rest: np.ndarray
    point: np.ndarray


class _BoundingBoxes(NamedTuple):
    """One level of the tree: the bounds of the entries under each node."""

    low: Entries
    high: Entries

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self.low.size), FAN_OUT)
        children = np.minimum(
            starts + np.arange(FAN_OUT)[:, None], len(self.low.size) - 1
        )
        return _BoundingBoxes(
            Entries(*(values[children].min(axis=0) for values in self.low)),
            Entries(*(values[children].max(axis=0) for values in self.high)),
        )

    def may_match(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node pairs (`left <= right`) that may contain an eligible pair meeting the similarity threshold."""
        low, high = self
        min_overlap = -(
            -threshold_pct * (low.size[left] + low.size[right]) // (100 + threshold_pct)
        )
        is_candidate = (
            (high.block[left] >= low.block[right])
            & (
                np.minimum(low.label[left], low.label[right])
                < np.maximum(high.label[left], high.label[right])
            )
            & (np.minimum(high.rest[left], high.rest[right]) >= min_overlap)
        )
        left = left[is_candidate]
        right = right[is_candidate]
        passes_bound = (
            np.minimum(high.point[left], high.point[right]).sum(axis=1, dtype=np.int64)
            >= min_overlap[is_candidate]
        )
        return left[passes_bound], right[passes_bound]


def _packing_order(entries: Entries) -> np.ndarray:
    """Return a sort order that keeps bounding boxes tight: by block, approximate size, then above-mean buckets."""
    above_mean = entries.point[:, :64] > (entries.size // GROUPS)[:, None]
    signature = np.packbits(above_mean, axis=1).view(">u8").ravel()
    return np.lexsort((signature, np.floor(8 * np.log2(entries.size)), entries.block))


def iter_candidate_pairs(
    entries: Entries, threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices for all eligible pairs whose bounds allow a Jaccard similarity of `threshold_pct`."""
    order = _packing_order(entries)
    leaves = Entries(*(values[order] for values in entries))
    levels = [_BoundingBoxes(leaves, leaves)]
    while len(levels[-1].low.size) > FAN_OUT:
        levels.append(levels[-1].parents())
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)

    def descend(
        level: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = (left[:, None] * FAN_OUT + left_offsets).ravel()
        right = (right[:, None] * FAN_OUT + right_offsets).ravel()
        is_valid = (right < len(levels[level].low.size)) & (
            left <= right if level else left < right
        )
        left, right = levels[level].may_match(
            left[is_valid], right[is_valid], threshold_pct
        )
        if not level:
            yield order[left], order[right]
            return
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            yield from descend(
                level - 1,
                left[start : start + _PAIR_BATCH_SIZE],
                right[start : start + _PAIR_BATCH_SIZE],
            )

    root = np.zeros(1, np.int64)
    yield from descend(len(levels) - 1, root, root)
