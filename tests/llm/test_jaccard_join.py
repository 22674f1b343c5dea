"""The Jaccard similarity join matches brute-force results without comparing all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import count_tree, jaccard_join
from pricetide.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similar_components,
    similar_pairs,
)
from pricetide.sources.local import create_local_dataframe
from tests.llm.texts import make_documents_df, apply_random_edits, generate_words
from tests.support import assert_rows_equal, collect_rows

TINY_TILES = JoinSettings(tile_documents=4, tile_shingles=500, crowd=5)


def make_shingles(text: str, width: int) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int, float]]:
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def generate_near_duplicate_corpus() -> list[str]:
    """Generate tight and loose clusters, a near-duplicate chain, templated pages and an exact-threshold pair."""
    rng = random.Random(5)
    tight_base, loose_base, template, chain_base, threshold_base = (
        generate_words(rng, count) for count in (150, 120, 100, 400, 104)
    )
    texts = [apply_random_edits(rng, tight_base, rng.randrange(3)) for _ in range(70)]
    texts += [
        apply_random_edits(rng, loose_base, rng.randrange(1, 6)) for _ in range(60)
    ]
    texts += [template + generate_words(rng, rng.randrange(5, 40)) for _ in range(60)]
    texts += [chain_base[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        threshold_base,
        threshold_base[:84],
        threshold_base[21:],
        *(generate_words(rng, rng.randrange(9), choices=2) for _ in range(40)),
    ]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "settings", [JoinSettings(), TINY_TILES, JoinSettings(shingle_words=2, percent=55)]
)
def test_connected_components_match_brute_force(spark, settings):
    texts = generate_near_duplicate_corpus()
    shingle_sets = [make_shingles(text, settings.shingle_words) for text in texts]
    component_ids = list(range(len(texts)))
    for left_id, right_id, _ in brute_force_similar_pairs(
        shingle_sets, settings.percent
    ):
        min_root, max_root = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [
            min_root if root == max_root else root for root in component_ids
        ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in enumerate(component_ids)
    ]
    assert (
        collect_rows(similar_components(make_documents_df(spark, texts), settings))
        == expected
    )


@pytest.mark.parametrize("settings", [JoinSettings(), TINY_TILES])
def test_pairs_of_distinct_shingle_sets_match_brute_force(spark, settings):
    texts = generate_near_duplicate_corpus()
    shingle_sets = [make_shingles(text, 5) for text in texts]
    representatives = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = similar_pairs(make_documents_df(spark, texts), settings)
    assert collect_rows(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert_rows_equal(
        collect_rows(pairs_df),
        [
            pair
            for pair in brute_force_similar_pairs(shingle_sets, 80)
            if {pair[0], pair[1]} <= set(representatives)
        ],
    )


def test_count_tree_returns_exactly_the_pairs_within_similarity_bound():
    rng = np.random.default_rng(6)
    points = rng.poisson(3, (12, count_tree.GROUPS)).repeat(25, axis=0) + rng.poisson(
        0.5, (300, count_tree.GROUPS)
    )
    sizes = points.sum(axis=1)
    blocks = rng.integers(2, size=300)
    labels = rng.integers(40, size=300)
    entries = count_tree.Entries(blocks, labels, sizes, sizes, points.astype(np.uint8))
    actual = [
        tuple(sorted(pair))
        for batch in count_tree.iter_candidate_pairs(entries, 80)
        for pair in zip(*batch)
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if blocks[a] == blocks[b] and labels[a] != labels[b]
        if 180 * np.minimum(points[a], points[b]).sum() >= 80 * (sizes[a] + sizes[b])
    ]
    assert sorted(actual) == expected and 100 < len(expected) < 2_000


def test_rebatching_never_splits_a_cell():
    batches = [
        pa.record_batch({"cell": pa.array(cells, "int64")})
        for cells in ([1, 1], [1], [], [2, 3], [3], [4])
    ]
    rebatched = jaccard_join._rebatch_by_cell(iter(batches))
    assert [table["cell"].to_pylist() for table in rebatched] == [
        [1, 1, 1, 2],
        [3, 3],
        [4],
    ]


def test_large_cluster_and_shared_template_need_few_verifications(spark, monkeypatch):
    rng = random.Random(7)
    candidate_counts = []
    original_verify = jaccard_join._verified
    cluster_base = generate_words(rng, 200)
    template = generate_words(rng, 100)
    texts = [apply_random_edits(rng, cluster_base, 2) for _ in range(1_500)] + [
        template + generate_words(rng, 20) for _ in range(1_500)
    ]

    def spy_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", spy_verify)
    components_df = similar_components(make_documents_df(spark, map(" ".join, texts)))
    assert [row[2] for row in collect_rows(components_df)] == [0] * 1_500 + list(
        range(1_500, 3_000)
    )
    assert sum(candidate_counts) < 3_000


def test_variants_just_below_threshold_are_never_paired(spark):
    rng = random.Random(8)
    original = generate_words(rng, 150)
    edit_positions = enumerate(
        {20 * step + rng.randrange(10) for step in range(1, 6)} for _ in range(600)
    )
    texts = [
        [
            f"{word}-{variant_id}" if i in positions else word
            for i, word in enumerate(original)
        ]
        for variant_id, positions in edit_positions
    ]
    shingle_sets, _ = jaccard_join._distinct_sets(
        make_documents_df(spark, map(" ".join, [original, *texts])), JoinSettings()
    )
    assert set(
        collect_rows(
            jaccard_join._block_entries(shingle_sets, JoinSettings()), "doc_id"
        )
    ) <= {(0,)}


def test_handles_short_blank_and_duplicate_rows(spark):
    rows = [
        (1, "Äb  C"),
        (2, "ÄB\tc"),
        (3, "äb c"),
        (4, None),
        (5, " "),
        (6, " "),
        (7, "a"),
        (7, "Äb c"),
    ]
    docs_df = create_local_dataframe(
        spark, [*rows, rows[0], (None, "Äb c")], "doc_id int, text string"
    )
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 3),
        (4, 0, 4),
        (5, 0, 5),
        (6, 0, 6),
        (7, 1, 1),
    ]
    assert collect_rows(similar_components(docs_df)) == expected
    assert [doc_id for doc_id, _ in collect_rows(drop_near_duplicates(docs_df))] == [
        1,
        1,
        3,
        4,
        5,
        6,
        None,
    ]
