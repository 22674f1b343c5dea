"""Seed-based matching finds the same benchmark overlaps as a brute-force sliding-window comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import col, lit

from pricetide.llm import decontamination
from pricetide.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from pricetide.sources.local import create_local_dataframe
from tests.llm.texts import make_documents_df, generate_words
from tests.support import collect_rows


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).toDF("item_id", "text")


def replace_words(words: list[str], positions) -> list[str]:
    return ["other" if i in positions else word for i, word in enumerate(words)]


@pytest.mark.parametrize("broadcast_seeds", [1_000_000, 0])
def test_overlaps_match_brute_force(spark, broadcast_seeds):
    rng = random.Random(9)
    items = [generate_words(rng, rng.randrange(13, 40)) for _ in range(8)]
    texts = []
    for _ in range(150):
        excerpt = rng.choice(items)[rng.randrange(5) :][: rng.randrange(10, 30)]
        positions = rng.sample(range(len(excerpt)), rng.randrange(6))
        prefix = generate_words(rng, rng.choice([0, 3, rng.randrange(490, 520)]))
        texts.append(prefix + replace_words(excerpt, positions) + ["end"] * 5)
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            mismatches = (
                sliding_window_view(text, 13)[:, None] != sliding_window_view(item, 13)
            ).sum(axis=2)
            starts = np.flatnonzero(mismatches.min(axis=1) <= 2)
            if len(starts):
                expected.append(
                    (doc_id, item_id, starts[0], starts[-1] + 13, mismatches.min())
                )
    docs_df = make_documents_df(spark, map(" ".join, texts))
    benchmark_df = make_benchmark_df(spark, map(" ".join, items))
    assert (
        collect_rows(
            find_overlaps(docs_df, benchmark_df, broadcast_seeds=broadcast_seeds)
        )
        == expected
    )
    assert 40 < len(expected) < 140


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = generate_words(random.Random(10), 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = make_documents_df(
        spark, (" ".join(replace_words(item, positions)) for positions in substitutions)
    )
    flagged = collect_rows(
        flag_contaminated(docs_df, make_benchmark_df(spark, [" ".join(item)])),
        "doc_id",
        "contaminated",
    )
    assert flagged == [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="miss overlaps"):
        OverlapRule(masks=("11111111",))


def test_handles_short_null_and_duplicate_inputs(spark):
    question = "Où est le plus grand lac du monde?"
    benchmark_df = make_benchmark_df(
        spark, [None, "", "Yes or no?", question, question.upper()]
    )
    rows = [
        (1, "— où est LE plus\ngrand lac, du monde"),
        (1, "Yes or no?"),
        (None, question),
        (None, None),
        (2, ""),
    ]
    docs_df = create_local_dataframe(spark, rows, "doc_id long, text string")
    flagged = collect_rows(
        flag_contaminated(docs_df, benchmark_df),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    )
    assert flagged == [(1, True, 2, 3), (2, False, 0, None), (None, True, 2, 3)]
    assert collect_rows(drop_contaminated(docs_df, benchmark_df)) == [
        (1, "Yes or no?"),
        (2, ""),
        (None, None),
    ]
    assert collect_rows(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_rows(docs_df)


def test_shared_passage_matches_every_item_containing_it(spark):
    rng = random.Random(17)
    context = generate_words(rng, 20)
    items = [context + generate_words(rng, 6) for _ in range(3)]
    docs_df = make_documents_df(
        spark, map(" ".join, [replace_words(context, [10]), items[2]])
    )
    assert collect_rows(
        find_overlaps(docs_df, make_benchmark_df(spark, map(" ".join, items)))
    ) == [
        *((0, item_id, 0, 20, 1) for item_id in range(3)),
        *((1, item_id, 0, 22, 0) for item_id in range(2)),
        (1, 2, 0, 26, 0),
    ]


def test_scripts_without_spaces_match_character_by_character(spark):
    # The questions are synthetic, as is the copy with two substituted characters.
    items = [
        "世界上面积最大的淡水湖位于哪个国家",
        "コーヒーを一番多く作る国はどこですか",
        "ทะเลสาบที่ใหญ่ที่สุดอยู่ที่ไหน",
    ]
    texts = [
        f"请问Q1{items[0]}呢",
        items[1],
        items[2],
        "世界上面积最小的咸水湖位于哪个国家",
        "世界上有很多人每天早上都喜欢喝一杯茶",
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_rows(overlaps_df) == [
        (0, 0, 3, 20, 0),
        (1, 1, 0, 18, 0),
        (2, 2, 0, 20, 0),
        (3, 0, 0, 17, 2),
    ]


def test_short_items_tolerate_substitutions_at_any_position(spark):
    rng = random.Random(18)
    tolerance_by_length = {8: 1, 9: 1, 10: 2, 11: 2, 12: 2}
    items = [generate_words(rng, length) for length in tolerance_by_length]
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        for positions in (
            positions
            for count in range(4)
            for positions in combinations(range(len(item)), count)
        ):
            if len(positions) <= tolerance_by_length[len(item)]:
                expected.append((len(texts), item_id, 0, len(item), len(positions)))
            texts.append(replace_words(item, positions))
    overlaps_df = find_overlaps(
        make_documents_df(spark, map(" ".join, texts)),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    assert collect_rows(overlaps_df) == expected


def test_very_short_items_require_exact_match_when_min_length_is_lowered(spark):
    rng = random.Random(19)
    items = [generate_words(rng, length) for length in range(1, 8)]
    edited_items = [
        replace_words(item, [position])
        for item in items
        for position in range(len(item))
    ]
    docs_df = make_documents_df(
        spark, (" ".join(["start", *text, "end"]) for text in items + edited_items)
    )
    overlaps_df = find_overlaps(
        docs_df, make_benchmark_df(spark, map(" ".join, items)), OverlapRule(shortest=1)
    )
    assert collect_rows(overlaps_df) == [
        (i, i, 1, 1 + len(item), 0) for i, item in enumerate(items)
    ]


@pytest.fixture
def compared(monkeypatch) -> list:
    """Record the salt of every window pair compared during the test."""
    salts = []
    original_with_windows = decontamination._with_windows

    def spy_with_windows(*args):
        joined_df = original_with_windows(*args)
        salts.extend(collect_rows(joined_df, "salt"))
        return joined_df

    monkeypatch.setattr(decontamination, "_with_windows", spy_with_windows)
    return salts


def test_hot_passage_is_deduplicated_before_verification(spark, compared):
    passage = " ".join(generate_words(random.Random(14), 8))
    docs_df = spark.range(15_000, numPartitions=3).select(
        col("id").alias("doc_id"), lit(passage).alias("text")
    )
    overlaps_df = find_overlaps(docs_df, make_benchmark_df(spark, [passage]))
    assert collect_rows(overlaps_df) == [
        (doc_id, 0, 0, 8, 0) for doc_id in range(15_000)
    ]
    assert len(compared) == 3


def test_hot_passage_variants_are_salted_across_tasks(spark, compared):
    passage = " ".join(generate_words(random.Random(14), 12))
    docs_df = make_documents_df(spark, (f"{passage} {i}" for i in range(15_000)))
    overlaps_df = find_overlaps(docs_df, make_benchmark_df(spark, [f"{passage} end"]))
    assert collect_rows(overlaps_df) == [
        (doc_id, 0, 0, 13, 1) for doc_id in range(15_000)
    ]
    assert len(set(compared)) == 3


def test_common_phrase_does_not_cause_join_explosion(spark, compared):
    rng = random.Random(15)
    phrase = "which of the following is the most likely".split()
    items = [phrase + generate_words(rng, 12) for _ in range(200)] + [["0"] * 30]
    texts = [
        generate_words(rng, 9) + phrase + generate_words(rng, 12) for _ in range(200)
    ] + [items[7], ["0"] * 100_000]
    overlaps_df = find_overlaps(
        make_documents_df(spark, map(" ".join, texts)),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    assert collect_rows(overlaps_df) == [(200, 7, 0, 20, 0), (201, 200, 0, 100_000, 0)]
    assert len(compared) < 1_000


def test_mixed_length_items_with_shared_seeds_match_brute_force(spark):
    rng, rule = random.Random(16), OverlapRule()
    items = [rng.choices("ab", k=length) for length in range(8, 14) for _ in range(5)]
    texts = [rng.choices("ab", k=rng.randrange(13, 30)) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            mismatches = (sliding_window_view(text, len(item)) != np.array(item)).sum(
                axis=1
            )
            starts = np.flatnonzero(mismatches <= rule.tolerated(len(item)))
            if len(starts):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        starts[0],
                        starts[-1] + len(item),
                        mismatches.min(),
                    )
                )
    overlaps_df = find_overlaps(
        make_documents_df(spark, map(" ".join, texts)),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    assert collect_rows(overlaps_df) == expected and len(expected) > 50
