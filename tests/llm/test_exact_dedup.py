"""Exact deduplication groups only byte-identical texts, even when hashes collide."""

from __future__ import annotations

import hashlib

import pytest

from pricetide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from pricetide.sources.local import create_local_dataframe
from tests.llm.texts import make_documents_df
from tests.support import collect_rows

# Two texts with the same MD5, published by Marc Stevens in 2024.
MD5_COLLISION_TEXTS = [
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
]
# Enough duplicates to saturate a one-word filter, plus as many unique texts that become false positives.
TEXTS_WITH_DUPLICATES = [
    *MD5_COLLISION_TEXTS,
    *map(str, range(400)),
    *map(str, range(200)),
]


def test_collision_texts_have_same_md5():
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )


@pytest.mark.parametrize(
    ("keep", "filter_words", "more"),
    [
        ("smallest", 100, [*MD5_COLLISION_TEXTS, MD5_COLLISION_TEXTS[0]]),
        ("largest", 1, TEXTS_WITH_DUPLICATES),
        ("largest", 100, ["hot"] * 20_000),
    ],
    ids=["collision", "collision and a full filter", "hot text"],
)
def test_groups_only_byte_identical_texts(spark, keep, filter_words, more):
    texts = ["a", "a ", "A", "a", "é", "é", None, "", *more]
    ids_by_text: dict[str, list[int]] = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    keep_id_by_text = {
        text: ids[0 if keep == "smallest" else -1] for text, ids in ids_by_text.items()
    }
    docs_df = make_documents_df(spark, texts)
    assert collect_rows(find_exact_duplicates(docs_df, keep, filter_words)) == sorted(
        (
            doc_id,
            keep_id_by_text[text],
            len(ids),
            doc_id == keep_id_by_text[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    assert collect_rows(drop_exact_duplicates(docs_df, keep)) == [
        (doc_id, texts[doc_id]) for doc_id in sorted(keep_id_by_text.values())
    ]


def test_handles_duplicate_and_null_ids(spark):
    rows = [(5, "a", "y"), (5, "a", "x"), (None, "a", "w"), (None, "b", None)]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    actual = collect_rows(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    )
    assert actual == [
        (5, 5, 3, True),
        (5, 5, 3, True),
        (None, 5, 3, False),
        (None, None, 1, True),
    ]
    assert collect_rows(drop_exact_duplicates(docs_df)) == [
        (5, "a", "x"),
        (None, "b", None),
    ]
