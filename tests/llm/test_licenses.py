"""The filtered join finds the same license matches as comparing every block with every template."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from pricetide.llm import queries
from pricetide.llm.license_templates import TEMPLATES
from pricetide.llm.licenses import block_stride, scan_licenses, tokenize
from pricetide.sources.local import create_local_dataframe
from tests.llm.texts import make_documents_df, apply_random_edits, generate_words
from tests.support import collect_rows


def brute_force_license_matches(text: str, threshold_percent: int) -> list[tuple]:
    bigrams = list(enumerate(pairwise(tokenize(text))))
    matches = set()
    for label, template in TEMPLATES:
        template_bigrams, stride = set(pairwise(tokenize(template))), block_stride(
            len(tokenize(template))
        )
        for start in range(0, len(bigrams), stride):
            hits = [
                (position, bigram)
                for position, bigram in bigrams[start : start + 2 * stride]
                if bigram in template_bigrams
            ]
            overlap_size = len({bigram for _, bigram in hits})
            if 100 * overlap_size >= threshold_percent * len(template_bigrams):
                matches.add(
                    (
                        hits[0][0],
                        hits[-1][0] + 2,
                        label,
                        overlap_size / len(template_bigrams),
                    )
                )
    return sorted(matches)


@pytest.mark.parametrize("percent", [80, 45])
def test_finds_every_block_containing_a_template(spark, percent):
    # Deliberately corrupted license notices, surrounded by synthetic words.
    rng = random.Random(8)
    texts = [
        " ".join(
            [
                *generate_words(rng, rng.randrange(150)),
                *apply_random_edits(
                    rng, [*template.split(), *generate_words(rng, 6)], n_edits
                ),
            ]
        )
        for _, template in TEMPLATES
        for n_edits in (0, 1, 3, 6)
    ]
    scanned_rows = (
        scan_licenses(make_documents_df(spark, texts), percent=percent)
        .orderBy("doc_id")
        .collect()
    )
    actual = [list(map(tuple, row.matches)) for row in scanned_rows]
    assert actual == [brute_force_license_matches(text, percent) for text in texts]
    assert all(
        label in {match[2] for match in doc_matches}
        for (label, _), doc_matches in zip(TEMPLATES, actual[::4])
    )


def test_license_mentions_match_consecutive_tokens(spark):
    rows = [
        (1, "MIT-License; the General\nPublic  LICENSE, mit_license"),
        (1, "admit license MİT license mit license"),
    ]
    scanned_df = scan_licenses(
        create_local_dataframe(
            spark, [*rows, (None, None), (2, "")], "doc_id long, text string"
        )
    )
    assert sorted(
        (row.n_words, list(map(tuple, row.mentions))) for row in scanned_df.collect()
    ) == [
        (0, []),
        (0, []),
        (5, []),
        (8, [(0, "mit"), (3, "gpl"), (6, "mit")]),
    ]


def test_report_includes_labels_from_template_matches(spark, tmp_path):
    mit_template = next(
        template
        for _, template in TEMPLATES
        if template.startswith("Permission is hereby")
    )
    texts = [
        mit_template.replace("person", "dog"),
        "Apache License. All rights reserved.",
        "nothing",
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.document_licenses(spark, str(tmp_path))
    edited_row, *other_rows = collect_rows(
        report_df, "doc_id", "base_labels", "labels", "score"
    )
    assert edited_row[:3] == (0, "", "mit") and 0.9 < edited_row[3] < 1
    assert other_rows == [
        (1, "apache", "all-rights-reserved,apache", 1.0),
        (2, "", "", 0.0),
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents_df(spark, []), [("free", "Free!")])
