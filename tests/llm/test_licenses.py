"""Tests for license detection against exact shingle containment over the full text."""

import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from trailkeep.llm.license_texts import TEMPLATES, Template
from trailkeep.llm.licenses import ScanSettings, find_license_matches


def scan(spark, texts, *args):
    matches_df = documents(spark, enumerate(texts)).select(
        find_license_matches("text", *args)
    )
    return [matches for (matches,) in matches_df.collect()]


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_locates_every_template_regardless_of_case_and_line_breaks(spark):
    rng = random.Random(1)
    prefixes = [
        f"😀 {generate_text(rng, rng.randrange(300), 'cc')}\n" for _ in TEMPLATES
    ]
    notices = [
        template.text.upper().replace(" ", "\n * ").rstrip(".:")
        for template in TEMPLATES
    ]
    texts = [
        f"{prefix}{notice}. {prefix}"
        for prefix, notice in zip(prefixes, notices, strict=True)
    ]
    assert scan(spark, texts) == [
        [(template.license, 1.0, len(prefix), len(prefix + notice))]
        for template, prefix, notice in zip(TEMPLATES, prefixes, notices, strict=True)
    ]


def test_edited_notices_match_only_at_or_above_containment_threshold(spark):
    rng = random.Random(2)
    templates = [
        Template(f"L{size}", generate_text(rng, size, "bb"))
        for size in (9, 14, 29, 54, 300)
    ]
    texts = []
    for template in templates * 40:
        words = split_words(template.text)
        for _ in range(rng.randrange(2 + len(words) // 15)):
            position = rng.choice([0, rng.randrange(len(words))])
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        texts.append(
            " ".join(
                [generate_text(rng, rng.randrange(700)), *words, generate_text(rng, 20)]
            )
        )
    expected = [
        [
            (template.license, score)
            for template in templates
            if (
                score := len(shingles(template.text) & doc_shingles)
                / len(shingles(template.text))
            )
            >= 0.8
        ]
        for doc_shingles in map(shingles, texts)
    ]
    assert 40 < sum(map(bool, expected)) < 190
    assert any(score == 0.8 for matches in expected for _, score in matches)
    assert [
        [match[:2] for match in matches] for matches in scan(spark, texts, templates)
    ] == expected


def test_finds_every_notice_in_long_text(spark):
    filler = generate_text(random.Random(3), 150_000)
    text = f"All rights reserved. {filler} Released under the MIT License. {filler}"
    text += " All rights reserved"
    (matches,) = scan(spark, [text])
    assert [text[match.start : match.end] for match in matches] == [
        "All rights reserved",
        "Released under the MIT License",
        "All rights reserved",
    ]


def test_no_matches_for_edge_cases_or_notices_split_across_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["Released under the", "MIT License", "all", "rights", "reserved"] * 3,
    ]
    assert scan(spark, texts) == [[]] * len(texts)


def test_tied_templates_return_single_match(spark):
    tied_templates = [Template("B", "free for all"), Template("A", "Free, for all!")]
    assert scan(spark, ["It is free for all."], tied_templates) == [[("A", 1.0, 6, 18)]]


@pytest.mark.parametrize("rows_per_band", [1, 2, 3])
def test_band_count_is_minimal_for_target_miss_probability(rows_per_band):
    bands = ScanSettings(rows_per_band=rows_per_band).bands(20, 64)
    band_miss_probability = 1 - (16 / 68) ** rows_per_band
    assert band_miss_probability**bands <= 1e-6 < band_miss_probability ** (bands - 1)


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="no words"):
        find_license_matches("text", [Template("X", "...")])
