"""Tests for license detection against brute-force shingle counting."""

from math import ceil
from random import Random

import pytest

from linepulse.llm.license_templates import TEMPLATES, LicenseTemplate
from linepulse.llm.licenses import min_lsh_bands, find_licenses
from linepulse.llm.queries import document_licenses
from tests.llm.support import generate_words, make_text_df, prose
from tests.support import explain_plan, collect_rows


def shingles(words):
    return list(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("similarity", [0.15, 0.5, 1.0])
def test_lsh_band_count_is_minimal_for_target_collision_probability(similarity):
    bands = min_lsh_bands(similarity, 0.999)
    miss_probability = 1 - similarity**2
    assert miss_probability**bands <= 0.001 < miss_probability ** (bands - 1)


def test_each_template_matches_only_its_own_license(spark):
    rng = Random(14)
    texts = [
        f"{prose(rng, rng.randrange(1, 200))}\n{template.text.upper()}\n{prose(rng)}"
        for template in TEMPLATES
    ]
    actual = collect_rows(
        find_licenses(make_text_df(spark, texts)),
        "doc_id",
        "license",
        "category",
        "containment",
    )
    assert actual == [
        (doc_id, template.license, template.category, 1.0)
        for doc_id, template in enumerate(TEMPLATES)
    ]


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng, texts, expected = Random(15), [], []
    template_words = [generate_words(rng, length) for length in (3, 7, 19, 34, 35, 120)]
    for doc_id in range(150):
        words = template_words[template_id := doc_id % len(template_words)]
        edited = ["changed" if rng.random() < 0.06 else word for word in words]
        texts.append(
            " ".join(
                generate_words(rng, rng.randrange(300))
                + edited
                + generate_words(rng, 9)
            )
        )
        if (overlap := len(set(shingles(edited)) & set(shingles(words)))) >= ceil(
            0.8 * (len(words) - 2)
        ):
            expected.append((doc_id, str(template_id), overlap / (len(words) - 2)))
    templates = [
        LicenseTemplate(str(template_id), "made up", " ".join(words))
        for template_id, words in enumerate(template_words)
    ]
    assert (
        collect_rows(
            find_licenses(make_text_df(spark, texts), templates),
            "doc_id",
            "license",
            "containment",
        )
        == expected
    )
    assert 50 < len(expected) < 140


def test_finds_notices_at_both_ends_of_long_text_and_ignores_scattered_words(
    spark, long_text
):
    texts = [
        f"All rights reserved. {long_text} CC BY-NC 4.0",
        f"CC BY-NC {prose(Random(16))} BY-NC 4.0",
    ]
    end = len(long_text.split()) + 8
    actual = collect_rows(
        find_licenses(make_text_df(spark, texts)),
        "doc_id",
        "start_word",
        "end_word",
        "license",
    )
    assert actual == [
        (0, 0, 3, "LicenseRef-All-Rights-Reserved"),
        (0, end - 5, end, "CC-BY-NC-4.0"),
    ]


def test_deduplicates_edge_case_rows_and_keeps_tied_licenses(odd_docs):
    template_texts = {
        "A": "row that comes",
        "B": "Row, that comes",
        "C": "text lacks an",
        "short": "one id",
        "none": None,
    }
    templates = [
        LicenseTemplate(name, "made up", text) for name, text in template_texts.items()
    ]
    assert collect_rows(find_licenses(odd_docs, templates), "doc_id", "license") == [
        (None, "C"),
        (4, "A"),
        (4, "B"),
    ]
    assert (
        find_licenses(odd_docs.limit(0)).isEmpty()
        and find_licenses(odd_docs, []).isEmpty()
    )


def test_query_finds_each_license_notice_without_python_udfs(spark, typical, documents):
    notices = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "version 3",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    notices["LicenseRef-All-Rights-Reserved"] = "All rights reserved"
    texts = collect_rows(documents, "doc_id", "text")
    result = document_licenses(spark, typical)
    expected = sorted(
        (doc_id, name)
        for doc_id, text in texts
        for name, notice in notices.items()
        if notice in text
    )
    assert collect_rows(result, "doc_id", "license") == expected != []
    assert not any(
        node in explain_plan(result)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
