"""Tests for detecting license mentions and notices."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

from duebook.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from duebook.llm.licenses import _find_hits, scan_licenses
from tests.llm import brute_force
from tests.support import to_multiset, by_key, get_executed_plan

MIT = next(template.text for template in TEMPLATES if template.mark == "sublicense")


def collect_notices(corpus, texts, **kwargs) -> list[list[tuple]]:
    notices_by_doc = by_key(
        scan_licenses(corpus(enumerate(texts)), **kwargs), "doc_id", "notices"
    )
    return [[tuple(notice) for notice in notices_by_doc[n]] for n in range(len(texts))]


def test_each_template_is_best_match_for_its_own_text(corpus):
    actual = collect_notices(
        corpus, [f"One two. {template.text.upper()} End." for template in TEMPLATES]
    )
    lengths = [
        len(brute_force.tokenize_license(template.text)) for template in TEMPLATES
    ]
    assert actual == [
        [(2, n + 1, template.label, 1.0)] for template, n in zip(TEMPLATES, lengths)
    ]


def test_detects_edited_notices_but_not_fragments(corpus):
    words = brute_force.tokenize_license(MIT)
    edited = [
        *words[:15],
        "added",
        "here",
        *words[15:30],
        "too",
        *words[30:45],
        *words[47:],
    ]
    fragmented = [
        word for n in range(0, 60, 4) for word in (*words[n : n + 4], *["filler"] * 20)
    ]
    texts = [
        " ".join(edited),
        " ".join(fragmented),
        " ".join(words[30:55]),
        "Released under the new law.",
        "All rights reserved. " * 2,
        f"{'word ' * 300_000} released under the MIT license",
    ]
    assert collect_notices(corpus, texts) == [
        [(0, len(edited) - 1, "mit", (len(words) - 2) / len(edited))],
        [],
        [],
        [],
        [(0, 2, "all-rights-reserved", 1.0), (3, 5, "all-rights-reserved", 1.0)],
        [(300_000, 300_004, "mit", 1.0)],
    ]


def test_stricter_licenses_and_other_versions_are_not_mislabelled(corpus):
    cc_notice = "This work is licensed under a Creative Commons Attribution{} International License."
    expected = {
        cc_notice.format("-NoDerivatives 4.0"): ["cc-by-nd"],
        cc_notice.format("-NonCommercial-ShareAlike 4.0"): ["cc-by-nc-sa"],
        cc_notice.format("-NonCommercial-NoDerivatives 4.0"): ["cc-by-nc-nd"],
        cc_notice.format(" Non-Commercial 4.0"): [],
        cc_notice.format("-NonCommercial Share Alike 4.0"): [],
        cc_notice.format(" 2.5"): [],
        "Licensed under CC BY-NC-ND 3.0": ["cc-by-nc-nd"],
        "Licensed under the Mozilla Public License 1.1": ["mpl-1.1"],
        "Licensed under the Mozilla Public License 1.0": [],
        "Licensed under the Apache License, Version 1.1": [],
        "Released under the GNU Library General Public License, version 2": [],
        "# SPDX-License-Identifier: GPL-3.0-only": ["gpl-3.0"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "SPDX-License-Identifier: CC-BY-NC-4.0": ["cc-by-nc"],
        "SPDX-License-Identifier: EPL-2.0": [],
    }
    actual = [
        [notice[2] for notice in notices]
        for notices in collect_notices(corpus, list(expected))
    ]
    assert dict(zip(expected, actual)) == expected


def test_voting_matches_reference_alignment(corpus):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(60)]
    texts, expected = [], []
    for _ in range(200):
        edited = list(words)
        for _ in range(rng.randint(0, 7)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 2)] = ["other"] * rng.randint(
                0, 2
            )
        texts.append(" ".join(edited))
        blocks = SequenceMatcher(
            None, words, edited, autojunk=False
        ).get_matching_blocks()
        matched = [
            block.b + n
            for block in blocks
            if block.size >= 3
            for n in range(block.size)
        ]
        score = len(matched) / max(len(words), matched[-1] - matched[0] + 1)
        is_notice = score >= 0.85 and "w30" in (
            edited[position] for position in matched
        )
        expected.append([(matched[0], matched[-1], "own", score)] * is_notice)
    templates = [LicenseTemplate("own", "w30", " ".join(words))]
    assert (
        collect_notices(corpus, texts, templates=templates, min_score=0.85) == expected
    )
    assert [] in expected


def test_custom_templates(corpus):
    templates = [
        LicenseTemplate(label, "house", "For use in this house only")
        for label in ("a", "b")
    ]
    actual = collect_notices(
        corpus, ["for use in this house only", MIT], templates=templates, phrases={}
    )
    assert actual == [[(0, 5, "a", 1.0)], []]


def test_mentions_match_brute_force_on_edge_case_rows(corpus):
    rng = random.Random(8)
    parts = [
        *PHRASES,
        "CC",
        "By",
        "MIT",
        "MİT",
        "license",
        "gnu general",
        "é",
        *" -_\n\x00 " * 3,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]
    rows = [*enumerate([*texts, None, ""]), (0, texts[0]), (None, "cc by")]
    expected = (
        (
            doc_id,
            len(brute_force.tokenize_license(text)),
            brute_force.find_phrase_positions(text, PHRASES),
        )
        for doc_id, text in rows
    )
    assert to_multiset(
        scan_licenses(corpus(rows)), "doc_id", "n_words", "mentions"
    ) == to_multiset(expected)


def test_plan_lowercases_and_splits_text_once(corpus):
    plan = get_executed_plan(_find_hits(corpus([(1, MIT)]), TEMPLATES, PHRASES))
    scan = plan.partition("BroadcastQueryStage")[0]
    assert (scan.count("lower("), scan.count("split(")) == (1, 1)
    assert "regexp_extract_all" not in plan


def test_non_alphanumeric_ascii_characters_delimit_words(corpus):
    rows = [(code, "{0}MIT{0}{0}License{0}".format(chr(code))) for code in range(256)]
    expected = (
        (
            code,
            len(brute_force.tokenize_license(text)),
            brute_force.find_phrase_positions(text, PHRASES),
        )
        for code, text in rows
    )
    assert to_multiset(
        scan_licenses(corpus(rows)), "doc_id", "n_words", "mentions"
    ) == to_multiset(expected)


def test_non_ascii_characters_never_match_ascii_letters(corpus):
    cased_letters = [
        letter for letter in map(chr, range(0x20000)) if letter.lower() != letter
    ]
    rows = [
        *((ord(letter), f"é {letter}") for letter in cased_letters),
        (None, None),
        (65, "A"),
    ]
    actual = scan_licenses(corpus(rows), phrases={letter: letter for letter in "aiks"})
    assert to_multiset(
        actual.filter("size(mentions) > 0"), "doc_id", "mentions"
    ) == to_multiset(
        [*((ord(letter), [(1, letter.lower())]) for letter in "AIKS"), (65, [(0, "a")])]
    )
    assert actual.count() == len(rows)


def test_non_ascii_letters_are_case_sensitive_in_custom_templates_and_phrases(corpus):
    templates = [LicenseTemplate("own", "interne", "À usage interne")]
    texts = ["À USAGE INTERNE", "à usage interne"]
    assert collect_notices(corpus, texts, templates=templates) == [
        [(0, 2, "own", 1.0)],
        [],
    ]
    actual = scan_licenses(corpus(enumerate(texts)), phrases={"à usage": "own"})
    assert to_multiset(actual, "doc_id", "mentions") == to_multiset(
        [(0, []), (1, [(0, "own")])]
    )


def test_matching_is_locale_independent(spark, corpus):
    locale_class = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert collect_notices(corpus, ["é ALL RIGHTS RESERVED"]) == [
            [(1, 3, "all-rights-reserved", 1.0)]
        ]
    finally:
        locale_class.setDefault(original_locale)


def test_empty_table(corpus):
    assert scan_licenses(corpus([])).collect() == []
