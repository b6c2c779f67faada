import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaystar.llm import queries
from quaystar.llm.license_templates import COPYLEFT, PERMISSIVE, TEMPLATES, Template
from quaystar.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    align_in_band,
    scan_licenses,
    winnow,
    with_allowed_terms,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    sample,
)


def test_each_template_matches_only_its_own_license(spark):
    texts = [f"Préface 😀\n{template.text.upper()}\nThe end" for template in TEMPLATES]
    matches_by_id = collect_by_id(scan_licenses(make_corpus(spark, texts)), "matches")
    for doc_id, template in enumerate(TEMPLATES):
        (match,) = matches_by_id[doc_id]
        assert match[:3] == (template.license, template.terms, 1.0)
        assert texts[doc_id][match.start : match.end] == template.text.upper().rstrip(
            "."
        )


def test_reworded_notice_has_lower_coverage(spark):
    template = Template(
        "Made-Up", "permissive", "", " ".join(f"term{n}" for n in range(100))
    )
    words = template.text.split()
    reworded = [
        *words[:20],
        "and",
        "also",
        *words[20:50],
        *words[55:80],
        "other",
        *words[81:],
    ]
    texts = ["\n * ".join(reworded), " ".join(words[:60])]
    matches_by_id = collect_by_id(
        scan_licenses(make_corpus(spark, texts), [template]), "matches"
    )
    assert matches_by_id == {
        0: [("Made-Up", "permissive", 0.94, 0, len(texts[0]))],
        1: [],
    }


def test_near_misses_and_edge_cases_match_no_license(spark):
    near_misses = [
        "Released under the Zlib License.",
        "All rights are for the people",
        "MIT",
    ]
    assert not any(
        collect_by_id(
            scan_licenses(make_corpus(spark, near_misses + EDGE_CASE_TEXTS)), "licenses"
        ).values()
    )


def test_spdx_tag_matches_only_its_own_license(spark):
    expected_by_tag = {
        "MIT": ["MIT"],
        "GPL-2.0-only": ["GPL-2.0"],
        "LGPL-3.0-or-later": ["LGPL-3.0"],
        "CC-BY-NC-SA-4.0": ["CC-BY-NC-SA-4.0"],
        "BSD-4-Clause": [],
        "Apache-1.1": [],
        "Zlib": [],
    }
    texts = [
        f"/* SPDX-License-Identifier: {tag} */\nint main(void);"
        for tag in expected_by_tag
    ]
    assert collect_by_id(scan_licenses(make_corpus(spark, texts)), "licenses") == dict(
        enumerate(expected_by_tag.values())
    )


@pytest.mark.parametrize(
    ("allowed", "staying"),
    [((), {2, 3}), ((PERMISSIVE,), {0, 2, 3}), ((PERMISSIVE, COPYLEFT), {0, 1, 2, 3})],
)
def test_keeps_document_only_if_all_notices_are_allowed(spark, allowed, staying):
    mit = "Released under the MIT License."
    gpl = "SPDX-License-Identifier: GPL-3.0"
    docs = make_corpus(
        spark, [mit, f"{mit}\n{gpl}", "no notice", None, "All rights reserved."]
    )
    assert set(collect_by_id(with_allowed_terms(docs, allowed), "text")) == staying


def test_finds_all_notices_in_very_long_text(spark):
    filler = random_text(random.Random(12), 200_000)
    notice = "Released under the MIT License."
    text = f"{notice} {filler} All rights reserved. {notice}"
    row = scan_licenses(make_corpus(spark, [text])).first()
    assert row.licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert [match.terms for match in row.matches] == [
        "permissive",
        "reserved",
        "permissive",
    ]


def test_rejects_template_too_short_to_index(spark):
    with pytest.raises(ValueError, match="words or more"):
        scan_licenses(
            make_corpus(spark, []), [Template("Short", "permissive", "", "two words")]
        )


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(1).integers(1 << 40, size=1000), window=4)
    assert np.diff([-1, *positions, 1000]).max() <= 4 and len(positions) < 500


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=9), st.text("abc", max_size=9))
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            gap = max(scores[i, j + 1], scores[i + 1, j]) + GAP
            scores[i + 1, j + 1] = max(
                0, gap, scores[i, j] + (MATCH if a == b else MISMATCH)
            )
    score, pairs = align_in_band(template, text, diagonal=0, band=9)
    assert score == scores.max() and all(template[i] == text[j] for i, j in pairs)


def test_finds_license_notices_in_sample(spark, medium_extracts):
    phrase_by_license = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    licenses_by_id = collect_by_id(
        queries.license_matches(spark, medium_extracts), "licenses"
    )
    for doc_id, text in sample(medium_extracts, "documents", "doc_id", "text"):
        assert {
            name for name, phrase in phrase_by_license.items() if phrase in text
        } <= set(licenses_by_id[doc_id])
        assert (
            not licenses_by_id[doc_id]
            or "licens" in text.lower()
            or "rights" in text.lower()
        )
    assert {name for licenses in licenses_by_id.values() for name in licenses} == set(
        phrase_by_license
    )


def test_matches_exact_notice_span_despite_unicode_punctuation(spark):
    notice = "All\xa0rights reserved"
    text = f"« Préface » — 😀 “{notice}”…"
    (match,) = scan_licenses(make_corpus(spark, [text])).first().matches
    assert text[match.start : match.end] == notice
