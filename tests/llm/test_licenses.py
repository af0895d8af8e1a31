from __future__ import annotations

import textwrap

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.license_templates import LicenseTemplate, standard_templates
from tallyhouse.llm.licenses import (
    TemplateIndex,
    align,
    document_licenses,
    find_licenses,
    winnow,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.samples import collect_sorted

TEMPLATES = standard_templates()
TEXTS = {
    template.license: template.text.strip()
    for template in TEMPLATES
    if template.form == "text"
}
WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@pytest.fixture(scope="module")
def scan():
    index = TemplateIndex(TEMPLATES, 0.8)
    return lambda text: index.scan(pa.array([text]))[0].as_py()


@settings(deadline=None)
@given(WORDS, WORDS)
def test_wide_band_alignment_matches_full_smith_waterman_score(template, tokens):
    scores = np.zeros((len(template) + 1, len(tokens) + 1), int)
    for i, template_token in enumerate(template):
        for j, token in enumerate(tokens):
            diagonal_score = scores[i, j] + (2 if token == template_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    assert align(template, tokens, diagonal=0, band=12).score == scores.max()


@given(st.lists(st.integers(0, 9), min_size=4, max_size=40))
def test_winnowing_selects_minimum_hash_in_every_window(hashes):
    positions = set(winnow(np.array(hashes), 4).tolist())
    for start in range(len(hashes) - 3):
        assert min(hashes[start : start + 4]) in {
            hashes[i] for i in positions & set(range(start, start + 4))
        }


def test_each_template_matches_only_itself(scan):
    for template in TEMPLATES:
        (match,) = scan(f"{generate_text(1)}\n{template.text}\n{generate_text(2)}")
        assert (match["license"], match["form"], match["coverage"]) == (
            template.license,
            template.form,
            1,
        )


def test_detects_edited_license_in_comment_with_span_and_coverage(scan):
    edited = (
        TEXTS["BSD-3-Clause"]
        .replace("the copyright holder", "Exämple Tools and Toys Limited")
        .replace('"', "”")
    )
    comment = textwrap.fill(edited, 60, subsequent_indent=" * ")
    text = f"🎉 /* {comment} */ {generate_text(1)}"
    (match,) = scan(text)
    assert match["license"] == "BSD-3-Clause" and 0.97 < match["coverage"] < 1
    assert text[match["start"] : match["end"]] == comment.rstrip(".")


@pytest.mark.parametrize(
    "text",
    [
        TEXTS["MIT"][:500],
        "Released under the Example License.",
        "Licensed under the Apache License, Version 1.1.",
        "The rights of all were reserved at MIT, under the license of the king.",
    ],
)
def test_ignores_fragments_and_unknown_licenses(scan, text):
    assert scan(text) == []


def test_reports_all_notices_in_long_text_and_nulls_for_unlicensed_rows(
    spark, tmp_path
):
    notice = "Released under the MIT License"
    text = f"All rights reserved. All rights reserved. {generate_text(1, 200_000)} {notice}"
    df = with_clashing_columns(
        documents(spark, [(0, text), *edge_case_rows()]), "licenses coverage"
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    rights_reserved_rows = [
        (0, "LicenseRef-All-Rights-Reserved", start, start + 19) for start in (0, 21)
    ]
    unlicensed_rows = [(row[0], None, None, None) for row in edge_case_rows()]
    expected = [
        *rights_reserved_rows,
        (0, "MIT", len(text) - len(notice), len(text)),
        *unlicensed_rows,
    ]
    assert collect_sorted(
        document_licenses(spark, str(tmp_path)), "doc_id", "license", "start", "end"
    ) == sort_rows(expected)


def test_custom_template_order_breaks_ties_and_empty_input_returns_no_rows(spark):
    custom_templates = [
        LicenseTemplate(name, "notice", "Free for all friendly use")
        for name in ("First", "Second")
    ]
    matches = (
        find_licenses(
            documents(spark, [(1, "free, for ALL friendly use!")]), custom_templates
        )
        .first()
        .licenses
    )
    assert [match.license for match in matches] == ["First"]
    assert find_licenses(documents(spark, [])).isEmpty()
