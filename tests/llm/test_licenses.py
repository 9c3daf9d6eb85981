"""Tests for license detection. The notices and their surrounding text are synthetic."""

from __future__ import annotations

import textwrap

import pytest

from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows
from trackmart.llm.license_texts import TEMPLATES, Template
from trackmart.llm.licenses import scan_licenses


def scan(spark, texts, *templates):
    return (
        scan_licenses(documents(spark, enumerate(texts)), *templates)
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_each_template_despite_surrounding_text_and_line_breaks(spark):
    notices = [textwrap.fill(template.text.upper(), 30) for template in TEMPLATES]
    texts = [
        f"{random_text(n, 150)}\n{notice} {random_text(n + 100, 150)}"
        for n, notice in enumerate(notices)
    ]
    actual = [
        [(finding.license, finding.differences) for finding in row.findings]
        for row in scan(spark, texts)
    ]
    assert actual == [[(template.license, [])] for template in TEMPLATES]


def test_reports_rewording_but_ignores_substantive_changes_and_incidental_mentions(
    spark,
):
    cases = {
        "Under the terms of the GNU General Public License, version 3.": [
            ("GPL-3.0", ["-> the terms of"])
        ],
        "Licensed under the Apache Licence, Version 2.0": [
            ("Apache-2.0", ["license -> licence"])
        ],
        "Licensed under the Apache License, Version 1.1": [],
        "Shared under CC BY-NC 3.0": [],
        "Some rights reserved. The pilot lost a license and asked for permission.": [],
    }
    assert [
        [(finding.license, finding.differences) for finding in row.findings]
        for row in scan(spark, cases)
    ] == [*cases.values()]


def test_locates_all_notices_in_long_text(spark):
    notices = [
        "All rights reserved",
        "under the MIT License",
        "under CC BY-SA 4.0",
    ] * 30
    text = f"𝄞İ {random_text(1, 40_000)} {'. '.join(notices)}"
    [row] = scan(spark, [text])
    assert row.licenses == ["CC-BY-SA-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    assert [text[finding.start : finding.end] for finding in row.findings] == notices
    assert all(finding.saved_bytes > 0 for finding in row.findings)


def test_edge_case_rows_have_no_findings(spark):
    scanned_df = scan_licenses(documents(spark, edge_case_rows())).selectExpr(
        "doc_id", "size(licenses)", "size(findings)"
    )
    assert_same_rows(
        scanned_df.collect(), [(doc_id, 0, 0) for doc_id, _ in edge_case_rows()]
    )
    assert scan(spark, []) == []


def test_accepts_custom_templates_only_with_cue_word(spark):
    custom_templates = [Template("House", "Used by permission of the house of Velmora")]
    assert scan(
        spark, ["used by permission of the House of Velmora"], custom_templates
    )[0].licenses == ["House"]
    with pytest.raises(ValueError, match="no cue word"):
        scan(spark, [], [Template("Mute", "Do as you please")])
