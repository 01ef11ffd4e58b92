"""Test license scanning on handcrafted notices and against a phrase-matching baseline."""

import pytest

from clipyard.llm import queries
from clipyard.llm.license_notices import NOTICES, Notice
from clipyard.llm.licenses import scan_licenses
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_matches_definition,
    documents,
    edge_case_rows,
    generate_text,
)


def collect_matches(spark, texts, *notices):
    result = scan_licenses(documents(spark, list(enumerate(texts))), *notices)
    return [row.matches for row in result.orderBy("doc_id").collect()]


def test_every_notice_matches_its_own_text(spark):
    doc_matches = collect_matches(
        spark,
        [
            f"{generate_text(1, 5)} {notice.wording} {generate_text(2, 5)}"
            for notice in NOTICES
        ],
    )
    for index, (notice, matches) in enumerate(zip(NOTICES, doc_matches)):
        assert (index, 1.0) in [(match.notice, match.score) for match in matches]
        parent_labels = {"cc-by-nc"} if notice.label.startswith("cc-by-nc-") else set()
        assert {match.label for match in matches} == {notice.label, *parent_labels}


def test_spdx_tags_versions_and_abbreviations(spark):
    cases = {
        "// SPDX-License-Identifier: MPL-2.0": ["mpl-2"],
        "# SPDX-License-Identifier: AGPL-3.0-or-later": ["agpl-3"],
        "SPDX-License-Identifier: LGPL-2.1-only": ["lgpl"],
        "Photo: CC BY 3.0": ["cc-by"],
        "GPLv3, LGPLv2.1 or GPL v2": ["gpl-2", "gpl-3", "lgpl"],
        "(CC BY-NC-SA 2.5)": ["cc-by-nc", "cc-by-nc-sa"],
        "Creative Commons Attribution-NonCommercial-NoDerivs": [
            "cc-by-nc",
            "cc-by-nc-nd",
        ],
        "cc by 3 pm, the gpl, mpl 2.0 and gplv30": [],
    }
    doc_matches = collect_matches(spark, cases)
    assert [
        sorted(match.label for match in matches) for matches in doc_matches
    ] == list(cases.values())


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    cases = {
        "UNDER THE\nMIT-LICENSE": [(0, "mit")],
        "x cc by nc cc by nc": [(1, "cc-by-nc"), (4, "cc-by-nc")],
        "under a MIT License, cc and nc, license mit the under": [],
        "under the mit licenseé, Apache License Version 21, under the MIT": [],
        "GNU General Public License (GPL) version 3": [(0, "gpl-3")],
        "GNU General Public License is a text; my phone has version 3": [],
        f"{generate_text(3, 200_000)} Apache License, Version 2": [
            (200_000, "apache-2")
        ],
        "cc by nc " * 20_000: [(3 * n, "cc-by-nc") for n in range(20_000)],
    }
    doc_matches = collect_matches(spark, cases)
    assert [[(m.start, m.label) for m in matches] for matches in doc_matches] == list(
        cases.values()
    )
    assert all(0 < match.score < 1 for matches in doc_matches for match in matches)


def test_custom_notices(spark):
    notices = [Notice("word", "[Copyleft]"), Notice("echo", "so [la la la] it goes")]
    (matches,) = collect_matches(spark, ["la la la la copyleft"], notices)
    assert [(m.start, m.label) for m in matches] == [
        (0, "echo"),
        (1, "echo"),
        (4, "word"),
    ]
    with pytest.raises(ValueError, match="no key phrase"):
        collect_matches(spark, [], [Notice("loose", "no brackets")])


def test_edge_case_rows_and_empty_input(spark):
    rows = edge_case_rows(1000)
    word_counts = [0, 0, 0, 1, 7, 30, 30, 20, 25, 15, 1000]
    expected = [(doc_id, count, []) for (doc_id, _), count in zip(rows, word_counts)]
    assert_rows_equal(scan_licenses(documents(spark, rows)), expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_sql_without_shuffle_or_python_udfs(spark, sample):
    result = queries.license_mentions(spark, sample)
    assert_matches_definition(result, sample, "base_license_phrases")
    rows = result.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)
    assert any("gpl-3" in row.labels for row in rows)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
