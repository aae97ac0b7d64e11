"""Tests for licence scanning: rules, keyword prefilters and overlap resolution."""

import pytest

from mimicwatch.llm import queries
from mimicwatch.llm.licenses import (
    LicenseScanner,
    load_default_rules,
    parse_rules,
    scan_licenses,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
)

NOTICES = {
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "under the GNU Lesser\n * General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public Licence": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GPLv3 or the Apache License, Version 2.0": ["gpl-3.0", "apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    "# of this software": ["mit"],
    "Released under the MIT License.": ["mit"],
    "Die Software mit Lizenz ist teuer.": [],
    "the 3-Clause BSD License": ["bsd-3-clause"],
    "Copyright (c) 2020. Tous droits réservés.": ["copyright", "reserved"],
    "This work is in the public domain.": ["public-domain"],
    "This work is not in the public domain.": [],
    "a GPL-compatible choice, limited licenses": [],
}


def detections(rules, text):
    return [
        detection[:3] for detection in LicenseScanner(rules, {}).scan(text.encode())[2]
    ]


@pytest.mark.parametrize("text", NOTICES)
def test_assigns_most_specific_label_to_notices(text):
    assert [label for _, _, label in detections(load_default_rules(), text)] == NOTICES[
        text
    ]


def test_keyword_prefilter_preserves_all_detections():
    rules = load_default_rules()
    unfiltered_rules = [
        rule._replace(keywords=(frozenset([b"always"]),)) for rule in rules
    ]
    assert len(rules) > 250
    for text in NOTICES:
        assert detections(rules, text) == detections(unfiltered_rules, f"{text} always")


def test_suppresses_nested_detections_unless_higher_ranked():
    rules = parse_rules(
        "[1 0.5]\nlong  a  a b c d\ninside  b  b c\nsame  a  a ~ d\ncrossing  d  d e\n"
        "gated  e,z  e\n[2 0.9]\nstrong  c  c"
    )
    assert detections(rules, "A b, c d e; b c") == [
        (0, 4, "long"),
        (2, 3, "strong"),
        (3, 5, "crossing"),
        (5, 7, "inside"),
        (6, 7, "strong"),
    ]


def test_job_matches_brute_force(spark, folder, texts):
    results = collect_by_id(queries.license_scan(spark, folder))
    for doc_id, text in texts.items():
        matches, row = plain.find_license_phrases(text), results[doc_id]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_range = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(plain.split_normalized_words(text)),
            len(matches),
            *start_range,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
        assert "MIT License" not in text or "mit" in row.labels.split(",")


def test_base_phrases_are_not_suppressed_at_end_of_long_text(spark):
    text = generate_prose(1, 50_000) + " Lesser General_Public LICENSE; acc by, cc byé"
    (row,) = scan_licenses(make_documents_df(spark, [(1, text)])).collect()
    assert row.phrases == [(50_001, 50_004, "gpl")]
    assert row.detections == [(50_000, 50_004, "lgpl", 0.8)]


def test_handles_edge_cases_and_empty_input(odd, empty):
    expected = [
        (doc_id, len(plain.split_normalized_words(text)), [], [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(scan_licenses(odd).collect()) == to_sorted_tuples(expected)
    assert scan_licenses(empty).collect() == []
