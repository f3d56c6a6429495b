import re

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from reelmart.llm import jobs
from reelmart.llm.check_sql import BASE_LICENSE_PHRASES
from reelmart.llm.license_rules import RULES
from reelmart.llm.license_scan import Detection, resolve_overlaps, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import collect_records, collect_tuples

# These notices are synthetic test data and do not grant any license.
NOTICES = {
    "Released under the MIT License.": ("mit", 0.6),
    "Licensed under CC BY-NC-SA 4.0.": ("cc-by,cc-by-nc-sa", 0.6),
    "under the GNU General Public License,\nversion 3": ("gpl,gpl-3.0", 0.75),
    "the GNU Lesser General Public License": ("lgpl", 0.6),
    "See <https://www.apache.org/licenses/LICENSE-2.0>": ("apache-2.0", 0.85),
    "// SPDX-License-Identifier: GPL-2.0-only": ("gpl-2.0", 0.99),
    "Copyright (c) 2021 Orn Press. Tous droits réservés.": (
        "all-rights-reserved,copyright",
        0.6,
    ),
    "The origin of this software must not be misrepresented;": ("zlib", 0.9),
    "Wir kommen mit dem Zug, submit license forms, acc by noon": ("", 0.0),
    None: ("", 0.0),
}


def test_notices_get_most_specific_label(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, NOTICES), "labels", "Score", "detections"
    )
    assert collect_tuples(
        scan_licenses(docs).orderBy("doc_id").select("labels", "score")
    ) == list(NOTICES.values())


def test_detections_report_word_offsets_for_each_duplicate_row(spark):
    docs = make_documents_df(spark, ["Photo: CC BY-SA; code: GPLv2."])
    expected = [
        {"start": 1, "end": 4, "label": "cc-by-sa", "priority": 60},
        {"start": 5, "end": 6, "label": "gpl-2.0", "priority": 75},
    ]
    assert [
        row["detections"] for row in collect_records(scan_licenses(docs.union(docs)))
    ] == [expected, expected]


@pytest.mark.parametrize(
    ("found", "standing"),
    [
        ([(0, 5, "outer", 40), (1, 3, "inner", 99)], ["outer"]),
        ([(0, 3, "weak", 40), (0, 3, "strong", 60), (0, 3, "later", 60)], ["strong"]),
        ([(0, 3, "left", 60), (2, 6, "middle", 90), (5, 9, "right", 60)], ["middle"]),
        (
            [(0, 3, "left", 90), (2, 6, "middle", 60), (5, 9, "right", 40)],
            ["left", "right"],
        ),
        ([(3, 5, "second", 40), (0, 3, "first", 40)], ["first", "second"]),
    ],
)
def test_overlaps_are_resolved_by_containment_and_priority(found, standing):
    assert [
        detection.label
        for detection in resolve_overlaps([Detection(*fields) for fields in found])
    ] == standing


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 200
    for rule in RULES:

        @given(
            st.from_regex(
                re.compile(rule.pattern, re.ASCII),
                fullmatch=True,
                alphabet=st.characters(),
            )
        )
        @settings(
            deadline=None,
            max_examples=10,
            database=None,
            derandomize=True,
            phases=[Phase.generate],
        )
        def assert_contains_keyword(notice):
            assert set(notice.split(" ")) & set(rule.keywords.split()), rule

        assert_contains_keyword()


def test_base_phrases_match_reference_sql(spark, tmp_path, sample):
    tricky_texts = [
        "cc by cc by CC_BY",
        "MIT licenseé mit\x7flicense ÉMIT license",
        f"{generate_text(0, 200_000)} apache\nlicense",
    ]
    for corpus in (
        write_corpus(tmp_path, [*EDGE_CASE_TEXTS, *NOTICES, *tricky_texts]),
        sample,
    ):
        assert_matches_sql(
            jobs.license_report(spark, corpus), corpus, BASE_LICENSE_PHRASES
        )
