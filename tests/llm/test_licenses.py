import re
from re import _parser

from stallsight.llm import queries
from stallsight.llm.license_rules import RULES, LicenseRule
from stallsight.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.samples import (
    make_edge_case_documents,
    make_documents,
    get_executed_plan,
    write_corpus,
)
from tests.support import index_by_key, records, tuples


def make_matching_text(pattern: _parser.SubPattern, branch_index: int) -> str:
    """Build a string that matches ``pattern``, always taking the first (0) or last (-1) alternative."""
    text = ""
    for opcode, value in pattern:
        if opcode is _parser.LITERAL:
            text += chr(value)
        elif opcode is _parser.NOT_LITERAL:
            text += "x"
        elif opcode is _parser.RANGE:
            text += chr(value[branch_index])
        elif opcode is _parser.IN:
            text += make_matching_text([value[branch_index]], branch_index)
        elif opcode is _parser.BRANCH:
            text += make_matching_text(value[1][branch_index], branch_index)
        elif opcode is _parser.MAX_REPEAT:
            text += make_matching_text(value[2], branch_index) * max(
                value[0], -branch_index
            )
    return text


def brute_force_detect_licenses(text: str) -> list[tuple]:
    """Apply every rule without keyword prefiltering, then compare detections pairwise to flag suppressed ones."""
    normalized = f" {' '.join(re.findall(WORD_PATTERN, text))} "
    detections = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            priority,
        )
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )

    def is_suppressed_by(detection: tuple, other: tuple) -> bool:
        span = set(range(*detection[:2]))
        other_span = set(range(*other[:2]))
        return span < other_span or bool(
            span & other_span and not other_span < span and other[2] < detection[2]
        )

    return [
        (*detection, any(is_suppressed_by(detection, other) for other in detections))
        for detection in detections
    ]


def test_every_rule_matches_and_keyword_prefilter_drops_no_detections(spark):
    examples = [
        make_matching_text(_parser.parse(rule.pattern), branch_index)
        for branch_index in (0, -1)
        for rule in RULES
    ]
    texts = [*examples, " ".join(examples[::5])]
    rows_by_id = index_by_key(scan_licenses(make_documents(spark, texts)), "doc_id")
    assert len(RULES) > 200
    for doc_id, text in enumerate(texts):
        detections = rows_by_id[doc_id]["detections"]
        actual = [
            (match["start"], match["stop"], match["priority"], match["suppressed"])
            for match in detections
        ]
        assert actual == brute_force_detect_licenses(text), text
        assert doc_id == len(examples) or doc_id % len(RULES) in [
            match[2] for match in actual
        ], text


def test_most_specific_match_takes_precedence(spark):
    expected = {
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "the GNU General Public License,\nversion 3. All Rights Reserved": [
            "gpl-3.0",
            "proprietary",
        ],
        "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
        "Submit licenses mit Lizenz; acc by noon": [],
    }
    assert (
        dict(
            tuples(
                scan_licenses(make_documents(spark, list(expected))), "text", "licenses"
            )
        )
        == expected
    )


def test_earlier_rule_takes_precedence_on_partial_overlap(spark):
    rules = [
        LicenseRule("first", "b", "b c", 0.4),
        LicenseRule("second", "b", "a b", 0.9),
    ]
    assert tuples(
        scan_licenses(make_documents(spark, ["a b c"]), rules), "licenses", "confidence"
    ) == [(["first"], 0.4)]


def test_query_counts_base_phrases_even_when_suppressed(spark, tmp_path):
    texts = [
        None,
        "x CC-BY-NC, y MIT\tlicense_",
        "mİt license écc by",
        "cc by " * 20_000,
    ]
    result_df = queries.license_scan(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert tuples(result_df) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 7, 2, 1, 5, "cc-by,mit", "cc-by,cc-by-nc,mit", 0.9),
        (2, 4, 0, None, None, "", "", 0.0),
        (3, 40_000, 20_000, 0, 39_998, "cc-by", "cc-by", 0.5),
    ]
    assert "EvalPython" not in get_executed_plan(result_df)


def test_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents(spark)
    rows = records(scan_licenses(df))
    assert [(row["detections"], row["confidence"], row["a.b"]) for row in rows] == [
        ([], 0, "mine")
    ] * df.count()
    assert scan_licenses(make_documents(spark, [])).collect() == []
