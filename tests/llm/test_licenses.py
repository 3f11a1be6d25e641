"""Test license rule keywords, rule precedence and baseline phrase detection."""

import re

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderloom.llm.licenses import (
    Match,
    Scanner,
    resolve_overlaps,
    scan_licenses,
    load_default_rules,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_documents,
    generate_text,
)

RULES = load_default_rules()
SCANNER = Scanner(RULES)
FEW_EXAMPLES = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def detections(text, scanner=SCANNER):
    return scanner.scan(pa.array(["before", text]))[1]["detections"].as_py()


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Under the GNU General Public License, version 3.", ["gpl-3.0"]),
        (
            "Lesser General Public License as published by\n * the Free Software Foundation; version 2.1",
            ["lgpl-2.1"],
        ),
        ("GNU Affero General Public Licence", ["agpl"]),
        ("GPLv2 or the MIT License", ["gpl-2.0", "mit"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("see https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("Creative Commons Attribution-ShareAlike 3.0", ["cc-by-sa"]),
        ("Tous droits réservés. Atribución-NoComercial", ["reserved", "cc-by-nc"]),
        ("Ich fahre mit dem Bus; we permit license plates, acc by day.", []),
    ],
)
def test_most_specific_rule_takes_precedence(text, labels):
    assert [
        detection["label"]
        for detection in detections(text)
        if not detection["suppressed"]
    ] == labels


def test_containment_takes_precedence_over_rule_priority():
    inner = Match(2, 4, rule=0)
    outer = Match(0, 5, rule=2)
    same_span = Match(0, 5, rule=3)
    overlapping = Match(4, 8, rule=4)
    disjoint = Match(7, 9, rule=5)
    assert resolve_overlaps([inner, outer, same_span, overlapping, disjoint]) == {
        outer,
        disjoint,
    }


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 250
    for rule in RULES:
        scanner = Scanner([rule])

        @FEW_EXAMPLES
        @given(
            st.just(scanner),
            st.from_regex(
                re.compile(rule.pattern.replace(r"\S+", "word")), fullmatch=True
            ),
        )
        def assert_detected(scanner, text):
            assert detections(text, scanner)

        assert_detected()


def test_phrases_are_counted_in_whole_texts_even_when_suppressed(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc",
        "by CC-BY cc by nc",
        "Lesser General\nPublic License",
        "all rights reservedé",
    ]
    rows = [
        *enumerate(texts),
        (None, "cc by"),
        (None, "cc by"),
        (99, f"{generate_text(1, 500_000)} All rights reserved"),
    ]
    phrases = [
        phrase.split()
        for phrase in (b"cc by", b"general public license", b"all rights reserved")
    ]
    expected = [
        (
            doc_id,
            len(words),
            [
                start
                for start in range(len(words))
                for phrase in phrases
                if words[start : start + len(phrase)] == phrase
            ],
        )
        for doc_id, text in rows
        for words in [alphanumeric_words(text)]
    ]
    scanned_rows = scan_licenses(make_documents(spark, rows)).collect()
    actual = [
        (
            *row[:2],
            [
                detection.start
                for detection in row.detections
                if detection.kind == "phrase"
            ],
        )
        for row in scanned_rows
    ]
    assert_same_rows(actual, expected)
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
        for row in scanned_rows
    )
