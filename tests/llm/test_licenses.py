"""Tests for license detection. The notices are synthetic test data and do not grant any license."""

import random
import re

from ebbtide.llm.license_rules import RULES, parse_rules
from ebbtide.llm.licenses import scan_licenses
from ebbtide.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, fetch_sql_rows

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]

NOTICES = {
    "Released under the MIT License.": "mit",
    "Er kam mit dem Zug.": "",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "An Apache helicopter": "",
    "GNU General Public License, version 3": "gpl,gpl-3.0",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa-4.0",
    "https://creativecommons.org/licenses/by-nd/2.5/": "cc-by-nd-2.5",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd-4.0",
    "Neither the name of Example Ltd nor the names of its contributors may be used to endorse or "
    "promote products": "bsd-3-clause",
    "the 3-Clause BSD License": "bsd-3-clause",
    "GPLv2 or MPL 2.0": "gpl-2.0,mpl-2.0",
    "Copyright (c) 2020 Example. Tous droits réservés.": "copyright,reserved",
    "acc by all rights reservedly": "",
}


def reference_base_matches(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = dict(matches)
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_assigns_most_specific_labels(spark):
    findings = scan_licenses(documents(spark, NOTICES)).orderBy("doc_id").collect()
    assert dict(zip(NOTICES, (row.labels for row in findings))) == NOTICES
    assert all(
        (0 < row.score <= 1) if row.labels else row.score == 0 for row in findings
    )


def test_base_phrase_detection_matches_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "CC_BY cc cc-by\nby é cc by",
        "cc byé, ALL\nRights...reserved",
    ]
    texts += [
        f"{generate_prose(1, 100_000)} general public license",
        "all rights reserved " * 2000,
    ]
    rows = [*enumerate(texts), (None, "cc by"), (None, "cc by")]
    findings = scan_licenses(with_colliding_columns(documents(spark, rows)))
    assert_same_rows(
        findings.select(BASE_COLUMNS), [reference_base_matches(*row) for row in rows]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_resolves_overlaps_by_containment_and_priority(spark):
    rules = [
        *parse_rules("wide: <a> b c\nearlier: <x> y\nlater: x <y>\nweak: <p> q", 0.5),
        *parse_rules("inner: <b>\nstrong: <q> r", 0.9),
    ]
    findings = scan_licenses(
        documents(spark, ["a b c b x y p q r p q"]), rules, base_rules=[]
    )
    assert [tuple(detection)[:3] for detection in findings.first().detections] == [
        (0, 3, "wide"),
        (3, 4, "inner"),
        (4, 6, "earlier"),
        (7, 9, "strong"),
        (9, 11, "weak"),
    ]


def test_overlap_resolution_matches_brute_force(spark):
    phrases = ["c a", "a b c d", "b", "d a b", "b c", "d c b a", "a d", "b c"]
    rule_lines = (
        f"rule{n}: <{phrase[0]}>{phrase[1:]}" for n, phrase in enumerate(phrases)
    )
    texts = [" ".join(random.Random(n).choices("abcd", k=120)) for n in range(40)]

    def reference_detections(text):
        matches = [
            (match.start() // 2, (match.end() + 1) // 2, rank)
            for rank, phrase in enumerate(phrases)
            for match in re.finditer(phrase, text)
        ]
        maximal_matches = [
            match
            for match in matches
            if not any(
                other[0] <= match[0] and match[1] <= other[1] and other[:2] != match[:2]
                for other in matches
            )
        ]
        return sorted(
            (start, end, f"rule{rank}")
            for start, end, rank in maximal_matches
            if not any(
                other[0] < end and start < other[1] and other[2] < rank
                for other in maximal_matches
            )
        )

    findings = scan_licenses(
        documents(spark, texts), parse_rules("\n".join(rule_lines), 0.5), []
    )
    for row in findings.collect():
        assert [
            tuple(detection)[:3] for detection in row.detections
        ] == reference_detections(texts[row.doc_id])


def test_handles_long_text_of_repeated_notices(spark):
    findings = scan_licenses(
        documents(spark, ["CC BY 4.0, all rights reserved. " * 20_000])
    )
    assert collect_rows(findings.selectExpr("n_base", "size(detections)")) == [
        (40_000, 40_000)
    ]


def test_each_rule_matches_its_minimal_example(spark):
    def build_minimal_example(pattern):
        pattern = (
            re.sub(r"\[(.)[^]]*\]", r"\1", pattern)
            .replace("V", "")
            .replace("_", "word")
        )
        pattern = re.sub(r"\([^()]*\)(\?|\{0,\d+\})", "", pattern)
        return re.sub(r"\(([^()|]*)[^()]*\)(\{1,\d+\})?", r"\1", pattern).replace(
            "?", ""
        )

    docs = documents(spark, [build_minimal_example(rule.pattern) for rule in RULES])
    findings = scan_licenses(docs, rules=[], base_rules=RULES).select(
        "doc_id", "base_labels"
    )
    for rule_index, labels in collect_rows(findings):
        assert RULES[rule_index].label in labels.split(","), RULES[rule_index]


def test_license_findings_matches_reference(spark, medium_dir):
    findings = license_findings(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(findings))
    texts = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        findings.select(BASE_COLUMNS), [reference_base_matches(*row) for row in texts]
    )
