import random
import re

import pytest

from scanlens.llm.license_rules import RULES, Rule
from scanlens.llm.licenses import extract_keywords, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, has_extra_columns
from tests.support import records

LICENSE_STATEMENTS = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Released under the MIT License. All rights reserved.": [
        "all-rights-reserved",
        "mit",
    ],
    'Licensed under the Apache License,\n * Version 2.0 (the "License")': ["apache-2"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See the GNU General Public License for details": ["gpl"],
    "Dual: GPL v2, or MPL 2.0": ["gpl-2", "mpl-2"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "under the 3-clause BSD license": ["bsd-3-clause"],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "Er kam mit dem Apache zur Boost Party, cc: by the way": [],
    "permit license, under the MİT license": [],
}


def test_detects_licenses_in_statements(spark):
    results = records(scan_licenses(documents(spark, enumerate(LICENSE_STATEMENTS))))
    assert {row["text"]: row["licenses"] for row in results} == LICENSE_STATEMENTS
    assert [row["license_score"] for row in results[1:3] + results[-1:]] == [1, 0.9, 0]


def test_keywords_are_whole_words_required_by_pattern():
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:
        re.compile(rule.pattern.lower())
        required = re.sub(r"\([^()]* \)(\?|\{0,\d+\}\?)", "", rule.pattern)
        while "(" in required:
            required = re.sub(r"\(( ?)[^()]*\)", r"\1_", required)
        assert "|" not in required and set(extract_keywords(rule)) <= set(
            required.lower().split(" ")
        ), rule
    with pytest.raises(ValueError, match="no keyword"):
        extract_keywords(Rule("any", 1, "all lower case"))


def test_suppression_matches_pairwise_comparison(spark):
    rng = random.Random(5)
    phrases = ["a", "a b", "b a", "b c", "a b c", "c a b", "a b", "c b a d"]
    rules = [
        Rule(f"label {n}", rng.choice([10, 20]), phrase.upper())
        for n, phrase in enumerate(phrases)
    ]
    texts = [" ".join(rng.choices("abcd", k=length)) for length in (3, 20, 600)]

    def suppresses(candidate: tuple, target: tuple) -> bool:
        spans = [set(range(first, last + 1)) for first, last, _ in (candidate, target)]
        ranks = [
            (-rules[rule_index].priority, rule_index)
            for *_, rule_index in (candidate, target)
        ]
        return spans[0] > spans[1] or (
            bool(spans[0] & spans[1])
            and not spans[0] < spans[1]
            and ranks[0] < ranks[1]
        )

    for row in records(scan_licenses(documents(spark, enumerate(texts)), rules)):
        matches = sorted(
            (match.start() // 2, match.end() // 2, rule_index)
            for rule_index, phrase in enumerate(phrases)
            for match in re.finditer(phrase, row["text"])
        )
        actual = [
            (
                detection["first_word"],
                detection["last_word"],
                detection["rule"],
                detection["suppressed"],
            )
            for detection in row["detections"]
        ]
        assert actual == [
            (*match, any(suppresses(other, match) for other in matches))
            for match in matches
        ]


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} GPLv3"), (2, "cc-by-nc " * 20_000)]
    results = records(scan_licenses(documents(spark, rows, "licenses")))
    assert [row["n_words"] for row in results] == [
        0,
        0,
        0,
        60_000,
        1,
        1,
        2,
        60_001,
        60_000,
    ]
    assert [len(row["detections"]) for row in results] == [0] * 7 + [1, 20_000]
    assert (
        results[0]["licenses"] == []
        and results[7]["detections"][0]["first_word"] == 60_000
        and has_extra_columns(results)
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def example_of(rule: Rule) -> str:
    """Generate a synthetic license statement by taking the first option of each alternation in the rule's pattern."""
    text = (
        re.sub(r"\[(.)[^\]]*\]", r"\1", rule.pattern.lower())
        .replace(r"\w", "x")
        .replace(r"\d", "1")
    )
    while "(" in text:
        text = re.sub(r"\(\?<?![^()]*\)|\((?:\?:)?([^()|]*)[^()]*\)", r"\1", text)
    return re.sub(r"\{[\d,]*\}|[?+*]", "", text)


def test_rules_match_examples_and_keyword_prefilter_has_no_false_negatives(spark):
    patterns = [re.compile(f" (?:{rule.pattern.lower()})(?= )") for rule in RULES]
    for row in records(
        scan_licenses(documents(spark, enumerate(map(example_of, RULES))))
    ):
        text = f" {row['text']} "
        unfiltered_matches = {
            (n, text.count(" ", 0, match.start()))
            for n, pattern in enumerate(patterns)
            for match in pattern.finditer(text)
        }
        assert (row["doc_id"], 0) in unfiltered_matches, text
        assert {
            (detection["rule"], detection["first_word"])
            for detection in row["detections"]
        } == unfiltered_matches
