"""Test that page patterns match correctly at any line length or are rejected at load time. All pages are synthetic."""

import random
import re
from bisect import bisect_right

import pytest

from scanlens.functions.automaton import (
    build_automaton,
    build_position_automaton,
    positions_accept,
)
from scanlens.functions.basic_regex import parse
from scanlens.functions.literals import constant_table
from scanlens.functions.matchers import POSITIONS_TYPE, matcher
from scanlens.operators import classify
from scanlens.rules import InvalidRules, PageRule, RuleTable
from tests.support import assert_rows_equal

# Basic regular expression (BRE) fragments mapped to their Python regex equivalents.
ATOMS = {
    "a": "a",
    "B": "b",
    "é": "é",
    " ": " ",
    ".": ".",
    "[^a]": "[^a]",
    r"\w": r"\w",
    "[b-😀]": "[b-😀]",
}
ANCHORS = {
    r"\<": r"(?<!\w)(?=\w)",
    r"\>": r"(?<=\w)(?!\w)",
    r"\(^\)": "^",
    r"\($\)": r"\Z",
}
QUANTIFIERS = {
    "*": "*",
    r"\+": "+",
    r"\?": "?",
    r"\{2\}": "{2}",
    r"\{1,3\}": "{1,3}",
    r"\{2,\}": "{2,}",
}


def random_pattern(rng: random.Random, depth: int = 0) -> tuple[str, str]:
    def generate_term() -> tuple[str, str]:
        if rng.random() < 0.12:
            return rng.choice(list(ANCHORS.items()))
        if depth < 2 and rng.random() < 0.25:
            bre, py_regex = random_pattern(rng, depth + 1)
            bre, py_regex = rf"\({bre}\)", f"(?:{py_regex})"
        else:
            bre, py_regex = rng.choice(list(ATOMS.items()))
        quantifier = rng.choice(list(QUANTIFIERS)) if rng.random() < 0.35 else ""
        return bre + quantifier, py_regex + QUANTIFIERS.get(quantifier, "")

    branches = [
        [generate_term() for _ in range(rng.randint(1, 4 - depth))]
        for _ in range(rng.choice([1, 1, 2]))
    ]
    bre, py_regex = (
        ["".join(term[dialect] for term in branch) for branch in branches]
        for dialect in (0, 1)
    )
    return r"\|".join(bre), "|".join(py_regex)


def random_text(rng: random.Random, alphabet: str = "aAbé É😀") -> str:
    return "".join(rng.choices(alphabet, k=rng.randrange(8)))


def test_dfa_agrees_with_python_re():
    rng = random.Random(1)
    for _ in range(300):
        bre, py_regex = random_pattern(rng)
        range_starts, columns, transitions = build_automaton(parse(bre))
        for line in (random_text(rng) for _ in range(30)):
            state = 0
            for code_point in map(ord, line + "\n"):
                column = columns[
                    (
                        code_point
                        if code_point < 128
                        else 127 + bisect_right(range_starts, code_point)
                    )
                ]
                state = state if state < 0 else transitions[state + column]
            assert (state < 0) == bool(
                re.search(py_regex, line, re.ASCII | re.IGNORECASE)
            ), (bre, line)


@pytest.mark.parametrize("as_table", [False, True], ids=["listed", "joined"])
def test_random_rules_agree_with_python_re(spark, frame, as_table):
    rng = random.Random(2)
    patterns = [random_pattern(rng) for _ in range(400 if as_table else 60)]
    assert len({matcher(bre).regex is None for bre, _ in patterns}) == 2
    bodies = {f"10.0.0.{n}": random_text(rng, "aAbé É😀\n") for n in range(80)}
    rules = [PageRule(rule_no, "X", bre) for rule_no, (bre, _) in enumerate(patterns)]
    pages_df = frame(
        "page_sources",
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )
    matches_df = classify.page_matches(
        pages_df, RuleTable.of(spark, rules, PageRule) if as_table else rules
    )
    expected = [
        (address, rule_no)
        for rule_no, (_, py_regex) in enumerate(patterns)
        for address, body in bodies.items()
        if any(
            re.search(py_regex, line, re.ASCII | re.IGNORECASE)
            for line in body.splitlines()
        )
    ]
    assert_rows_equal(matches_df.select("address", "rule.rule_no").distinct(), expected)


def test_position_automaton_agrees_with_python_re(spark):
    rng, cases, expected = random.Random(3), [], []
    for case_no in range(300):
        # The padding shifts the pattern's state bits across a word boundary in the bitset.
        (bre, py_regex), padding = random_pattern(rng), rng.choice(
            [0, rng.randrange(50, 62)]
        )
        automaton = build_position_automaton(parse(rf"-\{{{padding}\}}\({bre}\)"))
        lines = ["-" * padding + random_text(rng) for _ in range(30)]
        cases.append(
            {"number": case_no, "automaton": automaton._asdict(), "lines": lines}
        )
        reference_regex = re.compile(
            f"-{{{padding}}}(?:{py_regex})", re.ASCII | re.IGNORECASE
        )
        expected += [(case_no, line) for line in lines if reference_regex.search(line)]
    cases_df = constant_table(
        spark, cases, f"number int, automaton {POSITIONS_TYPE}, lines array<string>"
    )
    accepted_lines_expr = (
        f"explode(filter(lines, line -> {positions_accept('line', 'automaton')}))"
    )
    assert_rows_equal(cases_df.selectExpr("number", accepted_lines_expr), expected)


@pytest.mark.parametrize("as_table", [False, True], ids=["listed", "joined"])
def test_rules_fall_back_to_position_automaton_when_dfa_is_too_large(
    spark, frame, as_table
):
    patterns = {
        r"x\(a\|b\)*a.\{40\}y": "x[ab]*a.{40}y",
        r"<b>.\{0,200\}</b>.\{3000\}": "<b>.{0,200}</b>.{3000}",
        r"\<x\w*b\(a\|bb\?\)\{70,90\}y\>": r"\bx\w*b(?:a|bb?){70,90}y\b",
    }
    assert all(matcher(bre).positions for bre in patterns)
    lines = [
        f"{prefix}{'b' * n}y"
        for prefix in ("XBA", "xa\n", "x😀a")
        for n in (39, 40, 41)
    ]
    lines += [
        f"<B>{'😀' * gap}</b>{'.' * suffix_len}"
        for gap in (0, 63, 200, 201)
        for suffix_len in (2999, 3000)
    ]
    lines += [
        f"{left}xb{'a' * n}y{right}"
        for left in " _"
        for n in (69, 70, 90, 91)
        for right in ("", "é", "s")
    ]
    bodies = {f"10.0.0.{n}": line for n, line in enumerate(lines)}
    rules = [PageRule(rule_no, "X", bre) for rule_no, bre in enumerate(patterns)]
    pages_df = frame(
        "page_sources",
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )
    matches_df = classify.page_matches(
        pages_df, RuleTable.of(spark, rules, PageRule) if as_table else rules
    )
    expected = [
        (address, rule_no)
        for rule_no, py_regex in enumerate(patterns.values())
        for address, body in bodies.items()
        if re.search(py_regex, body, re.ASCII | re.IGNORECASE)
    ]
    assert {rule_no for _, rule_no in expected} == {0, 1, 2}
    assert_rows_equal(matches_df.select("address", "rule.rule_no").distinct(), expected)


def test_patterns_match_megabyte_long_lines(frame):
    """Each case is a pattern, a non-matching line, and a suffix that makes the line match."""
    cases = [
        (r"<p>\([a-z]\| \)*</p>", "</p><p>" + "ab " * 350_000, "</P>"),
        (r"^\(gh\|ij\)\+!", "ghij" * 260_000, "!"),
        (r"\(k*\)*k[k-m]*[k-m]*;;", ";;" + "k" * 1_050_000, ";;"),
        (r"q\(v\|w\)*v.\{40\}z", "zq" + "vw" * 525_000 + "z", "z"),
        (r"^1\(..\)*22", "1" + "😀2" * 210_000, "22"),
        (
            r"<i>\([^<]*\)</i>.*<u>\1</u>",
            "<i>😀x</i>" + "<u>😀</u>" * 100_000,
            "<U>😀X</u>",
        ),
    ]
    bodies = [f"{line}\n{line}{suffix}" for _, line, suffix in cases]
    pages_df = frame(
        "page_sources",
        [{"file_name": str(n), "body": body} for n, body in enumerate(bodies, start=1)],
    )
    matches_df = classify.try_patterns(pages_df, [pattern for pattern, *_ in cases])
    assert_rows_equal(matches_df, [(n, str(n), 1, 2) for n in range(1, len(cases) + 1)])


@pytest.mark.parametrize(
    "pattern",
    [
        r"\(a\|bc\)*\1",
        r"\(..\)*\1",
        r"\(a*\)*b\1",
        r"\(.*\)x.*y.*\1",
        r"x\(\(ab\|c\)\{999\}\)\{999\}y",
        r"\(" * 2000 + r"\)" * 2000,
        "a" + r"\?" * 2000,
        "x" + "[ab]" * 20_000,
    ],
    ids=lambda pattern: pattern[:30],
)
def test_unsafe_pattern_is_rejected_before_matching(pattern):
    with pytest.raises(InvalidRules, match="Pattern 2"):
        classify.try_patterns(None, ["fine", pattern])


@pytest.mark.parametrize(
    ("pattern", "literals"),
    [
        (r"Model \(X\|YZ\)-[0-9]*", ["model "]),
        (r"\(Help\|Support\)\.x", ["help", "support"]),
        (r"計測 Écran", ["cran"]),
        (r"\(abc\)\+d*", ["abc"]),
        (r"abc\|d*", [""]),
        (r"\<\(\w\+\) \1\>", [" "]),
        (r"\(.\)\1\{3,\}", [""]),
        (r"<b>.\{0,200\}</b>", ["</b>"]),
        (r"x.\{3000\}", ["x"]),
    ],
)
def test_matcher_extracts_required_literals(pattern, literals):
    assert matcher(pattern).literals == literals
