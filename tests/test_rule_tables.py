"""Test that joined rule tables give the same results as short rule lists, using a single scan and query plan."""

import random
import re
from dataclasses import replace

import pytest

from scanlens.functions.literals import constant_table
from scanlens.operators import classify, rule_index
from scanlens.rules import BannerRule, InvalidRules, RuleTable
from scanlens.session import settings
from scanlens.sources import rule_tables
from scanlens.sources.estate import Estate
from scanlens.sources.rule_files import BANNER_RULES, PAGE_RULES, load_rules
from tests import messy, plain
from tests.support import assert_rows_equal


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_banner_rule_join_agrees_with_brute_force_matching(
    spark, frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(rule_index, "_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)

    def generate_text(vocabulary: list[str]) -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(vocabulary, k=rng.randrange(6)))] * 9]
        )

    tokens = ["a", "bb", "é😀", "%", "_", "\\", "\n", "long text"]
    services = [
        {
            "host_id": n,
            "port": rng.choice([22, 80]),
            "name": rng.choice(["ssh", "%", None]),
            "info": generate_text(tokens),
        }
        for n in range(300)
    ]
    rules = [
        BannerRule(
            n,
            "X",
            None,
            rng.choice([22, None]),
            rng.choice(["ssh", "%", "", None]),
            generate_text(tokens + ["%"] * 4),
        )
        for n in range(400)
    ]
    expected = [
        (service["host_id"], rule.rule_no)
        for rule in rules
        for service in services
        if rule.port in (None, service["port"])
        and rule.service_name in (None, "", "%", service["name"])
        and (
            rule.info_pattern in (None, "", "%")
            or plain.like(service["info"], rule.info_pattern)
        )
    ]
    matches_df = classify.banner_matches(frame("services", services), rules)
    assert_rows_equal(matches_df.select("host_id", "rule.rule_no").distinct(), expected)


@pytest.mark.parametrize(
    ("layout", "header", "line", "table"),
    [
        (
            BANNER_RULES,
            messy.BANNER_HEADER,
            "System {0},,,,%Acme {0}.0%,,\n",
            "services",
        ),
        (
            PAGE_RULES,
            messy.PAGE_HEADER,
            "System {0},,<h1>door {0}</h1>,,,\n",
            "page_sources",
        ),
    ],
    ids=["banner", "page"],
)
def test_12k_rules_use_one_scan_and_are_not_inlined_in_plan(
    spark, folder, frame, capsys, layout, header, line, table
):
    body = header + "".join(map(line.format, range(12_000)))
    rule_file = {"file_name": layout.active_file, "kind": layout.kind, "body": body}
    rules = load_rules(frame("rule_files", [rule_file]), layout)
    assert isinstance(rules, RuleTable) and len(rules) == 12_000
    match_rules = (
        classify.banner_matches if table == "services" else classify.page_matches
    )
    matches_df = match_rules(Estate(spark, folder).table(table), rules)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        matches_df.explain()
    plan = capsys.readouterr().out
    assert plan.count(f"/{table}.parquet") == 1 and not re.search(
        "System 1|Cartesian|NestedLoop|Python", plan
    )
    expected_labels = ["System 1", "System 2" if table == "services" else "System 12"]
    assert_rows_equal(
        matches_df.select("rule.os_name").distinct(), zip(expected_labels)
    )


def test_large_rule_file_reports_errors_with_line_numbers(frame):
    for line, error in (
        (r"A,,\(a\|bc\)*\1,,,", "line 302: beside a back-reference"),
        ("A,,", "line 302: comma_count"),
    ):
        body = messy.PAGE_HEADER + "A,,a,,,\n" * 300 + line
        with pytest.raises(InvalidRules, match=error):
            load_rules(
                frame(
                    "rule_files",
                    [{"file_name": "page_rules.csv", "kind": "page", "body": body}],
                ),
                PAGE_RULES,
            )


def test_validate_rule_table_reports_invalid_rows(spark):
    rows = [
        ("banner", 1, "A"),
        ("banner", 1, "B"),
        ("page", 1, " "),
        ("other", 2, "A"),
        ("banner", None, "A"),
    ]
    columns = ["kind", "rule_no", "os_name"]
    df = constant_table(
        spark,
        [dict(zip(columns, row)) for row in rows],
        "kind string, rule_no int, os_name string",
    )
    errors = [
        (1, "repeated_rule_no"),
        (1, "os_name_required"),
        (1, "pattern_required"),
        (2, "bad_kind"),
    ]
    assert_rows_equal(
        rule_tables.validate_rule_table(rule_tables.as_rule_table(df)),
        [*errors, (None, "rule_no_required")],
    )
