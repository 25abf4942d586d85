import pytest

from scanlens.operators import classify
from scanlens.rules import BannerRule, InvalidRules
from scanlens.sources.estate import Estate
from scanlens.sources.rule_files import (
    BANNER_RULES,
    PAGE_RULES,
    load_rule_set,
    load_rules,
    rule_table,
    validate,
)
from tests.messy import BANNER_HEADER, PAGE_HEADER
from tests.support import EXAMPLES, assert_rows_equal, write_file_with_mtime


@pytest.fixture
def rule_files(frame):
    return lambda **bodies: frame(
        "rule_files",
        [
            {"file_name": f"{kind}_rules.csv", "kind": kind, "body": body}
            for kind, body in bodies.items()
        ],
    )


def test_validate_splits_on_lf_crlf_or_cr_and_counts_blank_lines(rule_files):
    body = BANNER_HEADER + 'A,,,,,\r \r\n ,,%,,it\'s,,\nB,,,,"a,b",,'
    errors = [
        (2, "comma_count"),
        (4, "os_name_required"),
        (4, "bad_port"),
        (4, "unmatched_quote"),
        (5, "comma_count"),
    ]
    assert_rows_equal(
        validate(rule_files(banner=body), BANNER_RULES).drop("file_name"), errors
    )


def test_missing_rule_file_fails_validation(rule_files):
    files_df = rule_files(banner=BANNER_HEADER)
    assert_rows_equal(
        validate(files_df, PAGE_RULES, ["page_rules.csv"]),
        [("page_rules.csv", 0, "missing_file")],
    )
    with pytest.raises(InvalidRules, match="page_rules.csv.*missing_file"):
        load_rule_set(files_df)


def test_empty_file_is_allowed_only_for_page_rules(rule_files):
    files_df = rule_files(banner="", page="")
    assert list(load_rules(files_df, PAGE_RULES)) == []
    with pytest.raises(InvalidRules, match="empty_file"):
        load_rules(files_df, BANNER_RULES)


@pytest.mark.parametrize(
    ("layout", "header", "line"),
    [
        (BANNER_RULES, BANNER_HEADER, "System {0},,22,ssh,%model {0}%,,\n"),
        (PAGE_RULES, PAGE_HEADER, "System {0},,model {0},,,\n"),
    ],
    ids=["banner", "page"],
)
def test_validates_and_loads_50k_line_rule_file(rule_files, layout, header, line):
    body = header + "".join(map(line.format, range(49_999)))
    valid_df, invalid_df = (
        rule_files(**{layout.kind: text}) for text in (body, body + "no commas")
    )
    assert len(body) > 2**20 and rule_table(valid_df, layout).count() == 49_999
    assert_rows_equal(
        validate(invalid_df, layout).drop("file_name"), [(50_001, "comma_count")]
    )


def test_classifies_via_rule_table_when_file_exceeds_one_megabyte(rule_files, frame):
    lines = [
        f"System {n},{'x' * 500},,,%<{n}>%,,System {n - 1000}\n" for n in range(2100)
    ]
    rules = load_rules(rule_files(banner=BANNER_HEADER + "".join(lines)), BANNER_RULES)
    hosts_df = frame("hosts", [{"id": 1, "os_name": "System -901"}])
    services_df = frame("services", [{"host_id": 1, "info": "<2099> <99> <1099> <5>"}])
    assert_rows_equal(
        classify.classify_by_banner(hosts_df, services_df, rules).select("os_name"),
        [("System 2099",)],
    )


def test_ignores_backup_rule_file_in_subdirectory(spark, tmp_path):
    write_file_with_mtime(tmp_path, "banner_rules.csv", BANNER_HEADER + "Current,,,,,,")
    write_file_with_mtime(
        tmp_path, "old/banner_rules.csv", BANNER_HEADER + "Retired,,,,,,"
    )
    write_file_with_mtime(tmp_path, "page_rules.csv", "")
    rules = load_rule_set(
        Estate(spark, locations={"rule_files": str(tmp_path)}).rule_files
    )
    assert [*rules.banner, *rules.page] == [BannerRule(2, "Current")]


def test_loading_page_rules_accepts_backslashes_and_rejects_malformed_patterns(
    rule_files, frame
):
    rules = load_rules(
        rule_files(page=PAGE_HEADER + r"A,,\<v[[:digit:]]\{2\}\.,,,"), PAGE_RULES
    )
    pages_df = frame(
        "page_sources",
        [
            {"file_name": f"10.0.0.{n}", "body": body}
            for n, body in enumerate(["V12.", "xv12.", "v12x"])
        ],
    )
    assert_rows_equal(
        classify.page_matches(pages_df, rules).select("address"), [("10.0.0.0",)]
    )
    with pytest.raises(InvalidRules, match="line 2.*not closed"):
        load_rules(rule_files(page=PAGE_HEADER + r"A,,a\(b,,,"), PAGE_RULES)


def test_try_patterns_reports_matching_lines(frame):
    pages_df = frame(
        "page_sources",
        [
            {"file_name": "a", "body": "x\n\nab AB\r\nab\n"},
            {"file_name": "b", "body": ""},
        ],
    )
    matches_df = classify.try_patterns(pages_df, ["ab", "ab$", "^$", "x*", r"x\s"])
    assert_rows_equal(
        matches_df, [(1, "a", 2, 3), (2, "a", 1, 4), (3, "a", 1, 2), (4, "a", 4, 1)]
    )
    with pytest.raises(InvalidRules, match="Pattern 2"):
        classify.try_patterns(pages_df, ["a", "[[:vowel:]]"])


def test_fields_are_unquoted_but_not_trimmed(rule_files):
    body = BANNER_HEADER + '#A, x , 22 ,"ssh",say "hi"\\%,, \r\nB,,99999999999,,,,'
    first_rule, second_rule = load_rules(rule_files(banner=body), BANNER_RULES)
    assert first_rule == BannerRule(2, "#A", " x ", 22, "ssh", 'say "hi"\\%', None, " ")
    assert second_rule.port > 65535


def test_loads_example_rules_from_directory(spark, tmp_path):
    rules = load_rule_set(
        Estate(spark, tmp_path, {"rule_files": str(EXAMPLES / "rules")}).rule_files
    )
    assert rules.banner and rules.page


def test_rules_are_evaluated_against_labels_set_by_earlier_rules(frame):
    rules = [
        BannerRule(
            2,
            "Linux",
            "Alpha",
            port=22,
            info_pattern="%Alpha%",
            purpose="server",
            prev_os_name="Unknown",
        ),
        BannerRule(3, "Windows", port=445, prev_os_name="Unknown"),
        BannerRule(5, "Hypervisor", port=902, info_pattern="%", purpose="compute"),
    ]
    initial_os_names = {1: "Unknown", 2: "Unknown", 3: None, 4: "Unknown"}
    service_rows = [
        (1, 22, "Alpha"),
        (1, 902, None),
        (2, 22, "Alpha"),
        (2, 445, ""),
        (3, 22, "Alpha"),
        (4, 22, ""),
        (4, 80, "Alpha"),
    ]
    hosts_df = frame(
        "hosts",
        [{"id": id_, "os_name": os_name} for id_, os_name in initial_os_names.items()],
    )
    services_df = frame(
        "services",
        [dict(zip(["host_id", "port", "info"], row)) for row in service_rows],
    )
    classified_df = classify.classify_by_banner(hosts_df, services_df, rules).select(
        "id", "os_name", "os_flavor", "purpose", "comments"
    )
    expected = [
        (1, "Hypervisor", "Alpha", "compute", "banner-rule"),
        (2, "Linux", "Alpha", "server", "banner-rule"),
        (3, None, None, None, None),
        (4, "Unknown", None, None, None),
    ]
    assert_rows_equal(classified_df, expected)
    assert_rows_equal(classify.classify_by_banner(hosts_df, services_df, []), hosts_df)


def test_non_converging_classification_stops_after_ten_iterations(frame):
    transitions = [("A", "Via"), ("B", "A"), ("Via", "B")]
    rules = [
        BannerRule(rule_no, new_os, prev_os_name=prev_os)
        for rule_no, (prev_os, new_os) in enumerate(transitions)
    ]
    hosts_df = frame("hosts", [{"id": 1, "os_name": "A"}])
    services_df = frame("services", [{"host_id": 1, "port": 22}])
    assert_rows_equal(
        classify.classify_until_stable(hosts_df, services_df, rules),
        [(1, "A", None, None, 10)],
    )
