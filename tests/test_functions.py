import ipaddress
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, struct

from scanlens.functions import patterns
from scanlens.functions.literals import constant_table, quote
from scanlens.functions.network import (
    address_order,
    extract_dotted_quads,
    subnet,
    url_host,
    url_port,
)
from scanlens.functions.text import (
    ascii_lower,
    fingerprint,
    format_for_display,
    parse_bounded_int,
)
from scanlens.functions.times import format_utc, from_epoch, format_duration, utc_date
from tests import plain

FEW_EXAMPLES = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression for each input value of the ``text`` column."""

    def evaluate_expression(expression, texts):
        df = constant_table(spark, [{"text": text} for text in texts], "text string")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_addresses_sort_by_family_and_numeric_value(evaluate):
    rng = random.Random(1)
    addresses = [
        ipaddress.IPv4Address(rng.getrandbits(rng.choice([8, 16, 32])))
        for _ in range(60)
    ]
    for _ in range(120):
        addresses.append(
            ipaddress.IPv6Address(
                ":".join(rng.choice(["0", "0", "1", "a0", "ffff"]) for _ in range(8))
            )
        )
    addresses += map(
        ipaddress.ip_address,
        ["::", "::ffff:10.0.0.2", "::ffff:9.0.0.200", "255.255.255.255"],
    )
    invalid = sorted(
        ["", "1.2.3", "256.1.1.1", "1::2::3", "host", "Zeta", "é", "10.0.0.1\n"]
    )
    expected = [
        str(address)
        for address in sorted(set(addresses), key=ipaddress.get_mixed_type_key)
    ] + invalid
    sort_keys = evaluate(address_order("text"), expected)
    assert sort_keys == sorted(set(sort_keys))


def test_subnets_and_dotted_quads(evaluate):
    assert evaluate(subnet("text"), ["10.4.7.99", "fd00::1"]) == ["10.4.7.0/24", "ipv6"]
    names = ["http.10.1.2.3.80.txt", "1234.5.6.7890", "1.2.3.4.5.6.7.8", "none"]
    assert evaluate(extract_dotted_quads("text"), names) == [
        ["10.1.2.3"],
        ["234.5.6.789"],
        ["1.2.3.4", "5.6.7.8"],
        [],
    ]


def test_url_host_and_port(evaluate):
    cases = {
        "HTTP://Example.test": ("example.test", 80),
        "https://10.0.0.1/a:81": ("10.0.0.1", 443),
        "https://[FD00::1]:8443?x": ("fd00::1", 8443),
        "http://someone@10.0.0.1:/": ("10.0.0.1", 80),
        "http://10.0.0.1:99999999999": ("10.0.0.1", None),
    }
    assert evaluate(struct(url_host("text"), url_port("text")), cases) == list(
        cases.values()
    )
    assert (
        evaluate(url_host("text"), ["ftp://10.0.0.1", "http://a:b", "", None])
        == [None] * 4
    )


def test_text_helpers(evaluate):
    assert evaluate(ascii_lower("text"), ["ABC", "ÉCRAN", None]) == [
        "abc",
        "Écran",
        None,
    ]
    assert evaluate(
        format_for_display("text", width=3), [None, "", " ", "ééé", "abcd"]
    ) == ["-", "-", " ", "ééé", "abc..."]
    numbers = ["0080", "65535", "0", "65536", "+1", "1.0", "", "9" * 30]
    assert (
        evaluate(expr(parse_bounded_int("text", 1, 65535)), numbers)
        == [80, 65535] + [None] * 6
    )


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("-", None),
        (None, "-"),
        (None, None),
    ]
    df = constant_table(
        spark, [{"a": a, "b": b} for a, b in pairs], "a string, b string"
    )
    assert df.select(fingerprint("a", "b")).distinct().count() == len(pairs)


def test_time_helpers_use_utc_regardless_of_session_timezone(evaluate):
    seconds = col("text").cast("bigint")
    formatted = evaluate(
        format_utc(from_epoch(seconds), "HH:mm MMM dd yyyy"),
        ["1740956700", "9" * 17, None],
    )
    assert formatted == ["23:05 Mar 02 2025", None, None]
    assert evaluate(utc_date(from_epoch(seconds)).cast("string"), ["-1", "86399"]) == [
        "1969-12-31",
        "1970-01-01",
    ]
    assert evaluate(format_duration(seconds), ["3725", "0", "-1"]) == [
        "62:05",
        "0:00",
        None,
    ]


def test_quoted_literals_round_trip_through_sql_parser(evaluate):
    texts = ["it's", "\\", "\\%", "\\u0041", "${env:HOME}", "' OR true --", "é\n"]
    assert evaluate(expr(f"array({', '.join(map(quote, texts))})"), [""]) == [texts]


@FEW_EXAMPLES
@given(
    st.lists(st.text("ab%_\\'$.", max_size=5), min_size=25, max_size=25),
    st.lists(st.text("ab%_\\'\n", max_size=4), min_size=40, max_size=40),
)
def test_like_matches_reference_implementation(evaluate, like_patterns, texts):
    matches = expr(
        f"array({', '.join(patterns.like('text', pattern) for pattern in like_patterns)})"
    )
    assert evaluate(matches, texts) == [
        [plain.like(text, pattern) for pattern in like_patterns] for text in texts
    ]


def test_percent_is_the_only_wildcard_in_check_patterns(evaluate):
    texts = ["x a_\\\nb y", "aX\\b", "A_\\b", None]
    assert evaluate(expr(patterns.holds("text", "a_\\%b")), texts) == [
        True,
        False,
        False,
        None,
    ]


def test_basic_regular_expressions(evaluate):
    cases = [
        ("acme.print", "ACME-PRINT", True),
        ("acme.print", "acme\nprint", False),
        ("acme.print", "acme\rprint", True),
        ("a+b", "aab", False),
        ("(a|b)?{1}", "x(A|b)?{1}", True),
        ("^ab$", "x\nab\ny", True),
        ("^ab$", "ab\r\n", False),
        ("a^b$c", "a^b$c", True),
        ("*a", "*a", True),
        ("^*a", "a", False),
        ("xab*c", "xac", True),
        ("a[^x]b", "a\nb", False),
        ("[]a-c]z", "]Z", True),
        ("[a&&b]", "&", True),
        ("[a-]x", "-x", True),
        ("mère", "MÈRE", False),
        ("mère", "MèRE", True),
        ("x*", "", False),
        (r"a\.b", "axb", False),
        (r"^[[:upper:][:digit:]]\{3\}$", "a1B", True),
        (r"^a\{2,\}b\{,1\}$", "aaabb", False),
        (r"a[[:space:]]\+b\|a\Wb", "a\nb", False),
        (r"x[^[:alpha:]].y", "xé😀y", True),
        (r"\(^a\|b$\)c*", "cab\nc", True),
        (r"\(ab*\)-.*\1$", "abb- AB\nab-xAB", True),
        (r"\(a\)\10", "aa0", True),
        (r"\<b\>", "éb_", False),
        (r"\<b\>", "ébé", True),
        (r"^ab\+\?c", "ac", True),
        (r"[\w]", "\\", True),
    ]
    matches = expr(
        f"array({', '.join(patterns.line_matches('text', 'lower(text)', case[0]) for case in cases)})"
    )
    results = evaluate(matches, [text for _, text, _ in cases])
    assert [
        (*case[:2], results[index][index]) for index, case in enumerate(cases)
    ] == cases


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "^"]),
            st.lists(
                st.sampled_from(
                    ["a", "B", "+", ".", ".*", ".*", "a*", "[^a]", "[ab]*"]
                ),
                min_size=1,
                max_size=6,
            ),
            st.sampled_from(["", "$"]),
        ).map(lambda parts: parts[0] + "".join(parts[1]) + parts[2]),
        min_size=25,
        max_size=25,
    ),
    st.lists(
        st.text("aAb+\r\n", max_size=7).map(lambda text: text + "b"),
        min_size=40,
        max_size=40,
    ),
)
def test_regex_matches_reference_implementation(evaluate, regexes, texts):
    matches = expr(
        f"array({', '.join(patterns.line_matches('text', 'lower(text)', regex) for regex in regexes)})"
    )
    assert evaluate(matches, texts) == [
        [plain.grep(text, regex) for regex in regexes] for text in texts
    ]


def test_repetitive_text_does_not_cause_catastrophic_backtracking(evaluate):
    matches = expr(
        f"array({patterns.holds('text', 'aa%b%c')}, {patterns.line_matches('text', 'text', 'aa.*b.*c')})"
    )
    repetitive_text = "aa b " * 200_000
    assert evaluate(matches, [repetitive_text, repetitive_text + "c"]) == [
        [False, False],
        [True, True],
    ]


@pytest.mark.parametrize(
    "pattern",
    ["a\\", r"\(a", r"a\)", r"\1", r"a\{2", r"a\{3,2\}", "[[:x:]]", "[abc", "[z-a]"],
)
def test_malformed_regular_expressions_are_rejected(pattern):
    with pytest.raises(ValueError, match="Cannot use the pattern"):
        patterns.line_matches("text", "lowered", pattern)
