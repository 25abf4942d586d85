"""Compile user-defined patterns into SQL predicates.

Predicates are built as SQL strings so that the hundreds generated from a rule file reach the JVM
in a single call. Each starts with a substring prefilter that skips the regex for most rows.

Banners and pages come from the scanned hosts and can be long and repetitive. The generated regexes
therefore match the first occurrence of each segment between wildcards, without backtracking.
"""

import json
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    struct,
    transform,
    when,
)

from scanlens.functions.automaton import accepts, positions_accept
from scanlens.functions.literals import quote
from scanlens.functions.matchers import (
    AUTOMATON_TYPE,
    POSITIONS_TYPE,
    first_occurrence,
    matcher,
)

_LIKE_TOKEN = re.compile(r"\\.|.", re.DOTALL)


def like(column: str, pattern: str) -> str:
    """Build a full-match LIKE predicate: ``%`` matches any text, ``_`` one character, and a backslash escapes."""
    segments, literal_runs = [""], [""]
    for token in _LIKE_TOKEN.findall(pattern):
        if token == "%":
            segments.append("")
        else:
            segments[-1] += "." if token == "_" else re.escape(token[-1])
        if token in ("%", "_"):
            literal_runs.append("")
        else:
            literal_runs[-1] += token[-1]
    longest_literal = max(literal_runs, key=len)
    prefilter = f"contains({column}, {quote(longest_literal)})"
    if segments == ["", re.escape(longest_literal), ""]:
        return prefilter
    first, *rest = segments
    regex = (
        first
        + "".join(map(first_occurrence, rest[:-1]))
        + "".join(f".*{last}" for last in rest[-1:])
    )
    anchored_regex = rf"(?s)\A{regex}\z"
    return f"({prefilter} AND {column} RLIKE {quote(anchored_regex)})"


def like_parts(pattern: Column) -> dict[str, Column]:
    """Return the longest ``literal`` and the ``regex`` (null if the literal suffices) for a ``like`` pattern column."""

    def token_to_regex(token: Column) -> Column:
        escaped = concat(lit(r"\x{"), F.hex(F.ascii(right(token, lit(1)))), lit("}"))
        return when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(escaped)

    def with_length(literal_run: Column) -> Column:
        return struct(
            length(literal_run),
            regexp_replace(literal_run, r"(?s)\\(.)", "$1").alias("text"),
        )

    run_regex = r"(?:[^%_\\]++|\\.?+)*+"
    tokens = transform(
        regexp_extract_all(pattern, lit(f"(?s){_LIKE_TOKEN.pattern}"), 0),
        token_to_regex,
    )
    anchored_regex = concat(lit(r"(?s)\A(?>"), array_join(tokens, ""), lit(r"\z)"))
    return {
        "literal": array_max(
            transform(
                regexp_extract_all(pattern, lit(f"(?s){run_regex}"), 0), with_length
            )
        )["text"],
        "regex": when(~pattern.rlike(rf"(?s)\A%{run_regex}%\z"), anchored_regex),
    }


def holds(column: str, pattern: str) -> str:
    """Build a predicate that matches the pattern anywhere in the value, with ``%`` as the only special character."""
    return like(column, "%" + re.sub(r"[_\\]", r"\\\g<0>", pattern) + "%")


def search(columns: Sequence[str], pattern: str) -> str:
    """Build a case-insensitive predicate that matches a ``like`` pattern anywhere in any of the columns."""
    return (
        "("
        + " OR ".join(
            like(f"lower({column})", f"%{pattern.lower()}%") for column in columns
        )
        + ")"
    )


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _struct_literal(automaton: NamedTuple, data_type: str) -> str:
    return f"from_json({quote(json.dumps(automaton._asdict()))}, '{data_type}')"


def _match_with_automaton(
    column: str, literals: str, match_fn: Callable[[str, str], str], automaton: str
) -> str:
    """Build a predicate that runs the automaton only on lines containing one of the literals."""
    prefilter = f"exists({literals}, wanted -> contains(lower(one_line), wanted))"
    lines = rf"regexp_extract_all({column}, '(?md)^[^\n]*+', 0)"
    return f"exists({lines}, one_line -> {prefilter} AND {match_fn('one_line', automaton)})"


def line_matches(column: str, lowercase_column: str, pattern: str) -> str:
    """Build a predicate that searches each line for a POSIX basic regular expression, ignoring ASCII case.

    Only LF ends a line, and lines may have any length. ``lowercase_column`` must hold the same value, lowercased.
    """
    try:
        compiled = matcher(pattern)
    except ValueError as error:
        raise ValueError(f"Cannot use the pattern {pattern!r}: {error}.") from None
    literals = [quote(literal) for literal in compiled.literals]
    literals_sql = f"array({', '.join(literals)})"
    if compiled.automaton:
        predicate = _match_with_automaton(
            column,
            literals_sql,
            accepts,
            _struct_literal(compiled.automaton, AUTOMATON_TYPE),
        )
    elif compiled.positions:
        # Bind the automaton's tables to a lambda variable so they appear in the plan only once.
        match_sql = _match_with_automaton(
            column, literals_sql, positions_accept, "own_tables"
        )
        predicate = f"exists(array({_struct_literal(compiled.positions, POSITIONS_TYPE)}), own_tables -> {match_sql})"
    else:
        predicate = f"{_ascii_lower(column) if compiled.refers_back else column} RLIKE {quote(compiled.regex)}"
    if len(literals) > 1:
        prefilter = (
            f"exists({literals_sql}, wanted -> contains({lowercase_column}, wanted))"
        )
    else:
        prefilter = (
            f"contains({lowercase_column}, {literals[0]})"
            if compiled.literals[0]
            else f"{column} <> ''"
        )
    return f"({prefilter} AND {predicate})"


def line_matches_by_matcher(column: str, matcher_col: str) -> str:
    """Build a predicate like ``line_matches``, using each row's ``Matcher`` struct in ``matcher_col``."""
    literals = f"{matcher_col}.literals"
    return f"""CASE
        WHEN {column} = '' THEN false
        WHEN {matcher_col}.automaton IS NOT NULL THEN {_match_with_automaton(column, literals, accepts, f"{matcher_col}.automaton")}
        WHEN {matcher_col}.positions IS NOT NULL THEN {_match_with_automaton(column, literals, positions_accept, f"{matcher_col}.positions")}
        ELSE IF({matcher_col}.refers_back, {_ascii_lower(column)}, {column}) RLIKE {matcher_col}.regex
    END"""
