"""Validate and load CSV rule files: a header line, then one rule per line."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, from_csv, lit, lower, when

from scanlens.functions.literals import constant_table, quote
from scanlens.functions.text import null_if_empty, strip
from scanlens.rules import (
    MAX_INLINE_RULES,
    BannerRule,
    InvalidRules,
    PageRule,
    RuleSet,
    Rules,
    RuleTable,
    raise_on_rule_errors,
)
from scanlens.session import run_concurrently
from scanlens.storage import write_scratch_table


@dataclass(frozen=True)
class RuleFormat:
    """Schema and validation checks for one kind of rule file.

    ``checks`` maps each error code to the SQL condition that triggers it, evaluated on the trimmed fields
    and the raw ``line``. ``typed`` maps non-string fields to their converters.
    """

    kind: str
    active_file: str
    rule_class: type
    fields: tuple[str, ...]
    checks: dict[str, str]
    typed: dict[str, Callable[[str], Column]]
    may_be_empty: bool


def _port(field: str) -> Column:
    digits = null_if_empty(strip(field))
    # A value that overflows an int must not become null, which would match every port.
    return when(digits.isNotNull(), coalesce(digits.try_cast("int"), lit(2**31 - 1)))


def _parse_boolean(field: str) -> Column:
    return lower(strip(field)).eqNullSafe("true")


BANNER_RULES = RuleFormat(
    kind="banner",
    active_file="banner_rules.csv",
    rule_class=BannerRule,
    fields=(
        "os_name",
        "os_flavor",
        "port",
        "service_name",
        "info_pattern",
        "purpose",
        "prev_os_name",
    ),
    checks={
        "os_name_required": "os_name = ''",
        "bad_port": "port RLIKE '[^0-9]'",
        "unmatched_quote": r"regexp_count(line, '\'') % 2 = 1",
    },
    typed={"port": _port},
    may_be_empty=False,
)

PAGE_RULES = RuleFormat(
    kind="page",
    active_file="page_rules.csv",
    rule_class=PageRule,
    fields=("os_name", "os_flavor", "grep_pattern", "info", "purpose", "only_unknown"),
    checks={
        "os_name_required": "os_name = ''",
        "pattern_required": "grep_pattern = ''",
        "bad_only_unknown": "lower(only_unknown) NOT IN ('true', 'false', '')",
    },
    typed={"only_unknown": _parse_boolean},
    may_be_empty=True,
)


def _validate_lines(rule_files: DataFrame, rule_format: RuleFormat) -> DataFrame:
    """Return every line of the rule files of one kind, with its 1-based line number and an ``errors`` array."""
    # Evaluate expressions on the body before exploding; otherwise every line would carry the whole file.
    files = rule_files.filter(col("kind") == rule_format.kind).selectExpr(
        "file_name", "body = '' AS empty", r"split(body, '\r\n|\r|\n') AS lines"
    )
    lines = files.selectExpr(
        "file_name", "empty", "posexplode_outer(lines) AS (place, line)"
    )
    trimmed_fields = {
        field: strip(expr(f"split_part(line, ',', {pos})"))
        for pos, field in enumerate(rule_format.fields, start=1)
    }
    field_errors = ", ".join(
        f"IF({condition}, '{error}', NULL)"
        for error, condition in rule_format.checks.items()
    )
    return lines.withColumns(
        {"blank": strip("line") == "", **trimmed_fields}
    ).selectExpr(
        "file_name",
        "IF(empty, 0, place + 1) AS line_no",
        "line",
        "place > 0 AND NOT blank AS is_rule",
        f"""CASE
            WHEN empty AND {not rule_format.may_be_empty} THEN array('empty_file')
            WHEN blank THEN array()
            WHEN regexp_count(line, ',') <> {len(rule_format.fields) - 1} THEN array('comma_count')
            WHEN place = 0 THEN array()
            ELSE array_compact(array({field_errors}))
        END AS errors""",
    )


def _with_fields(lines: DataFrame, rule_format: RuleFormat) -> DataFrame:
    schema = ", ".join(f"{field} string" for field in rule_format.fields)
    parsed = lines.withColumn("rule", from_csv("line", schema, {"escape": '"'})).select(
        "*", "rule.*"
    )
    return parsed.withColumns(
        {field: convert(field) for field, convert in rule_format.typed.items()}
    )


def validate(
    rule_files: DataFrame, rule_format: RuleFormat, required: Sequence[str] = ()
) -> DataFrame:
    """Return one row per format error, with ``file_name``, ``line_no`` and ``error``.

    Line 0 marks a file-level error: the file is empty, or it is ``required`` and missing.
    """
    errors = _validate_lines(rule_files, rule_format).selectExpr(
        "file_name", "line_no", "explode(errors) AS error"
    )
    if not required:
        return errors
    expected = constant_table(
        rule_files.sparkSession,
        [{"file_name": name} for name in required],
        "file_name string",
    )
    missing = expected.join(
        rule_files.filter(col("kind") == rule_format.kind), "file_name", "left_anti"
    )
    return errors.unionByName(
        missing.selectExpr("file_name", "0 AS line_no", "'missing_file' AS error")
    )


def rule_table(rule_files: DataFrame, rule_format: RuleFormat) -> DataFrame:
    """Return the rules from all files that pass validation. ``rule_no`` is the line number; text is not trimmed."""
    lines = _validate_lines(rule_files, rule_format).filter("is_rule")
    valid_lines = lines.join(
        validate(rule_files, rule_format), "file_name", "left_anti"
    )
    return _with_fields(valid_lines, rule_format).selectExpr(
        "file_name", "line_no AS rule_no", *rule_format.fields
    )


def collect_rules(
    rows: list[Row], rule_format: RuleFormat, source: str, unit: str
) -> Rules:
    """Build rules from a small list of rows with ``rule_no``, ``is_rule``, ``errors`` and the rule fields.

    Raises ``InvalidRules`` if any row is invalid.
    """
    rules, errors = [], []
    for row in sorted(rows, key=lambda row: row.rule_no or 0):
        errors += [(row.rule_no, error) for error in row.errors]
        if row.is_rule and not row.errors:
            try:
                rules.append(
                    rule_format.rule_class(
                        row.rule_no,
                        **{field: row[field] for field in rule_format.fields},
                    )
                )
            except ValueError as error:
                errors.append((row.rule_no, error))
    raise_on_rule_errors(errors, source, unit)
    return rules


def load_rules(
    rule_files: DataFrame, rule_format: RuleFormat, file_name: str | None = None
) -> Rules:
    """Load the rules from one file, by default the active one. Raises ``InvalidRules`` with the first errors.

    A small file is collected into a list. A larger one is validated on the executors and stays distributed
    as a ``RuleTable``.
    """
    file_name = file_name or rule_format.active_file
    lines = _with_fields(
        _validate_lines(
            rule_files.filter(f"file_name = {quote(file_name)}"), rule_format
        ),
        rule_format,
    )
    lines = lines.selectExpr(
        "line_no AS rule_no", "is_rule", "errors", *rule_format.fields
    )
    head = lines.filter(col("rule_no") <= MAX_INLINE_RULES + 1).collect()
    if not head:
        raise InvalidRules(f"{file_name}: missing_file")
    if len(head) <= MAX_INLINE_RULES:
        return collect_rules(head, rule_format, file_name, "line")
    lines = write_scratch_table(lines)
    raise_on_rule_errors(
        lines.selectExpr("rule_no", "explode(errors) AS error"), file_name, "line"
    )
    return RuleTable.of_rows(
        lines.filter("is_rule"), rule_format.rule_class, file_name, "line"
    )


def load_rule_set(rule_files: DataFrame) -> RuleSet:
    """Load the active banner and page rule files. Raises ``InvalidRules`` if either is missing or invalid."""
    return RuleSet(
        *run_concurrently(
            rule_files.sparkSession,
            lambda: load_rules(rule_files, BANNER_RULES),
            lambda: load_rules(rule_files, PAGE_RULES),
        )
    )
