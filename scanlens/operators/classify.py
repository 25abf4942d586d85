"""Classify hosts with ordered rules.

Services and pages are scanned once, regardless of the number of rules: a short list is evaluated in one projection,
and a large rule set is joined through ``rule_index``. Each match includes its rule's guard and new values. A host's
matches, at most one per rule, are then applied in rule order, because a guard checks the label set by earlier rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    lower,
    size,
    sort_array,
)

from scanlens.functions.literals import constant, constant_table
from scanlens.functions.network import addresses_from_file_name
from scanlens.functions.patterns import line_matches
from scanlens.operators.joins import join_aggregate
from scanlens.operators.partitioning import repartition_if_small
from scanlens.operators.rule_index import match_rule_predicates
from scanlens.rules import (
    MAX_INLINE_RULES,
    BannerRule,
    InvalidRules,
    PageRule,
    RuleClass,
    Rules,
    RuleTable,
)
from scanlens.schemas import UNKNOWN_OS

# Values written to hosts.comments when a rule of each type fires.
BANNER_MARKER = "banner-rule"
PAGE_MARKER = "page-rule"

_LABEL_COLUMNS = ("os_name", "os_flavor", "purpose")
_UPDATABLE_COLUMNS = (*_LABEL_COLUMNS, "info")
_EFFECT_FIELDS = ("guard", *_UPDATABLE_COLUMNS)


def _rule_effects_literal(rules: Rules) -> Column:
    effects = [
        {
            "rule_no": rule.rule_no,
            **{name: getattr(rule, name) or None for name in _EFFECT_FIELDS},
        }
        for rule in rules
    ]
    return constant(
        effects,
        "array<struct<rule_no int, "
        + ", ".join(f"{name} string" for name in _EFFECT_FIELDS)
        + ">>",
    )


def _match_rules_by_join(df: DataFrame, key: str, rules: RuleTable) -> DataFrame:
    guard_sql = (
        f"coalesce(prev_os_name, IF(only_unknown, '{UNKNOWN_OS}', NULL)) AS guard"
    )
    effects = rules.rows.selectExpr(
        "test", f"struct(rule_no, {guard_sql}, {', '.join(_UPDATABLE_COLUMNS)}) AS rule"
    )
    return (
        match_rule_predicates(df, key, rules).join(effects, "test").select(key, "rule")
    )


def _matches(df: DataFrame, key: str, rules: Rules, rule_class: RuleClass) -> DataFrame:
    """Return ``key`` and a ``rule`` struct (number, guard and new values) for each matching row and rule pair."""
    if isinstance(rules, RuleTable) or len(rules) > MAX_INLINE_RULES:
        return _match_rules_by_join(
            df, key, RuleTable.of(df.sparkSession, rules, rule_class)
        )
    # array_compact keeps the predicates out of whole-stage code generation, where they would form one method
    # too large for the JVM to compile and run five times slower.
    match_sql = ", ".join(
        f"IF({rule.condition()}, {index}, NULL)" for index, rule in enumerate(rules)
    )
    matched = df.selectExpr(
        key, f"explode(array_compact(CAST(array({match_sql}) AS array<int>))) AS place"
    )
    return matched.select(key, _rule_effects_literal(rules)[col("place")].alias("rule"))


def banner_rule_inputs(services: DataFrame) -> DataFrame:
    """Select the service columns needed to evaluate banner rules."""
    return repartition_if_small(services.select("host_id", "port", "name", "info"))


def page_rule_inputs(pages: DataFrame) -> DataFrame:
    """Select pages with an address in their file name and add the lowercase body as ``lowered``."""
    pages_with_address = pages.select("file_name", "body").filter(
        size(addresses_from_file_name()) > 0
    )
    return repartition_if_small(pages_with_address).withColumn("lowered", lower("body"))


def banner_matches(services: DataFrame, rules: Rules) -> DataFrame:
    """Return ``host_id`` and ``rule`` for each rule match on a service in any state. May contain duplicates."""
    return _matches(banner_rule_inputs(services), "host_id", rules, BannerRule)


def page_matches(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return ``file_name``, ``address`` and ``rule`` for each page, address in its file name and matching rule."""
    matches = _matches(page_rule_inputs(pages), "file_name", rules, PageRule)
    return matches.select(
        "file_name", explode(addresses_from_file_name()).alias("address"), "rule"
    )


def try_patterns(pages: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the count of matching ``lines`` and the first line number for each draft pattern and matching page.

    Patterns are numbered from 1. Raises ``InvalidRules`` with the number of a malformed pattern before matching starts.
    """
    match_exprs = []
    for pattern_no, pattern in enumerate(patterns, start=1):
        try:
            page_match, line_match = line_matches(
                "body", "lowered", pattern
            ), line_matches("line", "lower(line)", pattern)
        except ValueError as error:
            raise InvalidRules(f"Pattern {pattern_no}: {error}") from None
        lines_sql = r"regexp_extract_all(body, '[^\n]*+\n|[^\n]++', 0)"
        match_exprs.append(
            f"IF({page_match}, array_compact(transform({lines_sql}, (line, n) -> IF({line_match}, n + 1, NULL))), NULL)"
        )
    line_numbers_sql = f"CAST(array({', '.join(match_exprs)}) AS array<array<bigint>>)"
    return (
        repartition_if_small(pages)
        .withColumn("lowered", lower("body"))
        .selectExpr("file_name", f"posexplode({line_numbers_sql}) AS (place, found)")
        .filter("size(found) > 0")
        .selectExpr(
            "place + 1 AS pattern_no",
            "file_name",
            "bigint(size(found)) AS lines",
            "found[0] AS first_line",
        )
    )


def collect_matched_rules(matches: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key`` with its ``matched`` rules, deduplicated and sorted in rule order."""
    return matches.groupBy(key).agg(sort_array(collect_set("rule")).alias("matched"))


def _rule_pass_sql(initial_state: str) -> str:
    """Build SQL that applies the ``matched`` rules to the ``initial_state`` struct and records which ones ``fired``."""
    new_values = ", ".join(
        f"coalesce(rule.{field}, host.{field}) AS {field}"
        for field in _UPDATABLE_COLUMNS
    )
    return f"""aggregate(coalesce(matched, array()), {initial_state}, (host, rule) -> IF(
        rule.guard IS NULL OR rule.guard = host.os_name,
        struct({new_values}, array_append(host.fired, rule.rule_no) AS fired),
        host))"""


_INITIAL_STATE_SQL = (
    f"struct({', '.join(_UPDATABLE_COLUMNS)}, CAST(array() AS array<int>) AS fired)"
)


def _apply_matched_rules(matched_hosts: DataFrame, marker: str) -> DataFrame:
    with_outcome = matched_hosts.withColumn(
        "outcome", expr(_rule_pass_sql(_INITIAL_STATE_SQL))
    )
    updates = {
        field: expr(f"outcome.{field}") for field in (*_UPDATABLE_COLUMNS, "fired")
    }
    updates["comments"] = expr(f"IF(size(outcome.fired) > 0, '{marker}', comments)")
    return with_outcome.withColumns(updates).drop("effects", "outcome")


def _with_banner_matches(
    hosts: DataFrame, services: DataFrame, rules: Rules
) -> DataFrame:
    matched_rules = collect_matched_rules(banner_matches(services, rules), "host_id")
    return hosts.join(matched_rules.withColumnRenamed("host_id", "id"), "id", "left")


def classify_by_banner(
    hosts: DataFrame, services: DataFrame, rules: Rules
) -> DataFrame:
    """Apply one pass of the banner rules to the hosts."""
    return _apply_matched_rules(
        _with_banner_matches(hosts, services, rules), BANNER_MARKER
    ).drop("matched", "fired")


def classify_by_page(hosts: DataFrame, matched_rules: DataFrame) -> DataFrame:
    """Apply one pass of the page rules to the hosts, given the per-address output of ``collect_matched_rules``."""
    return _apply_matched_rules(
        join_aggregate(hosts, matched_rules, ["address"], "left"), PAGE_MARKER
    ).drop("matched", "fired")


def get_page_label_updates(hosts: DataFrame, matched_rules: DataFrame) -> DataFrame:
    """Return only the hosts on which a page rule fires, with their new values and the last rule that fired."""
    classified = _apply_matched_rules(
        join_aggregate(hosts, matched_rules, ["address"]), PAGE_MARKER
    )
    return classified.selectExpr(
        "id AS host_id",
        "address",
        *_UPDATABLE_COLUMNS,
        "explode(slice(fired, -1, 1)) AS rule_no",
    )


def _count_rule_usage(classified: DataFrame, rules: Rules) -> DataFrame:
    counts = (
        classified.selectExpr("explode(matched.rule_no) AS rule_no", "fired")
        .groupBy("rule_no")
        .agg(
            count("*").alias("matched"),
            expr("count_if(array_contains(fired, rule_no)) AS fired"),
            expr("count_if(array_max(fired) = rule_no) AS decided"),
        )
    )
    if isinstance(rules, RuleTable):
        all_rules = rules.rows.select("rule_no", "os_name")
    else:
        rule_rows = [
            {"rule_no": rule.rule_no, "os_name": rule.os_name} for rule in rules
        ]
        all_rules = constant_table(
            classified.sparkSession, rule_rows, "rule_no int, os_name string"
        )
    return all_rules.join(counts, "rule_no", "left").fillna(0)


def banner_rule_usage(hosts: DataFrame, services: DataFrame, rules: Rules) -> DataFrame:
    """Count the hosts on which each banner rule ``matched``, ``fired`` and fired last (``decided``)."""
    return _count_rule_usage(
        _apply_matched_rules(
            _with_banner_matches(hosts, services, rules), BANNER_MARKER
        ),
        rules,
    )


def page_rule_usage(hosts: DataFrame, pages: DataFrame, rules: Rules) -> DataFrame:
    """Compute the same counts as ``banner_rule_usage`` for page rules."""
    matched_rules = collect_matched_rules(page_matches(pages, rules), "address")
    return _count_rule_usage(
        _apply_matched_rules(
            join_aggregate(hosts, matched_rules, ["address"]), PAGE_MARKER
        ),
        rules,
    )


def rule_change_impact(
    hosts: DataFrame, services: DataFrame, old_rules: Rules, new_rules: Rules
) -> DataFrame:
    """Return the hosts that the old and new banner rules label differently, with both sets of labels."""
    for version, rules in (("old", old_rules), ("new", new_rules)):
        hosts = (
            _with_banner_matches(hosts, services, rules)
            .withColumn(
                version, explode(array(expr(_rule_pass_sql(_INITIAL_STATE_SQL))))
            )
            .drop("matched")
        )
    label_exprs = [
        f"{version}.{label} AS {version}_{label}"
        for label in _LABEL_COLUMNS
        for version in ("old", "new")
    ]
    unchanged_sql = " AND ".join(
        f"old.{label} <=> new.{label}" for label in _LABEL_COLUMNS
    )
    return hosts.filter(f"NOT ({unchanged_sql})").selectExpr(
        "id AS host_id", "address", *label_exprs
    )


def classify_until_stable(
    hosts: DataFrame, services: DataFrame, rules: Rules, max_passes: int = 10
) -> DataFrame:
    """Reapply the banner rules until labels converge, up to ``max_passes``, counting the passes that changed each host.

    Hosts are independent, so all passes run within a single row, with no shuffle between them.
    Once a pass leaves a host's labels unchanged, the host has converged and skips the remaining passes.
    """
    unchanged_sql = " AND ".join(
        f"after.{label} <=> run.host.{label}" for label in _LABEL_COLUMNS
    )
    next_state_sql = f"""transform(array({_rule_pass_sql("run.host")}), after ->
        IF({unchanged_sql}, run, struct(after AS host, pass_no AS changing_passes)))[0]"""
    final_state_sql = f"""aggregate(sequence(1, {max_passes:d}), struct({_INITIAL_STATE_SQL} AS host, 0 AS changing_passes),
        (run, pass_no) -> IF(run.changing_passes < pass_no - 1, run, {next_state_sql}))"""
    return (
        _with_banner_matches(hosts, services, rules)
        .selectExpr("id AS host_id", f"{final_state_sql} AS run")
        .select(
            "host_id",
            *(f"run.host.{label}" for label in _LABEL_COLUMNS),
            "run.changing_passes",
        )
    )
