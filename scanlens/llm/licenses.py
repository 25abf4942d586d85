"""Detect license statements with ordered signature rules, using built-in DataFrame functions.

Each text is tokenized once. A rule runs only if all its keywords appear in the text, so most texts skip
the rule regexes entirely. Overlapping detections are resolved by containment and priority.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from scanlens.functions.arrays import let
from scanlens.functions.literals import constant
from scanlens.functions.text import ascii_lower
from scanlens.llm.frames import with_struct_fields
from scanlens.llm.license_rules import RULES, Rule

# Matches a run of digits, letters and non-ASCII characters in lowercased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TYPE = "array<struct<rule: int, label: string, priority: int, keywords: array<string>, regex: string>>"


def extract_keywords(rule: Rule) -> list[str]:
    """Return the uppercase words in a rule's pattern, converted to lowercase."""
    keywords = [word.lower() for word in re.findall(r"\d*[A-Z][A-Z\d]*", rule.pattern)]
    if not keywords:
        raise ValueError(f"The pattern {rule.pattern!r} has no keyword in capitals.")
    return keywords


def _compile_rule(rule_idx: int, rule: Rule) -> dict:
    """Compile a rule to match text where each word is prefixed with its index, as in ``<0>mit<1>license<``.

    Each match then includes its own position, which avoids counting the preceding words.
    """
    pattern = rule.pattern.lower().replace(r"\w", "[^<]").replace(" ", r"<\d++>")
    fields = {
        "rule": rule_idx,
        "label": rule.label,
        "priority": rule.priority,
        "keywords": extract_keywords(rule),
    }
    return {**fields, "regex": rf"<\d++>(?:{pattern})(?=<)"}


def _detect_licenses(words: Column, rules: Column) -> Column:
    """Return all rule matches, sorted by ``first_word``."""

    def find_matches(indexed_text: Column, rule: Column) -> Column:
        def parse_match(match: Column) -> Column:
            first_word = (
                regexp_extract(match, r"^<(\d+)>", 1).cast("int").alias("first_word")
            )
            last_word = (
                regexp_extract(match, r"<(\d+)>[^<]*$", 1)
                .cast("int")
                .alias("last_word")
            )
            return struct(
                first_word,
                last_word,
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            )

        return transform(regexp_extract_all(indexed_text, rule.regex, 0), parse_match)

    indexed_words = transform(
        words, lambda word, i: concat(lit("<"), i.cast("string"), lit(">"), word)
    )
    indexed_text = concat(array_join(indexed_words, ""), lit("<"))
    return let(
        indexed_text,
        lambda text: sort_array(
            flatten(transform(rules, lambda rule: find_matches(text, rule)))
        ),
    )


def _suppresses(detection: Column, other: Column) -> Column:
    """Return whether ``detection`` overlaps ``other`` and takes precedence over it."""

    def contains(outer: Column, inner: Column) -> Column:
        return (outer.first_word <= inner.first_word) & (
            inner.last_word <= outer.last_word
        )

    overlaps = (detection.first_word <= other.last_word) & (
        other.first_word <= detection.last_word
    )
    ranks_higher = array(-detection.priority, detection.rule) < array(
        -other.priority, other.rule
    )
    is_strictly_nested = contains(detection, other) != contains(other, detection)
    return overlaps & when(is_strictly_nested, contains(detection, other)).otherwise(
        ranks_higher
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Add a ``suppressed`` flag to each detection. The input must be sorted by ``first_word``.

    At most one match per rule starts at any word, so overlapping detections are at most ``radius`` elements apart.
    """

    def flag_detections(radius: Column) -> Column:
        def flag_detection(detection: Column, i: Column) -> Column:
            neighbor_indices = sequence(
                greatest(i - radius, lit(0)), least(i + radius, size(detections) - 1)
            )
            is_suppressed = exists(
                neighbor_indices, lambda j: _suppresses(detections[j], detection)
            )
            return detection.withField("suppressed", is_suppressed)

        return transform(detections, flag_detection)

    max_span = array_max(
        transform(
            detections, lambda detection: detection.last_word - detection.first_word + 1
        )
    )
    return let(max_span * size(array_distinct(detections.rule)), flag_detections)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row's full ``text`` and add ``n_words``, ``detections``, ``licenses`` and ``license_score``.

    Each detection has zero-based ``first_word`` and ``last_word`` positions, the ``rule`` index in ``rules``,
    that rule's ``label`` and ``priority``, and a ``suppressed`` flag. A detection is suppressed by a longer one
    that contains it, e.g. "CC BY" by "CC BY-NC". Other overlaps are resolved by highest priority, then earliest
    rule. ``licenses`` holds the sorted, distinct labels of the unsuppressed detections, and ``license_score``
    is their highest priority divided by 100, or 0 if there are none.

    Null text is treated as empty and has no words. Returns one row per input row, without a shuffle.
    """
    compiled_rules = [
        _compile_rule(rule_idx, rule) for rule_idx, rule in enumerate(rules)
    ]
    all_rules = constant(compiled_rules, _RULE_TYPE)
    all_keywords = constant(
        sorted({word for rule in compiled_rules for word in rule["keywords"]}),
        "array<string>",
    )

    def scan(words: Column) -> Column:
        def apply_candidate_rules(matched_keywords: Column) -> Column:
            def has_keywords(rule: Column) -> Column:
                return forall(
                    rule.keywords, lambda word: array_contains(matched_keywords, word)
                )

            candidates = F.filter(all_rules, has_keywords)
            detections = let(
                candidates,
                lambda rules: when(
                    size(rules) > 0,
                    let(_detect_licenses(words, rules), _resolve_overlaps),
                ),
            )
            return coalesce(when(size(matched_keywords) > 0, detections), array())

        def summarize(detections: Column) -> Column:
            unsuppressed = F.filter(detections, lambda detection: ~detection.suppressed)
            return struct(
                size(words).cast("bigint").alias("n_words"),
                detections.alias("detections"),
                sort_array(array_distinct(unsuppressed.label)).alias("licenses"),
                coalesce(array_max(unsuppressed.priority) / 100, lit(0.0)).alias(
                    "license_score"
                ),
            )

        return let(
            let(array_intersect(words, all_keywords), apply_candidate_rules), summarize
        )

    lowercase_text = ascii_lower(coalesce("text", lit("")))
    return with_struct_fields(
        docs, let(regexp_extract_all(lowercase_text, lit(WORD), 0), scan)
    )
