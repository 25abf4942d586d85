"""Rules that classify a host's operating system from its service banners or web pages.

Rules are applied in ``rule_no`` order. A ``None`` field is ignored when matching and when assigning labels.

Small rule sets are lists of objects that are inlined as predicates in the query plan. Rule sets of any size can use
a ``RuleTable``, which stays distributed and is applied with a join. Both produce the same labels.
"""

import hashlib
import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, fields
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    count,
    from_json,
    inline,
    lit,
    regexp_count,
    struct,
    to_json,
    when,
    xxhash64,
)

from scanlens.functions.literals import constant_table, quote
from scanlens.functions.matchers import MATCHER_TYPE, matcher
from scanlens.functions.patterns import like, line_matches
from scanlens.functions.text import fingerprint
from scanlens.operators.partitioning import repartition_without_coalescing
from scanlens.schemas import UNKNOWN_OS
from scanlens.storage import write_scratch_table

# Up to this many rules, evaluating each one inline is faster than building an index.
MAX_INLINE_RULES = 256
# Each wildcard in a banner pattern adds a level of recursion to regex matching.
MAX_WILDCARDS = 1000

# Fields with these values match anything, including null.
_WILDCARDS = (None, "", "%")
_ERRORS_PER_MESSAGE = 50


class InvalidRules(ValueError):
    """Raised when rules or patterns required by a job are missing or malformed."""


def raise_on_rule_errors(
    errors: DataFrame | Iterable[tuple[int, str]], source: str, unit: str = "rule"
) -> None:
    """Raise ``InvalidRules`` listing the first ``(number, error)`` pairs, if there are any."""
    if isinstance(errors, DataFrame):
        errors = errors.orderBy(*errors.columns).take(_ERRORS_PER_MESSAGE)
    if messages := [f"{unit} {number}: {error}" for number, error in errors][
        :_ERRORS_PER_MESSAGE
    ]:
        raise InvalidRules(f"{source}: " + "; ".join(messages))


@dataclass(frozen=True)
class BannerRule:
    """Matches a host if a single service matches the port, service name and banner pattern."""

    rule_no: int
    os_name: str
    os_flavor: str | None = None
    port: int | None = None
    service_name: str | None = None
    info_pattern: str | None = None
    purpose: str | None = None
    prev_os_name: str | None = None

    info: ClassVar[None] = None
    kind: ClassVar[str] = "banner"
    tested: ClassVar[tuple[str, ...]] = ("port", "service_name", "info_pattern")

    def __post_init__(self):
        if sum(map((self.info_pattern or "").count, "%_")) > MAX_WILDCARDS:
            raise ValueError("too_many_wildcards")

    @property
    def guard(self) -> str | None:
        """The label that a host must have for the rule to fire."""
        return self.prev_os_name

    def condition(self) -> str:
        """Return the rule's SQL predicate on a ``services`` row."""
        predicates = []
        if self.port is not None:
            predicates.append(f"port = {self.port:d}")
        if self.service_name not in _WILDCARDS:
            predicates.append(f"name = {quote(self.service_name)}")
        if self.info_pattern not in _WILDCARDS:
            predicates.append(like("info", self.info_pattern))
        return " AND ".join(predicates) or "true"


@dataclass(frozen=True)
class PageRule:
    """Matches an address if a page saved from it matches the rule's basic regular expression."""

    rule_no: int
    os_name: str
    grep_pattern: str
    os_flavor: str | None = None
    info: str | None = None
    purpose: str | None = None
    only_unknown: bool = False

    kind: ClassVar[str] = "page"
    tested: ClassVar[tuple[str, ...]] = ("grep_pattern",)

    def __post_init__(self):
        """Validate the pattern up front so that it cannot fail in the middle of a job."""
        self.condition()

    @property
    def guard(self) -> str | None:
        """The label that a host must have for the rule to fire."""
        return UNKNOWN_OS if self.only_unknown else None

    def condition(self) -> str:
        """Return the rule's SQL predicate on a page's ``body`` and its lowercase copy ``lowered``."""
        return line_matches("body", "lowered", self.grep_pattern or "")


RuleClass = type[BannerRule] | type[PageRule]

# Schema of a persisted rule table. A row's ``kind`` determines which columns apply.
RULE_COLUMNS = {
    "kind": "string",
    "rule_no": "int",
    "os_name": "string",
    "os_flavor": "string",
    "purpose": "string",
    "port": "int",
    "service_name": "string",
    "info_pattern": "string",
    "prev_os_name": "string",
    "grep_pattern": "string",
    "info": "string",
    "only_unknown": "boolean",
}


def field_names(rule_class: RuleClass) -> list[str]:
    return [field.name for field in fields(rule_class)]


def _analyse_pattern(pattern: Column) -> Column:
    """Return a struct with each page pattern's ``matcher``, or its validation error in ``problem``."""

    def analyse_to_json(text: str) -> str:
        try:
            return json.dumps({"matcher": matcher(text).as_dict()})
        except ValueError as error:
            return json.dumps({"problem": str(error)})

    @arrow_udf("string")
    def analyse(patterns: pa.Array) -> pa.Array:
        return pa.array(
            [analyse_to_json(text or "") for text in patterns.to_pylist()], pa.string()
        )

    return from_json(analyse(pattern), f"matcher {MATCHER_TYPE}, problem string")


@dataclass(frozen=True)
class RuleTable:
    """Validated rules of one kind, materialized as ``rows`` with the ``RULE_COLUMNS`` schema.

    Rules with identical match conditions share a ``test`` fingerprint. Page rules also have a ``matcher`` column.
    """

    rule_class: RuleClass
    rows: DataFrame

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        rule_class: RuleClass,
        source: str = "Rules",
        unit: str = "rule",
    ) -> "RuleTable":
        """Build a rule table, validating patterns on the executors. Raises ``InvalidRules`` if any is invalid."""
        input_columns = set(field_names(rule_class)) & set(df.columns)

        def normalize_column(name: str, data_type: str) -> Column:
            column = (
                col(name)
                if name in input_columns
                else lit(rule_class.kind if name == "kind" else None)
            )
            null_values = (
                ["", "%"] if name in ("service_name", "info_pattern") else [""]
            )
            return (
                when(~column.isin(null_values), column)
                if data_type == "string"
                else column
            ).cast(data_type)

        typed = df.select(
            *(
                normalize_column(*column).alias(column[0])
                for column in RULE_COLUMNS.items()
            )
        )
        hashed = repartition_without_coalescing(
            typed.withColumn("test", fingerprint(*rule_class.tested)), "rule_no"
        )
        if rule_class is PageRule:
            validated = hashed.select(
                "*", inline(array(_analyse_pattern(col("grep_pattern"))))
            )
        else:
            wildcard_count = regexp_count("info_pattern", lit("[%_]"))
            validated = hashed.withColumn(
                "problem", when(wildcard_count > MAX_WILDCARDS, "too_many_wildcards")
            )
        materialized = write_scratch_table(validated)
        raise_on_rule_errors(
            materialized.filter("problem IS NOT NULL").select("rule_no", "problem"),
            source,
            unit,
        )
        return cls(rule_class, materialized.drop("problem"))

    @classmethod
    def of(
        cls, spark: SparkSession, rules: "Rules", rule_class: RuleClass
    ) -> "RuleTable":
        """Convert a list of rules to a ``RuleTable``, or return an existing table unchanged."""
        if isinstance(rules, RuleTable):
            return rules
        schema = ", ".join(
            f"{name} {RULE_COLUMNS[name]}" for name in field_names(rule_class)
        )
        return cls.of_rows(
            constant_table(spark, list(map(asdict, rules)), schema), rule_class
        )

    def __len__(self) -> int:
        return self.rows.count()


Rules = Sequence[BannerRule] | Sequence[PageRule] | RuleTable


def rules_fingerprint(rules: Rules) -> str:
    """Return a deterministic hash of the rules for change detection."""
    if isinstance(rules, RuleTable):
        rules = rules.rows.select(
            count("*"), bit_xor(xxhash64(to_json(struct(*RULE_COLUMNS))))
        ).first()
    return hashlib.sha256(repr(list(rules)).encode()).hexdigest()


@dataclass(frozen=True)
class RuleSet:
    """The banner and page rules applied by a refresh."""

    banner: Rules
    page: Rules
