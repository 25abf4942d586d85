"""Banner and page rules stored as Parquet tables, for rule libraries too large to maintain by hand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)

from scanlens import storage
from scanlens.functions.text import strip
from scanlens.rules import (
    MAX_INLINE_RULES,
    RULE_COLUMNS,
    InvalidRules,
    Rules,
    RuleTable,
    raise_on_rule_errors,
)
from scanlens.sources.rule_files import RuleFormat, collect_rules


def as_rule_table(rules: DataFrame) -> DataFrame:
    """Conform rows with ``kind``, ``rule_no`` and a subset of the rule fields to the ``read_rule_table`` schema."""
    columns = {
        name: col(name) if name in rules.columns else lit(None) for name in RULE_COLUMNS
    }
    return rules.select(
        *(
            column.cast(RULE_COLUMNS[name]).alias(name)
            for name, column in columns.items()
        )
    )


def read_rule_table(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        raise InvalidRules(f"{path}: missing_file")
    return spark.read.schema(", ".join(map(" ".join, RULE_COLUMNS.items()))).parquet(
        path
    )


def validate_rule_table(table: DataFrame) -> DataFrame:
    """Return ``rule_no`` and ``error`` for each violated rule file constraint. Rule numbers are scoped per kind."""
    error_conditions = {
        "bad_kind": ~col("kind").isin("banner", "page").eqNullSafe(True),
        "rule_no_required": isnull("rule_no"),
        "os_name_required": coalesce(strip("os_name"), lit("")) == "",
        "pattern_required": (col("kind") == "page")
        & (coalesce(strip("grep_pattern"), lit("")) == ""),
    }
    error_exprs = [
        when(bool_or(condition), error) for error, condition in error_conditions.items()
    ]
    errors = array_compact(
        array(*error_exprs, when(count("*") > 1, "repeated_rule_no"))
    )
    errors_by_rule = table.groupBy("kind", "rule_no").agg(errors.alias("errors"))
    return errors_by_rule.selectExpr("rule_no", "explode(errors) AS error")


def load_table_rules(
    table: DataFrame, rule_format: RuleFormat, source: str = "Rule table"
) -> Rules:
    """Load the rules of one kind as a list, or as a ``RuleTable`` if there are more than ``MAX_INLINE_RULES``.

    Raises ``InvalidRules`` if validation fails.
    """
    raise_on_rule_errors(validate_rule_table(table), source)
    rules = table.filter(col("kind") == rule_format.kind).fillna(
        {"only_unknown": False}
    )
    head = rules.selectExpr("*", "true AS is_rule", "array() AS errors").take(
        MAX_INLINE_RULES + 1
    )
    if len(head) <= MAX_INLINE_RULES:
        return collect_rules(head, rule_format, source, "rule")
    return RuleTable.of_rows(rules, rule_format.rule_class, source)
