"""The vulnerability scanner's saved JSON answers.

An answer may have been fetched several times. The current one is the valid JSON object saved last.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    expr,
    from_json,
    inline,
    lit,
    rlike,
    struct,
    when,
)

from scanlens.operators.partitioning import repartition_if_small

_HOST_LIST_TYPE = "array<struct<host_id bigint, hostname string>>"

# Per kind of document: the fields that identify it within its scan, and the schema of its content.
_DOCUMENT_KINDS = {
    "scan": (
        [],
        f"hosts {_HOST_LIST_TYPE}, comphosts {_HOST_LIST_TYPE}, compliance array<struct<plugin_id bigint>>",
    ),
    "host": (
        ["host_id"],
        "vulnerabilities array<struct<plugin_id bigint, severity int>>",
    ),
    "plugin": (
        ["plugin_id"],
        "name string, attributes array<struct<attribute_name string, attribute_value string>>",
    ),
    "output": (
        ["host_id", "plugin_id"],
        "outputs array<struct<plugin_output string>>, trails array<struct<output string>>, compliance string",
    ),
}


def _is_json_object() -> Column:
    # JSON readers stop after the first value. Inside brackets, whatever follows it shows up as an error
    # or as one element too many.
    bracketed = expr("'[' || body || ',\"end\"]'")
    elements = from_json(bracketed, "array<string>", {"allowSingleQuotes": "false"})
    return rlike("body", lit(r"\A\s*\{")) & array_position(elements, "end").eqNullSafe(
        2
    )


def _parse_document(body: str, schema: str) -> Column:
    """A document's fields, for a generator: behind one the parse runs once, not again in every later filter.

    The scanner quotes numbers at times, so they are read as text first.
    """
    return array(
        from_json(body, re.sub(r"\b(big)?int\b", "string", schema)).try_cast(
            f"struct<{schema}>"
        )
    )


def current_documents(scanner_docs: DataFrame, kind: str) -> DataFrame:
    """The current documents of one kind: ``scan_id`` and one column per field. Ties go to the greatest text."""
    keys, content = _DOCUMENT_KINDS[kind]
    if_valid = when(
        _is_json_object(), _parse_document("body", "host_id bigint, plugin_id bigint")
    )
    saved = repartition_if_small(scanner_docs.filter(f"kind = '{kind}'")).select(
        "scan_id", "saved_at", "body", inline(if_valid)
    )
    current = saved.groupBy("scan_id", *keys).agg(
        F.max(struct("saved_at", "body")).alias("latest")
    )
    return current.select(
        "scan_id", *keys, inline(_parse_document("latest.body", content))
    )


def invalid_documents(scanner_docs: DataFrame) -> DataFrame:
    """The saved answers that are not a JSON object, such as cut-off downloads."""
    return scanner_docs.filter(~_is_json_object())
