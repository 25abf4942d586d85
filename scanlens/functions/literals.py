"""Helpers for embedding configuration values, such as rules and check lists, as literals in a query plan."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def quote(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, safe from both injection and ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def constant(value: Any, data_type: str) -> Column:
    """Convert a nested Python list or dict to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. ``schema`` is DDL, such as ``'a int, b string'``."""
    return spark.range(0, 1, 1, 1).select(
        inline(constant(rows, f"array<struct<{schema}>>"))
    )
