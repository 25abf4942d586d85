"""Read file-based tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from scanlens.schemas import SCHEMAS, column_types

# Reader options by file extension. A path with any other extension is read as Parquet.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "orc": {},
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def require_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the declared column names and types of ``table``, then select those columns."""
    declared_types = column_types(table)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected}"
        for name, expected in declared_types.items()
        if actual_types.get(name) != expected
    ]
    if mismatches:
        raise SchemaMismatch(f"Table {table}: " + "; ".join(mismatches))
    return df.select(*declared_types)


def read_table(
    spark: SparkSession, path: str, table: str, verify: bool = False
) -> DataFrame:
    """Read ``table`` from Parquet, ORC, JSON Lines or CSV, based on the extension of ``path``.

    Columnar formats fill missing columns with nulls. ``verify`` validates the stored schema first,
    at the cost of one small job, and raises ``SchemaMismatch`` instead.
    """
    extension = path.rstrip("/").rpartition(".")[2]
    file_format = extension if extension in _FORMAT_OPTIONS else "parquet"
    if verify and file_format in ("parquet", "orc"):
        require_schema(spark.read.load(path, file_format), table)
    return spark.read.load(
        path, file_format, SCHEMAS[table], **_FORMAT_OPTIONS.get(extension, {})
    )
