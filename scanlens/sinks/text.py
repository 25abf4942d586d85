"""Sorted plain-text output for human readers and downstream tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def with_tie_breaker(parquet_df: DataFrame) -> DataFrame:
    """Add ``tie_breaker`` to rows read from Parquet. Sorting by it spreads duplicate lines across tasks."""
    return parquet_df.withColumn("tie_breaker", col("_metadata.row_index"))


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    sort_keys: list[Column | str],
    folder_per: str | None = None,
) -> None:
    """Write one line per row to the new directory ``path``, sorted by ``sort_keys`` across files in file name order.

    ``folder_per`` is an optional column to partition the output by. The sort spreads a large partition
    across as many files and tasks as needed.
    """
    partition_columns = [folder_per] if folder_per else []
    sorted_df = df.withColumn("_line", line).orderBy(*partition_columns, *sort_keys)
    sorted_df.select(*partition_columns, "_line").write.partitionBy(
        *partition_columns
    ).text(path)
