"""Helpers for reading corpus tables and joining results to documents with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    isnull,
    split,
    struct,
    transform,
    xxhash64,
)

from scanlens.operators.joins import unique_column_name
from scanlens.operators.partitioning import repartition_if_small


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with duplicate or null IDs. Sorts by ID, nulls last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def join_by_document_key(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join a (document key, value) table to ``docs`` and return the result and the value column's name.

    The table grows with the corpus, so it is never broadcast, regardless of its size on disk.
    """
    key_col = unique_column_name(docs, "_key")
    value_col = unique_column_name(docs, "_value")
    lookup = results.toDF(key_col, value_col).hint("merge")
    return (
        docs.withColumn(key_col, document_key())
        .join(lookup, key_col, "left")
        .drop(key_col),
        value_col,
    )


def lookup_original_values(
    docs: DataFrame, originals: DataFrame, column: str
) -> DataFrame:
    """Return ``key`` and the original's ``column`` for documents derived from a same-ID original by removing lines.

    A document is excluded if it has a line that is not in the original, or its ID is null or matches several originals.
    """
    line_hashes = transform(
        array_remove(split("text", "\n"), ""), lambda line: F.hash(line)
    ).alias("lines")
    original_struct = struct(xxhash64("text").alias("text_hash"), line_hashes, column)
    grouped = originals.select(
        "doc_id", explode(array(original_struct)).alias("original")
    ).groupBy("doc_id")
    originals_by_id = grouped.agg(
        F.min("original").alias("original"), F.max("original.text_hash").alias("last")
    )
    return (
        docs.select("doc_id", document_key().alias("key"), line_hashes)
        .join(
            originals_by_id.filter("original.text_hash = last").hint("merge"), "doc_id"
        )
        .filter(
            "key.text_hash <> original.text_hash AND size(array_except(lines, original.lines)) = 0"
        )
        .select("key", col("original")[column].alias(column))
        .distinct()
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(df, "_record")
    df = df.withColumn(temp_col, struct_expr)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
