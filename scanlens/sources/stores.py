"""Read an external system's tables from files or a database and map them to the declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scanlens.schemas import column_types
from scanlens.sources.tables import require_schema

# Stores that hold only the current state lack these columns, so they are filled with nulls.
OPTIONAL_COLUMNS = ("observed_at", "captured_at", "capture_round")

# Databases often use narrower integer types; widening them is lossless.
_TYPE_WIDENINGS = {("int", "bigint"), ("smallint", "bigint"), ("smallint", "int")}


def _read_database_table(
    spark: SparkSession, options: Mapping[str, str], table: str, key: str
) -> DataFrame:
    """Read ``table`` over JDBC in parallel, range-partitioned on the ``key`` column."""
    bounds = spark.read.load(
        format="jdbc",
        **options,
        query=f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}",
    ).first()
    partition_options = {
        "numPartitions": spark.sparkContext.defaultParallelism,
        "partitionColumn": key,
        "lowerBound": bounds[0] or 0,
        "upperBound": bounds[1] or 0,
    }
    return spark.read.load(
        format="jdbc", dbtable=table, **{**partition_options, **options}
    )


@dataclass(frozen=True)
class Store:
    """An external source: a ``folder`` of ``<table>.parquet``, or a ``database`` given by Spark's JDBC options.

    ``names`` maps declared table and column names to source names where they differ, for example
    ``{"web_results": "results", "hosts.name": "hostname"}``.
    """

    folder: str | None = None
    database: Mapping[str, str] | None = None
    names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if bool(self.folder) == bool(self.database):
            raise ValueError("A store is either a folder or a database.")

    def read(self, spark: SparkSession, table: str) -> tuple[DataFrame, dict[str, str]]:
        """Return ``table`` in its declared schema, and the source ``table.column`` of each column the store provides.

        Extra columns are dropped. Raises ``SchemaMismatch`` for a wrong type or a missing required column.
        """
        declared_types = column_types(table)
        source_table = self.names.get(table, table)
        column_mapping = {
            name: self.names.get(f"{table}.{name}", name) for name in declared_types
        }
        if self.database:
            df = _read_database_table(
                spark, self.database, source_table, next(iter(column_mapping.values()))
            )
        else:
            df = spark.read.parquet(f"{self.folder}/{source_table}.parquet")
        source_types = {name.lower(): dtype for name, dtype in df.dtypes}
        columns = []
        lineage = {}
        for name, source_name in column_mapping.items():
            if source_name.lower() in source_types:
                column = col(f"`{source_name}`")
                widen = (
                    source_types[source_name.lower()],
                    declared_types[name],
                ) in _TYPE_WIDENINGS
                columns.append(
                    (column.cast(declared_types[name]) if widen else column).alias(name)
                )
                lineage[name] = f"{source_table}.{source_name}"
            elif name in OPTIONAL_COLUMNS:
                columns.append(lit(None).cast(declared_types[name]).alias(name))
        return require_schema(df.select(*columns), table), lineage
