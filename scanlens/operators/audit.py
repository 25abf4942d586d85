"""Data-quality checks on the inventory tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from scanlens.functions.literals import constant_table
from scanlens.inventory import Inventory
from scanlens.operators.joins import union_all


def _count_orphans(df: DataFrame, foreign_key: str, parent_df: DataFrame) -> DataFrame:
    # Use an outer join because Spark would push an anti join below the aggregation and shuffle every row.
    key_counts = (
        df.dropna(subset=foreign_key).groupBy(col(foreign_key).alias("id")).count()
    )
    joined = key_counts.join(parent_df.selectExpr("id", "true AS found"), "id", "left")
    return joined.filter("found IS NULL").selectExpr("count AS bad_rows")


def _count_duplicates(df: DataFrame, *key_cols: str) -> DataFrame:
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .count()
        .selectExpr("count - 1 AS bad_rows")
    )


def check_integrity(inventory: Inventory) -> DataFrame:
    """Count the rows with an orphaned foreign key or a duplicate natural key, per check."""
    hosts, services, vulns, refs, links = inventory.tables().values()
    checks = {
        "service_without_host": _count_orphans(services, "host_id", hosts),
        "vuln_without_host": _count_orphans(vulns, "host_id", hosts),
        "vuln_without_service": _count_orphans(vulns, "service_id", services),
        "link_without_vuln": _count_orphans(links, "vuln_id", vulns),
        "link_without_ref": _count_orphans(links, "ref_id", refs),
        "repeated_address": _count_duplicates(hosts, "address"),
        "repeated_service": _count_duplicates(services, "host_id", "proto", "port"),
        "repeated_link": _count_duplicates(links, "vuln_id", "ref_id"),
        "repeated_ref_name": _count_duplicates(refs, "name"),
    }
    return union_all(
        [
            violations.selectExpr(
                f"'{check_id}' AS check_id", "coalesce(sum(bad_rows), 0) AS bad_rows"
            )
            for check_id, violations in checks.items()
        ]
    )


def _cell_struct_sql(column_no: int, name: str, data_type: str) -> str:
    """Return the SQL ``stack`` arguments that unpivot a column into (column number, text value, numeric value)."""
    if data_type == "string":
        return f"{column_no}, {name}, CAST(NULL AS bigint)"
    numeric_expr = (
        f"unix_micros({name})"
        if data_type == "timestamp"
        else f"CAST({name} AS bigint)"
    )
    return f"{column_no}, CAST(NULL AS string), {numeric_expr}"


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, empty strings, single-space strings and exact distinct values per table and column."""
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_args = [
            _cell_struct_sql(column_no, *column)
            for column_no, column in enumerate(df.dtypes, start=len(columns))
        ]
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, text, number)"
            )
        )
        columns += [
            {"table_name": table_name, "column_name": name} for name in df.columns
        ]
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE text IS NULL AND number IS NULL) AS nulls"),
            expr("sum(count) FILTER (WHERE text = '') AS empties"),
            expr("sum(count) FILTER (WHERE text = ' ') AS spaces"),
            expr("count(text) + count(number) AS distinct_values"),
        )
    )
    column_lookup = constant_table(
        counts.sparkSession,
        [
            {"column_no": column_no, **column}
            for column_no, column in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string",
    )
    return column_lookup.join(counts, "column_no", "left").drop("column_no").fillna(0)
