"""Sorted CSV exports: UTF-8, a header in every file, CRLF record delimiters and quotes escaped by doubling."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, concat_ws, expr, when

from scanlens.operators.numbering import with_position_in_files
from scanlens.task_sizes import bounded_tasks

_RECORD_DELIMITER = "\r\n"


@dataclass(frozen=True)
class CsvLayout:
    """An export's columns, as a mapping from ``'name type'`` to header label, and its sort columns."""

    headings: dict[str, str]
    order: tuple[str, ...]


HOSTS_CSV = CsvLayout(
    headings={
        "address string": "Address",
        "hostname string": "Hostname",
        "os_name string": "OS Name",
        "os_flavor string": "OS Flavor",
        "purpose string": "Purpose",
        "mac string": "MAC",
        "info string": "Info",
        "comments string": "Comments",
        "open_services bigint": "Open Services",
    },
    order=("address_order", "host_id"),
)

SERVICES_CSV = CsvLayout(
    headings={
        "address string": "Host",
        "port int": "Port",
        "proto string": "Protocol",
        "service string": "Service",
        "state string": "State",
        "banner string": "Banner",
    },
    order=("address_order", "port", "service_id"),
)

VULNS_CSV = CsvLayout(
    headings={
        "address string": "Host",
        "hostname string": "Hostname",
        "port int": "Port",
        "vuln_name string": "Vulnerability",
        "refs string": "References",
        "info string": "Info",
    },
    order=("address_order", "vuln_name", "vuln_id"),
)


def _escape_field(column: str) -> Column:
    text = f"coalesce(CAST({column.split()[0]} AS string), '')"
    return expr(
        rf"""IF({text} RLIKE '[",\r\n]', '"' || replace({text}, '"', '""') || '"', {text})"""
    )


def write_csv(df: DataFrame, layout: CsvLayout, path: str) -> None:
    """Write ``df`` as CSV to the new directory ``path``, globally sorted across files in file name order.

    Records are formatted manually because Spark's CSV writer, when configured with a CRLF line separator,
    also converts every LF inside a value to CRLF.
    """
    sort_keys = [expr(f"{column} AS _key_{column}") for column in layout.order]
    records = df.select(
        concat_ws(",", *map(_escape_field, layout.headings)).alias("record"), *sort_keys
    )
    # An all-null placeholder row sorts first and ensures that even an empty export has a header.
    placeholder_row = df.sparkSession.range(0, 1, 1, 1).select()
    first_key, *other_keys = (f"_key_{column}" for column in layout.order)
    sorted_df = records.unionByName(placeholder_row, allowMissingColumns=True).orderBy(
        asc_nulls_first(first_key), *map(asc_nulls_last, other_keys)
    )
    is_first_row = expr(
        "monotonically_increasing_id() = shiftleft(CAST(spark_partition_id() AS bigint), 33)"
    )
    header = when(is_first_row, ",".join(layout.headings.values()))
    lines = sorted_df.select(concat_ws(_RECORD_DELIMITER, header, "record"))
    with bounded_tasks(df):
        lines.write.option("maxRecordsPerFile", 0).text(path, lineSep=_RECORD_DELIMITER)


def read_csv(spark: SparkSession, layout: CsvLayout, path: str) -> DataFrame:
    """Read a CSV export and add each record's ``position``. Empty fields become null."""
    records = spark.read.csv(
        path,
        schema=", ".join(layout.headings),
        header=True,
        multiLine=True,
        escape='"',
        lineSep=_RECORD_DELIMITER,
        mode="FAILFAST",
    )
    return with_position_in_files(records).select("position", *records.columns)
