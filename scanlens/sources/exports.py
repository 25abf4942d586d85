"""Parse Nmap and Nessus exports into a single observations table, and audit the files in a drop folder."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    coalesce,
    col,
    expr,
    forall,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from scanlens.functions.text import strip
from scanlens.operators.joins import join_aggregate, union_all
from scanlens.operators.partitioning import repartition_if_small
from scanlens.schemas import BANNER_PENDING
from scanlens.sources.nessus import NESSUS, parse_items, read_hosts
from scanlens.sources.nmap import NMAP, parse_ports, read_addresses
from scanlens.sources.xml_records import (
    FILE_KEY,
    ExportFormat,
    as_parts,
    closed_records,
    is_well_formed,
    outline,
)
from scanlens.storage import write_scratch_table

EXPORT_FORMATS = (NMAP, NESSUS)

# The host end tags of both formats share this suffix, so files are only ever split right after it.
_SPLIT_DELIMITER = "ost>"


def per_format(
    getter: Callable[[ExportFormat], object],
    formats: Sequence[ExportFormat] = EXPORT_FORMATS,
) -> Column:
    """Return the result of ``getter`` for the format matching a file's extension, or null if none matches."""
    return coalesce(*(when(export.owns_file(), getter(export)) for export in formats))


def format_name(formats: Sequence[ExportFormat] = EXPORT_FORMATS) -> Column:
    return per_format(lambda export: export.name, formats)


def parse_observations(
    files: DataFrame, formats: Sequence[ExportFormat] = EXPORT_FORMATS
) -> DataFrame:
    """Parse exports into one row per host record and port or finding, including invalid records.

    Every row describes a host. It also describes a service if it has a ``port``, and a finding if it has
    a ``plugin_id``. A finding on a port implies that the port is open but provides no banner.
    """
    parsed = []
    if NMAP in formats:
        ports = parse_ports(files).withColumnRenamed("info", "banner")
        parsed.append(ports.withColumn("os_name", lit(None).cast("string")))
    if NESSUS in formats:
        parsed.append(
            parse_items(files).withColumns(
                {"state": lit("open"), "banner": lit(BANNER_PENDING)}
            )
        )
    return union_all(parsed)


def host_records(files: DataFrame) -> DataFrame:
    """Return the valid host records of both formats with their ``record_no``, ``address`` and XML ``fragment``."""
    valid = (
        read(files).filter("problem IS NULL AND address IS NOT NULL")
        for read in (read_addresses, read_hosts)
    )
    return union_all(
        [
            records.select(*FILE_KEY, "record_no", "address", "fragment")
            for records in valid
        ]
    )


def _content_hash() -> Column:
    """Compute a 128-bit hash of a part. The XOR of a file's part hashes is independent of the split boundaries."""

    def update_hash(acc: Column, chunk: Column) -> Column:
        halves = (
            acc[half].bitwiseXOR(xxhash64(lit(half), acc.end, chunk)).alias(half)
            for half in "ab"
        )
        updated = struct((acc.end + octet_length(chunk)).alias("end"), *halves)
        return when(chunk == "", acc).otherwise(updated)

    chunks = split(make_valid_utf8("body"), f"(?<={_SPLIT_DELIMITER})")
    return aggregate(
        chunks, expr("named_struct('end', offset, 'a', 0L, 'b', 0L)"), update_hash
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's import status (ignored, unreadable, empty, broken or ok) and flag duplicate files."""
    parts = repartition_if_small(as_parts(files)).select(
        "file_name",
        "offset",
        (strip("body") == "").alias("blank"),
        coalesce(per_format(closed_records), array()).alias("records"),
        per_format(outline).alias("outline"),
        _content_hash().alias("hashes"),
    )
    part_stats = parts.withColumns(
        {"sound": forall("records", is_well_formed), "records": size("records")}
    )
    file_stats = part_stats.groupBy("file_name").agg(
        bool_and("blank").alias("blank"),
        bool_and("sound").alias("sound"),
        F.sum("records").alias("host_elements"),
        expr(
            "array_join(sort_array(collect_list(struct(offset, outline))).outline, '') AS outline"
        ),
        expr("struct(bit_xor(hashes.a), bit_xor(hashes.b)) AS content"),
    )
    status = (
        when(format_name().isNull(), "ignored")
        .when(isnull("blank"), "unreadable")
        .when(col("blank"), "empty")
        .when(col("sound") & is_well_formed(col("outline")), "ok")
        .otherwise("broken")
    )
    audit_columns = format_name().alias("format"), status.alias("status")
    audited = write_scratch_table(
        file_stats.select(
            "file_name", *audit_columns, "host_elements", "content", "blank"
        )
    )
    originals = (
        audited.filter("NOT blank")
        .groupBy("content")
        .agg(F.min("file_name").alias("original"))
    )
    return (
        join_aggregate(audited, originals, ["content"], "left")
        .withColumn("copy_of", nullif("original", "file_name"))
        .drop("content", "blank", "original")
    )
