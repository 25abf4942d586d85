"""Transformations over the vulnerability scanner's scan metadata and saved responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    max_by,
    translate,
    try_subtract,
)

from scanlens.functions.text import strip
from scanlens.functions.times import format_utc, from_epoch, format_duration
from scanlens.operators.joins import union_all
from scanlens.sources.scanner_docs import current_documents


def scan_listing(scans: DataFrame, folder_id: int | None = None) -> DataFrame:
    """List scans with formatted times and a count of running scans, optionally filtered to one folder."""
    filtered_scans = (
        scans if folder_id is None else scans.filter(col("folder_id") == folder_id)
    )
    return filtered_scans.select(
        expr("id AS scan_id"),
        "name",
        "status",
        format_utc(from_epoch(col("report_time")), "HH:mm MMM dd yyyy").alias(
            "report_date"
        ),
        format_utc(from_epoch(col("scan_start")), "yyyy/MM/dd HH:mm:ss").alias(
            "started"
        ),
        format_utc(from_epoch(col("scan_end")), "yyyy/MM/dd HH:mm:ss").alias("ended"),
        format_duration(try_subtract("scan_end", "scan_start")).alias("duration"),
        filtered_scans.selectExpr("count_if(status = 'running')")
        .scalar()
        .alias("running_scans"),
    )


def completed_scan_paths(
    scans: DataFrame,
    folders: DataFrame,
    file_format: str = "nessus",
    include_trash: bool = False,
) -> DataFrame:
    """Return the archive ``path`` of each completed scan: ``<folder>/<scan name>_<id>.<format>``."""
    included_folders = (
        folders if include_trash else folders.filter("NOT type <=> 'trash'")
    )
    file_name = concat_ws("", "name", lit("_"), "id", lit(f".{file_format}"))
    path = concat_ws("", "folder", lit("/"), strip(translate(file_name, "/\\", "__")))
    return (
        scans.filter("status = 'completed'")
        .join(
            included_folders.selectExpr("id AS folder_id", "name AS folder"),
            "folder_id",
        )
        .select(expr("id AS scan_id"), path.alias("path"))
    )


def _listed_hosts(scanner_docs: DataFrame) -> DataFrame:
    scan_documents = current_documents(scanner_docs, "scan")
    return scan_documents.selectExpr(
        "scan_id", "explode(array_distinct(array_compact(hosts.host_id))) AS host_id"
    )


def first_scans(scans: DataFrame, name: str | None = None) -> DataFrame:
    """Return the lowest ``scan_id`` for each ``scan_name``, optionally filtered to ``name``."""
    named_scans = scans.filter(
        col("name").isNotNull() if name is None else col("name") == name
    )
    return named_scans.groupBy(expr("name AS scan_name")).agg(
        F.min("id").alias("scan_id")
    )


def plugins_per_host(
    scans: DataFrame, scanner_docs: DataFrame, name: str | None = None
) -> DataFrame:
    """Return the hosts and triggered plugins of the first scan per name, optionally filtered to ``name``."""
    triggered_plugins = current_documents(scanner_docs, "host").selectExpr(
        "scan_id",
        "host_id",
        "array_distinct(array_compact(vulnerabilities.plugin_id)) AS plugin_ids",
    )
    return (
        _listed_hosts(scanner_docs)
        .join(first_scans(scans, name), "scan_id")
        .join(triggered_plugins, ["scan_id", "host_id"], "left")
        .selectExpr(
            "scan_name", "scan_id", "host_id", "explode_outer(plugin_ids) AS plugin_id"
        )
    )


def plugin_outputs(scanner_docs: DataFrame, plugin_id: int) -> DataFrame:
    """Return a plugin's output for each scan and listed host where it was triggered."""
    join_keys = ["scan_id", "host_id"]
    affected_hosts = current_documents(scanner_docs, "host").filter(
        f"array_contains(vulnerabilities.plugin_id, {plugin_id:d})"
    )
    return (
        current_documents(scanner_docs, "output")
        .filter(f"plugin_id = {plugin_id:d}")
        .join(affected_hosts.select(*join_keys), join_keys)
        .join(_listed_hosts(scanner_docs), join_keys)
        .withColumn("texts", expr("array_compact(outputs.plugin_output)"))
        .selectExpr(
            *join_keys,
            "coalesce(array_size(outputs), 0) AS outputs",
            r"IF(size(texts) > 0, array_join(texts, '\n'), NULL) AS text",
        )
    )


def merged_scan_hosts(scanner_docs: DataFrame) -> DataFrame:
    """Merge each scan's vulnerability and compliance hosts, keeping the last entry per hostname."""
    entries_expr = (
        "posexplode(flatten(array_compact(array(hosts, comphosts)))) AS (place, entry)"
    )
    return (
        current_documents(scanner_docs, "scan")
        .selectExpr("scan_id", entries_expr)
        .groupBy("scan_id", "entry.hostname")
        .agg(max_by("entry.host_id", "place").alias("host_id"))
    )


def plugin_metadata(scanner_docs: DataFrame) -> DataFrame:
    """Return the name and script file of each plugin a scan requested, and whether the scanner recognized it."""
    return (
        current_documents(scanner_docs, "plugin")
        .filter("plugin_id IS NOT NULL")
        .selectExpr(
            "scan_id",
            "plugin_id",
            "name",
            "try_element_at(filter(attributes, a -> a.attribute_name = 'fname'), -1).attribute_value AS fname",
            "attributes IS NOT NULL AS known",
        )
    )


def scan_results(scanner_docs: DataFrame) -> DataFrame:
    """Return plugin outputs, audit trails and compliance results per scan, listed host and plugin.

    The joins start from the saved outputs to avoid a cross join between a scan's hosts and plugins.
    """
    scan_documents = current_documents(scanner_docs, "scan")
    outputs = current_documents(scanner_docs, "output")
    requested_plugins = union_all(
        [
            plugin_metadata(scanner_docs)
            .filter("fname IS NOT NULL")
            .withColumn("host_list", lit("hosts")),
            scan_documents.selectExpr(
                "scan_id", "inline(compliance)", "'comphosts' AS host_list"
            ),
        ]
    )
    hosts = scan_documents.selectExpr(
        "scan_id",
        "stack(2, 'hosts', hosts, 'comphosts', comphosts) AS (host_list, entries)",
    ).selectExpr("scan_id", "host_list", "inline(entries)")
    texts_by_kind = """IF(host_list = 'hosts',
        map('output', transform(outputs, entry -> coalesce(entry.plugin_output, 'Success')), 'trail', trails.output),
        map('compliance', array_compact(array(compliance))))"""
    id_columns = ["scan_id", "host_id", "hostname", "plugin_id", "name", "fname"]
    return (
        outputs.join(requested_plugins, ["scan_id", "plugin_id"])
        .join(hosts, ["scan_id", "host_id", "host_list"])
        .selectExpr(*id_columns, f"explode({texts_by_kind}) AS (kind, texts)")
        .selectExpr(*id_columns, "kind", "posexplode(texts) AS (place, text)")
        .selectExpr(*id_columns, "kind", "place + 1 AS position", "text")
    )
