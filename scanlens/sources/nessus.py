"""Parse vulnerability scan exports in the ``.nessus`` XML format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    flatten,
    from_xml,
    size,
    struct,
    transform,
    when,
)

from scanlens.functions.arrays import let
from scanlens.functions.text import null_if_empty, parse_bounded_int
from scanlens.functions.times import from_epoch
from scanlens.schemas import PLUGIN_REF_PREFIX
from scanlens.sources.xml_records import (
    ExportFormat,
    split_on_elements,
    explode_and_validate_entries,
    is_element,
    read_records,
)

NESSUS = ExportFormat(
    name="nessus",
    ending=".nessus",
    root_tag="NessusClientData_v2",
    record_tag="ReportHost",
    wrapper_tags=("Report",),
)

_HOST_SCHEMA = """
    _name string,
    HostProperties array<struct<tag array<struct<_name string, _VALUE string>>>>,
    ReportItem array<struct<
        _port string,
        _protocol string,
        _svc_name string,
        _pluginID string,
        _pluginName string,
        description array<string>,
        cve array<string>
    >>
"""


def _first_tag(name: str) -> Column:
    tags = "flatten(array_compact(record.HostProperties.tag))"
    return F.expr(
        f"nullif(get(filter({tags}, tag -> tag._name = '{name}'), 0)._VALUE, '')"
    )


def read_hosts(files: DataFrame) -> DataFrame:
    """Read host records from ``.nessus`` files, with host properties as columns and report items as ``entries``."""
    end_time = from_epoch(F.expr(parse_bounded_int("ended")))
    return (
        read_records(files, NESSUS, _HOST_SCHEMA)
        .withColumn("ended", _first_tag("HOST_END_TIMESTAMP"))
        .withColumns(
            {
                "observed_at": coalesce(end_time, "modified_at"),
                "address": coalesce(
                    _first_tag("host-ip"), null_if_empty("record._name")
                ),
                "hostname": _first_tag("host-fqdn"),
                "mac": _first_tag("mac-address"),
                "os_name": _first_tag("operating-system"),
                "entries": col("record.ReportItem"),
            }
        )
    )


def parse_items(files: DataFrame) -> DataFrame:
    """Parse ``.nessus`` files into one row per host record and finding, plus one row per invalid fragment.

    Port 0 marks a host-level finding, which has no protocol, port or service. ``refs`` is a
    sorted array of the plugin's reference name and the finding's CVEs.
    """
    records = read_hosts(files)
    numeric_exprs = parse_bounded_int("entry._pluginID"), parse_bounded_int(
        "entry._port", 0, 65535
    )
    is_valid = " AND ".join(f"{expr} IS NOT NULL" for expr in numeric_exprs)
    items = explode_and_validate_entries(
        records,
        ["observed_at", "address", "hostname", "mac", "os_name"],
        is_valid,
        "bad_item",
    )
    port = "nullif(try_cast(entry._port AS int), 0)"
    plugin_id = "try_cast(entry._pluginID AS bigint)"
    cves = "coalesce(array_remove(array_compact(entry.cve), ''), array())"
    refs = f"array_union(array('{PLUGIN_REF_PREFIX}' || {plugin_id}), {cves})"
    return items.selectExpr(
        "* EXCEPT (entry)",
        f"IF({port} IS NULL, NULL, nullif(entry._protocol, '')) AS proto",
        f"{port} AS port",
        f"IF({port} IS NULL, NULL, nullif(entry._svc_name, '')) AS service",
        f"{plugin_id} AS plugin_id",
        "nullif(entry._pluginName, '') AS name",
        "nullif(get(entry.description, 0), '') AS info",
        f"IF(entry IS NULL, NULL, sort_array({refs})) AS refs",
    )


def _split_on_properties(record: Column) -> Column:
    """Split a host element losslessly into ordered segments, as structs of ``text`` and an ``is_property`` flag."""

    def split_section(section: Column) -> Column:
        is_host_properties = is_element(section, "HostProperties")
        texts = when(is_host_properties, split_on_elements(section, "tag")).otherwise(
            array(section)
        )
        return transform(
            texts,
            lambda text: struct(text, (text != section) & is_element(text, "tag")),
        )

    segments = flatten(
        transform(split_on_elements(record, "HostProperties"), split_section)
    )
    return segments.cast("array<struct<text string, is_property boolean>>")


def without_properties(record: Column, names: Sequence[str]) -> Column:
    """Remove the named properties from a host element, returning the remaining ``text`` and the ``removed`` count."""

    def should_keep(segment: Column) -> Column:
        name = from_xml(segment.text, "_name string")["_name"]
        return when(segment.is_property & name.isin(*names), False).otherwise(True)

    def remove_properties(segments: Column) -> Column:
        def build_result(retained: Column) -> Column:
            removed_count = (size(segments) - size(retained)).cast("bigint")
            return struct(
                array_join(retained.text, "").alias("text"),
                removed_count.alias("removed"),
            )

        return let(F.filter(segments, should_keep), build_result)

    return let(_split_on_properties(record), remove_properties)


def element_counts(record: Column) -> list[Column]:
    """Count a host element's property ``tags`` and report ``items``, including invalid ones."""
    tags = F.filter(_split_on_properties(record), lambda segment: segment.is_property)
    items = F.filter(
        split_on_elements(record, "ReportItem"),
        lambda segment: is_element(segment, "ReportItem"),
    )
    return [
        size(tags).cast("bigint").alias("tags"),
        size(items).cast("bigint").alias("items"),
    ]
