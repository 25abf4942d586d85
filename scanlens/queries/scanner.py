"""Queries over the vulnerability scanner's scans and saved responses."""

from pyspark.sql import DataFrame, SparkSession

from scanlens.operators import scanner
from scanlens.plans import reports
from scanlens.plans.workspace import Workspace
from scanlens.queries.findings import SELF_SIGNED_CERTIFICATE_PLUGIN
from scanlens.queries.shared_sql import stripped
from scanlens.sources.estate import Data, Estate

_DOCUMENTS = """
WITH documents AS MATERIALIZED (
    SELECT scan_id, kind, unnest(content)
    FROM (
        SELECT *, from_json(CASE WHEN json_valid(body) THEN body END, '{
            "host_id": "BIGINT", "plugin_id": "BIGINT", "name": "VARCHAR", "compliance": "JSON",
            "hosts": [{"host_id": "BIGINT", "hostname": "VARCHAR"}],
            "comphosts": [{"host_id": "BIGINT", "hostname": "VARCHAR"}],
            "vulnerabilities": [{"plugin_id": "BIGINT"}],
            "attributes": [{"attribute_name": "VARCHAR", "attribute_value": "VARCHAR"}],
            "outputs": [{"plugin_output": "VARCHAR"}], "trails": [{"output": "VARCHAR"}]}') AS content
        FROM scanner_docs WHERE regexp_matches(body, '^\\s*[{]') AND json_valid(body)
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scan_id, kind, content.host_id, content.plugin_id ORDER BY saved_at DESC, body DESC)
), listed AS (
    SELECT scan_id, unnest(hosts, recursive := true) FROM documents WHERE kind = 'scan'
), fired AS (
    SELECT DISTINCT scan_id, host_id, unnest(vulnerabilities, recursive := true) FROM documents WHERE kind = 'host'
), plugins AS (
    SELECT scan_id, plugin_id, name, attributes IS NOT NULL AS known,
        [a.attribute_value FOR a IN attributes IF a.attribute_name = 'fname'][-1] AS fname
    FROM documents WHERE kind = 'plugin' AND plugin_id IS NOT NULL
), answers AS (
    SELECT scan_id, host_id, plugin_id, outputs, trails, compliance FROM documents WHERE kind = 'output'
)"""


def scan_listing(
    spark: SparkSession, data: Data, folder_id: int | None = None
) -> DataFrame:
    """List scans with their dates, durations and the number still running, optionally filtered by folder."""
    return scanner.scan_listing(Estate.of(spark, data).table("scans"), folder_id)


SCAN_LISTING_SQL = """
SELECT id AS scan_id, name, status,
    strftime(make_timestamp(report_time * 1000000), '%H:%M %b %d %Y') AS report_date,
    strftime(make_timestamp(scan_start * 1000000), '%Y/%m/%d %H:%M:%S') AS started,
    strftime(make_timestamp(scan_end * 1000000), '%Y/%m/%d %H:%M:%S') AS ended,
    CASE WHEN scan_end >= scan_start
        THEN printf('%d:%02d', (scan_end - scan_start) // 60, (scan_end - scan_start) % 60) END AS duration,
    count(*) FILTER (status = 'running') OVER () AS running_scans
FROM scans
"""


def completed_scan_manifest(
    spark: SparkSession,
    data: Data,
    file_format: str = "nessus",
    include_trash: bool = False,
) -> DataFrame:
    """Write and return a manifest with the archive path of each completed scan."""
    workspace = Workspace.scratch(spark, data, "manifest")
    return reports.write_scan_manifest(workspace, file_format, include_trash).table(
        "manifest"
    )


COMPLETED_SCAN_MANIFEST_SQL = rf"""
SELECT scan_id, concat(folder, '/', {stripped("file_name")}) AS path
FROM (
    SELECT s.id AS scan_id, f.name AS folder, translate(concat(s.name, '_', s.id, '.nessus'), '/\', '__') AS file_name
    FROM scans s JOIN folders f ON f.id = s.folder_id
    WHERE status = 'completed' AND type IS DISTINCT FROM 'trash'
)
"""


def scan_host_vulns(
    spark: SparkSession, data: Data, name: str | None = None
) -> DataFrame:
    """Return the hosts in the first scan of each name, with the plugins that reported findings on them."""
    estate = Estate.of(spark, data)
    return scanner.plugins_per_host(
        estate.table("scans"), estate.table("scanner_docs"), name
    )


SCAN_HOST_VULNS_SQL = f"""{_DOCUMENTS}
SELECT DISTINCT scan_name, scan_id, host_id, plugin_id
FROM (SELECT name AS scan_name, min(id) AS scan_id FROM scans WHERE name IS NOT NULL GROUP BY name)
JOIN listed USING (scan_id)
LEFT JOIN (FROM fired WHERE plugin_id IS NOT NULL) USING (scan_id, host_id)
WHERE host_id IS NOT NULL
"""


def plugin_outputs(
    spark: SparkSession,
    data: Data,
    plugin_id: int = SELF_SIGNED_CERTIFICATE_PLUGIN,
    name: str | None = None,
) -> DataFrame:
    """Return a plugin's output for each affected host, across all scans or in the first scan matching ``name``."""
    estate = Estate.of(spark, data)
    documents = estate.table("scanner_docs")
    if name is not None:
        scan_ids = [
            scan.scan_id
            for scan in scanner.first_scans(estate.table("scans"), name).collect()
        ]
        documents = documents.filter(documents.scan_id.isin(scan_ids))
    return scanner.plugin_outputs(documents, plugin_id)


PLUGIN_OUTPUTS_SQL = f"""{_DOCUMENTS}
SELECT scan_id, host_id, coalesce(len(a.outputs), 0)::INT AS outputs,
    list_aggregate([entry.plugin_output FOR entry IN a.outputs], 'string_agg', chr(10)) AS text
FROM answers a SEMI JOIN fired USING (scan_id, host_id, plugin_id) SEMI JOIN listed USING (scan_id, host_id)
WHERE plugin_id = 57582
"""


def merge_scan_hosts(spark: SparkSession, data: Data) -> DataFrame:
    """Merge each scan's vulnerability and compliance hosts, deduplicating by hostname."""
    return scanner.merged_scan_hosts(Estate.of(spark, data).table("scanner_docs"))


MERGE_SCAN_HOSTS_SQL = f"""{_DOCUMENTS}
SELECT scan_id, entry.hostname AS hostname, entry.host_id AS host_id
FROM (
    SELECT scan_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT scan_id, list_concat(hosts, comphosts) AS entries FROM documents WHERE kind = 'scan')
)
QUALIFY place = max(place) OVER (PARTITION BY scan_id, entry.hostname)
"""


def plugin_metadata(spark: SparkSession, data: Data) -> DataFrame:
    """Return the name and script file of the plugins requested by each scan, flagging unknown plugins."""
    return scanner.plugin_metadata(Estate.of(spark, data).table("scanner_docs"))


PLUGIN_METADATA_SQL = (
    f"{_DOCUMENTS} SELECT scan_id, plugin_id, name, fname, known FROM plugins"
)


def scan_result_report(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return each scan's plugin outputs, audit trails and compliance results per host."""
    return reports.write_scan_results(
        Workspace.scratch(spark, data, "scan-results")
    ).table("results")


SCAN_RESULT_REPORT_SQL = f"""{_DOCUMENTS}, paired AS (
    FROM listed JOIN plugins USING (scan_id) JOIN answers USING (scan_id, host_id, plugin_id) WHERE fname IS NOT NULL
)
SELECT scan_id, host_id, hostname, plugin_id, name, fname, 'output' AS kind,
    generate_subscripts(outputs, 1)::INT AS position,
    unnest([coalesce(entry.plugin_output, 'Success') FOR entry IN outputs]) AS text
FROM paired
UNION ALL
SELECT scan_id, host_id, hostname, plugin_id, name, fname, 'trail', generate_subscripts(trails, 1)::INT,
    unnest([entry.output FOR entry IN trails])
FROM paired
UNION ALL
SELECT scan_id, host_id, hostname, plugin_id, NULL, NULL, 'compliance', 1, compliance ->> '$'
FROM (SELECT scan_id, unnest(comphosts, recursive := true) FROM documents WHERE kind = 'scan')
JOIN (
    SELECT scan_id, unnest(compliance ->> '$[*].plugin_id')::BIGINT AS plugin_id FROM documents WHERE kind = 'scan'
) USING (scan_id)
JOIN answers USING (scan_id, host_id, plugin_id)
WHERE (compliance ->> '$') IS NOT NULL
"""
