"""Queries for the assessment pipeline and its stages: worklists, web captures and the findings report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from scanlens.operators import coverage, web
from scanlens.operators.report import SECTIONS
from scanlens.plans import maintenance, refresh, reports
from scanlens.plans.assessment import Assessment
from scanlens.plans.workspace import Workspace
from scanlens.queries import findings
from scanlens.queries.labelling import ACTIVE_SERVICES, REFRESH_INVENTORY_SQL
from scanlens.queries.shared_sql import ascii_lower
from scanlens.sources.estate import Data, Estate

SCOPE = (
    "10.0.0.0/8",
    "10.1.0.0/16",
    "100.64.0.0/10",
    "172.16.0.0/12",
    "192.168.1.1-200",
)


def assessment_run(spark: SparkSession, data: Data) -> DataFrame:
    """Run the import, refresh, worklist, web curation and report stages, and return counts per stage."""
    return Assessment(
        Workspace.scratch(spark, data, "assessment"), run_id="first"
    ).run()


def findings_report(spark: SparkSession, data: Data) -> DataFrame:
    """Refresh the inventory, write the report, and return its line counts by section and address."""
    workspace = Workspace.scratch(spark, data, "report")
    inventory = workspace.inventory(refresh.refresh_inventory(workspace))
    lines = reports.write_findings_report(workspace.latest("report"), inventory).table(
        "lines"
    )
    return lines.groupBy("section", "address").agg(count("*").alias("lines"))


_ALL_SECTIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS section, address FROM ({getattr(findings, name.upper() + '_SQL')})"
    for name in SECTIONS
)

FINDINGS_REPORT_SQL = f"""
WITH refreshed_hosts AS MATERIALIZED (
    SELECT id, h.address, name, mac, r.os_name FROM ({REFRESH_INVENTORY_SQL}) r JOIN hosts h ON h.id = r.host_id
), refreshed_services AS {ACTIVE_SERVICES}
SELECT section, address, count(*) AS lines
FROM (WITH hosts AS (FROM refreshed_hosts), services AS (FROM refreshed_services) {_ALL_SECTIONS})
GROUP BY ALL
"""


def coverage_worklists(spark: SparkSession, data: Data) -> DataFrame:
    """Write the six target worklists for the next collection phases, and return their entries."""
    workspace = Workspace.scratch(spark, data, "worklists")
    estate = workspace.estate
    return reports.write_worklists(
        workspace.latest("worklists"), estate.hosts, estate.services
    ).table("entries")


COVERAGE_WORKLISTS_SQL = """
WITH s AS (SELECT h.address, s.* FROM services s JOIN hosts h ON h.id = s.host_id)
SELECT DISTINCT 'shallow' AS worklist, address AS target, NULL::VARCHAR AS ports
    FROM hosts ANTI JOIN (FROM s WHERE port > 1 AND port NOT IN (22, 80, 443, 445)) USING (address)
    WHERE info IS NULL AND contains(os_name, 'Unknown')
UNION ALL SELECT DISTINCT 'smb_gap', host_id::VARCHAR, NULL FROM services WHERE info = '' AND port IN (137, 139, 445)
UNION ALL SELECT DISTINCT 'smb', address, NULL FROM s WHERE port = 445
UNION ALL SELECT DISTINCT 'netbios', address, NULL FROM s WHERE port = 137 AND state = 'open'
UNION ALL SELECT 'banner', address, array_to_string(list_sort(list(DISTINCT port)), ',')
    FROM s WHERE proto = 'tcp' AND info = '' GROUP BY address
UNION ALL SELECT 'web', address || ':' || port, NULL FROM s WHERE state = 'open' AND port IN (80, 443, 8000, 8080, 8443)
"""


def discovery_remainder(
    spark: SparkSession, data: Data, scope: Sequence[str] = SCOPE
) -> DataFrame:
    """Write and return the address blocks in ``scope`` that contain no known hosts. No host is contacted."""
    return reports.write_remaining_blocks(
        Workspace.scratch(spark, data, "remainder"), scope
    ).table("blocks")


def banner_progress(spark: SparkSession, data: Data) -> DataFrame:
    """Return banner collection progress: attempted and pending counts, and percent complete."""
    return coverage.banner_progress(Estate.of(spark, data).services)


BANNER_PROGRESS_SQL = """
SELECT attempted, pending, round_even(10000 * attempted / nullif(attempted + pending, 0), 0) / 100 AS pct
FROM (
    SELECT count(*) FILTER (info = ' ') AS attempted, count(*) FILTER (info = '') AS pending
    FROM services WHERE proto = 'tcp'
)
"""


def close_banner_round(spark: SparkSession, data: Data) -> DataFrame:
    """Merge banner scans into the services table, save it, and return each service's outcome."""
    snapshot = maintenance.merge_banner_scans(Workspace.scratch(spark, data, "banners"))
    return snapshot.table("services").selectExpr("id AS service_id", "info", "outcome")


def curate_web_results(spark: SparkSession, data: Data) -> DataFrame:
    """Save web captures, excluding protocol mismatches and redundant 404s, and return every capture's outcome."""
    workspace = Workspace.scratch(spark, data, "web")
    snapshot = reports.curate_web_captures(
        workspace.latest("web"), workspace.estate.table("web_results")
    )
    return snapshot.table("outcomes").select("id", "url", "response_code", "outcome")


CURATE_WEB_RESULTS_SQL = f"""
WITH captures AS MATERIALIZED (
    SELECT *, {ascii_lower("url")} AS lowered, coalesce(capture_round = 1 AND response_code = 400, false) AS mismatch
    FROM web_results
)
SELECT id, url, response_code, CASE
    WHEN mismatch THEN 'protocol_mismatch'
    WHEN response_code IS DISTINCT FROM 404 THEN 'kept'
    WHEN EXISTS (
        FROM captures base
        WHERE base.capture_round = 1 AND base.response_code = 404 AND starts_with(c.lowered, base.lowered || '/')
    ) THEN 'child_404'
    WHEN EXISTS (
        FROM captures below
        WHERE below.response_code <> 404 AND NOT below.mismatch AND starts_with(below.lowered, c.lowered || '/')
    ) THEN 'superseded_404'
    ELSE 'kept' END AS outcome
FROM captures c
"""


def uncaptured_web_endpoints(spark: SparkSession, data: Data) -> DataFrame:
    """Return open web endpoints without a usable capture, so that an interrupted capture run can resume."""
    estate = Estate.of(spark, data)
    return web.uncaptured_endpoints(
        estate.hosts, estate.services, estate.table("web_results")
    )


UNCAPTURED_WEB_ENDPOINTS_SQL = r"""
WITH endpoints AS (
    SELECT DISTINCT address, port FROM services s JOIN hosts h ON h.id = s.host_id
    WHERE state = 'open' AND port IN (80, 443, 8000, 8080, 8443)
), captures AS (
    SELECT id, response_code, trim(regexp_replace(part.authority, ':\d*$', ''), '[]') AS host,
        coalesce(try_cast(regexp_extract(part.authority, ':(\d+)$', 1) AS INT), IF(part.scheme = 'http', 80, 443))
            AS port
    FROM (
        SELECT *, regexp_extract(lower(url), '^(https?)://([^/?#]*)', ['scheme', 'authority']) AS part FROM web_results
    )
)
SELECT address, e.port, count(c.id) AS attempts
FROM endpoints e LEFT JOIN captures c ON c.host = lower(e.address) AND c.port = e.port
GROUP BY ALL HAVING count(*) FILTER (response_code <> 400) = 0
"""


def web_frontend_report(spark: SparkSession, data: Data) -> DataFrame:
    """Write the web frontend report, and return each saved page with its title, status, host label and title group counts."""
    return (
        reports.write_front_end_review(Workspace.scratch(spark, data, "pages"))
        .table("pages")
        .drop("title_group")
    )


WEB_FRONTEND_REPORT_SQL = rf"""
WITH named AS (
    SELECT file_name, regexp_extract(file_name, '^(https?)\.((?:\d{{1,3}}\.){{3}}\d{{1,3}})\.(\d{{1,5}})\.',
        ['scheme', 'address', 'port']) AS part,
        regexp_extract(body, '(?is)<title(?:[\s\v][^>]*)?>(.*?)</title>', 1) AS text
    FROM page_sources
), titled AS (
    SELECT file_name, nullif(part.scheme, '') AS scheme, nullif(part.address, '') AS address,
        try_cast(part.port AS INT) AS port, nullif(trim(regexp_replace(text, '[\s\v]+', ' ', 'g'), ' '), '') AS title
    FROM named
), front_pages AS (
    SELECT *, regexp_extract(lower(url), '^(https?)://(?:[^/?#]*@)?([^:/?#]+)(?::(\d*))?(?:[/?#]|$)',
        ['scheme', 'host', 'port']) AS part
    FROM web_results WHERE capture_round = 1
)
SELECT t.*,
    (SELECT response_code FROM front_pages WHERE part.scheme = t.scheme AND part.host = t.address
        AND t.port = IF(part.port = '', IF(part.scheme = 'http', 80, 443), try_cast(part.port AS INT))
     ORDER BY captured_at DESC NULLS LAST, id DESC LIMIT 1) AS response_code,
    (SELECT os_name FROM hosts h WHERE h.address = t.address ORDER BY id LIMIT 1) AS os_name,
    count(*) OVER same_title AS group_pages, count(DISTINCT address) OVER same_title AS group_addresses
FROM titled t
WINDOW same_title AS (PARTITION BY {ascii_lower("title")})
"""
