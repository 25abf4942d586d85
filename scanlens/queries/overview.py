"""Aggregate metrics and data quality checks over the full stored inventory."""

from pyspark.sql import DataFrame, SparkSession

from scanlens.inventory import INVENTORY_TABLES
from scanlens.operators import audit, estimates, summaries
from scanlens.plans.maintenance import take_snapshot
from scanlens.plans.workspace import Workspace
from scanlens.queries.shared_sql import cites
from scanlens.schemas import column_types
from scanlens.sources.estate import Data, Estate


def inventory_dashboard(spark: SparkSession, data: Data) -> DataFrame:
    """Return inventory totals, the ten most common operating systems and the ten most common open ports."""
    estate = Estate.of(spark, data)
    return summaries.dashboard(estate.hosts, estate.services, estate.vulns)


INVENTORY_DASHBOARD_SQL = """
SELECT 'totals' AS panel, 1 AS rank, 'hosts' AS label, NULL::INT AS port, count(*) AS total FROM hosts
UNION ALL SELECT 'totals', 2, 'services_open', NULL, count(*) FROM services WHERE state = 'open'
UNION ALL SELECT 'totals', 3, 'vulns', NULL, count(*) FROM vulns
UNION ALL
SELECT 'os', (row_number() OVER (ORDER BY count(*) DESC, os_name NULLS LAST))::INT AS place,
    coalesce(os_name, 'Unknown'), NULL, count(*)
FROM hosts GROUP BY os_name QUALIFY place <= 10
UNION ALL
SELECT 'ports', (row_number() OVER (ORDER BY count(*) DESC, port, name NULLS LAST))::INT AS place, name, port, count(*)
FROM services WHERE state = 'open' GROUP BY port, name QUALIFY place <= 10
"""


def host_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Count open services, total services and findings per host."""
    estate = Estate.of(spark, data)
    return summaries.host_summary(estate.hosts, estate.services, estate.vulns)


HOST_SUMMARY_SQL = """
SELECT id AS host_id, address,
    (SELECT count(*) FROM services s WHERE s.host_id = h.id AND state = 'open') AS open_services,
    (SELECT count(*) FROM services s WHERE s.host_id = h.id) AS services,
    (SELECT count(*) FROM vulns v WHERE v.host_id = h.id) AS vulns
FROM hosts h
"""


def subnet_exposure_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Roll up host, open service and finding counts by network, from each /24 to the grand total."""
    estate = Estate.of(spark, data)
    return summaries.subnet_rollup(estate.hosts, estate.services, estate.vulns)


SUBNET_EXPOSURE_ROLLUP_SQL = """
WITH members AS (
    SELECT id, address, os_name, unnest(CASE WHEN contains(address, ':') THEN ['all', 'ipv6'] ELSE [
        'all', octet[1] || '.0.0.0/8', concat_ws('.', octet[1], octet[2], '0.0/16'),
        concat_ws('.', octet[1], octet[2], octet[3], '0/24')] END) AS network
    FROM (SELECT *, string_split(address, '.') AS octet FROM hosts)
), exposed AS (
    SELECT network, count(*) AS open_services, count(DISTINCT port) AS open_ports
    FROM members m JOIN services s ON s.host_id = m.id WHERE state = 'open' GROUP BY network
), affected AS (
    SELECT network, count(*) AS findings FROM members m JOIN vulns v ON v.host_id = m.id GROUP BY network
)
SELECT network, count(*) AS hosts, count(DISTINCT address) AS addresses,
    count(*) FILTER (os_name = 'Unknown') AS unknown_hosts, coalesce(max(open_services), 0) AS open_services,
    coalesce(max(open_ports), 0) AS open_ports, coalesce(max(findings), 0) AS findings
FROM members LEFT JOIN exposed USING (network) LEFT JOIN affected USING (network)
GROUP BY network
"""


def credentialed_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Count hosts per operating system by scan status: assessed, unprivileged, login failed or not assessed."""
    return summaries.credentialed_coverage(Estate.of(spark, data).inventory)


CREDENTIALED_COVERAGE_SQL = f"""
SELECT os_name, count(*) AS hosts, count(*) FILTER (status = 1) AS not_assessed,
    count(*) FILTER (status = 2) AS login_failed, count(*) FILTER (status = 3) AS unprivileged,
    count(*) FILTER (status = 4) AS assessed
FROM (
    SELECT os_name, CASE
        WHEN id NOT IN (SELECT host_id FROM vulns) THEN 1
        WHEN id IN (SELECT host_id FROM vulns v WHERE {cites("v.id", "NSS-21745")}) THEN 2
        WHEN NOT contains(os_name, 'icrosoft')
            AND id IN (SELECT host_id FROM vulns v WHERE contains(v.info, 'audit check is not running as root')) THEN 3
        ELSE 4 END AS status
    FROM hosts
)
GROUP BY os_name
"""


def compliance_pass_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the pass rate of each compliance item using each host's latest result."""
    estate = Estate.of(spark, data)
    return summaries.compliance_pass_rates(estate.hosts, estate.vulns)


COMPLIANCE_PASS_RATES_SQL = r"""
SELECT part.item AS item, count(*) FILTER (part.result = 'PASSED') AS passed,
    count(*) FILTER (part.result = 'FAILED') AS failed, count(*) - passed - failed AS other,
    passed / nullif(passed + failed, 0) AS pass_rate
FROM (
    FROM (SELECT *, regexp_extract(info, '^"([^"]+)" : \[([^\]]*)\]', ['item', 'result']) AS part FROM vulns)
    WHERE name LIKE '%nix%ompliance%' AND part.item <> '' AND host_id IN (SELECT id FROM hosts)
    QUALIFY row_number() OVER (PARTITION BY host_id, part.item ORDER BY observed_at DESC NULLS LAST, id DESC) = 1
)
GROUP BY part.item
"""


def audit_inventory_integrity(spark: SparkSession, data: Data) -> DataFrame:
    """Count the orphaned rows and duplicate keys left by imports and deletes."""
    return audit.check_integrity(Estate.of(spark, data).inventory)


AUDIT_INVENTORY_INTEGRITY_SQL = """
SELECT 'service_without_host' AS check_id, count(*) AS bad_rows FROM services ANTI JOIN hosts h ON h.id = host_id
UNION ALL SELECT 'vuln_without_host', count(*) FROM vulns ANTI JOIN hosts h ON h.id = host_id
UNION ALL SELECT 'vuln_without_service', count(service_id) FROM vulns ANTI JOIN services s ON s.id = service_id
UNION ALL SELECT 'link_without_vuln', count(*) FROM vulns_refs ANTI JOIN vulns v ON v.id = vuln_id
UNION ALL SELECT 'link_without_ref', count(*) FROM vulns_refs ANTI JOIN refs r ON r.id = ref_id
UNION ALL SELECT 'repeated_address', count(*) - count(DISTINCT address) FROM hosts
UNION ALL SELECT 'repeated_service', count(*) - count(DISTINCT (host_id, proto, port)) FROM services
UNION ALL SELECT 'repeated_link', count(*) - count(DISTINCT (vuln_id, ref_id)) FROM vulns_refs
UNION ALL SELECT 'repeated_ref_name', count(name) - count(DISTINCT name) FROM refs
"""


def snapshot_inventory(spark: SparkSession, data: Data) -> DataFrame:
    """Write a validated snapshot of the five inventory tables and profile each of its columns."""
    workspace = Workspace.scratch(spark, data, "snapshot")
    return audit.column_profile(workspace.inventory(take_snapshot(workspace)).tables())


SNAPSHOT_INVENTORY_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS nulls, count(*) FILTER ({column}::VARCHAR = '') AS empties,
        count(*) FILTER ({column}::VARCHAR = ' ') AS spaces, count(DISTINCT {column}) AS distinct_values
    FROM {table}""" for table in INVENTORY_TABLES for column in column_types(table))


def approx_hosts_per_reference(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the number of hosts affected by each reference, per month and overall."""
    return estimates.hosts_per_reference(Estate.of(spark, data).inventory)


def approx_findings_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the median and upper quantiles of findings per host for each operating system."""
    estate = Estate.of(spark, data)
    return estimates.findings_quantiles(estate.hosts, estate.vulns)


def frequent_banners(spark: SparkSession, data: Data) -> DataFrame:
    """Return the most frequent banners with their approximate service counts."""
    return estimates.frequent_banners(Estate.of(spark, data).services)
