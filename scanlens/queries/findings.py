"""Security findings for the stored inventory, with one query per check type."""

from pyspark.sql import DataFrame, SparkSession

from scanlens.checks import DEFAULT_CATALOGUE, PLUGIN_GROUPS, PLUGINS
from scanlens.operators import findings, summaries
from scanlens.plans import maintenance
from scanlens.plans.workspace import Workspace
from scanlens.queries.shared_sql import ADDRESS_ORDER, FINDING_REFERENCES, cites
from scanlens.sources.estate import Data, Estate

SELF_SIGNED_CERTIFICATE_PLUGIN = 57582


def insecure_protocols(spark: SparkSession, data: Data) -> DataFrame:
    """Return hosts that expose cleartext or obsolete protocols."""
    return findings.insecure_protocols(Estate.of(spark, data).inventory)


INSECURE_PROTOCOLS_SQL = f"""
WITH s AS (
    SELECT h.address, h.name AS hostname, h.os_name, s.name, s.port, s.state, s.info
    FROM services s JOIN hosts h ON h.id = s.host_id
), o AS (FROM s WHERE state = 'open'),
flagged AS (
    SELECT 'telnet' AS check_id, name AS service, * FROM o WHERE name LIKE '%elnet%' AND port = 23
    UNION ALL SELECT 'telnet_other_port', name, * FROM o
        WHERE name LIKE '%elnet%' AND info LIKE '%elnet%' AND port <> 23
    UNION ALL SELECT word, name, o.*
        FROM o JOIN (VALUES ('ftp', 21), ('tftp', 69), ('finger', 79), ('chargen', 19), ('rlogin', 513),
            ('pop', NULL), ('imap', NULL)) named(word, usual_port)
        ON contains(name, word) AND port = coalesce(usual_port, port)
    UNION ALL SELECT 'vnc', name, * FROM o WHERE info LIKE '%VNC%rotocol%'
    UNION ALL SELECT 'ssh_v1', 'SSHv1', * FROM o WHERE info LIKE '%SSH%rotocol%1.%'
    UNION ALL SELECT 'snmp', 'SNMPv1/2', * FROM s WHERE name LIKE '%snmp%' AND address IN (
        SELECT address FROM hosts h JOIN vulns v ON v.host_id = h.id WHERE {cites("v.id", "NSS-41028")})
)
SELECT DISTINCT check_id, address, hostname, service, port, os_name FROM flagged
"""


def outdated_services(spark: SparkSession, data: Data) -> DataFrame:
    """Return open services whose banner reports an outdated version."""
    estate = Estate.of(spark, data)
    return findings.outdated_services(estate.hosts, estate.services)


OUTDATED_SERVICES_SQL = """
SELECT DISTINCT 'sql_server_' || edition AS check_id, address, port, h.name AS hostname, s.name AS service, os_name,
    s.info
FROM services s
JOIN hosts h ON h.id = s.host_id
JOIN (VALUES ('2016'), ('2008')) outdated(edition) ON s.info LIKE '%SQL%Server%' || edition || '%'
WHERE state = 'open' AND port = 1433
"""


def plugin_findings(spark: SparkSession, data: Data) -> DataFrame:
    """Return the affected hosts and services for each plugin in the catalogue."""
    return findings.plugin_findings(Estate.of(spark, data).inventory)


PLUGIN_FINDINGS_SQL = f"""
SELECT DISTINCT plugin_id::BIGINT AS plugin_id, title, tier, address, h.name AS hostname, s.name AS service, port,
    os_name
FROM (VALUES {", ".join(str((p.plugin_id, p.title, p.tier)) for p in PLUGINS)}) catalogue(plugin_id, title, tier)
JOIN {FINDING_REFERENCES} c ON c.ref_name = 'NSS-' || plugin_id
JOIN vulns v ON v.id = c.vuln_id
JOIN hosts h ON h.id = v.host_id
JOIN services s ON s.id = v.service_id
"""


def plugin_group_findings(spark: SparkSession, data: Data) -> DataFrame:
    """Return hosts with a severe vulnerability reported by any plugin in a plugin group."""
    return findings.plugin_group_findings(Estate.of(spark, data).inventory)


PLUGIN_GROUP_FINDINGS_SQL = f"""
SELECT DISTINCT address, h.name AS hostname, label, qualifier, os_name
FROM (
    SELECT label, qualifier, unnest(plugin_ids) AS plugin_id
    FROM (VALUES {", ".join(str((g.label, g.qualifier, list(g.plugin_ids))) for g in PLUGIN_GROUPS)})
        weaknesses(label, qualifier, plugin_ids)
)
JOIN {FINDING_REFERENCES} c ON c.ref_name = 'NSS-' || plugin_id
JOIN vulns v ON v.id = c.vuln_id
JOIN hosts h ON h.id = v.host_id
"""


def hosts_by_plugin(
    spark: SparkSession, data: Data, plugin_id: int = SELF_SIGNED_CERTIFICATE_PLUGIN
) -> DataFrame:
    """Return all hosts flagged by the given scanner plugin."""
    return findings.hosts_by_plugin(Estate.of(spark, data).inventory, plugin_id)


HOSTS_BY_PLUGIN_SQL = f"""
SELECT DISTINCT address, h.name AS hostname, os_name, v.name AS vuln_name
FROM vulns v JOIN hosts h ON h.id = v.host_id
WHERE {cites("v.id", "NSS-57582")}
"""


def compliance_failures(spark: SparkSession, data: Data) -> DataFrame:
    """Return Unix-like hosts that fail the password, root login or trusted-host checks."""
    estate = Estate.of(spark, data)
    return findings.compliance_failures(estate.hosts, estate.vulns)


COMPLIANCE_FAILURES_SQL = """
SELECT DISTINCT check_id, address, h.name AS hostname, os_name
FROM (
    SELECT host_id, unnest([
        CASE WHEN on_accounts AND info LIKE '%Password length%than equal %." : [FAILED]%' THEN 'password_length' END,
        CASE WHEN on_accounts AND contains(info, 'Maximum Password Age less than equal 90." : [FAILED]')
            THEN 'password_age' END,
        CASE WHEN contains(info, 'GEN001020') AND contains(info, '3.2.1.38')
            AND contains(info, 'FAIL & root <> console') THEN 'remote_root_login' END,
        CASE WHEN contains(info, '3.2.1.85') AND info LIKE '%hosts.equiv%[FAILED]%' THEN 'hosts_equiv' END
    ]) AS check_id
    FROM (SELECT *, info LIKE '%8.3%Account%Expiration%' AND contains(info, 'Remote') AS on_accounts FROM vulns)
    WHERE name LIKE '%nix%ompliance%'
)
JOIN hosts h ON h.id = host_id
WHERE check_id IS NOT NULL AND NOT contains(os_name, 'icrosoft')
"""


def unprivileged_audits(spark: SparkSession, data: Data) -> DataFrame:
    """Return Unix-like hosts whose audit ran without root privileges."""
    estate = Estate.of(spark, data)
    return findings.unprivileged_audits(estate.hosts, estate.vulns)


UNPRIVILEGED_AUDITS_SQL = """
SELECT DISTINCT address, h.name AS hostname, os_name
FROM hosts h JOIN vulns v ON v.host_id = h.id
WHERE NOT contains(os_name, 'icrosoft') AND contains(v.info, 'audit check is not running as root')
"""


def duplicate_macs(spark: SparkSession, data: Data) -> DataFrame:
    """Return hosts that share a MAC address and may be the same machine."""
    return findings.duplicate_macs(Estate.of(spark, data).hosts)


DUPLICATE_MACS_SQL = """
SELECT address, name AS hostname, mac FROM hosts WHERE mac <> ' ' QUALIFY count(*) OVER (PARTITION BY mac) > 1
"""


def hosts_by_os(
    spark: SparkSession, data: Data, os_name: str = DEFAULT_CATALOGUE.follow_up_os
) -> DataFrame:
    """Return the addresses of hosts matching ``os_name``, for follow-up by the device owners."""
    return findings.hosts_by_os(Estate.of(spark, data).hosts, os_name)


HOSTS_BY_OS_SQL = (
    "SELECT id AS host_id, address FROM hosts WHERE os_name = 'Zebra Printer'"
)


def unknown_os_banners(spark: SparkSession, data: Data) -> DataFrame:
    """Return the banners of unclassified hosts for manual review."""
    estate = Estate.of(spark, data)
    return findings.unknown_os_banners(estate.hosts, estate.services)


UNKNOWN_OS_BANNERS_SQL = """
SELECT address, port, s.name AS service, s.info
FROM services s JOIN hosts h ON h.id = s.host_id
WHERE os_name = 'Unknown' AND length(s.info) > 0
"""


def clear_auth_failures(spark: SparkSession, data: Data) -> DataFrame:
    """Clear scanner authentication failure findings and return the affected hosts."""
    affected_hosts = maintenance.clear_auth_failures(
        Workspace.scratch(spark, data, "clear-auth-failures")
    )
    return affected_hosts.withColumnRenamed("findings", "cleared")


CLEAR_AUTH_FAILURES_SQL = f"""
SELECT address, os_name, v.name AS vuln_name, count(*) AS cleared
FROM vulns v JOIN hosts h ON h.id = v.host_id
WHERE {cites("v.id", "NSS-21745")}
GROUP BY ALL
"""


def riskiest_hosts_per_subnet(spark: SparkSession, data: Data) -> DataFrame:
    """Return the three highest-risk addresses in each /24 subnet, ranked across all checks."""
    return summaries.riskiest_per_subnet(Estate.of(spark, data).inventory)


RISKIEST_HOSTS_PER_SUBNET_SQL = rf"""
WITH issues AS (
    SELECT DISTINCT address, tier AS level, 'plugin ' || plugin_id AS issue FROM ({PLUGIN_FINDINGS_SQL})
    UNION SELECT address, 'critical', label || qualifier FROM ({PLUGIN_GROUP_FINDINGS_SQL})
    UNION SELECT address, 'standard', check_id FROM ({COMPLIANCE_FAILURES_SQL})
    UNION SELECT address, 'exposed', check_id FROM ({INSECURE_PROTOCOLS_SQL})
    UNION SELECT address, 'exposed', check_id FROM ({OUTDATED_SERVICES_SQL})
), risk AS (
    SELECT regexp_replace(address, '\d+$', '0/24') AS subnet, address,
        count(*) FILTER (level = 'critical') AS critical,
        count(*) FILTER (level = 'standard') AS standard,
        count(*) FILTER (level = 'exposed') AS exposed
    FROM issues WHERE NOT contains(address, ':') GROUP BY address
)
SELECT subnet,
    (row_number() OVER (PARTITION BY subnet ORDER BY -critical, -standard, -exposed, {ADDRESS_ORDER}))::INT AS rank,
    address, critical, standard, exposed
FROM risk QUALIFY rank <= 3
"""
