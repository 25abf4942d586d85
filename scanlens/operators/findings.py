"""Evaluate checks and report the hosts that fail them.

Each function scans its table once, regardless of the number of checks. Rows are filtered and deduplicated
per host before the join to the hosts table, so a host with millions of rows contributes only a few to the join.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, inline, try_element_at

from scanlens import checks as defaults
from scanlens.checks import ComplianceCheck, Plugin, PluginGroup, ServiceCheck
from scanlens.functions.literals import constant, quote
from scanlens.functions.patterns import holds
from scanlens.inventory import Inventory
from scanlens.operators.joins import join_aggregate
from scanlens.schemas import PLUGIN_REF_PREFIX, UNKNOWN_OS
from scanlens.storage import materialize

# SQL predicates on the hosts and vulns tables, respectively.
IS_UNIX_LIKE = f"NOT {holds('os_name', 'icrosoft')}"
IS_UNPRIVILEGED_AUDIT = holds("info", defaults.UNPRIVILEGED_AUDIT_TEXT)


def _host_labels(hosts: DataFrame) -> DataFrame:
    return hosts.selectExpr("id AS host_id", "address", "name AS hostname", "os_name")


def _flag_matching_rows(
    df: DataFrame,
    checks: Sequence[ServiceCheck] | Sequence[ComplianceCheck],
    schema: str,
) -> DataFrame:
    """Return each row once per matching check, with the check's fields listed in ``schema``."""
    conditions = [check.condition() for check in checks]
    match_sql = ", ".join(
        f"IF({condition}, {index}, -1)" for index, condition in enumerate(conditions)
    )
    check_details = constant(
        [asdict(check) for check in checks], f"array<struct<{schema}>>"
    )
    return (
        df.filter(" OR ".join(conditions) or "false")
        .withColumn(
            "place",
            expr(f"explode(array_remove(CAST(array({match_sql}) AS array<int>), -1))"),
        )
        .withColumn("met", get(check_details, "place"))
        .selectExpr("* EXCEPT (place, met)", "met.*")
    )


def _catalogue_refs(refs: DataFrame, entries: list[dict], schema: str) -> DataFrame:
    """Match references to catalogue entries by ``plugin_id``, returning ``ref_id`` and the fields in ``schema``."""
    entries_by_ref: dict[str, list[dict]] = {}
    for entry in entries:
        entries_by_ref.setdefault(
            f"{PLUGIN_REF_PREFIX}{entry['plugin_id']:d}", []
        ).append(entry)
    lookup = constant(entries_by_ref, f"map<string, array<struct<{schema}>>>")
    matched_refs = refs.filter(
        f"name IN ({', '.join(map(quote, entries_by_ref)) or 'NULL'})"
    )
    return matched_refs.select(
        expr("id AS ref_id"), inline(try_element_at(lookup, "name"))
    )


def _plugin_refs(refs: DataFrame, plugin_ids: Iterable[int]) -> DataFrame:
    return _catalogue_refs(
        refs, [{"plugin_id": plugin_id} for plugin_id in plugin_ids], "plugin_id bigint"
    )


def plugin_links(
    refs: DataFrame, vulns_refs: DataFrame, plugin_ids: Iterable[int]
) -> DataFrame:
    """Return ``vuln_id`` and ``plugin_id`` for every link to one of the given plugins."""
    return vulns_refs.join(_plugin_refs(refs, plugin_ids), "ref_id").select(
        "vuln_id", "plugin_id"
    )


def _join_plugin_links(
    inventory: Inventory, plugin_ids: Iterable[int], how: str
) -> DataFrame:
    links = plugin_links(inventory.refs, inventory.vulns_refs, plugin_ids)
    return inventory.vulns.join(links.withColumnRenamed("vuln_id", "id"), "id", how)


def findings_of_plugins(inventory: Inventory, plugin_ids: Iterable[int]) -> DataFrame:
    """Return the ``vulns`` rows reported by any of the given plugins, without duplicating rows."""
    return _join_plugin_links(inventory, plugin_ids, "left_semi")


def findings_without_plugins(
    inventory: Inventory, plugin_ids: Iterable[int]
) -> DataFrame:
    """Return the ``vulns`` rows not reported by any of the given plugins."""
    return _join_plugin_links(inventory, plugin_ids, "left_anti")


def filter_inventory_by_plugins(
    inventory: Inventory, plugin_ids: Iterable[int]
) -> Inventory:
    """Filter findings and links to the given plugins, dropping the findings' ``info`` and ``observed_at`` columns.

    Plugin-based checks can reuse the result, so the two largest tables are joined only once.
    """
    links = materialize(
        inventory.vulns_refs.join(
            _plugin_refs(inventory.refs, plugin_ids), "ref_id", "left_semi"
        )
    )
    vulns = inventory.vulns.join(links.selectExpr("vuln_id AS id"), "id", "left_semi")
    return replace(
        inventory,
        vulns=materialize(vulns.drop("info", "observed_at")),
        vulns_refs=links,
    )


def _catalogued_findings(
    inventory: Inventory, entries: list[dict], schema: str
) -> DataFrame:
    links = inventory.vulns_refs.join(
        _catalogue_refs(inventory.refs, entries, schema), "ref_id"
    )
    finding_keys = inventory.vulns.selectExpr("id AS vuln_id", "host_id", "service_id")
    return finding_keys.join(links, "vuln_id").drop("vuln_id", "ref_id")


def insecure_protocols(
    inventory: Inventory, checks: Sequence[ServiceCheck] = defaults.INSECURE_PROTOCOLS
) -> DataFrame:
    """Return hosts that expose clear-text or obsolete protocols, deduplicated across TCP and UDP."""
    flagged = (
        _flag_matching_rows(
            inventory.services,
            checks,
            "check_id string, label string, confirmed_by bigint",
        )
        .selectExpr(
            "check_id",
            "host_id",
            "coalesce(label, name) AS service",
            "port",
            "confirmed_by",
        )
        .distinct()
        .join(_host_labels(inventory.hosts), "host_id")
    )
    confirming_plugin_ids = {check.confirmed_by for check in checks} - {None}
    confirmed = (
        _join_plugin_links(inventory, sorted(confirming_plugin_ids), "inner")
        .join(_host_labels(inventory.hosts), "host_id")
        .selectExpr("address", "plugin_id AS confirmed_by", "true AS confirmed")
        .distinct()
    )
    return (
        join_aggregate(flagged, confirmed, ["address", "confirmed_by"], "left")
        .filter("confirmed_by IS NULL OR confirmed")
        .select("check_id", "address", "hostname", "service", "port", "os_name")
        .distinct()
    )


def outdated_services(
    hosts: DataFrame,
    services: DataFrame,
    checks: Sequence[ServiceCheck] = defaults.OUTDATED_SERVICES,
) -> DataFrame:
    """Return open services whose banner reports an outdated version."""
    if any(check.confirmed_by is not None for check in checks):
        raise ValueError(
            "Checks for outdated services go by the banner alone and take no confirming plugin."
        )
    return (
        _flag_matching_rows(services, checks, "check_id string, label string")
        .selectExpr(
            "check_id", "host_id", "port", "coalesce(label, name) AS service", "info"
        )
        .distinct()
        .join(_host_labels(hosts), "host_id")
        .select("check_id", "address", "port", "hostname", "service", "os_name", "info")
        .distinct()
    )


def plugin_findings(
    inventory: Inventory, plugins: Sequence[Plugin] = defaults.PLUGINS
) -> DataFrame:
    """Return the affected hosts and services per plugin. Findings without a service are excluded."""
    entries = [asdict(plugin) for plugin in plugins]
    return (
        _catalogued_findings(
            inventory, entries, "plugin_id bigint, title string, tier string"
        )
        .distinct()
        .join(
            inventory.services.selectExpr(
                "id AS service_id", "name AS service", "port"
            ),
            "service_id",
        )
        .join(_host_labels(inventory.hosts), "host_id")
        .select(
            "plugin_id",
            "title",
            "tier",
            "address",
            "hostname",
            "service",
            "port",
            "os_name",
        )
        .distinct()
    )


def plugin_group_findings(
    inventory: Inventory, groups: Sequence[PluginGroup] = defaults.PLUGIN_GROUPS
) -> DataFrame:
    """Return hosts reported by any plugin in a group, including findings without a service."""
    entries = [
        {"plugin_id": plugin_id, "label": group.label, "qualifier": group.qualifier}
        for group in groups
        for plugin_id in group.plugin_ids
    ]
    return (
        _catalogued_findings(inventory, entries, "label string, qualifier string")
        .drop("service_id")
        .distinct()
        .join(_host_labels(inventory.hosts), "host_id")
        .select("address", "hostname", "label", "qualifier", "os_name")
        .distinct()
    )


def _plugin_findings_per_host(inventory: Inventory, plugin_id: int) -> DataFrame:
    findings = findings_of_plugins(inventory, [plugin_id]).selectExpr(
        "host_id", "name AS vuln_name"
    )
    return (
        findings.groupBy("host_id", "vuln_name")
        .count()
        .join(_host_labels(inventory.hosts), "host_id")
    )


def hosts_by_plugin(inventory: Inventory, plugin_id: int) -> DataFrame:
    """Return hosts reported by the given plugin, with the finding name."""
    per_host = _plugin_findings_per_host(inventory, plugin_id)
    return per_host.select("address", "hostname", "os_name", "vuln_name").distinct()


def auth_failures(inventory: Inventory) -> DataFrame:
    """Return hosts where the scanner failed to authenticate, with the count of those ``findings``."""
    per_host = _plugin_findings_per_host(inventory, defaults.AUTH_FAILURE_PLUGIN)
    return per_host.groupBy("address", "os_name", "vuln_name").agg(
        F.sum("count").alias("findings")
    )


def compliance_failures(
    hosts: DataFrame,
    vulns: DataFrame,
    checks: Sequence[ComplianceCheck] = defaults.COMPLIANCE_CHECKS,
) -> DataFrame:
    """Return Unix-like hosts that fail a compliance check."""
    failed = (
        _flag_matching_rows(vulns, checks, "check_id string")
        .select("host_id", "check_id")
        .distinct()
    )
    return (
        failed.join(_host_labels(hosts.filter(IS_UNIX_LIKE)), "host_id")
        .select("check_id", "address", "hostname", "os_name")
        .distinct()
    )


def unprivileged_audits(hosts: DataFrame, vulns: DataFrame) -> DataFrame:
    """Return Unix-like hosts whose audit ran without administrator privileges and is therefore incomplete."""
    unprivileged_host_ids = (
        vulns.filter(IS_UNPRIVILEGED_AUDIT).select("host_id").distinct()
    )
    return (
        _host_labels(hosts.filter(IS_UNIX_LIKE))
        .join(unprivileged_host_ids, "host_id")
        .drop("host_id")
        .distinct()
    )


def duplicate_macs(hosts: DataFrame, ignore_empty: bool = False) -> DataFrame:
    """Return host rows that share a MAC address. Empty MACs count as duplicates unless ``ignore_empty`` is set."""
    candidates = hosts.filter("mac NOT IN (' ', '')" if ignore_empty else "mac <> ' '")
    duplicates = candidates.groupBy("mac").count().filter("count > 1")
    return join_aggregate(candidates, duplicates, ["mac"], "left_semi").selectExpr(
        "address", "name AS hostname", "mac"
    )


def hosts_by_os(hosts: DataFrame, os_name: str) -> DataFrame:
    """Return host rows that match ``os_name`` exactly."""
    return hosts.filter(col("os_name") == os_name).selectExpr(
        "id AS host_id", "address"
    )


def unknown_os_banners(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Return the banners of unclassified hosts for manual review."""
    return (
        services.filter("info <> ''")
        .join(hosts_by_os(hosts, UNKNOWN_OS), "host_id")
        .selectExpr("address", "port", "name AS service", "info")
    )
