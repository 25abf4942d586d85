"""Format findings as lines of a text report."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from scanlens.checks import DEFAULT_CATALOGUE, Catalogue
from scanlens.functions.text import escape_line_breaks
from scanlens.inventory import Inventory
from scanlens.operators import findings
from scanlens.operators.joins import union_all


@dataclass(frozen=True)
class Section:
    """A report section: its row source, plus SQL expressions for the heading and the fields after the address.

    Sections with ``by_plugin`` set need only the findings of the catalogue's plugins.
    """

    rows: Callable[[Inventory, Catalogue], DataFrame]
    heading: str
    details: Sequence[str] = ()
    by_plugin: bool = False


SECTIONS = {
    "insecure_protocols": Section(
        lambda inventory, catalogue: findings.insecure_protocols(
            inventory, catalogue.insecure_protocols
        ),
        "'Insecure protocol: ' || check_id",
        ["hostname", "os_name", "port", "service"],
        by_plugin=True,
    ),
    "outdated_services": Section(
        lambda inventory, catalogue: findings.outdated_services(
            inventory.hosts, inventory.services, catalogue.outdated_services
        ),
        "'Outdated service: ' || check_id",
        ["hostname", "os_name", "port", "service", "info"],
    ),
    "plugin_findings": Section(
        lambda inventory, catalogue: findings.plugin_findings(
            inventory, catalogue.plugins
        ),
        "'[' || tier || '] ' || title || ' (plugin ' || plugin_id || ')'",
        ["hostname", "os_name", "port", "service"],
        by_plugin=True,
    ),
    "plugin_group_findings": Section(
        lambda inventory, catalogue: findings.plugin_group_findings(
            inventory, catalogue.plugin_groups
        ),
        "'[critical] ' || label || IF(qualifier = '?', '', ' (' || qualifier || ')')",
        ["hostname", "os_name"],
        by_plugin=True,
    ),
    "compliance_failures": Section(
        lambda inventory, catalogue: findings.compliance_failures(
            inventory.hosts, inventory.vulns, catalogue.compliance
        ),
        "'Failed compliance check: ' || check_id",
        ["hostname", "os_name"],
    ),
    "duplicate_macs": Section(
        lambda inventory, _: findings.duplicate_macs(inventory.hosts),
        "'Hosts that share a MAC address'",
        ["hostname", "mac"],
    ),
    "hosts_by_os": Section(
        lambda inventory, catalogue: findings.hosts_by_os(
            inventory.hosts, catalogue.follow_up_os
        ).withColumn("os_name", lit(catalogue.follow_up_os)),
        "'Devices for follow-up by their owners: ' || os_name",
    ),
    "unknown_os_banners": Section(
        lambda inventory, _: findings.unknown_os_banners(
            inventory.hosts, inventory.services
        ),
        "'Banners of unclassified hosts'",
        ["port", "service", "info"],
    ),
    "unprivileged_audits": Section(
        lambda inventory, _: findings.unprivileged_audits(
            inventory.hosts, inventory.vulns
        ),
        "'Audits that ran without administrator rights'",
        ["hostname", "os_name"],
    ),
    "clear_auth_failures": Section(
        lambda inventory, _: findings.auth_failures(inventory),
        "'Hosts where the scanner could not sign in'",
        ["os_name", "vuln_name"],
        by_plugin=True,
    ),
}


def report_lines(
    inventory: Inventory,
    sections: Sequence[str] = tuple(SECTIONS),
    catalogue: Catalogue = DEFAULT_CATALOGUE,
) -> DataFrame:
    """Return one row per finding with ``section``, ``heading``, ``address`` and a tab-separated ``line``."""
    should_prefilter = sum(SECTIONS[name].by_plugin for name in sections) > 1
    plugin_inventory = (
        findings.filter_inventory_by_plugins(inventory, catalogue.plugin_ids())
        if should_prefilter
        else inventory
    )
    section_dfs = []
    for name in dict.fromkeys(sections):
        section = SECTIONS[name]
        fields = [
            "address",
            *(f"coalesce(CAST({detail} AS string), '-')" for detail in section.details),
        ]
        section_dfs.append(
            section.rows(
                plugin_inventory if section.by_plugin else inventory, catalogue
            ).selectExpr(
                f"'{name}' AS section",
                f"{section.heading} AS heading",
                "address",
                f"concat_ws('\t', {', '.join(fields)}) AS line",
            )
        )
    return union_all(section_dfs).withColumn("line", escape_line_breaks("line"))


def with_headings(lines: DataFrame) -> DataFrame:
    """Add a row with a null address for each distinct heading in ``lines``."""
    headings = (
        lines.select("section", "heading")
        .distinct()
        .withColumn("line", expr("'== ' || heading || ' =='"))
    )
    return union_all([lines, headings])
