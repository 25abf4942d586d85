"""Queries over the drop folder: export parsing, inventory imports and scan history."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from scanlens.operators import history, merge, summaries
from scanlens.operators.joins import union_all
from scanlens.operators.listings import finding_references
from scanlens.plans import purging, stripping
from scanlens.plans.imports import (
    import_exports,
    import_files,
    imported_inventory,
    save_parsed,
)
from scanlens.plans.merging import trial_merge
from scanlens.plans.refresh import Refresher
from scanlens.plans.reports import write_comparison, write_target_lists
from scanlens.plans.workspace import Workspace
from scanlens.queries import overview
from scanlens.sources.estate import Data, Estate
from scanlens.sources.exports import audit_files, parse_observations
from scanlens.sources.nessus import NESSUS, parse_items
from scanlens.sources.nmap import NMAP, parse_ports
from scanlens.sources.xml_records import get_quarantined_rows, get_valid_rows

RETIRED_NETWORKS = ("10.0.0.0/17", "100.64.0.0/10")


def audit_scan_files(spark: SparkSession, data: Data) -> DataFrame:
    """Report which files in the drop folder are ignored, empty, malformed or duplicates."""
    return audit_files(Estate.of(spark, data).scan_files)


def unusable_scan_records(spark: SparkSession, data: Data) -> DataFrame:
    """Return the export records that an import would quarantine, with the reason for each."""
    return get_quarantined_rows(parse_observations(Estate.of(spark, data).scan_files))


def nmap_target_list(spark: SparkSession, data: Data) -> DataFrame:
    """Write and return the target addresses of each Nmap export."""
    return (
        write_target_lists(Workspace.scratch(spark, data, "targets"))
        .table("targets")
        .drop("record_no")
    )


def parse_nmap_ports(spark: SparkSession, data: Data) -> DataFrame:
    """Parse Nmap exports into one typed row per host record and port, quarantining invalid records."""
    workspace = Workspace.scratch(spark, data, "ports")
    return save_parsed(workspace, parse_ports(workspace.estate.scan_files)).table(
        "records"
    )


def parse_nessus_items(spark: SparkSession, data: Data) -> DataFrame:
    """Parse Nessus exports into one typed row per host record and finding, quarantining invalid records."""
    workspace = Workspace.scratch(spark, data, "items")
    items = save_parsed(workspace, parse_items(workspace.estate.scan_files)).table(
        "records"
    )
    return items.withColumn("refs", array_join("refs", ", "))


def merge_hosts(spark: SparkSession, data: Data) -> DataFrame:
    """Upsert exported hosts into the stored hosts, save the result, and return one row per address."""
    merged = trial_merge(
        Workspace.scratch(spark, data, "merge"), through="hosts"
    ).table("merged_hosts")
    return merged.select("address", "stored_id", *merge.HOST_FIELDS, "observed_at")


def merge_services(spark: SparkSession, data: Data) -> DataFrame:
    """Upsert exported ports into the stored services, save the result, and return one row per port."""
    merged = trial_merge(
        Workspace.scratch(spark, data, "merge"), through="services"
    ).table("merged_services")
    return merged.select(
        *merge.SERVICE_KEY, "stored_id", *merge.SERVICE_FIELDS, "observed_at"
    )


def merge_findings(spark: SparkSession, data: Data) -> DataFrame:
    """Upsert exported findings and references into the stored ones, save the result, and return the findings."""
    merged = trial_merge(Workspace.scratch(spark, data, "merge"), through="vulns")
    references = finding_references(merged.table("refs"), merged.table("vulns_refs"))
    findings_with_refs = (
        merged.table("vulns")
        .withColumnRenamed("id", "vuln_id")
        .join(references, "vuln_id", "left")
    )
    return findings_with_refs.select(
        *merge.SERVICE_KEY, "name", "info", "stored_id", "observed_at", "refs"
    )


def import_overwrite_preview(spark: SparkSession, data: Data) -> DataFrame:
    """Return the stored host names, MAC addresses and operating systems that an import would overwrite."""
    estate = Estate.of(spark, data)
    merged = merge.merge_hosts(
        estate.hosts, get_valid_rows(parse_observations(estate.scan_files))
    )
    return merge.overwritten_host_values(estate.hosts, merged)


def import_nmap_files(spark: SparkSession, data: Data) -> DataFrame:
    """Import the Nmap exports and return the resulting hosts with their services, if any."""
    workspace = Workspace.scratch(spark, data, "import")
    import_exports(workspace, [NMAP])
    inventory = imported_inventory(workspace)
    hosts = inventory.hosts.selectExpr("id AS host_id", "address", "os_name")
    services = inventory.services.selectExpr(
        "host_id", "proto", "port", "name AS service", "state", "info"
    )
    # Avoid an outer join from hosts: it could not split a skewed host's services across multiple tasks.
    unmatched_hosts = hosts.join(
        services.select("host_id").distinct(), "host_id", "left_anti"
    )
    return (
        hosts.join(services, "host_id")
        .unionByName(unmatched_hosts, allowMissingColumns=True)
        .drop("host_id")
    )


def import_nessus_files(spark: SparkSession, data: Data) -> DataFrame:
    """Import the Nessus exports and return the resulting hosts with their summary counts."""
    workspace = Workspace.scratch(spark, data, "import")
    import_exports(workspace, [NESSUS])
    return summaries.findings_since(
        imported_inventory(workspace), workspace.estate.vulns
    )


def query_saved_inventory(
    spark: SparkSession, data: Data, split_at: str = "2025-04-01T00:00Z"
) -> DataFrame:
    """Import the newer and then the older exports in separate batches, and run three queries on the saved inventory.

    The results are unpivoted and unioned into one row per ``query_name``, ``item`` and ``measure``.
    """
    workspace = Workspace.scratch(spark, data, "import")
    refresher = Refresher(workspace.estate)
    is_newer = col("modified_at") >= datetime.fromisoformat(split_at)
    for batch_filter in (is_newer, ~is_newer):
        import_files(
            workspace, workspace.estate.dropped_files.filter(batch_filter), refresher
        )
    tables = imported_inventory(workspace).tables()
    saved_estate = workspace.estate.with_tables(
        {name: partial(tables.get, name) for name in tables}
    )
    id_column_by_query = {
        overview.host_summary: "address",
        overview.subnet_exposure_rollup: "network",
        overview.credentialed_coverage: "os_name",
    }
    results = []
    for query, id_column in id_column_by_query.items():
        unpivoted = (
            query(spark, saved_estate)
            .drop("host_id")
            .unpivot(id_column, None, "measure", "total")
        )
        results.append(
            unpivoted.select(lit(query.__name__), "*").toDF(
                "query_name", "item", "measure", "total"
            )
        )
    return union_all(results)


def compare_inventories(
    spark: SparkSession, data: Data, retest_from: str = "2025-04-01T00:00Z"
) -> DataFrame:
    """Save the inventory before and after importing retest exports, and return the additions, removals and changes."""
    workspace = Workspace.scratch(spark, data, "retest")
    refresher = Refresher(workspace.estate)
    dropped_files = workspace.estate.dropped_files
    is_retest = col("modified_at") >= datetime.fromisoformat(retest_from)
    old = import_files(
        workspace, dropped_files.filter(~is_retest), refresher, even_without_files=True
    )
    new = import_files(workspace, dropped_files.filter(is_retest), refresher)
    return write_comparison(
        workspace.latest("comparison"), *map(workspace.inventory, (old, new))
    ).table("differences")


def purge_scope(
    spark: SparkSession, data: Data, scope: Sequence[str] = RETIRED_NETWORKS
) -> DataFrame:
    """Save the inventory, captures, pages and exports without the ``scope`` networks; count removals per item."""
    workspace = Workspace.scratch(spark, data, "purged")
    return purging.purge_report(workspace, purging.purge_scope(workspace, scope))


def strip_scanner_guesses(
    spark: SparkSession, data: Data, tags: Sequence[str] = stripping.GUESSED_TAGS
) -> DataFrame:
    """Copy the Nessus exports without inferred host names and operating systems, and summarize the copied records."""
    return stripping.describe_copies(
        stripping.strip_guesses(Workspace.scratch(spark, data, "stripped"), tags)
    )


def port_state_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return each port's state transitions (open, closed, filtered) across all Nmap exports."""
    return history.port_state_history(
        get_valid_rows(parse_ports(Estate.of(spark, data).scan_files))
    )


def finding_lifecycle(spark: SparkSession, data: Data) -> DataFrame:
    """Return each finding's lifecycle across vulnerability scans: first seen, last seen, fixed and reopened."""
    return history.finding_lifecycle(
        get_valid_rows(parse_items(Estate.of(spark, data).scan_files))
    )


def banner_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return each port's software upgrades and replacements, based on the banners in all Nmap exports."""
    return history.banner_history(
        get_valid_rows(parse_ports(Estate.of(spark, data).scan_files))
    )


def plugin_fix_times(spark: SparkSession, data: Data) -> DataFrame:
    """Return remediation times and counts of unresolved and reopened findings per scanner plugin."""
    return history.fix_times(finding_lifecycle(spark, data))
