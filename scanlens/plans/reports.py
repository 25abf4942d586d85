"""Jobs that write reports, worklists and exports. Each publishes its files as one snapshot."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, concat_ws, desc, expr

from scanlens.checks import DEFAULT_CATALOGUE, Catalogue
from scanlens.functions.network import address_order
from scanlens.functions.text import escape_line_breaks
from scanlens.inventory import Inventory
from scanlens.operators import (
    comparison,
    coverage,
    front_ends,
    listings,
    report,
    scanner,
    scope,
    web,
)
from scanlens.plans.workspace import Workspace
from scanlens.session import run_concurrently
from scanlens.sinks import csv_export
from scanlens.sinks.snapshots import Snapshot
from scanlens.sinks.text import with_tie_breaker, write_lines
from scanlens.sources import rule_files
from scanlens.sources.nmap import scan_targets
from scanlens.sources.scanner_docs import invalid_documents
from scanlens.storage import scratch_scope, write_scratch_table
from scanlens.task_sizes import bounded_tasks

logger = logging.getLogger(__name__)

CSV_LAYOUTS = {
    "hosts": csv_export.HOSTS_CSV,
    "services": csv_export.SERVICES_CSV,
    "vulns": csv_export.VULNS_CSV,
}


def write_findings_report(
    target: Snapshot,
    inventory: Inventory,
    sections: Sequence[str] = tuple(report.SECTIONS),
    catalogue: Catalogue = DEFAULT_CATALOGUE,
) -> Snapshot:
    """Publish the ``lines`` table and a text ``report``, partitioned by section and grouped under headings."""
    draft = target.draft()
    lines = with_tie_breaker(
        draft.write("lines", report.report_lines(inventory, sections, catalogue))
    )
    lines_with_headings = report.with_headings(
        lines.withColumn("address_order", address_order("address"))
    )
    sort_keys = ["heading", asc_nulls_first("address_order"), "line", "tie_breaker"]
    write_lines(
        lines_with_headings,
        col("line"),
        draft.folder("report"),
        sort_keys,
        folder_per="section",
    )
    return draft.commit()


def write_worklists(
    target: Snapshot, hosts: DataFrame, services: DataFrame
) -> Snapshot:
    """Publish the ``entries`` table and text ``lists``, partitioned by worklist. No host is contacted."""
    draft = target.draft()
    entries = with_tie_breaker(
        draft.write("entries", coverage.worklists(hosts, services))
    )
    line = concat_ws(" ", "target", "ports")
    write_lines(
        entries,
        line,
        draft.folder("lists"),
        ["target", "tie_breaker"],
        folder_per="worklist",
    )
    return draft.commit()


def write_remaining_blocks(workspace: Workspace, networks: Sequence[str]) -> Snapshot:
    """Publish the address blocks left for a second discovery pass, as the ``blocks`` table and a text ``list``."""
    draft = workspace.latest("remainder").draft()
    blocks = draft.write(
        "blocks",
        scope.remaining_blocks(workspace.table("hosts", workspace.latest()), networks),
    )
    write_lines(
        blocks, col("block"), draft.folder("list"), [address_order("first_address")]
    )
    return draft.commit()


def curate_web_captures(target: Snapshot, captures: DataFrame) -> Snapshot:
    """Publish the ``outcomes`` and ``kept`` tables, and the ``base_urls`` as text."""
    draft = target.draft()

    def write_captures() -> None:
        outcomes = draft.write("outcomes", web.curate_captures(captures))
        draft.write("kept", outcomes.filter("outcome = 'kept'").drop("outcome"))

    def write_base_urls() -> None:
        write_lines(
            web.base_urls(captures),
            escape_line_breaks("url"),
            draft.folder("base_urls"),
            ["url", "id"],
        )

    run_concurrently(target.spark, write_captures, write_base_urls)
    return draft.commit()


@scratch_scope()
def write_front_end_review(workspace: Workspace) -> Snapshot:
    """Publish the ``pages`` table and a text ``report`` of all saved pages grouped by title, largest group first."""
    estate = workspace.current_estate()
    draft = workspace.latest("front_ends").draft()
    page_metadata = front_ends.describe_pages(
        estate.page_sources, estate.table("web_results"), estate.hosts
    )
    pages = draft.write(
        "pages", front_ends.with_title_groups(write_scratch_table(page_metadata))
    )
    sort_keys = [desc("group_pages"), "title_group", asc_nulls_first("file_name")]
    write_lines(
        front_ends.review_lines(pages),
        escape_line_breaks("line"),
        draft.folder("report"),
        sort_keys,
    )
    return draft.commit()


@scratch_scope()
def write_comparison(target: Snapshot, old: Inventory, new: Inventory) -> Snapshot:
    """Compare two inventories without modifying them, and publish the ``differences`` and ``summary`` tables."""
    draft = target.draft()
    with bounded_tasks(*old.tables().values(), *new.tables().values()):
        differences = draft.write("differences", comparison.differences(old, new))
    draft.write("summary", differences.groupBy("entity", "change", "field").count())
    return draft.commit()


def export_csv(workspace: Workspace, table: str) -> str:
    """Export the current ``hosts``, ``services`` or ``vulns`` sorted by address, and return the output folder."""
    snapshot = workspace.latest()
    if table == "vulns":
        listing = listings.finding_listing(workspace.inventory(snapshot))
    else:
        build_listing = (
            listings.host_listing if table == "hosts" else listings.service_listing
        )
        listing = build_listing(
            workspace.table("hosts", snapshot), workspace.table("services", snapshot)
        )
    draft = workspace.latest(f"exports/{table}").draft()
    csv_export.write_csv(listing, CSV_LAYOUTS[table], draft.folder("csv"))
    return draft.commit().folder("csv")


def write_target_lists(workspace: Workspace) -> Snapshot:
    """Publish the ``targets`` table and text ``lists`` of file name and target, preserving each file's record order."""
    draft = workspace.latest("target_lists").draft()
    targets = draft.write("targets", scan_targets(workspace.estate.scan_files))
    write_lines(
        targets,
        concat_ws("\t", "file_name", "target"),
        draft.folder("lists"),
        ["file_name", "record_no"],
    )
    return draft.commit()


def write_scan_manifest(
    workspace: Workspace, file_format: str = "nessus", include_trash: bool = False
) -> Snapshot:
    """Publish the ``manifest`` table with the archive path of each completed scan."""
    scans = workspace.estate.table("scans")
    folders = workspace.estate.table("folders")
    paths = scanner.completed_scan_paths(scans, folders, file_format, include_trash)
    return workspace.latest("scan_manifest").publish({"manifest": paths})


def write_scan_results(workspace: Workspace) -> Snapshot:
    """Publish the ``results`` and ``quarantine`` tables, and a text ``report`` sorted by scan and host."""
    documents = workspace.estate.table("scanner_docs")
    draft = workspace.latest("scan_results").draft()

    def write_results() -> None:
        results = draft.write("results", scanner.scan_results(documents))
        fields = (
            expr(f"coalesce(CAST({column} AS string), '-')")
            for column in results.columns
        )
        sort_keys = ["scan_id", "host_id", "hostname", "plugin_id", "kind", "position"]
        write_lines(
            results,
            escape_line_breaks(concat_ws("\t", *fields)),
            draft.folder("report"),
            sort_keys,
        )

    run_concurrently(
        workspace.spark,
        write_results,
        lambda: draft.write("quarantine", invalid_documents(documents)),
    )
    return draft.commit()


def register_rules(
    workspace: Workspace, rule_format: rule_files.RuleFormat
) -> Snapshot:
    """Publish typed ``rules`` from the valid files of one format, and validation errors in the ``refused`` table."""
    files = workspace.estate.rule_files
    tables = {
        "rules": rule_files.rule_table(files, rule_format),
        "refused": rule_files.validate(files, rule_format),
    }
    snapshot = workspace.latest(f"{rule_format.kind}_rules").publish(tables)
    logger.info(
        "Refused %s rule files are listed with their errors in %s",
        rule_format.kind,
        snapshot.folder("refused"),
    )
    return snapshot
