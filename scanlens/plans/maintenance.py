"""Maintenance jobs that modify the saved inventory without running a new import."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, substring_index

from scanlens.checks import AUTH_FAILURE_PLUGIN
from scanlens.functions.literals import constant
from scanlens.inventory import INVENTORY_TABLES
from scanlens.operators.audit import column_profile
from scanlens.operators.coverage import apply_banner_results, banner_progress
from scanlens.operators.findings import auth_failures, findings_without_plugins
from scanlens.plans.merging import UNREFRESHED_TABLES
from scanlens.plans.workspace import Workspace
from scanlens.session import run_concurrently
from scanlens.sinks.snapshots import Snapshot
from scanlens.sources.nmap import parse_ports
from scanlens.sources.stores import Store
from scanlens.sources.xml_records import get_valid_rows
from scanlens.storage import write_scratch_table

logger = logging.getLogger(__name__)

# File name prefix of banner scan exports.
BANNER_SCAN_PREFIX = "version-"

MIGRATED_TABLES = (*INVENTORY_TABLES, "web_results")


def _reset_inventory(
    workspace: Workspace, tables: dict[str, DataFrame], **notes
) -> Snapshot:
    draft = workspace.latest().draft()
    draft.leave_out(*draft.base.outputs)
    draft.write_all(tables)
    return draft.commit(**notes)


def take_snapshot(workspace: Workspace) -> Snapshot:
    """Reset the inventory to a copy of the estate's five tables, read from files or a database.

    Nothing is written unless all five pass schema validation.
    """
    read_tasks = [
        partial(workspace.estate.table, name, verify=True) for name in INVENTORY_TABLES
    ]
    return _reset_inventory(
        workspace,
        dict(zip(INVENTORY_TABLES, run_concurrently(workspace.spark, *read_tasks))),
    )


def migrate_stores(
    workspace: Workspace, inventory: Store, captures: Store | None = None
) -> Snapshot:
    """Replace the inventory with another system's ``inventory`` and optional web ``captures``, without modifying them.

    Nothing is written unless every table is compatible. The ``origins`` note records column lineage.
    """
    stores = dict.fromkeys(INVENTORY_TABLES, inventory) | (
        {"web_results": captures} if captures else {}
    )
    read_tasks = (
        partial(store.read, workspace.spark, name) for name, store in stores.items()
    )
    tables, lineage = {}, {}
    for name, (df, source_columns) in zip(
        stores, run_concurrently(workspace.spark, *read_tasks)
    ):
        tables[name] = df
        lineage |= {
            f"{name}.{column}": source for column, source in source_columns.items()
        }
    return _reset_inventory(workspace, tables, origins=lineage)


def profile_migrated_columns(snapshot: Snapshot) -> DataFrame:
    """Return each migrated column's profile and ``source_column``, for reconciliation with the source store."""
    profile = column_profile(
        {name: snapshot.table(name) for name in MIGRATED_TABLES if name in snapshot}
    )
    source = constant(snapshot.notes["origins"], "map<string, string>")[
        expr("table_name || '.' || column_name")
    ]
    return profile.select(
        *profile.columns[:2], source.alias("source_column"), *profile.columns[2:]
    )


def merge_banner_scans(
    workspace: Workspace, file_prefix: str = BANNER_SCAN_PREFIX
) -> Snapshot:
    """Merge banner scans whose file names start with ``file_prefix`` into the services table.

    The saved table records each service's ``outcome``, and the ``banner_progress`` note tracks the remaining work.
    The same banners are applied to the merge state used by subsequent imports.
    """
    snapshot = workspace.latest()
    estate = workspace.estate
    is_banner_scan = substring_index("file_name", "/", -1).startswith(file_prefix)
    files = estate.open_exports(estate.dropped_files.filter(is_banner_scan))
    scanned_ports = get_valid_rows(parse_ports(files))
    draft = snapshot.draft()
    if all(table in snapshot for table in UNREFRESHED_TABLES.values()):
        scanned_ports = write_scratch_table(scanned_ports)
        merged_services = apply_banner_results(
            *map(snapshot.table, UNREFRESHED_TABLES.values()), scanned_ports
        )
        draft.write(UNREFRESHED_TABLES["services"], merged_services.drop("outcome"))
    services = draft.write(
        "services",
        apply_banner_results(
            workspace.table("hosts", snapshot),
            workspace.table("services", snapshot),
            scanned_ports,
        ),
    )
    progress = banner_progress(services).first().asDict()
    logger.info("Banner collection: %s", progress)
    return draft.commit(banner_progress=progress)


def clear_auth_failures(workspace: Workspace, list_only: bool = False) -> DataFrame:
    """List the hosts where scanner authentication failed and, unless ``list_only``, remove those findings."""
    snapshot = workspace.latest()
    inventory = workspace.inventory(snapshot)
    if not list_only:
        snapshot.publish(
            {"vulns": findings_without_plugins(inventory, [AUTH_FAILURE_PLUGIN])}
        )
    return auth_failures(inventory)
