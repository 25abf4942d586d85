"""Purge networks removed from an assessment's scope from all data read by downstream jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exists, expr, lit, regexp_extract, when

from scanlens.functions.network import addresses_from_file_name
from scanlens.operators.joins import union_all
from scanlens.operators.scope import in_scope, parse_scope
from scanlens.plans.merging import PURGED_SCOPE, UNREFRESHED_TABLES
from scanlens.plans.workspace import Workspace
from scanlens.session import run_concurrently
from scanlens.sinks.exports import wrap_records_as_exports
from scanlens.sinks.files import stored_name, write_named_files
from scanlens.sinks.snapshots import Draft, Snapshot
from scanlens.sources.exports import host_records
from scanlens.sources.xml_records import FILE_KEY, as_parts
from scanlens.storage import scratch_scope, write_scratch_table

# The key column used to report each table's purged rows.
_ITEM_KEY_COLUMNS = {
    "hosts": "id",
    "services": "id",
    "vulns": "id",
    "vulns_refs": "vuln_id",
    "web_results": "id",
}


def _select_item_keys(table: str, df: DataFrame, key: Column | str) -> DataFrame:
    return (
        df.select(lit(table), key)
        .toDF("table_name", "item")
        .withColumn("item", col("item").cast("string"))
    )


def _purge_tables(
    workspace: Workspace, draft: Draft, scope: Sequence[str]
) -> DataFrame:
    """Purge the saved tables and the merge state used by subsequent imports, preserving all columns."""
    snapshot = draft.base
    estate = workspace.current_estate()
    tables = {
        name: snapshot.table(name) if name in snapshot else estate.table(name)
        for name in ("refs", *_ITEM_KEY_COLUMNS)
    }
    tables |= {
        name: snapshot.table(name)
        for name in UNREFRESHED_TABLES.values()
        if name in snapshot
    }
    tables["web_results"] = estate.table("web_results")

    # Hosts pruned by a refresh remain in the merge state, and their findings are still stored.
    host_tables = [
        tables[name].select("id", "address")
        for name in ("hosts", UNREFRESHED_TABLES["hosts"])
        if name in tables
    ]
    host_ids = write_scratch_table(
        union_all(host_tables)
        .filter(in_scope(col("address"), scope))
        .selectExpr("id AS gone")
    )
    vuln_ids = (
        tables["vulns"]
        .join(host_ids, expr("host_id = gone"), "left_semi")
        .selectExpr("id AS gone")
    )
    captures = tables["web_results"].filter(
        in_scope(regexp_extract("url", "://([^:/?#]*)", 1), scope)
    )
    join_specs = {
        **dict.fromkeys(["hosts", UNREFRESHED_TABLES["hosts"]], ("id", host_ids)),
        **dict.fromkeys(
            ["services", UNREFRESHED_TABLES["services"], "vulns"], ("host_id", host_ids)
        ),
        "vulns_refs": ("vuln_id", vuln_ids),
        "web_results": ("id", captures.selectExpr("id AS gone")),
    }

    def join_purged_ids(name: str, how: str) -> DataFrame:
        join_key, purged_ids = join_specs[name]
        return tables[name].join(purged_ids, expr(f"{join_key} = gone"), how)

    draft.write_all(
        {
            name: join_purged_ids(name, "left_anti") if name in join_specs else df
            for name, df in tables.items()
        }
    )
    return union_all(
        [
            _select_item_keys(name, join_purged_ids(name, "left_semi"), key)
            for name, key in _ITEM_KEY_COLUMNS.items()
        ]
    )


def _purge_pages(workspace: Workspace, draft: Draft, scope: Sequence[str]) -> DataFrame:
    pages = workspace.current_estate().page_sources
    should_purge = exists(
        addresses_from_file_name(), lambda address: in_scope(address, scope)
    )
    write_named_files(pages.filter(~should_purge), "body", draft.folder("page_sources"))
    return _select_item_keys("page_sources", pages.filter(should_purge), "file_name")


def _purge_exports(
    workspace: Workspace, draft: Draft, scope: Sequence[str]
) -> DataFrame:
    files = as_parts(workspace.current_estate().scan_files)
    retained_text = when(~in_scope(col("address"), scope), col("fragment"))
    records = write_scratch_table(
        host_records(files).select(*FILE_KEY, "record_no", retained_text.alias("text"))
    )
    purged_records = records.filter("text IS NULL")
    changed_files = purged_records.select("file_name").distinct()
    unchanged_parts = files.filter("body IS NOT NULL").join(
        changed_files, "file_name", "left_anti"
    )
    rewritten_parts = wrap_records_as_exports(
        records.join(changed_files, "file_name", "left_semi"), files
    )
    output_parts = rewritten_parts.union(
        unchanged_parts.select(*FILE_KEY, "offset", "body")
    )
    write_named_files(output_parts, "text", draft.folder("scan_files"), "place")
    return _select_item_keys("scan_files", purged_records, "file_name")


@scratch_scope()
def purge_scope(workspace: Workspace, scope: Sequence[str]) -> Snapshot:
    """Publish an inventory version that excludes the IPv4 networks and ranges in ``scope``.

    Host deletes cascade to services, findings and reference links. Web captures are matched by URL host. The new
    version's ``page_sources`` and ``scan_files`` folders contain the remaining pages and the exports without the purged
    hosts' records; unaffected exports are copied byte for byte. The ``purged`` table holds the ``removed`` counts.

    The commit is atomic. Subsequent imports into the workspace skip records in the purged scope, regardless of their
    source. The sources, the archive and earlier versions are not modified. A malformed scope raises
    ``InvalidScope`` before anything is written.
    """
    draft = workspace.latest().draft()
    cumulative_scope = [
        str(network)
        for network in parse_scope([*draft.base.notes.get(PURGED_SCOPE, []), *scope])
    ]
    steps = (
        partial(step, workspace, draft, scope)
        for step in (_purge_tables, _purge_pages, _purge_exports)
    )
    purged_items = union_all(run_concurrently(workspace.spark, *steps))
    draft.write(
        "purged",
        purged_items.groupBy("table_name", "item").agg(count("*").alias("removed")),
    )
    return draft.commit(**{PURGED_SCOPE: cumulative_scope})


def purge_report(workspace: Workspace, snapshot: Snapshot) -> DataFrame:
    """List the items affected by a purge, reading the output back to count ``remaining`` rows or host records."""
    purged_estate = workspace.estate.relocated(
        {name: snapshot.folder(name) for name in ("scan_files", "page_sources")}
    )
    removed_counts = snapshot.table("purged").withColumn("stored", stored_name("item"))
    rewritten_files = removed_counts.filter("table_name = 'scan_files'").selectExpr(
        "stored AS file_name"
    )
    exports = purged_estate.open_exports(
        purged_estate.dropped_files.join(rewritten_files, "file_name", "left_semi")
    )
    remaining_items = [
        *(
            _select_item_keys(name, snapshot.table(name), key)
            for name, key in _ITEM_KEY_COLUMNS.items()
        ),
        _select_item_keys(
            "page_sources", purged_estate.listing("page_sources"), "file_name"
        ),
        _select_item_keys("scan_files", host_records(exports), "file_name"),
    ]
    remaining_counts = (
        union_all(remaining_items)
        .groupBy("table_name", col("item").alias("stored"))
        .count()
    )
    report = removed_counts.join(remaining_counts, ["table_name", "stored"], "left")
    return report.selectExpr(
        "table_name", "item", "removed", "nvl(count, 0) AS remaining"
    )
