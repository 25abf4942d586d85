"""Streaming jobs that maintain result tables incrementally.

None of these jobs uses a watermark, so late scan results are never dropped. Per-key state is kept
in Spark's state store or in a table, and a micro-batch rewrites only the buckets of the addresses
that it changes. Each job publishes a result table with the same name as its snapshot series.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr
from pyspark.sql.streaming import StreamingQuery

from scanlens.checks import CRITICAL_PLUGIN_IDS
from scanlens.functions.times import utc_date
from scanlens.operators.classify import (
    collect_matched_rules,
    page_matches,
    get_page_label_updates,
)
from scanlens.operators.findings import plugin_links
from scanlens.operators.joins import join_aggregate, union_all, with_addresses
from scanlens.plans.workspace import Workspace
from scanlens.rules import Rules
from scanlens.sinks.snapshots import Draft
from scanlens.sources.nmap import parse_ports
from scanlens.sources.rule_files import PAGE_RULES
from scanlens.sources.xml_records import get_valid_rows
from scanlens.storage import materialize
from scanlens.streaming.runner import first_arrivals, keep_current, start, with_previous

FINDING_ACTIVITY = "finding_activity"
NEW_OPEN_PORTS = "new_open_ports"
PAGE_LABELS = "page_labels"
CRITICAL_ALERTS = "critical_alerts"


def track_finding_activity(
    workspace: Workspace, vulns: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact counts of findings, host-level findings and distinct hosts per UTC day."""
    dated_df = vulns.withColumn("day", utc_date("observed_at"))
    increments_df = union_all(
        [
            dated_df.selectExpr(
                "day", "1L AS findings", "IF(service_id IS NULL, 1L, 0L) AS host_level"
            ),
            first_arrivals(dated_df.select("day", "host_id")).selectExpr(
                "day", "1L AS hosts"
            ),
        ]
    )

    def update_totals(batch_df: DataFrame, draft: Draft) -> None:
        agg_exprs = (
            F.sum(col_name).alias(col_name)
            for col_name in ("findings", "host_level", "hosts")
        )
        draft.write(
            FINDING_ACTIVITY,
            with_previous(batch_df, draft, FINDING_ACTIVITY)
            .groupBy("day")
            .agg(*agg_exprs),
        )

    return keep_current(
        increments_df, workspace, FINDING_ACTIVITY, update_totals, interval
    )


def make_sighting_recorder(workspace: Workspace) -> Callable[[DataFrame, Draft], None]:
    """Return a function that writes to a draft the ports that are open in a batch of exports but not in the inventory.

    The inventory snapshot is fixed at this call. Sightings are deduplicated, so reprocessing a batch is idempotent.
    """
    key_cols = ["address", "proto", "port"]
    snapshot = workspace.latest()
    hosts_df = workspace.table("hosts", snapshot)
    open_services_df = with_addresses(
        workspace.table("services", snapshot).filter("state = 'open'"), hosts_df
    )
    known_ports_df = materialize(open_services_df.select(*key_cols).distinct())
    known_hosts_df = hosts_df.selectExpr("address", "true AS known_host").distinct()

    def record_sightings(files_df: DataFrame, draft: Draft) -> None:
        ports_df = get_valid_rows(parse_ports(workspace.estate.open_exports(files_df)))
        open_ports_df = (
            ports_df.filter("state = 'open' AND proto IS NOT NULL")
            .select(*key_cols, "observed_at")
            .distinct()
        )
        new_ports_df = join_aggregate(
            join_aggregate(open_ports_df, known_ports_df, key_cols, "left_anti"),
            known_hosts_df,
            ["address"],
            "left",
        )
        changes_df = draft.write("changes", new_ports_df)
        buckets = workspace.buckets(
            draft.base, ["sightings", NEW_OPEN_PORTS], changes_df
        )
        grouped = with_previous(changes_df, draft, "sightings", buckets).groupBy(
            *key_cols, "observed_at"
        )
        sightings_df = draft.write(
            "sightings", grouped.agg(F.max("known_host").alias("known_host")), buckets
        )
        summary_df = sightings_df.groupBy(*key_cols).agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
            count("*").alias("sightings"),
            F.max("known_host").isNull().alias("new_host"),
        )
        draft.write(NEW_OPEN_PORTS, summary_df, buckets)

    return record_sightings


def track_new_open_ports(
    workspace: Workspace, dropped_files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track ports that are open in incoming scans but were not open in the inventory when the job started."""
    record_sightings = make_sighting_recorder(workspace)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        draft = workspace.latest(NEW_OPEN_PORTS).draft()
        record_sightings(batch_df, draft)
        draft.commit()

    return start(
        dropped_files,
        process_batch,
        f"{workspace.folder}/{NEW_OPEN_PORTS}/checkpoint",
        interval,
    )


def track_page_labels(
    workspace: Workspace,
    pages: DataFrame,
    interval: str | None = None,
    rules: Rules | None = None,
) -> StreamingQuery:
    """Track the hosts relabelled by page rules, based on all pages received so far.

    The state is the set of matching rules per address. When it grows, labels for that address's hosts are
    recomputed from their stored values, so the result depends on rule order rather than arrival order.
    """
    if rules is None:
        rules = workspace.estate.rules(PAGE_RULES)
    hosts_df = workspace.table("hosts", workspace.latest())

    def upsert_labels(matches_df: DataFrame, draft: Draft) -> None:
        buckets = workspace.buckets(draft.base, [PAGE_LABELS], matches_df)
        labels_df = with_previous(
            get_page_label_updates(hosts_df, matches_df),
            draft,
            PAGE_LABELS,
            buckets,
            replacing=["host_id"],
        )
        draft.write(PAGE_LABELS, labels_df, buckets)

    return keep_current(
        collect_matched_rules(page_matches(pages, rules), "address"),
        workspace,
        PAGE_LABELS,
        upsert_labels,
        interval,
    )


def track_critical_alerts(
    workspace: Workspace,
    vulns: DataFrame,
    vulns_refs: DataFrame,
    plugin_ids: Sequence[int] = CRITICAL_PLUGIN_IDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per address and critical plugin from separate streams of findings and links.

    The streams are unioned and aggregated per finding, so either side can arrive first.
    Unlike with a stream-stream join, duplicate links do not grow the state.
    """
    snapshot = workspace.latest()
    hosts_df = workspace.table("hosts", snapshot)
    links_df = plugin_links(workspace.table("refs", snapshot), vulns_refs, plugin_ids)
    plugin_exprs = [
        expr(f"max(plugin_id) FILTER (WHERE plugin_id = {plugin_id:d})")
        for plugin_id in plugin_ids
    ]
    linked_findings_df = (
        union_all(
            [vulns.selectExpr("id AS vuln_id", "host_id", "observed_at"), links_df]
        )
        .groupBy("vuln_id")
        .agg(
            F.max("host_id").alias("host_id"),
            F.max("observed_at").alias("observed_at"),
            array(*plugin_exprs).alias("fired"),
        )
        .filter("host_id IS NOT NULL")
        .selectExpr("vuln_id", "host_id", "observed_at", "explode(fired) AS plugin_id")
        .filter("plugin_id IS NOT NULL")
    )

    def update_alerts(batch_df: DataFrame, draft: Draft) -> None:
        enriched_df = with_addresses(batch_df, hosts_df)
        buckets = workspace.buckets(
            draft.base, ["critical_findings", CRITICAL_ALERTS], enriched_df
        )
        merged_df = with_previous(enriched_df, draft, "critical_findings", buckets)
        critical_df = draft.write(
            "critical_findings",
            merged_df.dropDuplicates(["vuln_id", "plugin_id"]),
            buckets,
        )
        agg_exprs = count("*").alias("findings"), F.min("observed_at").alias(
            "first_seen"
        )
        draft.write(
            CRITICAL_ALERTS,
            critical_df.groupBy("address", "plugin_id").agg(*agg_exprs),
            buckets,
        )

    return keep_current(
        linked_findings_df, workspace, CRITICAL_ALERTS, update_alerts, interval
    )
