"""Streaming jobs backfilled from the stored tables in micro-batches. Each returns its final output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scanlens.operators.summaries import (
    findings_per_host,
    services_per_host,
    with_counts,
)
from scanlens.plans.workspace import Workspace
from scanlens.queries.labelling import labelled_by_page_sql
from scanlens.queries.shared_sql import FINDING_REFERENCES
from scanlens.sources.estate import Data
from scanlens.sources.rule_files import PAGE_RULES
from scanlens.streaming import monitors
from scanlens.streaming.feeds import backfill
from scanlens.streaming.inventory import follow_exports


def _run_stream_and_read_table(
    workspace: Workspace, series: str, job: Callable[..., StreamingQuery], *tables: str
) -> DataFrame:
    backfill(workspace, job, *tables)
    return workspace.latest(series).table(series)


def stream_import_inventory(spark: SparkSession, data: Data) -> DataFrame:
    """Import exports as they arrive and return the hosts in the latest published inventory."""
    workspace = Workspace.scratch(spark, data, "inventory")
    # Fail fast on invalid rules, before the backfill writes anything.
    workspace.estate.rule_book()
    backfill(workspace, follow_exports, "scan_files")
    inventory = workspace.inventory()
    host_stats = with_counts(
        inventory.hosts,
        services_per_host(inventory.services),
        findings_per_host(inventory.vulns),
    )
    return host_stats.select(
        "address",
        "name",
        "mac",
        "os_name",
        "os_flavor",
        "purpose",
        "comments",
        "open_services",
        "findings",
    )


def stream_new_open_ports(spark: SparkSession, data: Data) -> DataFrame:
    """Return open ports in incoming exports that are not recorded as open in the stored inventory."""
    workspace = Workspace.scratch(spark, data, "new-ports")
    return _run_stream_and_read_table(
        workspace, monitors.NEW_OPEN_PORTS, monitors.track_new_open_ports, "scan_files"
    )


def stream_finding_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Return daily counts of findings and affected hosts, including late-arriving findings."""
    workspace = Workspace.scratch(spark, data, "activity")
    return _run_stream_and_read_table(
        workspace, monitors.FINDING_ACTIVITY, monitors.track_finding_activity, "vulns"
    )


STREAM_FINDING_ACTIVITY_SQL = """
SELECT make_timestamp(epoch_us(observed_at))::DATE AS day, count(*) AS findings,
    count(*) - count(service_id) AS host_level, count(DISTINCT host_id) AS hosts
FROM vulns GROUP BY day
"""


def stream_page_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the page rules to saved pages as they arrive and return the relabelled hosts."""
    workspace = Workspace.scratch(spark, data, "page-labels")
    job = partial(monitors.track_page_labels, rules=workspace.estate.rules(PAGE_RULES))
    return _run_stream_and_read_table(
        workspace, monitors.PAGE_LABELS, job, "page_sources"
    )


STREAM_PAGE_LABELS_SQL = f"""
SELECT id AS host_id, address, os_name, os_flavor, purpose, info, fired[-1] AS rule_no
FROM {labelled_by_page_sql()} WHERE len(fired) > 0
"""


def stream_critical_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Return one alert per address and critical plugin from separate streams of findings and reference links."""
    workspace = Workspace.scratch(spark, data, "alerts")
    return _run_stream_and_read_table(
        workspace,
        monitors.CRITICAL_ALERTS,
        monitors.track_critical_alerts,
        "vulns",
        "vulns_refs",
    )


STREAM_CRITICAL_ALERTS_SQL = f"""
SELECT address, ref_name[5:]::BIGINT AS plugin_id, count(DISTINCT v.id) AS findings,
    make_timestamp(epoch_us(min(v.observed_at))) AS first_seen
FROM vulns v JOIN hosts h ON h.id = v.host_id JOIN {FINDING_REFERENCES} c ON c.vuln_id = v.id
WHERE ref_name IN ('NSS-63522', 'NSS-44110', 'NSS-26187', 'NSS-77823')
GROUP BY address, ref_name
"""
