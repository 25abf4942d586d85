"""Test that streaming jobs give the same results regardless of arrival order and resume after a restart."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scanlens.operators.listings import finding_references
from scanlens.streaming import monitors
from scanlens.streaming.feeds import replay, watch
from scanlens.streaming.inventory import follow_exports
from tests import plain
from tests.messy import nmap_export, nmap_host, nmap_port
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    write_file_with_mtime,
    crash_at_commit,
)


def catch_up(job, workspace, *tables: str) -> None:
    job(
        workspace,
        *(watch(workspace.estate, table, files_per_batch=10) for table in tables),
    ).awaitTermination()


def append_parquet_file(folder, table: str, rows: list[dict]) -> None:
    (folder / table).mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        folder / table / f"{len(list((folder / table).iterdir()))}.parquet",
    )


def test_late_export_is_merged_by_event_time_against_pruned_records(
    workspace_of, tmp_path
):
    drop_dir = tmp_path / "drop"
    workspace = workspace_of({"scan_files": str(drop_dir)})
    initial_hosts = [
        nmap_host("10.0.0.1", ended=1, hostname="first"),
        nmap_host("10.0.0.1", nmap_port(22, "closed"), ended=5),
        nmap_host("10.0.0.2", nmap_port(22, "filtered"), ended=5, hostname="pruned"),
    ]
    write_file_with_mtime(
        drop_dir, "recent.xml", nmap_export(*initial_hosts), modified=10**9
    )
    catch_up(follow_exports, workspace, "scan_files")
    assert_rows_equal(workspace.inventory().hosts.select("name"), [("first",)])

    late_hosts = [
        nmap_host("10.0.0.1", nmap_port(22), ended=3, hostname="between"),
        nmap_host("10.0.0.2", nmap_port(80), ended=3),
    ]
    write_file_with_mtime(drop_dir, "late.xml", nmap_export(*late_hosts), modified=1000)
    for _ in range(2):
        catch_up(follow_exports, workspace, "scan_files")
        assert workspace.latest().version == 2
    assert_rows_equal(
        workspace.inventory().hosts.select("name"), zip(["between", "pruned"])
    )
    assert_rows_equal(workspace.inventory().services.select("port"), [(80,)])
    assert workspace.latest("archive").table("scan_files").count() == 2


def test_open_port_batch_rewrites_only_affected_bucket(workspace_of, tmp_path):
    workspace = replace(
        workspace_of({"scan_files": str(tmp_path / "drop")}),
        bucket_bytes=1,
        max_buckets=4,
    )
    batches = [[(0, 1)], [(subnet, 2) for subnet in range(30)], [(0, 2), (0, 3)]]
    series = monitors.NEW_OPEN_PORTS
    folders_by_batch = []
    for batch_index, observations in enumerate(batches):
        hosts = (
            nmap_host(f"10.0.{subnet}.1", nmap_port(22), ended=end_time)
            for subnet, end_time in observations
        )
        write_file_with_mtime(
            tmp_path / "drop", f"{batch_index}.xml", nmap_export(*hosts)
        )
        catch_up(monitors.track_new_open_ports, workspace, "scan_files")
        folders_by_batch.append(
            set(workspace.latest(series).outputs[series]["folders"])
        )
    assert len(folders_by_batch[1] & folders_by_batch[2]) == 3
    result_df = (
        workspace.latest(series)
        .table(series)
        .select("first_seen", "last_seen", "sightings")
    )
    assert_rows_equal(result_df, [(at(1), at(3), 3), *[(at(2), at(2), 1)] * 29])


def test_incremental_findings_merge_matches_full_merge(workspace_of, tables):
    workspace = workspace_of(**tables)
    follow_exports(
        workspace, replay(workspace, "scan_files", batches=2)
    ).awaitTermination()
    snapshot = workspace.latest()
    references_df = finding_references(
        snapshot.table("refs"), snapshot.table("vulns_refs")
    )
    findings_df = (
        snapshot.table("vulns")
        .withColumnRenamed("id", "vuln_id")
        .join(references_df, "vuln_id", "left")
    )
    columns = [*plain.PORT_KEY, "name", "info", "observed_at", "refs"]
    assert snapshot.version == 2
    assert_rows_equal(
        findings_df.select(*columns),
        plain.select_columns(
            plain.merge_findings(tables, tables["scan_files"]), columns
        ),
    )


def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    workspace_of, tmp_path, monkeypatch
):
    workspace = workspace_of({"vulns": str(tmp_path / "vulns")})
    series = monitors.FINDING_ACTIVITY
    for host_id, after_commit in enumerate([False, True]):
        append_parquet_file(
            tmp_path,
            "vulns",
            [
                {"host_id": 7, "observed_at": at(9)},
                {"host_id": host_id, "service_id": 1},
            ],
        )
        crash_at_commit(monkeypatch, series, after=after_commit)
        with pytest.raises(StreamingQueryException):
            catch_up(monitors.track_finding_activity, workspace, "vulns")
        catch_up(monitors.track_finding_activity, workspace, "vulns")
    append_parquet_file(tmp_path, "vulns", [{"host_id": 1}])
    catch_up(monitors.track_finding_activity, workspace, "vulns")
    assert workspace.latest(series).version == 3
    assert_rows_equal(
        workspace.latest(series).table(series),
        [(at(9).date(), 2, 2, 1), (None, 3, 1, 2)],
    )


def test_reference_link_can_arrive_before_or_after_finding(workspace_of, tmp_path):
    workspace = workspace_of(
        {table: str(tmp_path / table) for table in ("vulns", "vulns_refs")},
        hosts=[{"id": 1, "address": "10.0.0.1"}],
        refs=[{"id": 1, "name": "NSS-77823"}],
    )
    steps = [
        (1, [2], []),
        (2, [1, 1, 2], [("10.0.0.1", 77823, 2, at(1))]),
        (3, [1], [("10.0.0.1", 77823, 2, at(1))]),
    ]
    for vuln_id, linked_vuln_ids, expected_alerts in steps:
        append_parquet_file(
            tmp_path,
            "vulns",
            [{"id": vuln_id, "host_id": 1, "observed_at": at(vuln_id)}],
        )
        append_parquet_file(
            tmp_path,
            "vulns_refs",
            [{"vuln_id": id_, "ref_id": 1} for id_ in linked_vuln_ids],
        )
        catch_up(monitors.track_critical_alerts, workspace, "vulns", "vulns_refs")
        assert_rows_equal(
            workspace.latest(monitors.CRITICAL_ALERTS).table(monitors.CRITICAL_ALERTS),
            expected_alerts,
        )


def test_page_rules_apply_in_file_order_not_arrival_order(workspace_of, tmp_path):
    pages_dir = tmp_path / "pages"
    workspace = workspace_of(
        {"page_sources": str(pages_dir)},
        hosts=[{"id": 1, "address": "10.0.0.1", "os_name": "Unknown"}],
    )
    for port, body, expected_label in (
        (80, "<h1>Door 1</h1>", ("Door", 4)),
        (443, "acme cam", ("Camera", 2)),
    ):
        write_file_with_mtime(pages_dir, f"http.10.0.0.1.{port}.txt", body)
        catch_up(monitors.track_page_labels, workspace, "page_sources")
        assert_rows_equal(
            workspace.latest(monitors.PAGE_LABELS)
            .table(monitors.PAGE_LABELS)
            .select("os_name", "rule_no"),
            [expected_label],
        )


def test_replay_runs_multiple_batches_and_restart_is_idempotent(workspace_of, tables):
    workspace = workspace_of(vulns=tables["vulns"])
    for _ in range(2):
        monitors.track_finding_activity(
            workspace, replay(workspace, "vulns", batches=2)
        ).awaitTermination()
        assert workspace.latest(monitors.FINDING_ACTIVITY).version == 2
