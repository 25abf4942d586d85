"""Folder monitor tests: file updates, removals, history and restarts. All exports and pages are synthetic."""

from dataclasses import replace

import pytest

from scanlens.streaming.folder_monitors import NewPortMonitor, PageLabelMonitor
from scanlens.streaming.monitors import NEW_OPEN_PORTS, PAGE_LABELS
from tests.messy import PAGE_HEADER, nmap_export, nmap_host, nmap_port
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    write_file_with_mtime,
    crash_at_commit,
)


@pytest.fixture
def workspace(workspace_of, tmp_path):
    write_file_with_mtime(
        tmp_path / "rule_files", "page_rules.csv", PAGE_HEADER + "Camera,,acme cam,,,"
    )
    return workspace_of(
        {
            name: str(tmp_path / name)
            for name in ("scan_files", "rule_files", "page_sources")
        },
        hosts=[
            {"id": n, "address": f"10.0.{n}.1", "os_name": "Unknown"}
            for n in range(1, 7)
        ],
        services=[{"id": 1, "host_id": 1, "port": 22, "proto": "tcp", "state": "open"}],
    )


def labels(workspace):
    return workspace.latest(PAGE_LABELS).table(PAGE_LABELS).select("host_id", "os_name")


def test_label_monitor_reloads_rules_and_survives_invalid_edit(workspace, tmp_path):
    def update_rules_and_assert_labels(rules: str, *expected) -> None:
        write_file_with_mtime(
            tmp_path / "drafts", "page_rules.csv", PAGE_HEADER + rules
        )
        (tmp_path / "drafts/page_rules.csv").replace(
            tmp_path / "rule_files/page_rules.csv"
        )
        monitor.wait_until_current()
        assert_rows_equal(labels(workspace), expected)

    write_file_with_mtime(tmp_path / "page_sources", "_10.0.1.1.txt", "ACME CAM")
    write_file_with_mtime(tmp_path / "page_sources", "10.0.2.1.txt", "acme printer")
    monitor = PageLabelMonitor(workspace)
    monitor.start("0 seconds")
    try:
        monitor.wait_until_current()
        update_rules_and_assert_labels("no commas", (1, "Camera"))
        assert "comma_count" in monitor.status().notes["rule_errors"]
        update_rules_and_assert_labels("Printer,,acme printer,,,", (2, "Printer"))
        assert monitor.status().notes["rule_errors"] is None
    finally:
        monitor.stop()


def test_page_update_rewrites_one_bucket_and_inventory_update_rewrites_all(
    workspace, tmp_path
):
    workspace, pages_dir = (
        replace(workspace, bucket_bytes=1, max_buckets=64),
        tmp_path / "page_sources",
    )

    def catch_up_and_get_folders() -> set[str]:
        assert PageLabelMonitor(workspace).catch_up()
        return set(workspace.latest(PAGE_LABELS).outputs[PAGE_LABELS]["folders"])

    catch_up_and_get_folders()
    assert_rows_equal(labels(workspace), [])
    for host_id in range(1, 7):
        write_file_with_mtime(pages_dir, f"10.0.{host_id}.1.txt", "acme cam")
    initial_folders = catch_up_and_get_folders()
    write_file_with_mtime(pages_dir, "10.0.9.1.txt", "matches no rule")
    assert catch_up_and_get_folders() == initial_folders
    write_file_with_mtime(pages_dir, "10.0.6.1.txt", "replaced", modified=2000)
    assert (
        len(initial_folders) > 2
        and len(initial_folders - catch_up_and_get_folders()) == 1
    )
    assert_rows_equal(labels(workspace), [(n, "Camera") for n in range(1, 6)])

    workspace.latest().publish({"hosts": workspace.estate.hosts.filter("id > 3")})
    assert not catch_up_and_get_folders() & initial_folders
    assert_rows_equal(labels(workspace), [(4, "Camera"), (5, "Camera")])


def test_each_export_version_is_processed_exactly_once_across_restarts(
    workspace, tmp_path, monkeypatch
):
    def write_export(name: str, *ports: int, modified: int = 1000) -> None:
        hosts = (nmap_host("10.0.1.1", nmap_port(port)) for port in ports)
        write_file_with_mtime(
            tmp_path / "scan_files", name, nmap_export(*hosts), modified
        )

    write_export("day 1/a.xml", 22, 23)
    write_export("day 1/_SUCCESS")
    write_export("_dmz.xml", 80)
    crash_at_commit(monkeypatch, NEW_OPEN_PORTS, after=True)
    with pytest.raises(SimulatedCrash):
        NewPortMonitor(workspace).catch_up()
    monitor = NewPortMonitor(workspace)
    assert monitor.catch_up() and workspace.latest(NEW_OPEN_PORTS).version == 1

    write_export("day 1/unseen.xml", 25)
    write_export("_dmz.xml", 81, modified=2000)
    monitor.catch_up()
    new_ports_df = workspace.latest(NEW_OPEN_PORTS).table(NEW_OPEN_PORTS)
    assert_rows_equal(
        new_ports_df.select("port", "sightings", "new_host"),
        [(port, 1, False) for port in (23, 80, 81)],
    )
