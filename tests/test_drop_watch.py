"""Tests for drop folder monitoring: rule edits, new pages, archiving and crashes. Exports and pages are synthetic."""

from pathlib import Path

import pytest
from scanlens.streaming.folder_monitors import NewPortMonitor
from tests.messy import BANNER_HEADER, PAGE_HEADER, nmap_export, nmap_host, nmap_port
from tests.support import SimulatedCrash, write_file_with_mtime


@pytest.fixture
def workspace(workspace_of, tmp_path):
    write_file_with_mtime(
        tmp_path / "rule_files",
        "banner_rules.csv",
        BANNER_HEADER + "Linux,,22,,,shell,Unknown",
    )
    write_file_with_mtime(
        tmp_path / "rule_files", "page_rules.csv", PAGE_HEADER + "Camera,,acme cam,,,"
    )
    return workspace_of(
        {
            name: str(tmp_path / name)
            for name in ("scan_files", "rule_files", "page_sources")
        }
    )


def export(port: int) -> str:
    return nmap_export(nmap_host("10.0.0.1", nmap_port(port)))


def list_files(folder: Path) -> set[str]:
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(("kind", "publish"), [(NewPortMonitor, "_publish")])
def test_backlog_is_processed_in_one_batch_unless_files_per_batch_is_set(
    workspace, monkeypatch, kind, publish
):
    backlog_df = workspace.spark.range(50_000).selectExpr("id || '.xml' AS file_name")

    def crash_with_batch_size(_monitor, batch_df, *_) -> None:
        raise SimulatedCrash(batch_df.count())

    def get_first_batch_size(monitor) -> int:
        with pytest.raises(SimulatedCrash) as exc_info:
            monitor.catch_up()
        return exc_info.value.args[0]

    monkeypatch.setattr(kind, "_list_unfinished", lambda *_: backlog_df)
    monkeypatch.setattr(kind, publish, crash_with_batch_size)
    assert get_first_batch_size(kind(workspace)) == 50_000
    assert 900 < get_first_batch_size(kind(workspace, files_per_batch=1000)) < 1100
