import pytest

from scanlens import cli
from scanlens.sinks.snapshots import Snapshot
from tests.messy import nmap_export, nmap_host, nmap_port
from tests.support import (
    EXAMPLES,
    assert_rows_equal,
    write_file_with_mtime,
    read_text_output,
)


@pytest.fixture
def run(spark, folder, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args: str, status: int = 0) -> str:
        assert (
            cli.main(["--data", folder, "--work", str(tmp_path / "work"), *args])
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_subsequent_commands_read_imported_data(run, tmp_path):
    write_file_with_mtime(
        tmp_path / "drop",
        "a.xml",
        nmap_export(nmap_host("203.0.113.5", nmap_port(2222, name="ssh"))),
    )
    assert "version 1" in run(
        "--drop-folder", str(tmp_path / "drop"), "import", "--formats", "nmap"
    )
    assert "203.0.113.5:2222" in run("services", "--ports", "2222", "--values")
    assert "203.0.113.5" in run("hosts", "--search", "203.0.113._", "--page", "-1")
    assert "203.0.113.5" in run("--rows", "1000", "query", "host_summary")
    assert "203.0.113.5" in run(
        "services",
        "--ports",
        "22,2222",
        "--sort",
        "port",
        "--descending",
        "--page-size",
        "1",
    )
    assert "203.0.113.5,2222,tcp,ssh,open,\r\n" in read_text_output(
        run("export", "services").strip()
    )


def test_output_option_writes_full_result_to_parquet(spark, run, tmp_path):
    run("--output", str(tmp_path / "result"), "plugin", "41028")
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "address",
        "hostname",
        "os_name",
        "vuln_name",
    ]
    run(
        "--output",
        str(tmp_path / "same"),
        "query",
        "hosts_by_plugin",
        "--arguments",
        '{"plugin_id": 41028}',
    )
    assert_rows_equal(
        *(spark.read.parquet(str(tmp_path / name)) for name in ("result", "same"))
    )


def test_subsequent_commands_read_adopted_tables(run, folder):
    assert "hosts.mac" in run(
        "adopt", "--folder", folder, "--name", "hosts.address=mac"
    )
    run("remainder", "10.0.0.0/8")
    assert "|10.0.0.0/8" in run("query", "discovery_remainder")


def test_invalid_rules_print_error_and_exit_nonzero(run, tmp_path):
    assert "9 banner rules and 4 page rules" in run("check-rules")
    assert "missing_file" in run(
        "--rules", str(tmp_path / "nowhere"), "refresh", status=1
    )
    assert "Pattern 2" in run("try-patterns", "fine", "[", status=1)


def test_initial_import_succeeds_without_existing_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    write_file_with_mtime(
        tmp_path / "drop",
        "a.xml",
        nmap_export(nmap_host("10.0.0.1", nmap_port(554, name="rtsp"))),
    )
    path_options = {
        "--work": tmp_path,
        "--drop-folder": tmp_path / "drop",
        "--rules": EXAMPLES / "rules",
    }
    assert (
        cli.main([*(f"{flag}={path}" for flag, path in path_options.items()), "import"])
        == 0
    )
    assert (
        Snapshot.latest(spark, f"{tmp_path}/inventory").table("hosts").first().os_name
        == "Network Camera"
    )


def test_compare_reports_changes_after_refresh_with_vetted_rules(spark, run, tmp_path):
    run("vet-rules", "--min-agreeing", "1", "--min-ratio", "0")
    accepted_rules_path = Snapshot.latest(
        spark, f"{tmp_path}/work/vetted_rules"
    ).folder("kept")
    assert "version 1" in run("--rule-table", accepted_rules_path, "refresh")
    run("compare")
    changes_df = (
        Snapshot.latest(spark, f"{tmp_path}/work/comparison")
        .table("differences")
        .filter("field = 'os_name'")
    )
    assert (
        set()
        < {row.new_value for row in changes_df.collect()}
        <= {"Linux", "Zebra Printer"}
    )
    assert "Cannot use the scope" in run("purge", "10.0.0.0/33", status=1)
