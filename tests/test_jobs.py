"""Tests for job outputs and for resuming jobs after an interruption."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from scanlens.plans import maintenance, reports, stripping
from scanlens.plans.assessment import Assessment
from scanlens.sources.stores import OPTIONAL_COLUMNS, Store
from scanlens.sources.tables import SchemaMismatch
from tests import plain
from tests.messy import nessus_export, nessus_host, nessus_item
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_rows_equal,
    at,
    crash_at_commit,
    read_text_output,
)


def test_stripping_removes_only_the_specified_properties(workspace_of):
    removed_tags = [
        "<tag name='host-fqdn'>a</tag>",
        '<tag x=">" name="operating&#45;system"><![CDATA[</tag>]]></tag >',
        '<tag name="host-fqdn"/>',
    ]
    retained_nodes = [
        '<tag name="host-ip">10.0.0.1</tag>',
        f"<!-- {removed_tags[0]} -->",
        '<tag name="host-fqdns">é &amp;</tag>',
    ]
    item = f'<ReportItem port="x"><description><![CDATA[{removed_tags[0]}<ReportItem/>]]></description>{removed_tags[0]}</ReportItem>'

    def build_host_xml(properties) -> str:
        return f'<ReportHost name="h"><HostProperties>{"".join(properties)}</HostProperties>{item}<cm:x/></ReportHost>'

    original = build_host_xml(
        node for pair in zip(removed_tags, retained_nodes) for node in pair
    )
    body = nessus_export(original, "<ReportHost/>", original, original)[:-60]
    body = body.replace(
        "<Report>", '<!-- <Report xmlns:cm="a"> --><Report xmlns:cm="urn:checks">'
    )
    names = [
        "site/a b.nessus",
        "../out.nessus",
        "_dmz.nessus",
        "scan 2025-04-01T10:00.nessus",
    ]
    files = [{"file_name": name, "modified_at": at(9), "body": body} for name in names]
    result = stripping.strip_guesses(workspace_of(scan_files=files))
    copy_path = Path(result.folder("copies"), "site/a b.nessus")
    assert (
        copy_path.read_text().count(build_host_xml(retained_nodes)) == 2
        and plain.is_well_formed(copy_path.read_text())
        and copy_path.stat().st_mtime == 9
    )
    assert_rows_equal(
        stripping.describe_copies(result),
        [
            (name, n, "10.0.0.1", None, None, None, 2, 3, 1)
            for name in names
            for n in (1, 2)
        ],
    )
    assert_rows_equal(
        result.table("quarantine").select("problem"),
        zip(["broken_end", "no_address"] * 4),
    )
    assert not Path(result.folder("copies"), "../out.nessus").exists()
    rerun_result = stripping.strip_guesses(
        workspace_of({"scan_files": result.folder("copies")})
    )
    assert (
        Path(rerun_result.folder("copies"), "site/a b.nessus").read_bytes()
        == copy_path.read_bytes()
    )


def test_external_store_migration_is_atomic(workspace_of, tables, tmp_path):
    name_mapping = {"web_results": "results", "hosts.name": "HostName"}
    for table in maintenance.MIGRATED_TABLES:
        source = make_arrow_table(table, tables[table])
        source = source.select(
            [column for column in source.column_names if column not in OPTIONAL_COLUMNS]
        )
        source = source.rename_columns(
            [
                name_mapping.get(f"{table}.{column}", column)
                for column in source.column_names
            ]
        )
        pq.write_table(
            source.append_column("extra", source[0]),
            tmp_path / f"{name_mapping.get(table, table)}.parquet",
        )
    workspace = workspace_of()
    store = Store(str(tmp_path), names=name_mapping)
    for invalid_mapping, expected_error in (
        ({}, "name is missing"),
        ({"hosts.name": "extra"}, "name is bigint"),
    ):
        with pytest.raises(SchemaMismatch, match=expected_error):
            maintenance.migrate_stores(workspace, replace(store, names=invalid_mapping))
    assert not Path(workspace.folder).exists()

    profile = maintenance.profile_migrated_columns(
        maintenance.migrate_stores(workspace, store, store)
    )
    lineage = {
        (row.table_name, row.column_name): (
            row.source_column,
            row.nulls == row.row_count,
        )
        for row in profile.collect()
    }
    assert lineage["web_results", "url"] == ("results.url", False) and lineage[
        "hosts", "observed_at"
    ] == (None, True)
    migrated = workspace.current_estate()
    assert_rows_equal(
        migrated.hosts,
        make_arrow_table(
            "hosts", [host | {"observed_at": None} for host in tables["hosts"]]
        ),
    )
    assert migrated.table("web_results").count() == len(tables["web_results"])


def test_resumed_assessment_skips_completed_stages(workspace_of, monkeypatch):
    export = nessus_export(
        nessus_host("10.0.0.1", nessus_item(23, 21745, "Refused", service="telnet"))
    )
    workspace = workspace_of(
        scan_files=[{"file_name": "a.nessus", "modified_at": at(9), "body": export}]
    )
    assessment = Assessment(
        workspace, "weekly", sections=["clear_auth_failures", "duplicate_macs"]
    )
    crash_at_commit(monkeypatch, "weekly/report")
    with pytest.raises(SimulatedCrash):
        assessment.run()
    paths_before_resume = set(Path(workspace.folder).rglob("data/*"))
    counts = {
        (row.stage, row.item): row.row_count for row in assessment.run().collect()
    }
    assert [
        path.parts[-3]
        for path in set(Path(workspace.folder).rglob("data/*")) - paths_before_resume
    ] == ["report"]
    assert len(counts) == 12 and workspace.latest().version == 2
    single_row_items = [
        "hosts",
        "services",
        "findings",
        "banner",
        "clear_auth_failures",
    ]
    assert {
        item: count for (_, item), count in counts.items() if count
    } == dict.fromkeys(single_row_items, 1)


def test_report_omits_empty_sections_and_sorts_by_address(workspace_of):
    workspace = workspace_of(
        hosts=[{"id": n, "address": f"10.0.0.{n}"} for n in (2, 10)],
        services=[
            {"host_id": host_id, "port": port, "name": name, "state": "open"}
            for host_id, port, name in [
                (10, 23, "telnet"),
                (2, 23, "telnet"),
                (2, 21, "ftp"),
            ]
        ],
    )
    sections = ["insecure_protocols", "duplicate_macs"]
    result = reports.write_findings_report(
        workspace.latest("report"), workspace.inventory(), sections
    )
    report_dir = Path(result.folder("report"))
    assert [path.name for path in report_dir.glob("section=*")] == [
        "section=insecure_protocols"
    ]
    assert read_text_output(report_dir).splitlines() == [
        "== Insecure protocol: ftp ==",
        "10.0.0.2\t-\t-\t21\tftp",
        "== Insecure protocol: telnet ==",
        "10.0.0.2\t-\t-\t23\ttelnet",
        "10.0.0.10\t-\t-\t23\ttelnet",
    ]


def test_output_is_partitioned_by_worklist(workspace_of):
    services = [
        {"host_id": 1, "port": port, "proto": "tcp", "state": "open", "info": ""}
        for port in (443, 80, 80)
    ]
    workspace = workspace_of(
        hosts=[{"id": 1, "address": "10.0.0.1"}], services=services
    )
    result = reports.write_worklists(
        workspace.latest("lists"), workspace.estate.hosts, workspace.estate.services
    )
    assert {
        path.name: read_text_output(path)
        for path in Path(result.folder("lists")).glob("worklist=*")
    } == {
        "worklist=banner": "10.0.0.1 80,443\n",
        "worklist=web": "10.0.0.1:443\n10.0.0.1:80\n10.0.0.1:80\n",
    }


def test_web_curation_writes_retained_rows_and_base_urls(workspace_of):
    urls = ["http://a", "http://a", "http://a/x"]
    captures = [
        {"id": n, "url": url, "response_code": 404, "capture_round": 1 + n // 2}
        for n, url in enumerate(urls)
    ]
    workspace = workspace_of(web_results=captures)
    result = reports.curate_web_captures(
        workspace.latest("web"), workspace.estate.table("web_results")
    )
    assert_rows_equal(result.table("kept").select("id"), zip([0, 1]))
    assert read_text_output(result.folder("base_urls")) == "http://a\nhttp://a\n"


def test_merge_banner_scans_is_idempotent(workspace_of, tables):
    workspace = workspace_of(**tables)
    first, second = (maintenance.merge_banner_scans(workspace) for _ in range(2))
    assert_rows_equal(
        second.table("services").drop("outcome"),
        first.table("services").drop("outcome"),
    )
    assert second.notes["banner_progress"] == first.notes["banner_progress"]


def test_clear_auth_failures_includes_orphaned_findings(workspace_of):
    workspace = workspace_of(
        hosts=[{"id": 1, "address": "10.0.0.1"}],
        vulns=[
            {"id": 1, "host_id": 1},
            {"id": 2, "host_id": 9},
            {"id": 3, "host_id": 1},
        ],
        refs=[{"id": 1, "name": "NSS-21745"}],
        vulns_refs=[{"vuln_id": vuln_id, "ref_id": 1} for vuln_id in (1, 1, 2)],
    )
    for list_only, version in ((True, 0), (False, 1)):
        assert_rows_equal(
            maintenance.clear_auth_failures(workspace, list_only),
            [("10.0.0.1", None, None, 1)],
        )
        assert workspace.latest().version == version
    assert_rows_equal(workspace.inventory().vulns.select("id"), [(3,)])
    assert workspace.inventory().vulns_refs.count() == 3
    assert maintenance.clear_auth_failures(workspace, list_only=True).isEmpty()


def test_snapshot_matches_source(workspace_of, tables):
    workspace = workspace_of(**tables)
    snapshot = maintenance.take_snapshot(workspace)
    for name, source_df in workspace.estate.inventory.tables().items():
        assert_rows_equal(snapshot.table(name), source_df)
