"""Compare the scan export queries against brute-force reference implementations."""

import ipaddress
import re
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime
from itertools import groupby
from statistics import fmean
from xml.etree import ElementTree

from scanlens.operators.coverage import WORKLISTS
from scanlens.operators.report import SECTIONS
from scanlens.queries import assessment, imports, overview, streams
from tests import plain
from tests.plain import PORT_KEY, group_by, select_columns
from tests.support import assert_rows_equal, records, run_sql, write_tables


def assert_records_equal(actual, expected: list[dict]) -> None:
    assert expected
    assert_rows_equal(actual, select_columns(expected, actual.columns))


def filter_files_by_suffix(tables: dict, suffix: str) -> list[dict]:
    return [file for file in tables["scan_files"] if file["file_name"].endswith(suffix)]


def test_parse_nmap_ports(spark, folder, tables):
    assert_records_equal(
        imports.parse_nmap_ports(spark, folder), plain.nmap_ports(tables["scan_files"])
    )


def test_parse_nessus_items(spark, folder, tables):
    assert_records_equal(
        imports.parse_nessus_items(spark, folder),
        plain.nessus_items(tables["scan_files"]),
    )


def test_nmap_target_list(spark, folder, tables):
    expected = [
        file | {"target": address.get("addr")}
        for file in filter_files_by_suffix(tables, ".xml")
        for host in plain.parse_complete_elements(file["body"], "host")
        for address in host.findall("address")[:1]
    ]
    assert_records_equal(imports.nmap_target_list(spark, folder), expected)


def test_audit_scan_files(spark, folder, tables):
    def get_status(body):
        return (
            "ok"
            if plain.is_well_formed(body)
            else "broken" if body.strip() else "empty"
        )

    formats = {"xml": ("nmap", "host"), "nessus": ("nessus", "ReportHost")}
    expected = []
    for body, copies in group_by(tables["scan_files"], "body").items():
        names = sorted(file["file_name"] for file in copies)
        for name in names:
            scanner, tag = formats.get(name.split(".")[-1], (None, ""))
            duplicate_of = names[0] if name != names[0] and body.strip() else None
            expected.append(
                (
                    name,
                    scanner,
                    get_status(body) if scanner else "ignored",
                    len(plain.parse_complete_elements(body, tag)),
                    duplicate_of,
                )
            )
    assert_rows_equal(imports.audit_scan_files(spark, folder), expected)


def test_merge_hosts(spark, folder, tables):
    assert_records_equal(
        imports.merge_hosts(spark, folder),
        plain.merged_hosts(tables, tables["scan_files"]),
    )


def test_merge_services(spark, folder, tables):
    assert_records_equal(
        imports.merge_services(spark, folder),
        plain.merged_services(tables, tables["scan_files"]),
    )


def test_merge_findings(spark, folder, tables):
    assert_records_equal(
        imports.merge_findings(spark, folder),
        plain.merge_findings(tables, tables["scan_files"]),
    )


def test_import_overwrite_preview(spark, folder, tables):
    merged = group_by(plain.merged_hosts(tables, tables["scan_files"]), "address")
    expected = [
        (
            host["id"],
            host["address"],
            field,
            old,
            new,
            plain.ascii_lower(old) == plain.ascii_lower(new),
        )
        for host in tables["hosts"]
        for field in ("name", "mac", "os_name")
        if (old := host[field]) not in (None, "", " ", "Unknown")
        and old != (new := merged[host["address"]][0][field])
    ]
    assert_rows_equal(imports.import_overwrite_preview(spark, folder), expected)


def test_import_nmap_files(spark, folder, tables):
    expected = [
        service
        | {
            "service": service.get("name"),
            "address": host["address"],
            "os_name": host["os_name"],
        }
        for host in plain.import_hosts(tables, filter_files_by_suffix(tables, ".xml"))
        for service in host["services"] or [{}]
    ]
    assert_records_equal(imports.import_nmap_files(spark, folder), expected)


def test_import_nessus_files(spark, folder, tables):
    expected = [
        host
        | {
            "services": len(host["services"]),
            "findings": len(host["findings"]),
            "new_findings": sum(
                finding["stored_id"] is None for finding in host["findings"]
            ),
            "ref_names": len(
                {name for finding in host["findings"] for name in finding["cites"]}
            ),
        }
        for host in plain.import_hosts(
            tables, filter_files_by_suffix(tables, ".nessus")
        )
    ]
    assert_records_equal(imports.import_nessus_files(spark, folder), expected)


def test_stream_import_inventory(spark, folder, tables):
    expected = [
        host
        | {
            "open_services": len(group_by(host["services"], "state")["open"]),
            "findings": len(host["findings"]),
        }
        for host in plain.import_hosts(tables, tables["scan_files"])
    ]
    assert_records_equal(streams.stream_import_inventory(spark, folder), expected)


def test_assessment_run(spark, folder, tables, tmp_path):
    inventory = plain.import_tables(tables, tables["scan_files"])
    imported_dir = write_tables(tmp_path, tables | inventory)
    entries = Counter(
        row["worklist"]
        for row in records(run_sql(imported_dir, assessment.COVERAGE_WORKLISTS_SQL))
    )
    outcomes = Counter(
        row["outcome"]
        for row in records(run_sql(imported_dir, assessment.CURATE_WEB_RESULTS_SQL))
    )
    rows_by_section = group_by(
        records(run_sql(imported_dir, assessment.FINDINGS_REPORT_SQL)), "section"
    )
    expected = [
        ("inventory", "hosts", len(inventory["hosts"])),
        ("inventory", "services", len(plain.join_host_address(inventory, "services"))),
        ("inventory", "findings", len(plain.join_host_address(inventory, "vulns"))),
        *(("worklist", name, entries[name]) for name in WORKLISTS),
        ("web", "kept", outcomes["kept"]),
        *(
            ("report", name, sum(row["lines"] for row in rows_by_section[name]))
            for name in SECTIONS
        ),
    ]
    assert len(expected) == 20
    assert_rows_equal(assessment.assessment_run(spark, folder), expected)


def test_query_saved_inventory(spark, folder, tables, tmp_path):
    imported_dir = write_tables(
        tmp_path, tables | plain.import_tables(tables, tables["scan_files"])
    )
    reference_queries = {
        ("host_summary", "address"): overview.HOST_SUMMARY_SQL,
        ("subnet_exposure_rollup", "network"): overview.SUBNET_EXPOSURE_ROLLUP_SQL,
        ("credentialed_coverage", "os_name"): overview.CREDENTIALED_COVERAGE_SQL,
    }
    expected = [
        (query, row[key_column], measure, total)
        for (query, key_column), sql in reference_queries.items()
        for row in records(run_sql(imported_dir, sql))
        for measure, total in row.items()
        if measure not in (key_column, "host_id")
    ]
    assert_rows_equal(imports.query_saved_inventory(spark, folder), expected)


def build_expected_entities(tables: dict, files: list[dict]) -> dict[tuple, dict]:
    entities = {}
    for host in plain.import_hosts(tables, files):
        address = host["address"]
        entities["host", address, None, None, None, None] = {
            field: host[field] for field in plain.HOST_FIELDS[:-1]
        }
        for service in host["services"]:
            fields = {field: service[field] for field in ("name", "state", "info")}
            entities[
                "service", address, service["proto"], service["port"], None, None
            ] = fields
        for finding_key, findings in group_by(host["findings"], "name", "info").items():
            refs = sorted({name for finding in findings for name in finding["cites"]})
            entities["finding", address, None, None, *finding_key] = {
                "refs": ", ".join(refs) if refs else None
            }
    return entities


def test_compare_inventories(spark, folder, tables):
    mtimes = sorted(file["modified_at"] for file in tables["scan_files"])
    cutoff = min(mtimes[len(mtimes) * 2 // 3], datetime(2025, 4, 1, tzinfo=UTC))
    old = build_expected_entities(
        tables, [file for file in tables["scan_files"] if file["modified_at"] < cutoff]
    )
    new = build_expected_entities(tables, tables["scan_files"])
    expected = [
        (*key, "added" if key in new else "removed", None, None, None)
        for key in old.keys() ^ new.keys()
    ]
    expected += [
        (*key, "changed", field, value, new[key][field])
        for key in old.keys() & new.keys()
        for field, value in old[key].items()
        if value != new[key][field]
    ]
    assert {row[6] for row in expected} == {"added", "removed", "changed"}
    assert_rows_equal(
        imports.compare_inventories(spark, folder, cutoff.isoformat()), expected
    )


def test_purge_scope(spark, folder, tables):
    scope = [*imports.RETIRED_NETWORKS, "10.9.2.0/28", "198.51.100.1/32"]

    def is_in_scope(address: str | None) -> bool:
        with suppress(ValueError):
            return any(
                ipaddress.IPv4Address(address) in ipaddress.IPv4Network(network)
                for network in scope
            )
        return False

    host_ids = {host["id"] for host in tables["hosts"] if is_in_scope(host["address"])}
    purged = {
        name: {row["id"] for row in tables[name] if row["host_id"] in host_ids}
        for name in ("services", "vulns")
    }
    url_hosts = {
        row["id"]: re.findall("://([^:/?#]*)", row["url"] or "")[:1]
        for row in tables["web_results"]
    }
    page_hosts = {
        page["file_name"]: plain.extract_ipv4_addresses(page["file_name"])
        for page in tables["page_sources"]
    }
    purged |= {
        "hosts": host_ids,
        "vulns_refs": [
            link["vuln_id"]
            for link in tables["vulns_refs"]
            if link["vuln_id"] in purged["vulns"]
        ],
        "web_results": [
            key
            for key, addresses in url_hosts.items()
            if any(map(is_in_scope, addresses))
        ],
        "page_sources": [
            key
            for key, addresses in page_hosts.items()
            if any(map(is_in_scope, addresses))
        ],
    }
    expected = [
        (name, str(key), count, 0)
        for name, keys in purged.items()
        for key, count in Counter(keys).items()
    ]
    for suffix, tag, parse in (
        (".xml", "host", plain.nmap_ports),
        (".nessus", "ReportHost", plain.nessus_items),
    ):
        for file in filter_files_by_suffix(tables, suffix):
            bodies = (
                ElementTree.tostring(host, "unicode")
                for host in plain.parse_complete_elements(file["body"], tag)
            )
            counts = Counter(
                is_in_scope(row["address"])
                for body in bodies
                for row in parse([file | {"body": body}])[:1]
            )
            expected += [
                ("scan_files", file["file_name"], counts[True], counts[False])
            ] * (True in counts)
    assert len({row[0] for row in expected}) == 7
    assert_rows_equal(imports.purge_scope(spark, folder, scope), expected)


def test_strip_scanner_guesses(spark, folder, tables):
    expected = []
    for file in filter_files_by_suffix(tables, ".nessus"):
        hosts = []
        for host in plain.parse_complete_elements(file["body"], "ReportHost"):
            tags = [
                (tag.get("name"), (tag.text or "").strip() or None)
                for tag in host.findall("HostProperties/tag")
            ]
            properties = dict(tags[::-1])
            num_removed = sum(
                name in ("host-fqdn", "operating-system") for name, _ in tags
            )
            if address := properties.get("host-ip") or host.get("name", "").strip():
                counts = (
                    len(tags) - num_removed,
                    num_removed,
                    len(host.findall("ReportItem")),
                )
                hosts.append(
                    (address, None, properties.get("mac-address"), None, *counts)
                )
        expected += [
            (file["file_name"], position, *host)
            for position, host in enumerate(hosts, start=1)
        ]
    assert any(row[-2] for row in expected)
    assert_rows_equal(imports.strip_scanner_guesses(spark, folder), expected)


def test_close_banner_round(spark, folder, tables):
    scans = plain.nmap_ports(
        [
            file
            for file in tables["scan_files"]
            if file["file_name"].startswith("version-")
        ]
    )
    attempts_by_endpoint = group_by(
        (row for row in scans if row.get("proto") == "tcp"), "address", "port"
    )
    addresses = {host["id"]: host["address"] for host in tables["hosts"]}

    def get_expected_outcome(service):
        attempts = attempts_by_endpoint[
            addresses.get(service["host_id"]), service["port"]
        ]
        banners = [
            (row["observed_at"], row["info"])
            for row in attempts
            if row["info"] and service["proto"] == "tcp"
        ]
        if service["info"] != "":
            return service["info"], "unchanged"
        return (
            (max(banners)[1], "filled")
            if banners
            else (" ", "attempted") if attempts else ("", "pending")
        )

    expected = [
        (service["id"], *get_expected_outcome(service))
        for service in tables["services"]
    ]
    assert_rows_equal(assessment.close_banner_round(spark, folder), expected)


def build_expected_periods(tables: dict, column: str) -> list[tuple]:
    observations = [
        row
        for row in plain.nmap_ports(tables["scan_files"])
        if row.get("proto") and row.get(column)
    ]
    expected = []
    for key, rows in group_by(observations, *PORT_KEY).items():
        timeline = dict(sorted(select_columns(rows, ["observed_at", column])))
        periods = [
            (value, list(times)) for value, times in groupby(timeline, timeline.get)
        ]
        padding = [(None, [None])]
        for (prev_value, _), (value, times), (_, next_times) in zip(
            padding + periods, periods, periods[1:] + padding
        ):
            expected.append(
                (*key, value, times[0], next_times[0], prev_value, len(times))
            )
    return expected


def test_port_state_history(spark, folder, tables):
    assert_rows_equal(
        imports.port_state_history(spark, folder),
        build_expected_periods(tables, "state"),
    )


def test_banner_history(spark, folder, tables):
    assert_rows_equal(
        imports.banner_history(spark, folder), build_expected_periods(tables, "info")
    )


def build_expected_lifecycles(tables: dict) -> list[dict]:
    items = plain.nessus_items(tables["scan_files"])
    host_scans = {
        address: sorted(group_by(rows, "observed_at"))
        for address, rows in group_by(items, "address").items()
    }
    expected = []
    for rows in group_by(
        (item for item in items if "plugin_id" in item), *PORT_KEY, "plugin_id"
    ).values():
        seen_times, scan_times = (
            sorted(group_by(rows, "observed_at")),
            host_scans[rows[0]["address"]],
        )
        lifecycle = {
            "first_seen": seen_times[0],
            "last_seen": seen_times[-1],
            "sightings": len(seen_times),
            "fixed_at": next((ts for ts in scan_times if ts > seen_times[-1]), None),
            "reopened": sum(
                scan_times[scan_times.index(ts) - 1] not in seen_times
                for ts in seen_times[1:]
            ),
        }
        expected.append(rows[0] | lifecycle)
    return expected


def test_finding_lifecycle(spark, folder, tables):
    assert_records_equal(
        imports.finding_lifecycle(spark, folder), build_expected_lifecycles(tables)
    )


def test_plugin_fix_times(spark, folder, tables):
    expected = []
    for plugin_id, rows in group_by(
        build_expected_lifecycles(tables), "plugin_id"
    ).items():
        fix_days = [
            (row["fixed_at"] - row["first_seen"]).total_seconds() / 86400
            for row in rows
            if row["fixed_at"]
        ]
        open_since = [row["first_seen"] for row in rows if not row["fixed_at"]]
        counts = (
            len(fix_days),
            len(open_since),
            sum(row["reopened"] > 0 for row in rows),
        )
        expected.append(
            (
                plugin_id,
                *counts,
                fmean(fix_days) if fix_days else None,
                min(open_since, default=None),
            )
        )
    assert_rows_equal(imports.plugin_fix_times(spark, folder), expected)


def test_stream_new_open_ports(spark, folder, tables):
    known_open_ports = group_by(
        group_by(plain.join_host_address(tables, "services"), "state")["open"],
        *PORT_KEY,
    )
    addresses = group_by(tables["hosts"], "address")
    open_ports = [
        row
        for row in plain.nmap_ports(tables["scan_files"])
        if row.get("proto") and row["state"] == "open"
    ]
    expected = [
        (*key, min(times), max(times), len(times), key[0] not in addresses)
        for key, rows in group_by(open_ports, *PORT_KEY).items()
        if key not in known_open_ports and (times := group_by(rows, "observed_at"))
    ]
    assert_rows_equal(streams.stream_new_open_ports(spark, folder), expected)


def test_unusable_scan_records(spark, folder, tables):
    expected = []
    for suffix, tag, entry_xpath, problem, parse in (
        (".xml", "host", "ports/port", "bad_port", plain.nmap_ports),
        (".nessus", "ReportHost", "ReportItem", "bad_item", plain.nessus_items),
    ):
        for file in filter_files_by_suffix(tables, suffix):
            if not plain.is_well_formed(file["body"]):
                expected.append((file["file_name"], 0, "broken_end"))
            for record_no, host in enumerate(
                plain.parse_complete_elements(file["body"], tag), start=1
            ):
                rows = parse([file | {"body": ElementTree.tostring(host, "unicode")}])
                num_invalid = len(host.findall(entry_xpath)) - sum(
                    "port" in row for row in rows
                )
                expected += [
                    (file["file_name"], record_no, name)
                    for name in ([problem] * num_invalid if rows else ["no_address"])
                ]
    assert_rows_equal(
        imports.unusable_scan_records(spark, folder).drop("fragment"), expected
    )
