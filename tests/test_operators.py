import ipaddress
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scanlens.checks import DEFAULT_CATALOGUE, Catalogue
from scanlens.functions.literals import constant_table
from scanlens.inventory import Inventory
from scanlens.operators import (
    audit,
    coverage,
    estimates,
    findings,
    history,
    listings,
    paging,
    report,
    scanner,
    web,
)
from scanlens.operators.identity import asset_groups
from scanlens.operators.numbering import with_position
from scanlens.operators.paging import Page
from scanlens.session import settings
from tests.quality import check_frequent_banners
from tests.support import EXAMPLES, MANY_PARTITIONS_CONF, assert_rows_equal, at


@pytest.fixture
def inventory_of(frame):
    return lambda **tables: Inventory.load(
        lambda name: frame(name, tables.get(name, []))
    )


def test_positions_are_consecutive_across_partitions_and_restart_per_group(spark):
    df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 'a', 'b') AS label", "-id AS value"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = with_position(df, ["value"], per="label")
    values = {
        "a": range(-297, 1, 3),
        "b": [value for value in range(-299, 0) if value % 3],
    }
    assert_rows_equal(
        numbered_df,
        [
            (label, value, n)
            for label in values
            for n, value in enumerate(values[label], start=1)
        ],
    )


@pytest.mark.parametrize(
    ("page", "total", "positions"),
    [
        (Page(3), 1000, (201, 300)),
        (Page(-1), 200, (101, 200)),
        (Page(-1), 201, (201, 300)),
        (Page(2, percent=10), 500, (101, 200)),
        (Page(2, percent=10), 501, (52, 102)),
    ],
)
def test_page_bounds(page, total, positions):
    assert page.positions(total) == positions


@pytest.mark.parametrize("descending", [False, True])
def test_paginate_returns_sorted_slices_without_a_full_sort(
    spark, monkeypatch, descending
):
    sorted_row_counts = []
    monkeypatch.setattr(
        paging,
        "with_position",
        lambda df, *args, per: sorted_row_counts.append(df.count())
        or with_position(df, *args, per),
    )
    listing_df = spark.range(50_000).selectExpr("id", "nullif(id * 7 % 13, 5) AS value")
    view = listings.View(("id",), ("id", "value")).sorted_by("value", descending)
    pages = {
        "middle": Page(250),
        "into nulls": Page(462),
        "last": Page(-1, 30),
        "beyond": Page(501),
    }
    sorted_ids = sorted(
        range(50_000),
        key=lambda n: (n * 7 % 13 == 5, n * 7 % 13 * (-1) ** descending, n),
    )
    bounds = {name: page.positions(50_000) for name, page in pages.items()}
    expected = [
        (name, *row)
        for name, (first, last) in bounds.items()
        for row in enumerate(sorted_ids[first - 1 : last], first)
    ]
    assert_rows_equal(paging.paginate(listing_df, view, pages).drop("value"), expected)
    assert_rows_equal(
        paging.paginate(listing_df, view, {"second": Page(2, 3)}).select("id"),
        zip(sorted_ids[3:6]),
    )
    assert sorted_row_counts[0] < 5000 and sorted_row_counts[1] == 6


def test_web_curation_handles_url_with_100k_segments(frame):
    long_url = "http://a" + "/x" * 100_000
    captures = [
        (1, long_url, 404, "superseded_404"),
        (2, long_url + "/y", 200, "kept"),
        (3, long_url + "x", 404, "kept"),
    ]
    df = frame(
        "web_results",
        [dict(zip(["id", "url", "response_code"], capture)) for capture in captures],
    )
    assert_rows_equal(
        web.curate_captures(df).select("id", "url", "response_code", "outcome"),
        captures,
    )


def test_parse_port_list_ignores_invalid_entries():
    assert listings.parse_port_list("22, x,80,-1,²,") == [22, 80]
    assert listings.parse_port_list(None) == []


def test_host_detail_is_empty_for_unknown_host(inventory_of):
    assert listings.host_detail(
        inventory_of(services=[{"id": 1, "host_id": 5, "port": 22}]), 5
    ).isEmpty()


def test_duplicate_macs_includes_empty_values_unless_ignored(frame):
    hosts_df = frame(
        "hosts", [{"mac": mac} for mac in ["aa", "", " ", None] * 2 + ["AA"]]
    )
    assert_rows_equal(
        findings.duplicate_macs(hosts_df).select("mac"), zip(["aa", ""] * 2)
    )
    assert_rows_equal(
        findings.duplicate_macs(hosts_df, ignore_empty=True).select("mac"),
        zip(["aa"] * 2),
    )


def test_report_lines_with_example_catalogue(inventory_of):
    catalogue = Catalogue.from_json((EXAMPLES / "checks.json").read_text())
    assert catalogue.insecure_protocols == DEFAULT_CATALOGUE.insecure_protocols
    inventory = inventory_of(
        hosts=[{"id": 1, "address": "10.0.0.1", "os_name": "Network Camera"}],
        services=[
            {
                "id": 1,
                "host_id": 1,
                "port": 22,
                "name": "ssh",
                "state": "open",
                "info": "OpenSSH 5.3\r\nhello",
            }
        ],
        vulns=[
            {
                "id": 1,
                "host_id": 1,
                "service_id": 1,
                "name": "Unix Compliance",
                "info": '"umask" : [FAILED]',
            }
        ],
        refs=[{"id": 1, "name": "NSS-900001"}],
        vulns_refs=[{"vuln_id": 1, "ref_id": 1}],
    )
    expected = [
        (
            "Outdated service: openssh_5",
            "10.0.0.1\t-\tNetwork Camera\t22\tssh\tOpenSSH 5.3\\r\\nhello",
        ),
        (
            "[critical] In-house agent is unpatched (plugin 900001)",
            "10.0.0.1\t-\tNetwork Camera\t22\tssh",
        ),
        ("[critical] In-house agent (any platform)", "10.0.0.1\t-\tNetwork Camera"),
        ("Failed compliance check: umask", "10.0.0.1\t-\tNetwork Camera"),
        ("Devices for follow-up by their owners: Network Camera", "10.0.0.1"),
    ]
    assert_rows_equal(
        report.report_lines(inventory, catalogue=catalogue).select("heading", "line"),
        expected,
    )
    assert report.report_lines(
        inventory, catalogue=Catalogue((), (), (), (), ())
    ).isEmpty()


@pytest.mark.parametrize(
    ("attempted", "pending", "pct"),
    [(1, 2, 33.33), (1, 31, 3.12), (3, 29, 9.38), (0, 0, None)],
)
def test_banner_progress_rounds_half_to_even(frame, attempted, pending, pct):
    banners = [" "] * attempted + [""] * pending + ["Acme", None]
    services_df = frame(
        "services", [{"proto": "tcp", "info": banner} for banner in banners]
    )
    assert_rows_equal(
        coverage.banner_progress(services_df), [(attempted, pending, pct)]
    )


def test_web_curation_compares_urls_literally(frame):
    captures = [
        ("http://a", 404, 1, "superseded_404"),
        ("HTTP://A/x/y", 200, 2, "kept"),
        ("http://a/x", 404, 2, "child_404"),
        ("http://b", 404, 1, "kept"),
        ("http://b2/x", 200, 2, "kept"),
        ("http://b/x", None, 2, "kept"),
        ("http://b/y", 400, 1, "protocol_mismatch"),
        ("http://c/_", 404, 2, "kept"),
        ("http://c/x/y", 400, 2, "kept"),
        (None, 404, 1, "kept"),
    ]
    columns = ["id", "url", "response_code", "capture_round"]
    df = frame(
        "web_results",
        [dict(zip(columns, (id_, *capture))) for id_, capture in enumerate(captures)],
    )
    assert_rows_equal(web.curate_captures(df).select(*columns[1:], "outcome"), captures)


def test_port_state_intervals_span_days_and_split_on_intraday_changes(spark):
    state_by_hour = {
        0: "open",
        20: "open",
        25: "open",
        26: "closed",
        27: "closed",
        28: "open",
        50: "open",
        99: "closed",
    }
    states_df = constant_table(
        spark,
        [{"hour": hour, "state": state} for hour, state in state_by_hour.items()],
        "hour int, state string",
    )
    observations_df = states_df.selectExpr(
        "'a' address",
        "'tcp' proto",
        "1 port",
        "state",
        "timestamp_seconds(hour * 3600) observed_at",
    )
    expected = [
        ("open", at(0), at(26 * 3600), None, 3),
        ("closed", at(26 * 3600), at(28 * 3600), "open", 2),
        ("open", at(28 * 3600), at(99 * 3600), "closed", 2),
        ("closed", at(99 * 3600), None, "open", 1),
    ]
    assert_rows_equal(
        history.port_state_history(observations_df).drop("address", "proto", "port"),
        expected,
    )


def test_long_chain_and_large_star_graphs_each_form_one_asset_group(frame):
    chain_hosts = [
        {"id": n, "address": f"a{n}", "mac": f"m{n // 2}", "name": f"n{(n + 1) // 2}"}
        for n in range(60)
    ]
    star_hosts = [{"id": 100 + n, "address": "hub"} for n in range(500)]
    groups_df = asset_groups(
        frame("hosts", [*chain_hosts, *star_hosts, {"id": 999, "address": "alone"}])
    )
    assert_rows_equal(
        groups_df.groupBy("asset_id", "group_size").count(),
        [(0, 60, 60), (100, 500, 500), (999, 1, 1)],
    )


def test_frequent_banners_when_cardinality_exceeds_sketch_capacity(frame):
    banners = [f"rare {n}" for n in range(90_000)] + [
        f"common {n}" for n in range(60) for _ in range(n * 6)
    ]
    random.Random(1).shuffle(banners)
    services = [{"state": "open", "info": banner} for banner in banners]
    check_frequent_banners(
        estimates.frequent_banners(frame("services", services)), services
    )


def test_column_profile_reports_zero_counts_for_empty_tables(inventory_of):
    profile_df = audit.column_profile(inventory_of().tables())
    assert_rows_equal(
        profile_df.agg(count("*"), F.sum("row_count"), count("distinct_values")),
        [(28, 0, 28)],
    )


def test_scan_folder_filter_and_archive_options(frame):
    scans = [
        (1, "completed", 1),
        (2, "completed", 2),
        (3, "running", 1),
        (4, "running", 2),
        (5, "running", 2),
    ]
    scans_df = frame(
        "scans",
        [
            {"id": i, "name": " a/b", "status": status, "folder_id": f}
            for i, status, f in scans
        ],
    )
    folders_df = frame(
        "folders", [{"id": 1, "name": "In"}, {"id": 2, "name": "Bin", "type": "trash"}]
    )
    assert_rows_equal(
        scanner.scan_listing(scans_df, folder_id=1).select("scan_id", "running_scans"),
        [(1, 1), (3, 1)],
    )
    paths_df = scanner.completed_scan_paths(
        scans_df, folders_df, "csv", include_trash=True
    )
    assert_rows_equal(paths_df, [(1, "In/a_b_1.csv"), (2, "Bin/a_b_2.csv")])
