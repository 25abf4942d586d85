"""Test queries against small hand-written datasets covering matches, near misses, nulls and ties."""

import json

import pytest

from scanlens.queries import all_queries
from tests.messy import BANNER_HEADER, PAGE_HEADER
from tests.support import assert_rows_equal, at, write_tables

A = "10.0.0.2"
B = "10.0.0.10"
C = "10.0.1.1"
D = "fd00::1"
NOT_ROOT_MESSAGE = "This audit check is not running as root."
QUERIES = all_queries()


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples, with sequential IDs starting at 1."""
    return [
        {"id": row_id, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(values, start=1)
    ]


def make_reference_tables(*pairs: tuple[int, str | None]) -> dict[str, list[dict]]:
    """Build one `refs` row and one `vulns_refs` row for each (finding ID, reference name) pair."""
    return {
        "refs": rows("name", *((name,) for _, name in pairs)),
        "vulns_refs": [
            {"vuln_id": vuln_id, "ref_id": ref_id}
            for ref_id, (vuln_id, _) in enumerate(pairs, start=1)
        ],
    }


def make_scanner_doc(kind: str, scan_id: int = 1, time: int = 5, **content) -> dict:
    return {
        "scan_id": scan_id,
        "kind": kind,
        "saved_at": at(time),
        "body": json.dumps(content),
    }


def listed(key: str, *values) -> list[dict]:
    return [{key: value} for value in values]


SITE_TABLES = {
    "hosts": rows(
        "address name os_name purpose",
        (A, "alpha", "Linux", "server"),
        (B, None, "Unknown", ""),
        (C, 'say "hi", ok', "Microsoft Windows", "Server"),
        (D, " ", None, None),
    ),
    "services": rows(
        "host_id port proto name state info",
        (1, 443, "tcp", "https", "open", "Webby 2"),
        (2, 80, "tcp", "http", "open", ""),
        (2, 23, "tcp", "telnet", "closed", " "),
        (2, 23, "udp", "telnet", "closed", " "),
        (2, 161, "udp", None, "open", None),
        (4, 80, "tcp", "http", "open", "Webby 1"),
        (9, 80, "tcp", "", "Open", "orphan"),
    ),
    "vulns": rows(
        "host_id service_id name info observed_at",
        (1, 1, "Self-signed", "Console login FAILED " + "x" * 70, None),
        (1, None, "Unix Compliance", f'"umask" : [FAILED] {NOT_ROOT_MESSAGE}', at(5)),
        (1, None, "Unix Compliance", '"umask" : [PASSED]', at(5)),
        (3, None, None, NOT_ROOT_MESSAGE, None),
        (4, None, "Unix Compliance", f'"motd" : [passed] {NOT_ROOT_MESSAGE}', None),
        (9, None, "Unix Compliance", '"umask" : [FAILED]', None),
    ),
    **make_reference_tables(
        *[(1, "NSS-57582")] * 2,
        (1, "NSS-9100"),
        (2, "nss-57582"),
        (3, None),
        (4, "NSS-57582"),
        (4, "CVE-2091-1"),
        (5, "NSS-21745"),
    ),
    "web_results": rows(
        "url response_code",
        (f"HTTPS://{A}/x", 400),
        (f"https://{A}:443", None),
        (f"http://{A}", 200),
        ("http://[FD00::1]/", 404),
    ),
    "page_sources": [
        {"file_name": f"http.{address}.80.txt", "body": "<b>Acme Cam</b>"}
        for address in (A, B)
    ],
    "rule_files": rows(
        "file_name kind body",
        ("banner_rules.csv", "banner", BANNER_HEADER + "Linux,Webby,443,,,,"),
        (
            "banner_rules_next.csv",
            "banner",
            BANNER_HEADER + "Linux,Webby,,,Webby%,,\nOther,,443,,,,Unknown",
        ),
        (
            "page_rules.csv",
            "page",
            PAGE_HEADER
            + "Camera,,acme cam,,,true\nDoor,,acme,,,true\nNever,,acme door,,,",
        ),
    ),
    "scans": rows("name", ("weekly",), ("weekly",), (None,)),
    "scanner_docs": [
        make_scanner_doc(
            "scan", time=1, hosts=[{"host_id": 7, "hostname": "outdated"}]
        ),
        make_scanner_doc(
            "scan",
            hosts=[{"host_id": "1", "hostname": "a"}, {"host_id": 2, "hostname": None}],
            comphosts=[
                {"host_id": 3, "hostname": "A"},
                {"host_id": "4", "hostname": "a"},
            ],
            compliance=listed("plugin_id", 9),
        ),
        make_scanner_doc(
            "scan",
            2,
            hosts=[
                {"host_id": "1", "hostname": "b"},
                {"host_id": "x", "hostname": "c"},
            ],
            comphosts=[],
        ),
        make_scanner_doc("scan", 3, hosts=[], comphosts=[]),
        make_scanner_doc(
            "host", host_id="1", vulnerabilities=listed("plugin_id", 57582, 57582, None)
        ),
        make_scanner_doc(
            "host", 2, host_id=1, vulnerabilities=listed("plugin_id", 57582)
        ),
        make_scanner_doc(
            "plugin",
            plugin_id=57582,
            name="Cert",
            attributes=[
                {"attribute_name": name, "attribute_value": value}
                for name, value in [
                    ("fname", "old"),
                    ("fname", "cert.nasl"),
                    ("Fname", "other"),
                ]
            ],
        ),
        make_scanner_doc("plugin", plugin_id=8, attributes=[]),
        make_scanner_doc("plugin", plugin_id=9, name="Unheard of"),
        make_scanner_doc(
            "output",
            host_id=1,
            plugin_id=57582,
            outputs=listed("plugin_output", " x ", None),
            trails=listed("output", "t"),
        ),
        make_scanner_doc(
            "output",
            host_id=5,
            plugin_id=57582,
            outputs=listed("plugin_output", "unlisted host"),
        ),
        make_scanner_doc("output", 2, host_id=1, plugin_id=57582),
        make_scanner_doc("output", host_id=3, plugin_id=9, compliance="fine"),
    ],
}

_TRUNCATED_INFO = "Console login FAILED " + "x" * 59 + "..."
_FIRST_FINDING = (
    1,
    A,
    "alpha",
    443,
    "Self-signed",
    "NSS-57582, NSS-57582, NSS-9100",
    _TRUNCATED_INFO,
)

EXPECTED_RESULTS = {
    "hosts_by_plugin": [
        (A, "alpha", "Linux", "Self-signed"),
        (C, 'say "hi", ok', "Microsoft Windows", None),
    ],
    "unknown_os_banners": [(B, 23, "telnet", " ")] * 2,
    "unprivileged_audits": [(A, "alpha", "Linux")],
    "inventory_dashboard": [
        ("totals", 1, "hosts", None, 4),
        ("totals", 2, "services_open", None, 4),
        ("totals", 3, "vulns", None, 6),
        *(
            ("os", rank, label, None, 1)
            for rank, label in enumerate(
                ["Linux", "Microsoft Windows", "Unknown", "Unknown"], 1
            )
        ),
        ("ports", 1, "http", 80, 2),
        ("ports", 2, None, 161, 1),
        ("ports", 3, "https", 443, 1),
    ],
    "facet_values": [
        *(
            ("os_name", value, rank)
            for rank, value in enumerate(["Linux", "Microsoft Windows", "Unknown"], 1)
        ),
        *(
            ("purpose", value, rank)
            for rank, value in enumerate(["Server", "server"], 1)
        ),
        *(
            ("service", value, rank)
            for rank, value in enumerate(["http", "https", "telnet"], 1)
        ),
    ],
    "list_vulns": [
        ("text", 1, *_FIRST_FINDING),
        (
            "text",
            2,
            2,
            A,
            "alpha",
            None,
            "Unix Compliance",
            "nss-57582",
            f'"umask" : [FAILED] {NOT_ROOT_MESSAGE}',
        ),
        (
            "ref",
            1,
            4,
            C,
            'say "hi", ok',
            None,
            None,
            "CVE-2091-1, NSS-57582",
            NOT_ROOT_MESSAGE,
        ),
        ("both", 1, *_FIRST_FINDING),
    ],
    "export_hosts_csv": [
        (1, A, "alpha", "Linux", None, "server", None, None, None, 1),
        (2, B, None, "Unknown", None, None, None, None, None, 2),
        (
            3,
            C,
            'say "hi", ok',
            "Microsoft Windows",
            None,
            "Server",
            None,
            None,
            None,
            0,
        ),
        (4, D, " ", None, None, None, None, None, None, 1),
    ],
    "export_vulns_csv": [
        (*_FIRST_FINDING[:-1], "Console login FAILED " + "x" * 70),
        (
            2,
            A,
            "alpha",
            None,
            "Unix Compliance",
            "nss-57582",
            f'"umask" : [FAILED] {NOT_ROOT_MESSAGE}',
        ),
        (3, A, "alpha", None, "Unix Compliance", None, '"umask" : [PASSED]'),
        (4, C, 'say "hi", ok', None, None, "CVE-2091-1, NSS-57582", NOT_ROOT_MESSAGE),
        (
            5,
            D,
            " ",
            None,
            "Unix Compliance",
            "NSS-21745",
            f'"motd" : [passed] {NOT_ROOT_MESSAGE}',
        ),
    ],
    "scan_host_vulns": [("weekly", 1, 1, 57582), ("weekly", 1, 2, None)],
    "plugin_outputs": [(1, 1, 2, " x "), (2, 1, 0, None)],
    "merge_scan_hosts": [
        (1, "a", 4),
        (1, "A", 3),
        (1, None, 2),
        (2, "b", 1),
        (2, "c", None),
    ],
    "plugin_metadata": [
        (1, 57582, "Cert", "cert.nasl", True),
        (1, 8, None, None, True),
        (1, 9, "Unheard of", None, False),
    ],
    "scan_result_report": [
        (1, 1, "a", 57582, "Cert", "cert.nasl", "output", 1, " x "),
        (1, 1, "a", 57582, "Cert", "cert.nasl", "output", 2, "Success"),
        (1, 1, "a", 57582, "Cert", "cert.nasl", "trail", 1, "t"),
        (1, 3, "A", 9, None, None, "compliance", 1, "fine"),
    ],
    "subnet_exposure_rollup": [
        ("all", 4, 4, 1, 4, 3, 5),
        ("10.0.0.0/8", 3, 3, 1, 3, 3, 4),
        ("10.0.0.0/16", 3, 3, 1, 3, 3, 4),
        ("10.0.0.0/24", 2, 2, 1, 3, 3, 3),
        ("10.0.1.0/24", 1, 1, 0, 0, 0, 1),
        ("ipv6", 1, 1, 0, 1, 1, 1),
    ],
    "credentialed_coverage": [
        ("Linux", 1, 0, 0, 1, 0),
        ("Unknown", 1, 1, 0, 0, 0),
        ("Microsoft Windows", 1, 0, 0, 0, 1),
        (None, 1, 0, 1, 0, 0),
    ],
    "compliance_pass_rates": [("umask", 1, 0, 0, 1.0), ("motd", 0, 0, 1, None)],
    "uncaptured_web_endpoints": [(A, 443, 2), (B, 80, 0)],
    "banner_rule_change_impact": [(4, D, None, "Linux", None, "Webby", None, None)],
    "page_rule_usage": [
        (2, "Camera", 2, 1, 1),
        (3, "Door", 2, 0, 0),
        (4, "Never", 0, 0, 0),
    ],
    "refresh_preview": [
        (1, A, "os_flavor", None, "Webby"),
        (2, B, "os_name", "Unknown", "Camera"),
        (3, C, "pruned", None, None),
    ],
}


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("site"), SITE_TABLES)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path / query_name, tables)
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows_for_small_site(spark, site, name):
    assert_rows_equal(QUERIES[name](spark, site), EXPECTED_RESULTS[name])


def test_plugin_outputs_filters_by_scan_name(spark, site):
    assert_rows_equal(
        QUERIES["plugin_outputs"](spark, site, name="weekly"),
        EXPECTED_RESULTS["plugin_outputs"][:1],
    )


def test_protocol_checks_include_matches_and_exclude_near_misses(answer):
    cases = [
        (23, "telnet", None, "telnet"),
        (2323, "Telnet", "telnetd", "telnet_other_port"),
        (2324, "telnet", None, None),
        (21, "ftp", None, "ftp"),
        (2121, "ftp", None, None),
        (69, "tftp", None, "tftp"),
        (69, "ftp", None, None),
        (79, "finger", None, "finger"),
        (79, "Finger", None, None),
        (19, "chargen", None, "chargen"),
        (19, None, "chargen", None),
        (513, "rlogin", None, "rlogin"),
        (513, "login", None, None),
        (995, "pop3s", None, "pop"),
        (110, "POP3", None, None),
        (993, "imaps", None, "imap"),
        (143, "mail", "imap", None),
        (5900, None, "VNC\nProtocol 3.8", "vnc"),
        (5901, "vnc", "protocol VNC", None),
        (22, "ssh", "SSH (protocol 1.99)", "ssh_v1"),
        (2222, "ssh", "SSH (protocol 2.0)", None),
    ]
    services = [(1, "open", *case[:3]) for case in cases] + [
        (1, "closed", 161, "snmp"),
        (1, "closed", 1110, "pop"),
        (3, "open", 162, "snmp"),
    ]
    result_df = answer(
        "insecure_protocols",
        hosts=rows("address", (A,), (A,), (B,)),
        services=rows("host_id state port name info", *services),
        vulns=rows("host_id", (2,), (3,)),
        **make_reference_tables((1, "NSS-41028"), (2, "NSS-410280")),
    )
    assert_rows_equal(
        result_df.select("port", "check_id"),
        [(port, check_id) for port, *_, check_id in cases if check_id]
        + [(161, "snmp")],
    )


def test_worklists_include_matches_and_exclude_near_misses(answer):
    result_df = answer(
        "coverage_worklists",
        hosts=rows(
            "address os_name info",
            (A, "Unknown", None),
            (B, "Unknown", None),
            (C, "Unknown", ""),
            (D, None, None),
        ),
        services=rows(
            "host_id port proto state info",
            (1, 445, "tcp", "closed", " "),
            (1, 1, "tcp", "open", None),
            (2, 137, "udp", "open", ""),
            (3, 137, "udp", "closed", None),
            (4, 8443, "tcp", "open", ""),
            (4, 80, "tcp", "filtered", ""),
            (4, 8081, "tcp", "open", "x"),
            (9, 139, "tcp", "open", ""),
        ),
    )
    expected_entries = [
        ("shallow", A),
        ("smb", A),
        ("smb_gap", "2"),
        ("smb_gap", "9"),
        ("netbios", B),
        ("web", f"{D}:8443"),
    ]
    assert_rows_equal(
        result_df,
        [(*entry, None) for entry in expected_entries] + [("banner", D, "80,8443")],
    )


def test_reports_only_catalogued_plugins(answer):
    standard_ids = [
        10079,
        41028,
        12107,
        35372,
        10595,
        12217,
        10539,
        20007,
        26925,
        11459,
        11422,
        34460,
    ]
    standard_ids += [
        47709,
        54581,
        57582,
        42256,
        10249,
        10172,
        11040,
        11026,
        40477,
        35029,
        19552,
    ]
    critical_ids = [63522, 44110, 26187, 77823]
    unix_java_ids = [
        57956,
        57961,
        57991,
        58084,
        58130,
        58148,
        58179,
        58605,
        58606,
        58840,
        58866,
        64164,
        68459,
        68487,
    ]
    groups = {
        ("MS08-067", "?"): [34476, 34821, 34477],
        ("MS06-040", "?"): [22182, 22194],
        ("MS03-026", "?"): [11790, 11808],
        ("MS05-039", "?"): [19402, 19408],
        ("Adobe-", "PDF"): [47164, 47165, 48374, 48375],
        ("Java-Atomic", "Windows"): [57959, 64847, 66806],
        ("Java-Atomic", "UNIX"): unix_java_ids,
    }
    plugin_ids = [
        *standard_ids,
        *critical_ids,
        *(plugin for plugins in groups.values() for plugin in plugins),
        1007,
        21745,
    ]
    tables = {
        "hosts": rows("address", *zip(map(str, plugin_ids))),
        "services": rows("port", (22,)),
        "vulns": rows(
            "host_id service_id", *((index + 1, 1) for index in range(len(plugin_ids)))
        ),
        **make_reference_tables(
            *(
                (vuln_id, f"NSS-{plugin}")
                for vuln_id, plugin in enumerate(plugin_ids, start=1)
            )
        ),
    }
    expected_tiers = dict.fromkeys(standard_ids, "standard") | dict.fromkeys(
        critical_ids, "critical"
    )
    assert_rows_equal(
        answer("plugin_findings", **tables).select("plugin_id", "tier"),
        expected_tiers.items(),
    )
    expected_members = [
        (str(plugin), *group) for group, plugins in groups.items() for plugin in plugins
    ]
    assert_rows_equal(
        answer("plugin_group_findings", **tables).select(
            "address", "label", "qualifier"
        ),
        expected_members,
    )


def test_ranks_top_three_riskiest_hosts_per_subnet_and_breaks_ties(answer):
    result_df = answer(
        "riskiest_hosts_per_subnet",
        hosts=rows("address", (B,), (A,), ("10.0.0.30",), ("10.0.0.40",), (C,), (D,)),
        services=rows(
            "host_id port name state",
            *((host_id, 23, "telnet", "open") for host_id in (1, 2, 6)),
        ),
        vulns=rows("host_id service_id", (3, 1), (3, 1), (4, None), (5, None)),
        **make_reference_tables(
            (1, "NSS-57582"),
            (2, "NSS-57582"),
            (3, "NSS-34476"),
            (3, "NSS-34477"),
            (4, "NSS-77823"),
        ),
    )
    assert_rows_equal(
        result_df.drop("subnet"),
        [(1, "10.0.0.40", 1, 0, 0), (2, "10.0.0.30", 0, 1, 0), (3, A, 0, 0, 1)],
    )


def test_rule_suggestion_requires_at_least_five_hosts_and_90_percent_agreement(answer):
    labels_by_banner = {
        "Enough 1": ["Linux"] * 9 + ["BSD", "Unknown", None, "", "unknown device"],
        "Few 1": ["Linux"] * 4 + ["Unknown"],
        "Mixed 1": ["Linux"] * 8 + ["linux", "Unknown"],
        "Known": ["Linux"] * 5,
        " blank": ["Linux"] * 5 + ["Unknown"],
    }
    hosts = [
        (label, banner)
        for banner, labels in labels_by_banner.items()
        for label in labels
    ]
    services = [
        (host_id, 22, "open", banner)
        for host_id, (_, banner) in enumerate(hosts, start=1)
    ]
    result_df = answer(
        "suggest_banner_rules",
        hosts=rows("os_name", *hosts),
        services=rows("host_id port state info", *services * 2),
    )
    assert_rows_equal(result_df, [(22, "Enough", "Linux", 10, 1, 0.9)])
