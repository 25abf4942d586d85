"""Generate a small random inventory. All data is synthetic, including the malformed files and documents.

Values are sampled from short lists so that nulls, ties, duplicate keys and orphaned foreign keys are common.
"""

import json
import random
from xml.sax.saxutils import escape, quoteattr

from tests.support import make_arrow_table, at

START_TIMESTAMP = 1_740_000_000
TIMESTAMPS = [
    START_TIMESTAMP + offset
    for offset in (0, 5, 60, 3600, 86_400, 86_405, 90_000, 200_000, 3_000_000)
]
ADDRESSES = [
    f"10.9.{net}.{host}" for net in (2, 10) for host in (1, 2, 9, 10, 20, 100, 101, 200)
]
ADDRESSES += ["9.0.0.1", "192.0.2.7", "fd00::9", "fd00::10", "fd00:0:1::", "::1"]
NEW_ADDRESSES = ["198.51.100.1", "198.51.100.2", "fd00::ff"]
PORTS = [1, 21, 22, 22, 23, 80, 80, 137, 161, 443, 445, 1433, 5900, 8080]
OS_NAMES = ["Unknown"] * 5 + [
    "Linux",
    "Linux",
    "linux",
    "Microsoft Windows",
    "Zebra Printer",
    "Unknown box",
    "",
    None,
]
HOSTNAMES = [
    "cam-1",
    "CAM-1",
    " cam-1 ",
    "Écran",
    "écran",
    "localhost",
    "a,b",
    "",
    " ",
    None,
    *"uvwxyz",
]
MACS = ["02:aa", "02:AA", "02:bb", "02:cc", "02:dd", "02:ee", "", " ", None, None]
SERVICE_NAMES = ["ssh", "http", "telnet", "ftp", "snmp", "pop3", "Unknown", "", None]
STATES = ["open"] * 5 + ["closed", "filtered", "open|filtered", None]
BANNERS = [
    "",
    "",
    " ",
    None,
    "Acme 1.0",
    "Acme 2.0 (Alpha)",
    "Beta_print",
    "BetaXprint",
    "VNC\nprotocol 3",
]
BANNERS += [
    "SSH protocol 1.99",
    "SQL Server 2008 2016",
    'raw reply: "a\\b",\r\n' + "é" * 120,
    "telnetd <&>",
]
FINDING_NAMES = ["Weak cipher", "weak cipher", "Unix compliance", "", None]
FINDING_TEXTS = [
    "Plain",
    "a & b\nc",
    "",
    None,
    "audit check is not running as root",
    '"1.1 umask" : [PASSED]',
]
FINDING_TEXTS += [
    '"1.1 umask" : [FAILED] ' + "x" * 90,
    "3.2.1.85 hosts.equiv\n[FAILED] console",
]
PLUGIN_IDS = [57582, 41028, 21745, 77823, 63522, 34476, 34477, 910001]
CVES = [f"CVE-2091-{number}" for number in range(1, 14)]

BANNER_HEADER = (
    "os_name,os_flavor,port,service_name,info_pattern,purpose,prev_os_name\n"
)
PAGE_HEADER = "os_name,os_flavor,grep_pattern,info,purpose,only_unknown\n"
BANNER_LINES = """Second,,,ssh,,relay,First
First,one,22,,%,,Linux
Linux,Alpha,,,Acme%(Alpha),server,Unknown

Zebra Printer,,,,Beta\\_print,printer,
Linux,,80,%,Acme _._,,Unknown
Tock,,,telnet,,,Tick
Tick,,,telnet,,,Tack
Tack,,,telnet,,,Tock
Tick,,,telnet,,,Unknown
"""
PAGE_LINES = """Camera,dome,acme cam,live view,camera,True
Zebra Printer,,label.print,,printer,False
Door,,^<h1>door [0-9][0-9]*</h1>$,,, TRUE
Phone,room,room+ (é),,,
"""
RULE_FILES = [
    {
        "file_name": "banner_rules.csv",
        "kind": "banner",
        "body": BANNER_HEADER + BANNER_LINES,
    },
    {
        "file_name": "banner_rules_next.csv",
        "kind": "banner",
        "body": BANNER_HEADER + "Linux,,22,,,shell,Unknown\n",
    },
    {"file_name": "page_rules.csv", "kind": "page", "body": PAGE_HEADER + PAGE_LINES},
]
PAGES = [
    "<title>ACME CAM</title>",
    "Label-Print",
    "label\nprint",
    "<h1>Door 12</h1>\n",
    "<h1>Door 1</h1>\r\n",
    "",
]
PAGES += ["ROOM+ (é)", "ROOM+ (É)", "roomm é", "acme cam label print 10.9.2.1"]


def _format_xml_attributes(**values) -> str:
    return "".join(
        f" {name}={quoteattr(str(value))}"
        for name, value in values.items()
        if value is not None
    )


def nmap_port(port, state="open", proto="tcp", **service) -> str:
    content = f"<state{_format_xml_attributes(state=state)}/>" + (
        f"<service{_format_xml_attributes(**service)}/>" if service else ""
    )
    return (
        f"<port{_format_xml_attributes(protocol=proto, portid=port)}>{content}</port>"
    )


def nmap_host(address, *ports, ended=None, mac=None, hostname=None) -> str:
    addresses = [(mac, "mac"), (address, "ipv6" if ":" in (address or "") else "ipv4")]
    content = "".join(
        f"<address{_format_xml_attributes(addr=addr, addrtype=addr_type)}/>"
        for addr, addr_type in addresses
        if addr
    )
    if hostname:
        content += f"<hostnames><hostname{_format_xml_attributes(name=hostname)}/><hostname name='alias'/></hostnames>"
    return f"<host{_format_xml_attributes(endtime=ended)}>{content}<ports>{''.join(ports)}</ports></host>\n"


def nmap_export(*hosts) -> str:
    hint = '<hosthint><address addr="203.0.113.1" addrtype="ipv4"/></hosthint>'
    return f'<?xml version="1.0"?>\n<!DOCTYPE nmaprun>\n<nmaprun>{hint}{"".join(hosts)}</nmaprun>\n'


def nessus_item(
    port, plugin_id, name=None, text=None, cves=(), proto="tcp", service=None
) -> str:
    attributes = _format_xml_attributes(
        port=port, protocol=proto, svc_name=service, pluginID=plugin_id, pluginName=name
    )
    description = (
        "" if text is None else f"<description>\n {escape(text)} </description>"
    )
    return f"<ReportItem{attributes}>{description}{''.join(f'<cve>{cve}</cve>' for cve in cves)}</ReportItem>"


def nessus_host(name, *items, tags=()) -> str:
    properties = "".join(
        f'<tag name="{tag}">{escape(str(value))}</tag>'
        for tag, value in tags
        if value is not None
    )
    content = f"<HostProperties>{properties}</HostProperties>{''.join(items)}"
    return f"<ReportHost{_format_xml_attributes(name=name)}>{content}</ReportHost>"


def nessus_export(*hosts) -> str:
    return (
        f"<NessusClientData_v2><Report>{''.join(hosts)}</Report></NessusClientData_v2>"
    )


def _generate_scan_files(rng: random.Random) -> list[dict]:
    choice = rng.choice
    scanned_addresses = ADDRESSES[:1] * 8 + ADDRESSES[1:5] + NEW_ADDRESSES + [None]

    def make_nmap_port():
        service = {
            "name": choice(SERVICE_NAMES),
            "product": choice(BANNERS[:8]),
            "version": choice([None, None, " 2 "]),
        }
        return nmap_port(
            choice([22, 22, 80, 80, 445, 0, 70000, "n/a"]),
            choice(STATES),
            choice(["tcp"] * 4 + ["udp", None]),
            **service,
        )

    def make_nmap_host():
        ports = [make_nmap_port() for _ in range(rng.randrange(6))]
        return nmap_host(
            choice(scanned_addresses),
            *ports,
            ended=choice([*TIMESTAMPS, None]),
            mac=choice(MACS[:3] + [None]),
            hostname=choice(HOSTNAMES),
        )

    def make_nessus_item():
        finding_fields = (
            choice(FINDING_NAMES),
            choice(FINDING_TEXTS[:4]),
            rng.choices([*CVES[:3], "CVE-2099-1", " "], k=2),
        )
        return nessus_item(
            choice([0, 22, 80, "x"]),
            choice([*PLUGIN_IDS[:3], 5, None]),
            *finding_fields,
            service=choice(SERVICE_NAMES),
        )

    def make_nessus_host():
        tags = [
            ("host-ip", choice(scanned_addresses)),
            ("host-fqdn", choice(HOSTNAMES)),
            ("host-fqdn", "second"),
        ]
        tags += [("operating-system", choice(OS_NAMES)), ("mac-address", choice(MACS))]
        tags += [("HOST_END_TIMESTAMP", choice([*TIMESTAMPS, "soon"]))]
        return nessus_host(
            choice(scanned_addresses),
            *(make_nessus_item() for _ in range(rng.randrange(7))),
            tags=tags,
        )

    bodies = {}
    for index in range(9):
        prefix = ("version", "ports", "discovery")[index % 3]
        bodies[f"{prefix}-{index}.xml"] = nmap_export(
            *(make_nmap_host() for _ in range(8))
        )
        bodies[f"audit-{index}.nessus"] = nessus_export(
            *(make_nessus_host() for _ in range(5))
        )
    valid_xml = bodies["version-0.xml"]
    bodies |= {
        "version-cut.xml": bodies["ports-1.xml"][:-300],
        "audit-cut.nessus": bodies["audit-0.nessus"][:-50],
        "copy.xml": valid_xml,
        "a-copy.XML": valid_xml,
        "trailing.xml": valid_xml + "junk",
        "empty.xml": "",
        "blank.nessus": " \n",
        "note.xml": "export failed",
    }
    return [
        {"file_name": name, "modified_at": at(choice(TIMESTAMPS)), "body": body}
        for name, body in bodies.items()
    ]


def _generate_scanner_docs(rng: random.Random, scan_ids: list[int]) -> list[dict]:
    choice = rng.choice

    def make_nullable_list(factory):
        return choice(
            [None, [], *([factory() for _ in range(length)] for length in (1, 2, 3, 4))]
        )

    def make_host_entry():
        return {
            "host_id": choice([1, 2, 3, None]),
            "hostname": choice(["a", "A", "b", None]),
        }

    def make_plugin_entry():
        return {"plugin_id": choice([57582, 7, None])}

    def make_attribute():
        return {
            "attribute_name": choice(["fname", "fname", "risk"]),
            "attribute_value": choice(["a.chk", "b.chk"]),
        }

    body_factories = {
        "scan": lambda: {
            "hosts": make_nullable_list(make_host_entry),
            "comphosts": make_nullable_list(make_host_entry),
            "compliance": make_nullable_list(make_plugin_entry),
        },
        "host": lambda: {
            "host_id": choice([1, 2]),
            "vulnerabilities": make_nullable_list(make_plugin_entry),
        },
        "plugin": lambda: {
            **make_plugin_entry(),
            "name": choice(["Check", None]),
            "attributes": make_nullable_list(make_attribute),
        },
        "output": lambda: {
            "host_id": choice([1, 2, 3]),
            **make_plugin_entry(),
            "outputs": make_nullable_list(
                lambda: choice([{}, {"plugin_output": " é\n"}, {"plugin_output": ""}])
            ),
            "trails": make_nullable_list(lambda: {"output": choice(["skipped", None])}),
            "compliance": choice(["passed", None]),
        },
    }
    documents = []
    for kind in [
        "scan",
        "host",
        "host",
        "plugin",
        "plugin",
        "output",
        "output",
        "output",
    ] * 16:
        body = json.dumps(body_factories[kind]())
        body = choice([body] * 12 + [body[:-3], body + "}", f"[{body}]", "null"])
        documents.append(
            {
                "scan_id": choice(scan_ids),
                "kind": kind,
                "saved_at": at(choice(TIMESTAMPS[:2])),
                "body": body,
            }
        )
    return documents


def estate(seed: int, first_id: int = 1) -> dict[str, list[dict]]:
    """Generate every table as a list of rows with all schema columns. IDs start at ``first_id``."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(count):
        return list(range(first_id, first_id + count))

    def make_rows(count, **choices):
        return [
            {"id": id_, **{name: choice(values) for name, values in choices.items()}}
            for id_ in make_ids(count)
        ]

    timestamps = [*map(at, TIMESTAMPS), None]
    notes = [None, None, None, "", " ", 'two\nlines, "quoted"']
    ref_names = [
        *(f"NSS-{plugin_id}" for plugin_id in PLUGIN_IDS * 2),
        *CVES,
        CVES[0],
        "cve-1",
        "nss-57582",
        "",
        None,
    ]
    base_urls = [
        "http://10.9.2.1",
        "HTTP://10.9.2.1:80",
        "https://10.9.2.2",
        "http://[FD00::9]:8080",
        "ftp://10.9.2.9:80",
    ]
    urls = [
        base_url + path
        for base_url in base_urls
        for path in ("", "/", "/a_b", "/aXb/c", "/A_B/c", "/É", "/é/x", "/%/y")
    ]
    page_hosts = [
        *ADDRESSES,
        *NEW_ADDRESSES,
        "10.9.2.1.via.10.9.2.2",
        "10.9.2.1.via.10.9.2.1",
        "1234.5.6.7890",
    ]
    tables = {
        "hosts": make_rows(
            36,
            address=ADDRESSES,
            name=HOSTNAMES,
            mac=MACS,
            os_name=OS_NAMES,
            os_flavor=["old", "", None],
            purpose=["server", " ", None],
            info=notes,
            comments=notes + [None] * 6,
            observed_at=timestamps,
        ),
        "services": make_rows(
            170,
            host_id=make_ids(24) + [first_id] * 6 + [first_id + 40],
            port=PORTS,
            proto=["tcp", "tcp", "tcp", "udp"],
            name=SERVICE_NAMES,
            state=STATES,
            info=BANNERS,
            observed_at=timestamps,
        ),
        "vulns": make_rows(
            200,
            host_id=make_ids(30)[::2] + [first_id] * 6 + [first_id + 41],
            service_id=make_ids(40) + [None] * 15 + [first_id + 175],
            name=FINDING_NAMES,
            info=FINDING_TEXTS,
            observed_at=timestamps,
        ),
        "refs": [
            {"id": id_, "name": name}
            for id_, name in enumerate(ref_names, start=first_id)
        ],
        "vulns_refs": make_rows(
            420, vuln_id=make_ids(205), ref_id=make_ids(len(ref_names) + 2)
        ),
        "scan_files": _generate_scan_files(rng),
        "rule_files": RULE_FILES,
        "page_sources": [
            {
                "file_name": f"http.{choice(page_hosts)}.{port}.txt",
                "body": choice(PAGES),
            }
            for port in range(40)
        ],
        "web_results": make_rows(
            70,
            url=[*urls, "", None],
            response_code=[200, 400, 404, 404, 404, None],
            capture_round=[1, 2, 2, None],
        ),
        "scans": make_rows(
            14,
            name=["weekly", " a/b\\c ", "Weekly", "", None],
            status=["completed", "completed", "running", None],
            folder_id=[*make_ids(5), None],
            report_time=[*TIMESTAMPS, None],
            scan_start=[*TIMESTAMPS, None],
            scan_end=[*TIMESTAMPS, None],
        ),
        "folders": make_rows(
            4, name=["Inbox", " x/y", None], type=["main", "trash", None]
        ),
        "scanner_docs": _generate_scanner_docs(rng, [*make_ids(4), first_id + 20]),
    }
    return {
        name: make_arrow_table(name, rows).to_pylist() for name, rows in tables.items()
    }
