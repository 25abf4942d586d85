"""Row-by-row reference implementations of the jobs in plain Python, used to verify the Spark results."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable
from contextlib import suppress
from xml.etree import ElementTree

from tests.support import at

HOST_FIELDS = ["name", "mac", "os_name", "os_flavor", "purpose", "info", "comments"]
PORT_KEY = ["address", "proto", "port"]
MIN_TIMESTAMP = at(0)


def select_columns(rows: Iterable[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row.get(column) for column in columns) for row in rows]


def group_by(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[column] for column in keys)
        ].append(row)
    return groups


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def extract_ipv4_addresses(text: str) -> list[str]:
    return re.findall(r"\d{1,3}(?:\.\d{1,3}){3}", text)


def _strip_to_none(text: str | None) -> str | None:
    return (text or "").strip() or None


def _parse_int(
    text: str | None, min_value: int = 0, max_value: int = 2**62
) -> int | None:
    text = (text or "").strip()
    return (
        int(text)
        if text.isascii() and text.isdigit() and min_value <= int(text) <= max_value
        else None
    )


def _parse_timestamp(text: str | None, file: dict):
    return file["modified_at"] if _parse_int(text) is None else at(_parse_int(text))


def is_well_formed(body: str) -> bool:
    with suppress(ElementTree.ParseError):
        return ElementTree.fromstring(body.encode()) is not None
    return False


def parse_complete_elements(body: str, tag: str) -> list[ElementTree.Element]:
    parser, elements = ElementTree.XMLPullParser(), []
    with suppress(ElementTree.ParseError):
        parser.feed(body)
        for _, element in parser.read_events():
            if element.tag == tag:
                elements.append(element)
    return elements


def nmap_ports(files: list[dict]) -> list[dict]:
    rows = []
    for file in (file for file in files if file["file_name"].endswith(".xml")):
        for host in parse_complete_elements(file["body"], "host"):
            addresses = [
                (entry.get("addrtype"), _strip_to_none(entry.get("addr")))
                for entry in host.findall("address")
            ]
            host_fields = {
                "file_name": file["file_name"],
                "observed_at": _parse_timestamp(host.get("endtime"), file),
                "address": next(
                    (
                        addr
                        for addr_type, addr in addresses
                        if addr_type in ("ipv4", "ipv6")
                    ),
                    None,
                ),
                "mac": next(
                    (addr for addr_type, addr in addresses if addr_type == "mac"), None
                ),
                "hostname": next(
                    (
                        _strip_to_none(name.get("name"))
                        for name in host.findall("hostnames/hostname")
                    ),
                    None,
                ),
            }
            ports = []
            for port in host.findall("ports/port"):
                state, service = (
                    next((e.attrib for e in port.findall(tag)), {})
                    for tag in ("state", "service")
                )
                banner_parts = (
                    _strip_to_none(service.get(attr))
                    for attr in ("product", "version", "extrainfo")
                )
                ports.append(
                    {
                        "proto": _strip_to_none(port.get("protocol")),
                        "port": _parse_int(port.get("portid"), 1, 65535),
                        "state": _strip_to_none(state.get("state")),
                        "service": _strip_to_none(service.get("name")),
                        "info": " ".join(filter(None, banner_parts)),
                    }
                )
            if host_fields["address"]:
                rows += [host_fields | port for port in ports if port["port"]] or [
                    host_fields
                ]
    return rows


def nessus_items(files: list[dict]) -> list[dict]:
    rows = []
    for file in (file for file in files if file["file_name"].endswith(".nessus")):
        for host in parse_complete_elements(file["body"], "ReportHost"):
            tags = {
                tag.get("name"): _strip_to_none(tag.text)
                for tag in reversed(host.findall("HostProperties/tag"))
            }
            host_fields = {
                "file_name": file["file_name"],
                "observed_at": _parse_timestamp(tags.get("HOST_END_TIMESTAMP"), file),
                "address": tags.get("host-ip") or _strip_to_none(host.get("name")),
                "hostname": tags.get("host-fqdn"),
                "mac": tags.get("mac-address"),
                "os_name": tags.get("operating-system"),
            }
            items = []
            for item in host.findall("ReportItem"):
                port = _parse_int(item.get("port"), 0, 65535)
                plugin_id = _parse_int(item.get("pluginID"))
                if port is not None and plugin_id is not None:
                    items.append(
                        {
                            "proto": (
                                _strip_to_none(item.get("protocol")) if port else None
                            ),
                            "port": port or None,
                            "service": (
                                _strip_to_none(item.get("svc_name")) if port else None
                            ),
                            "plugin_id": plugin_id,
                            "name": _strip_to_none(item.get("pluginName")),
                            "info": _strip_to_none(item.findtext("description")),
                            "cites": {
                                f"NSS-{plugin_id}",
                                *(
                                    _strip_to_none(cve.text)
                                    for cve in item.findall("cve")
                                ),
                            }
                            - {None},
                        }
                    )
            if host_fields["address"]:
                rows += [
                    host_fields | item | {"refs": ", ".join(sorted(item["cites"]))}
                    for item in items
                ] or [host_fields]
    return rows


def get_references_by_finding(tables: dict) -> dict[int, set[str]]:
    ref_names = {ref["id"]: ref["name"] for ref in tables["refs"]}
    refs_by_finding = defaultdict(set)
    for link in tables["vulns_refs"]:
        refs_by_finding[link["vuln_id"]] |= {ref_names.get(link["ref_id"])} - {None}
    return refs_by_finding


def join_host_address(tables: dict, table_name: str) -> list[dict]:
    """Inner join ``table_name`` to hosts on ``host_id`` to add the host's address."""
    addresses = {host["id"]: host["address"] for host in tables["hosts"]}
    return [
        row | {"address": addresses[row["host_id"]]}
        for row in tables[table_name]
        if row["host_id"] in addresses
    ]


def _merge_records(
    source_rows: list[dict], key_columns: list[str], fields: list[str]
) -> list[dict]:
    merged = []
    for rows in group_by(source_rows, *key_columns).values():
        merged_row = {column: rows[0][column] for column in key_columns}
        for field in fields:
            observations = [
                (row["observed_at"] or MIN_TIMESTAMP, row[field])
                for row in rows
                if row.get(field) is not None
            ]
            non_placeholders = [
                entry for entry in observations if entry[1] not in ("", " ", "Unknown")
            ]
            merged_row[field] = (
                max(non_placeholders)[1]
                if non_placeholders
                else max((value for _, value in observations), default=None)
            )
        merged_row["stored_id"] = min(
            (row["id"] for row in rows if "id" in row), default=None
        )
        merged_row["observed_at"] = max(
            filter(None, (row["observed_at"] for row in rows)), default=None
        )
        merged_row["cites"] = set().union(*(row.get("cites", ()) for row in rows))
        merged.append(
            merged_row
            | {
                "refs": (
                    ", ".join(sorted(merged_row["cites"]))
                    if merged_row["cites"]
                    else None
                )
            }
        )
    return merged


def merged_hosts(tables: dict, files: list[dict]) -> list[dict]:
    imported = [
        {"name": row["hostname"], "os_name": row.get("os_name") or "Unknown"}
        | {column: row[column] for column in ("address", "mac", "observed_at")}
        for row in nmap_ports(files) + nessus_items(files)
    ]
    return _merge_records(tables["hosts"] + imported, ["address"], HOST_FIELDS)


def merged_services(tables: dict, files: list[dict]) -> list[dict]:
    rows = nmap_ports(files) + [
        item | {"state": "open", "info": ""} for item in nessus_items(files)
    ]
    imported = [row | {"name": row["service"]} for row in rows if row.get("port")]
    return _merge_records(
        join_host_address(tables, "services") + imported,
        PORT_KEY,
        ["name", "state", "info"],
    )


def merge_findings(tables: dict, files: list[dict]) -> list[dict]:
    services = {service["id"]: service for service in tables["services"]}
    refs_by_finding = get_references_by_finding(tables)
    stored = [
        vuln
        | {
            column: services.get(vuln["service_id"], {}).get(column)
            for column in ("proto", "port")
        }
        | {"cites": refs_by_finding[vuln["id"]]}
        for vuln in join_host_address(tables, "vulns")
    ]
    imported = [item for item in nessus_items(files) if "plugin_id" in item]
    return _merge_records(stored + imported, [*PORT_KEY, "name", "info"], [])


def rules(tables: dict, file_name: str) -> list[dict]:
    body = next(
        file["body"] for file in tables["rule_files"] if file["file_name"] == file_name
    )
    return list(csv.DictReader(body.splitlines()))


def like(text: str | None, pattern: str) -> bool:
    tokens = re.findall(r"\\.|.", pattern, re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
    )
    return text is not None and re.fullmatch(regex, text, re.DOTALL) is not None


def grep(page: str, pattern: str) -> bool:
    regex = re.compile(
        re.sub(r"[+?|(){}]", r"\\\g<0>", pattern), re.IGNORECASE | re.ASCII
    )
    return any(regex.search(line) for line in page.split("\n"))


def _set_labels(host: dict, rule: dict, label_source: str) -> dict:
    labels = {
        field: rule[field]
        for field in ("os_name", "os_flavor", "purpose", "info")
        if rule.get(field)
    }
    return host | labels | {"comments": label_source}


def apply_banner_rules(
    host: dict, services: list[dict], banner_rules: list[dict]
) -> dict:
    for rule in banner_rules:
        has_match = any(
            rule["port"].strip() in ("", str(service["port"]))
            and rule["service_name"] in ("", "%", service["name"])
            and (
                rule["info_pattern"] in ("", "%")
                or like(service["info"], rule["info_pattern"])
            )
            for service in services
        )
        if has_match and rule["prev_os_name"] in ("", host["os_name"]):
            host = _set_labels(host, rule, "banner-rule")
    return host


def _refresh_hosts(tables: dict, files: list[dict]) -> list[dict]:
    services = group_by(merged_services(tables, files), "address")
    findings = group_by(merge_findings(tables, files), "address")
    banner_rules = rules(tables, "banner_rules.csv")
    page_rules = rules(tables, "page_rules.csv")
    pages = defaultdict(list)
    for page in tables["page_sources"]:
        for address in extract_ipv4_addresses(page["file_name"]):
            pages[address].append(page["body"])
    hosts = []
    for host in merged_hosts(tables, files):
        address = host["address"]
        is_retained = host["comments"] or any(
            service["state"] in ("open", "closed") for service in services[address]
        )
        active_services = [
            service
            for service in services[address]
            if service["state"] not in ("closed", "filtered")
        ]
        host = apply_banner_rules(
            host | {"comments": "discovery"}, active_services, banner_rules
        )
        for rule in page_rules:
            is_eligible = (
                rule["only_unknown"].strip().lower() != "true"
                or host["os_name"] == "Unknown"
            )
            if is_eligible and any(
                grep(page, rule["grep_pattern"]) for page in pages[address]
            ):
                host = _set_labels(host, rule, "page-rule")
        hosts.append(
            host
            | {
                "remains": is_retained,
                "services": active_services,
                "findings": findings[address],
            }
        )
    return hosts


def import_hosts(tables: dict, files: list[dict]) -> list[dict]:
    """Return the hosts after one merge and one refresh, each with its ``services`` and ``findings`` lists."""
    return [host for host in _refresh_hosts(tables, files) if host["remains"]]


def import_tables(stored_tables: dict, files: list[dict]) -> dict[str, list[dict]]:
    """Return the five inventory tables after one merge and one refresh. Child rows of pruned hosts are retained."""
    tables, ref_ids = defaultdict(list), {}
    for host_id, host in enumerate(_refresh_hosts(stored_tables, files)):
        if host["remains"]:
            tables["hosts"].append(host | {"id": host_id})
        service_ids = {}
        for service in host["services"]:
            service_ids[service["proto"], service["port"]] = len(tables["services"])
            tables["services"].append(
                service | {"id": len(tables["services"]), "host_id": host_id}
            )
        for finding in host["findings"]:
            vuln_id = len(tables["vulns"])
            service_id = service_ids.get((finding["proto"], finding["port"]))
            tables["vulns"].append(
                finding | {"id": vuln_id, "host_id": host_id, "service_id": service_id}
            )
            for name in finding["cites"]:
                tables["vulns_refs"].append(
                    {
                        "vuln_id": vuln_id,
                        "ref_id": ref_ids.setdefault(name, len(ref_ids)),
                    }
                )
    return {
        **tables,
        "refs": [{"id": ref_id, "name": name} for name, ref_id in ref_ids.items()],
    }


def open_ports(tables: dict, *columns: str) -> list[tuple[dict, frozenset]]:
    """Return each host that has open services, paired with the distinct ``columns`` values of those services."""
    services = group_by(
        (service for service in tables["services"] if service["state"] == "open"),
        "host_id",
    )
    return [
        (host, frozenset(group_by(services[host["id"]], *columns)))
        for host in tables["hosts"]
        if services[host["id"]]
    ]


def is_labelled(host: dict) -> bool:
    return bool(host["os_name"]) and "unknown" not in host["os_name"].lower()


def greedy_set_cover(
    candidate_sets: dict, uncovered: set, max_steps: int = 10
) -> list[tuple]:
    """Return the candidate selected at each greedy step, paired with the items it newly covers."""
    plan = []
    while len(plan) < max_steps and any(
        items & uncovered for items in candidate_sets.values()
    ):
        best = min(
            candidate_sets,
            key=lambda candidate: (
                -len(candidate_sets[candidate] & uncovered),
                candidate,
            ),
        )
        plan.append((best, candidate_sets[best] & uncovered))
        uncovered = uncovered - candidate_sets[best]
    return plan
