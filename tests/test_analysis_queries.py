"""Test the iterative, approximate and data mining queries against brute-force reference implementations."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from scanlens.queries import analysis, labelling, overview
from tests import plain
from tests.plain import group_by, select_columns
from tests.quality import check_frequent_banners, check_near_best_matches
from tests.support import assert_rows_equal, records


def test_reclassify_until_stable(spark, folder, tables):
    rules = plain.rules(tables, "banner_rules.csv")
    services = group_by(tables["services"], "host_id")
    label_columns = ["os_name", "os_flavor", "purpose"]
    expected = []
    for host in tables["hosts"]:
        change_count = 0
        while change_count < 10:
            previous = host
            host = plain.apply_banner_rules(host, services[host["id"]], rules)
            if select_columns([previous], label_columns) == select_columns(
                [host], label_columns
            ):
                break
            change_count += 1
        expected.append(
            (host["id"], *select_columns([host], label_columns)[0], change_count)
        )
    assert_rows_equal(labelling.reclassify_until_stable(spark, folder), expected)


def test_asset_identity_groups(spark, folder, tables):
    component_by_host, first_host_by_key = {}, {}
    for host in tables["hosts"]:
        component_by_host[host["id"]] = {host["id"]}
        for column in ("address", "mac", "name"):
            value = plain.ascii_lower((host[column] or "").strip(" "))
            if value and (column, value) != ("name", "localhost"):
                merged = (
                    component_by_host[host["id"]]
                    | component_by_host[
                        first_host_by_key.setdefault((column, value), host["id"])
                    ]
                )
                component_by_host |= dict.fromkeys(merged, merged)
    expected = [
        (host_id, min(component), len(component))
        for host_id, component in component_by_host.items()
    ]
    assert_rows_equal(analysis.asset_identity_groups(spark, folder), expected)


def test_discovery_port_plan(spark, folder, tables):
    open_services = group_by(
        plain.join_host_address(tables, "services"), "state", "proto"
    )["open", "tcp"]
    addresses_by_port = {
        port: set(group_by(rows, "address"))
        for port, rows in group_by(open_services, "port").items()
    }
    all_addresses = set(group_by(open_services, "address"))
    baseline = {
        address
        for port in (22, 80, 443, 445)
        for address in addresses_by_port.get(port, ())
    }
    expected, covered_count = [], 0
    for step, (port, newly_covered) in enumerate(
        [
            (None, baseline),
            *plain.greedy_set_cover(addresses_by_port, all_addresses - baseline),
        ]
    ):
        covered_count += len(newly_covered)
        expected.append(
            (
                step,
                port,
                len(newly_covered),
                covered_count,
                covered_count / len(all_addresses),
            )
        )
    assert_rows_equal(analysis.discovery_port_plan(spark, folder), expected)


def test_remediation_plan(spark, folder, tables):
    host_by_finding = {
        vuln["id"]: vuln["host_id"] for vuln in plain.join_host_address(tables, "vulns")
    }
    findings_by_ref = defaultdict(set)
    for vuln_id, ref_names in plain.get_references_by_finding(tables).items():
        for name in ref_names:
            findings_by_ref[name].add(vuln_id)
    findings_by_cve = {
        name: vuln_ids
        for name, vuln_ids in findings_by_ref.items()
        if name.startswith("CVE-")
    }
    expected, total = [], 0
    for step, (name, resolved_ids) in enumerate(
        plain.greedy_set_cover(findings_by_cve, set(host_by_finding)), start=1
    ):
        total += len(resolved_ids)
        expected.append(
            (
                step,
                name,
                len(resolved_ids),
                len({host_by_finding[vuln_id] for vuln_id in resolved_ids}),
                total,
            )
        )
    assert_rows_equal(analysis.remediation_plan(spark, folder), expected)


def test_port_association_rules(spark, folder, tables):
    baskets = [ports for _, ports in plain.open_ports(tables, "port")]
    min_support = max(5, math.ceil(len(baskets) / 50))
    frequent_ports = [
        port
        for port, count in Counter(p for basket in baskets for p in basket).items()
        if count >= min_support
    ]
    itemset_support, itemsets = {}, {frozenset()}
    while itemsets:
        candidates = {
            ports | {port}
            for ports in itemsets
            for port in frequent_ports
            if port not in ports
        }
        counts = {
            ports: sum(ports <= basket for basket in baskets) for ports in candidates
        }
        itemsets = {ports for ports, count in counts.items() if count >= min_support}
        itemset_support |= {ports: counts[ports] for ports in itemsets}
    expected = []
    for ports, host_count in itemset_support.items():
        for consequent in ports:
            antecedent = ports - {consequent}
            if antecedent and host_count * 5 >= itemset_support[antecedent] * 4:
                confidence = host_count / itemset_support[antecedent]
                lift = (
                    confidence * len(baskets) / itemset_support[frozenset([consequent])]
                )
                expected.append(
                    (
                        ",".join(map(str, sorted(antecedent))),
                        consequent,
                        host_count,
                        confidence,
                        lift,
                    )
                )
    assert_rows_equal(analysis.port_association_rules(spark, folder), expected)


def test_similar_labelled_hosts(spark, folder, tables):
    check_near_best_matches(analysis.similar_labelled_hosts(spark, folder), tables)


def test_approx_hosts_per_reference(spark, folder, tables):
    host_ids = defaultdict(set)
    refs_by_finding = plain.get_references_by_finding(tables)
    for vuln in tables["vulns"]:
        for period in (
            ["all", f"{vuln['observed_at']:%Y-%m}"] if vuln["observed_at"] else ["all"]
        ):
            for name in refs_by_finding[vuln["id"]]:
                host_ids[name, period].add(vuln["host_id"])
    rows = records(overview.approx_hosts_per_reference(spark, folder))
    assert len(rows) == len(host_ids)
    estimates = {(row["ref_name"], row["period"]): row["hosts"] for row in rows}
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in host_ids.items()}, rel=0.05, abs=1
    )


def test_approx_findings_quantiles(spark, folder, tables):
    finding_counts = Counter(vuln["host_id"] for vuln in tables["vulns"])
    hosts_by_os = group_by(
        (host for host in tables["hosts"] if finding_counts[host["id"]]), "os_name"
    )
    rows = records(overview.approx_findings_quantiles(spark, folder))
    assert Counter(row["os_name"] for row in rows) == Counter(list(hosts_by_os))
    for row in rows:
        counts = sorted(
            finding_counts[host["id"]] for host in hosts_by_os[row["os_name"]]
        )
        assert (row["hosts"], row["max_findings"]) == (len(counts), counts[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = math.floor((quantile - 0.005) * len(counts))
            max_rank = math.ceil((quantile + 0.005) * len(counts))
            assert row[column] in counts[max(min_rank - 1, 0) : max_rank]


def test_frequent_banners(spark, folder, tables):
    check_frequent_banners(overview.frequent_banners(spark, folder), tables["services"])


def test_unusual_host_scores(spark, folder, tables):
    def get_peer_groups(host):
        subnet = (
            "ipv6"
            if ":" in host["address"]
            else host["address"].rpartition(".")[0] + ".0/24"
        )
        return ("subnet", subnet), (
            "label",
            host["os_name"] if plain.is_labelled(host) else None,
        )

    def tokenize(source, text):
        return {
            f"{source} {token}"
            for token in re.findall(r"[^\W_]{1,64}", (text or "").lower())
        }

    page_tokens = defaultdict(set)
    services = group_by(tables["services"], "host_id", "state")
    for page in tables["page_sources"]:
        for address in plain.extract_ipv4_addresses(page["file_name"]):
            page_tokens[address] |= tokenize("page", page["body"])

    def extract_features(host):
        open_services = services[host["id"], "open"]
        groups = get_peer_groups(host)
        return {
            ("port", host["id"], groups): {
                f"port {service['port']}/{service['proto']}"
                for service in open_services
            },
            ("banner", host["id"], groups): {
                token
                for service in open_services
                for token in tokenize("banner", service["info"])
            },
            ("page", host["address"], groups): page_tokens[host["address"]],
        }

    peer_counts, feature_counts = Counter(), Counter()
    features_by_member = {
        member: features
        for host in tables["hosts"]
        for member, features in extract_features(host).items()
    }
    for (source, _, groups), features in features_by_member.items():
        for group in (*groups, "estate"):
            peer_counts[source, group] += bool(features)
            feature_counts.update((feature, group) for feature in features)

    def compute_surprisal(source, feature, group):
        prior = feature_counts[feature, "estate"] / peer_counts[source, "estate"]
        return -math.log2(
            (feature_counts[feature, group] - 1 + 5 * prior)
            / (peer_counts[source, group] - 1 + 5)
        )

    expected = {}
    for host in tables["hosts"]:
        groups = [group for group in get_peer_groups(host) if group[1]]
        source_scores = [
            fmean(
                compute_surprisal(source, feature, group)
                for feature in features
                for group in groups
            )
            for (source, *_), features in extract_features(host).items()
            if features
        ]
        if source_scores:
            expected[host["id"]] = fmean(source_scores)
    scores = select_columns(
        records(analysis.unusual_host_scores(spark, folder)), ["host_id", "score"]
    )
    assert len(scores) == len(expected) and dict(scores) == pytest.approx(
        expected, abs=1e-5
    )
