"""Quality metrics and tolerance checks for ML and approximate results that have no exact expected output."""

from collections import Counter

import numpy as np

from tests import plain
from tests.support import records


def accuracy(predictions: list[dict]) -> float:
    test_rows = plain.group_by(predictions, "split")["test"]
    assert len(test_rows) >= 100
    return np.mean([row["predicted_os"] == row["os_name"] for row in test_rows])


def area_under_curve(scores: list[dict]) -> float:
    groups = plain.group_by(scores, "split", "label")
    positive, negative = (
        np.array([row["score"] for row in groups["test", label]])
        for label in (True, False)
    )
    assert min(len(positive), len(negative)) >= 15
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def check_clusters(clusters, tables: dict) -> None:
    profiles = {
        host["id"]: ports
        for host, ports in plain.open_ports(tables, "port")
        if host["os_name"] == "Unknown"
    }
    port_counts = Counter(port for ports in profiles.values() for port in ports)
    feature_ports = [
        port for port, count in port_counts.items() if count * 100 >= len(profiles)
    ]
    rows = [
        row
        | {"vector": tuple(port in profiles[row["host_id"]] for port in feature_ports)}
        for row in records(clusters)
    ]
    assert sorted(row["host_id"] for row in rows) == sorted(profiles)
    assert len(plain.group_by(rows, "vector")) == len(
        plain.group_by(rows, "vector", "cluster_id")
    )

    def sum_squared_errors(members):
        return np.array([row["vector"] for row in members]).var(axis=0).sum() * len(
            members
        )

    groups = plain.group_by(rows, "cluster_id")
    assert all(
        0 <= row["cluster_id"] < 12
        and row["cluster_size"] == len(groups[row["cluster_id"]])
        for row in rows
    )
    assert sum(map(sum_squared_errors, groups.values())) <= 0.7 * sum_squared_errors(
        rows
    )


def compute_match_score_gaps(matches, tables: dict) -> list[float]:
    """Return the gap between the best and reported Jaccard similarity per matchable host. Fail on invalid matches."""
    profiles = plain.open_ports(tables, "proto", "port")
    labelled_hosts = {
        host["id"]: (host["os_name"], ports)
        for host, ports in profiles
        if plain.is_labelled(host)
    }
    candidates = {ports for _, ports in labelled_hosts.values()}
    matches_by_host = plain.group_by(records(matches), "host_id")
    score_gaps = []
    for host, ports in profiles:
        if host["os_name"] != "Unknown" or len(ports) < 3:
            continue
        best_similarity = max(
            (
                len(ports & candidate) / len(ports | candidate)
                for candidate in candidates
            ),
            default=0,
        )
        if host["id"] in matches_by_host:
            (match,) = matches_by_host.pop(host["id"])
            os_name, matched_ports = labelled_hosts[match["match_id"]]
            assert match["match_os_name"] == os_name
            assert (
                match["similarity"]
                == len(ports & matched_ports) / len(ports | matched_ports)
                >= 0.6
            )
            score_gaps.append(best_similarity - match["similarity"])
        elif best_similarity >= 0.6:
            score_gaps.append(best_similarity)
    assert not matches_by_host
    return score_gaps


def check_near_best_matches(matches, tables: dict) -> None:
    score_gaps = compute_match_score_gaps(matches, tables)
    assert sum(gap <= 0.1 for gap in score_gaps) >= 0.97 * len(score_gaps)


def check_frequent_banners(estimates, services: list[dict]) -> None:
    exact_counts = Counter(
        row["info"]
        for row in services
        if row["state"] == "open" and row["info"] not in (None, "", " ")
    )
    total = exact_counts.total()
    estimated_counts = {row["info"]: row["services"] for row in records(estimates)}
    assert {
        banner for banner, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for banner, estimate in estimated_counts.items():
        assert (
            exact_counts[banner]
            >= 0.001 * total
            >= abs(estimate - exact_counts[banner])
        )
