"""Model tests on a synthetic inventory of six device families with noisy ports and some incorrect labels."""

import random

import pytest

from scanlens.models import families, outliers, similarity
from scanlens.plans import training
from scanlens.session import settings
from tests.quality import (
    accuracy,
    area_under_curve,
    check_clusters,
    check_near_best_matches,
)
from tests.support import MANY_PARTITIONS_CONF, assert_rows_equal, records

PORTS_BY_OS_FAMILY = {
    f"System {number}": range(number * 10 + 1, number * 10 + 6) for number in range(6)
}


@pytest.fixture(scope="module")
def fleet() -> dict[str, list[dict]]:
    rng = random.Random(5)
    tables = {
        "hosts": [],
        "services": [],
        "vulns": [],
        "vulns_refs": [],
        "refs": [{"id": 1, "name": "NSS-77823"}],
    }
    for host_id in range(900):
        family = rng.choice(list(PORTS_BY_OS_FAMILY))
        release = rng.choice([1, 2, 3])
        label = rng.choice(
            [family] * 20
            + ["Unknown"] * 6
            + [None, "", rng.choice(list(PORTS_BY_OS_FAMILY))]
        )
        tables["hosts"].append(
            {
                "id": host_id,
                "address": f"10.0.{family[-1]}.{host_id % 250}",
                "os_name": label,
            }
        )
        for port in [
            *rng.sample(PORTS_BY_OS_FAMILY[family], 4),
            rng.randrange(1000, 3000),
        ]:
            banner = rng.choice(
                [f"Product{port} {release}.{rng.randrange(9)}"] * 3 + ["", None]
            )
            tables["services"].append(
                {
                    "host_id": host_id,
                    "port": port,
                    "proto": "tcp",
                    "state": "open",
                    "info": banner,
                }
            )
        if rng.random() < 0.8:
            tables["vulns"].append({"id": host_id, "host_id": host_id})
            if rng.random() < (0.8 if release == 1 else 0.05):
                tables["vulns_refs"].append({"vuln_id": host_id, "ref_id": 1})
    return tables


def test_os_model_accuracy_on_held_out_hosts(workspace_of, fleet):
    result = training.train_os_model(workspace_of(**fleet))
    predictions = records(result.table("predictions"))
    assert "model" in result and len(predictions) == len(fleet["hosts"])
    assert all(
        row["predicted_os"] in PORTS_BY_OS_FAMILY and 0 <= row["confidence"] <= 1
        for row in predictions
    )
    assert result.notes["test_accuracy"] == pytest.approx(accuracy(predictions))
    assert accuracy(predictions) >= 0.9


def test_os_model_supports_hundreds_of_classes(workspace_of):
    hosts = [
        {"id": n, "address": "a", "os_name": f"System {min(n // 5, 400)}"}
        for n in range(2500)
    ]
    services = [
        {
            "host_id": host["id"],
            "port": 22,
            "proto": "tcp",
            "state": "open",
            "info": f"Shell for {host['os_name']}",
        }
        for host in hosts
    ]
    assert (
        training.train_os_model(workspace_of(hosts=hosts, services=services)).notes[
            "test_accuracy"
        ]
        >= 0.99
    )


def test_exposure_model_auc_on_held_out_hosts(workspace_of, fleet):
    result = training.train_exposure_model(workspace_of(**fleet))
    scores = records(result.table("predictions"))
    assert "model" in result and all(
        (row["label"] is None) == (row["split"] == "unassessed") for row in scores
    )
    assert result.notes["test_area_under_curve"] == pytest.approx(
        area_under_curve(scores)
    )
    assert area_under_curve(scores) >= 0.8


@pytest.mark.parametrize(("host_id", "predicted"), [(1, "Linux"), (5, None)])
def test_models_handle_single_host_or_empty_training_set(
    workspace_of, host_id, predicted
):
    workspace = workspace_of(
        hosts=[{"id": host_id, "address": "a", "os_name": "Linux"}],
        services=[
            {"id": 1, "host_id": host_id, "port": 22, "proto": "tcp", "state": "open"}
        ],
        vulns=[{"id": 1, "host_id": host_id}],
    )
    assert (
        training.train_os_model(workspace).table("predictions").first().predicted_os
        == predicted
    )
    assert (
        0
        <= training.train_exposure_model(workspace).table("predictions").first().score
        <= 1
    )


def test_clusters_are_compact_and_independent_of_partitioning(spark, frame, fleet):
    hosts = frame("hosts", fleet["hosts"])
    clusters = families.cluster_unclassified_hosts(
        hosts, frame("services", fleet["services"])
    ).toArrow()
    check_clusters(clusters, fleet)
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_rows_equal(
            families.cluster_unclassified_hosts(
                hosts, frame("services", fleet["services"][::-1])
            ),
            clusters,
        )


def make_random_profile_tables(sample_ports) -> dict[str, list[dict]]:
    rng = random.Random(2)
    hosts = [
        {"id": n, "os_name": "Unknown" if n % 2 else f"System {n}"} for n in range(400)
    ]
    services = [
        {"host_id": n, "port": port, "proto": "tcp", "state": "open"}
        for n in range(400)
        for port in sample_ports(rng)
    ]
    return {"hosts": hosts, "services": services}


@pytest.mark.parametrize(
    "ports_of",
    [
        lambda rng: rng.sample(range(15), rng.randint(2, 10)),
        lambda rng: rng.sample(
            range((size := rng.randrange(2, 30)) + size // 2 + 1), size
        ),
        lambda rng: rng.sample(range(20), rng.randint(14, 20))
        + rng.sample(range(49152, 65536), rng.randint(0, 6)),
    ],
    ids=["short", "dense", "one family with ephemeral ports"],
)
def test_similarity_search_is_near_optimal_for_any_profile_length(frame, ports_of):
    tables = make_random_profile_tables(ports_of)
    matches = similarity.similar_labelled_hosts(
        *(frame(name, rows) for name, rows in tables.items())
    ).toArrow()
    assert matches.num_rows > 100
    check_near_best_matches(matches, tables)


def test_similarity_search_finds_matches_just_above_threshold_among_many_long_profiles(
    frame,
):
    rng = random.Random(3)
    hosts = [
        {"id": n, "os_name": "Unknown" if n < 300 else "Linux"} for n in range(6000)
    ]
    ports = [
        (n, port)
        for n in range(6000)
        for port in rng.sample(range(60), rng.randint(28, 34))
    ]
    tables = {
        "hosts": hosts,
        "services": [
            {"host_id": n, "port": port, "proto": "tcp", "state": "open"}
            for n, port in ports
        ],
    }
    check_near_best_matches(
        similarity.similar_labelled_hosts(*(frame(*table) for table in tables.items())),
        tables,
    )


def test_detects_anomalies_after_first_token_of_banner_or_page(frame):
    hosts = [
        {"id": n, "address": f"10.0.0.{n}", "os_name": "Printer"} for n in range(20)
    ]
    banners = ["220 FTP backdoor", *["220 FTP ready"] * 19]
    bodies = [*["<p>Toner level</p>"] * 19, "<p>Toner shell</p>"]
    services = [
        {"host_id": n, "port": 21, "proto": "tcp", "state": "open", "info": info}
        for n, info in enumerate(banners)
    ]
    pages = [
        {"file_name": f"10.0.0.{n}.txt", "body": body} for n, body in enumerate(bodies)
    ]
    scores = outliers.score_host_anomalies(
        frame("hosts", hosts), frame("services", services), frame("page_sources", pages)
    )
    top_two = sorted(records(scores), key=lambda row: -row["score"])[:2]
    assert {(row["host_id"], row["oddest_trait"]) for row in top_two} == {
        (0, "banner backdoor"),
        (19, "page shell"),
    }


def test_rogue_and_mislabelled_hosts_have_highest_anomaly_scores(frame):
    normal = [
        {
            "id": n,
            "address": f"10.0.{n % 2}.{n}",
            "os_name": ("Printer", "Linux")[n % 2],
        }
        for n in range(40)
    ]
    anomalous = [
        {"id": 50, "address": "10.0.0.50", "os_name": "Unknown"},
        {"id": 52, "address": "10.0.0.52", "os_name": "Linux"},
    ]
    ports = {host["id"]: (9100, 22)[host["id"] % 2] for host in normal + anomalous} | {
        50: 4444
    }
    services = [
        {"host_id": id_, "port": port, "proto": "tcp", "state": "open"}
        for id_, port in ports.items()
    ]
    pages = [
        {"file_name": f"http.10.0.0.{n}.80.txt", "body": "<TITLE> Toner level"}
        for n in (0, 2, 4, 52)
    ]
    scores = outliers.score_host_anomalies(
        frame("hosts", normal + anomalous),
        frame("services", services),
        frame("page_sources", pages),
    )
    rogue, mislabelled, *inliers = sorted(
        records(scores), key=lambda row: -row["score"]
    )
    assert (rogue["host_id"], rogue["oddest_trait"], rogue["label_score"]) == (
        50,
        "port 4444/tcp",
        None,
    )
    assert (
        mislabelled["host_id"] == 52
        and mislabelled["label_score"] > mislabelled["subnet_score"]
    )
    assert len(inliers) == 40 and all(
        0 <= row["score"] < mislabelled["score"] / 2 for row in inliers
    )
