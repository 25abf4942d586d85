"""Match each unclassified host to a labelled host with similar open ports.

The search runs on distinct profiles, restricted to ports that occur on both sides; other ports count
only towards a profile's size. Candidates come from MinHash LSH, with enough bands for 99% recall at the
similarity threshold, regardless of profile size. Each candidate pair is verified exactly in the task
that finds it, and only the best match per profile is kept.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, xxhash64

from scanlens.models.features import IS_UNCLASSIFIED, open_port_sets
from scanlens.operators.joins import find_hot_keys, join_aggregate, salted_join
from scanlens.schemas import IS_LABELLED
from scanlens.session import run_concurrently
from scanlens.storage import write_scratch_table

_HASHES_PER_BAND = 6
_MISS_RATE = 0.01
# Stop searching once a match is within this tolerance of the profile's maximum possible similarity.
_GOOD_ENOUGH = 0.05


def _with_shared_ports(host_profiles: DataFrame) -> DataFrame:
    """Restrict ``ports`` to the small set that occurs on both unclassified and labelled hosts."""
    exploded = host_profiles.withColumn("port", explode("ports")).drop("ports")
    port_flags = exploded.groupBy("port").agg(
        expr("min(is_sought) <> max(is_sought) AS on_both")
    )
    shared = join_aggregate(exploded, port_flags.filter("on_both"), ["port"])
    return shared.groupBy(*exploded.drop("port").columns).agg(
        expr("sort_array(collect_list(port)) AS ports")
    )


def _assign_lsh_buckets(
    profiles: DataFrame, ports_col: str, threshold: Fraction
) -> DataFrame:
    """Return one row per profile (keyed by ``id``) and band, with the ``bucket`` of that band's MinHash values."""
    collision_prob = float(threshold) ** _HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(_MISS_RATE) / math.log1p(-collision_prob))
        if threshold < 1
        else 1
    )
    # Repartition by id first so that a profile's exploded rows can be aggregated without a shuffle.
    partitioned = profiles.repartition(
        int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    min_hashes = (
        F.min(xxhash64("band", lit(hash_index), "port"))
        for hash_index in range(_HASHES_PER_BAND)
    )
    exploded = partitioned.selectExpr(
        "id",
        f"explode(sequence(1, {num_bands})) AS band",
        f"explode({ports_col}) AS port",
    )
    buckets = exploded.groupBy("id", "band").agg(xxhash64(*min_hashes).alias("bucket"))
    return buckets.join(partitioned, "id").drop("id", "band")


def _verified(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    return (
        pairs.withColumn(
            "shared", expr("explode(array(size(array_intersect(ports, other_ports))))")
        )
        .withColumn("combined", expr("size + other.size - shared"))
        .filter(f"shared * {threshold.denominator} >= combined * {threshold.numerator}")
        .selectExpr(
            "ports",
            "size",
            "shared / combined AS similarity",
            "other.match_id",
            "other.match_os_name",
        )
    )


def similar_labelled_hosts(
    hosts: DataFrame,
    services: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    min_ports: int = 3,
) -> DataFrame:
    """Return the best labelled match found by Jaccard ``similarity`` of open ports, if it reaches ``threshold``."""
    host_profiles = (
        open_port_sets(
            hosts.filter(f"{IS_LABELLED} OR {IS_UNCLASSIFIED}"),
            services,
            "xxhash64(proto, port)",
        )
        .selectExpr(
            "host_id",
            "os_name",
            "ports",
            "size(ports) AS size",
            f"{IS_UNCLASSIFIED} AS is_sought",
        )
        .filter(f"NOT is_sought OR size >= {min_ports:d}")
    )
    can_reach_threshold = (
        f"size(ports) * {threshold.denominator} >= size * {threshold.numerator}"
    )
    eligible_hosts = write_scratch_table(
        _with_shared_ports(host_profiles).filter(can_reach_threshold)
    )
    # Among labelled hosts with the same shared ports, the one with the fewest other ports always scores highest.
    smallest_host = expr(
        "min(struct(size, host_id AS match_id, os_name AS match_os_name)) AS other"
    )
    profile_id = F.min("host_id").alias("id")
    labelled_profiles = (
        eligible_hosts.filter("NOT is_sought")
        .groupBy(expr("ports AS other_ports"))
        .agg(smallest_host, profile_id)
    )
    query_profiles = (
        eligible_hosts.filter("is_sought").groupBy("ports", "size").agg(profile_id)
    )

    same_port_matches = _verified(
        query_profiles.join(labelled_profiles, expr("ports = other_ports")), threshold
    )
    early_matches = same_port_matches.filter(
        f"similarity >= size(ports) / size - {_GOOD_ENOUGH}"
    )
    unmatched_profiles = query_profiles.join(
        early_matches, ["ports", "size"], "left_anti"
    )
    query_buckets, labelled_buckets = run_concurrently(
        hosts.sparkSession,
        lambda: write_scratch_table(
            _assign_lsh_buckets(unmatched_profiles, "ports", threshold)
        ),
        lambda: write_scratch_table(
            _assign_lsh_buckets(labelled_profiles, "other_ports", threshold)
        ),
    )
    hot_buckets = find_hot_keys(labelled_buckets.groupBy("bucket").count())
    matches = _verified(
        salted_join(labelled_buckets, query_buckets, "bucket", hot_buckets), threshold
    ).unionByName(early_matches)
    most_similar = expr(
        "min(struct(-similarity AS lead, match_id, match_os_name)) AS best"
    )
    best_matches = matches.groupBy("ports", "size").agg(most_similar)
    return join_aggregate(
        eligible_hosts.filter("is_sought"), best_matches, ["ports", "size"]
    ).selectExpr(
        "host_id", "best.match_id", "best.match_os_name", "-best.lead AS similarity"
    )
