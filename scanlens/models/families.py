"""Cluster unclassified hosts into device families by their open ports."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, lit

from scanlens.models.features import IS_UNCLASSIFIED, open_port_sets
from scanlens.operators.joins import join_aggregate
from scanlens.storage import materialize

_PROFILES_PER_TASK = 100_000


def _get_common_ports(host_ports: DataFrame, min_percent: int) -> list[str]:
    """Collect the ports open on at least ``min_percent`` of hosts. The port range bounds the result size."""
    host_count = host_ports.selectExpr("count(*)").scalar()
    counts = host_ports.selectExpr("explode(ports) AS port").groupBy("port").count()
    return sorted(
        row.port
        for row in counts.filter(
            col("count") * 100 >= host_count * min_percent
        ).collect()
    )


def cluster_unclassified_hosts(
    hosts: DataFrame,
    services: DataFrame,
    num_clusters: int = 12,
    min_percent: int = 1,
    seed: int = 1,
) -> DataFrame:
    """Return ``cluster_id`` and ``cluster_size`` for each unclassified host with an open service.

    K-means runs on the distinct profiles of common ports, weighted by host count.
    """
    host_ports = materialize(
        open_port_sets(
            hosts.filter(IS_UNCLASSIFIED), services, "CAST(port AS string)"
        ).select("host_id", "ports")
    )
    common_ports = _get_common_ports(host_ports, min_percent)
    host_ports = host_ports.withColumn(
        "ports", array_intersect("ports", lit(common_ports).cast("array<string>"))
    )
    profiles = materialize(host_ports.groupBy("ports").count())
    num_profiles = profiles.count()
    if num_profiles > 1:
        # K-means initialization depends on partitioning and row order, so make both deterministic.
        num_partitions = 1 + num_profiles // _PROFILES_PER_TASK
        sorted_profiles = profiles.repartition(
            num_partitions, "ports"
        ).sortWithinPartitions("ports")
        vectors = CountVectorizerModel.from_vocabulary(
            common_ports, "ports", "features"
        ).transform(sorted_profiles)
        model = KMeans(
            k=num_clusters, weightCol="count", predictionCol="cluster_id", seed=seed
        ).fit(vectors)
        assignments = model.transform(vectors).select("ports", "count", "cluster_id")
    else:
        assignments = profiles.withColumn("cluster_id", lit(0))
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.sum("count").alias("cluster_size")
    )
    profile_clusters = join_aggregate(assignments, cluster_sizes, ["cluster_id"])
    return join_aggregate(host_ports, profile_clusters, ["ports"]).select(
        "host_id", "cluster_id", "cluster_size"
    )
