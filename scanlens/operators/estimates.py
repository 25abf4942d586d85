"""Approximate aggregations using fixed-size, mergeable sketches, where exact results would need a large shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from scanlens.functions.times import utc_date
from scanlens.inventory import Inventory
from scanlens.operators.summaries import findings_per_host
from scanlens.schemas import BANNER_PENDING, BANNER_UNANSWERED


def hosts_per_reference(inventory: Inventory, precision: int = 13) -> DataFrame:
    """Estimate the distinct hosts per reference name, by UTC month and overall (period ``all``).

    Uses HyperLogLog with ``2 ** precision`` registers; the default has a standard error of about 1.2%.
    Monthly sketches are built per reference id, then merged by name and period.
    """
    findings_with_month = inventory.vulns.select(
        expr("id AS vuln_id"),
        "host_id",
        trunc(utc_date("observed_at"), "month").alias("month"),
    )
    return (
        inventory.vulns_refs.join(findings_with_month, "vuln_id")
        .groupBy("ref_id", "month")
        .agg(hll_sketch_agg("host_id", precision).alias("sketch"))
        .join(
            inventory.refs.filter("name IS NOT NULL").selectExpr(
                "id AS ref_id", "name AS ref_name"
            ),
            "ref_id",
        )
        .withColumn(
            "period", expr("explode(array(left(CAST(month AS string), 7), 'all'))")
        )
        .filter("period IS NOT NULL")
        .groupBy("ref_name", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("hosts"))
    )


def findings_quantiles(
    hosts: DataFrame, vulns: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 of the findings per assessed host, by OS, with rank error ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        findings_per_host(vulns)
        .join(hosts.selectExpr("id AS host_id", "os_name"), "host_id")
        .groupBy("os_name")
        .agg(
            count("*").alias("hosts"),
            percentile_approx("findings", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
            F.max("findings").alias("max_findings"),
        )
        .selectExpr(
            "os_name",
            "hosts",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
            "max_findings",
        )
    )


def frequent_banners(services: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every banner with a relative frequency of at least ``min_support`` among open services with a banner.

    Each task keeps a frequent-items sketch, so the long tail of rare banners is never shuffled. No banner below half
    of ``min_support`` is returned, and the frequency error is at most a tenth of ``min_support``.
    """
    # The sketch's error is bounded by 3.5 * row count / number of tracked items.
    max_items_tracked = math.ceil(35 / min_support)
    banners = services.filter(
        f"state = 'open' AND info NOT IN ('{BANNER_PENDING}', '{BANNER_UNANSWERED}')"
    )
    # Merge sketches in two stages so that no single task merges every partition's sketch. The second stage
    # groups by a constant because Spark fails when combining sketches over empty input.
    return (
        banners.selectExpr("info", "spark_partition_id() DIV 256 AS neighbours")
        .groupBy("neighbours")
        .agg(
            expr(f"approx_top_k_accumulate(info, {max_items_tracked}) AS sketch"),
            count("*").alias("total"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))",
        )
        .filter(col("count") >= col("total") * 0.75 * min_support)
        .selectExpr("item AS info", "count AS services")
    )
