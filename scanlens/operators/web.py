"""Classify web captures and find endpoints that have no usable capture."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    count,
    expr,
    lit,
    posexplode,
    split,
    struct,
    transform,
    xxhash64,
)

from scanlens.functions.network import url_host, url_port
from scanlens.functions.text import ascii_lower
from scanlens.operators.coverage import web_endpoints
from scanlens.operators.joins import join_aggregate, union_all

# A 400 response from a root page means plain HTTP was sent to a TLS port, or vice versa.
_IS_PROTOCOL_MISMATCH = "capture_round <=> 1 AND response_code <=> 400"


def base_urls(captures: DataFrame) -> DataFrame:
    """Return root pages that responded with 404, used as base URLs for probing further paths."""
    return captures.filter(
        "capture_round = 1 AND response_code = 404 AND url IS NOT NULL"
    ).select("id", "url")


def _segment_hashes() -> Column:
    """Return a 128-bit hash of each ``url`` segment and its depth. A location is the XOR of its segment hashes."""

    def hash_segment(segment: Column, depth: Column) -> Column:
        return struct(
            *(xxhash64(lit(field), depth, segment).alias(field) for field in "ab")
        )

    return transform(split(ascii_lower("url"), "/"), hash_segment)


def _locations(captures: DataFrame) -> DataFrame:
    def xor_hashes(left: Column, right: Column) -> Column:
        return struct(
            *(left[field].bitwiseXOR(right[field]).alias(field) for field in "ab")
        )

    location = aggregate(
        _segment_hashes(), expr("struct(0L AS a, 0L AS b)"), xor_hashes
    )
    return captures.filter("url IS NOT NULL").select("id", location.alias("location"))


def _ancestor_locations(captures: DataFrame) -> DataFrame:
    """Return each capture's ``id`` with every ancestor ``location``, so URL prefix matching becomes an equi-join.

    Locations are computed as a running XOR, so the cost is linear in the URL length.
    """
    prefix_window = (
        Window.partitionBy("id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = captures.repartition("id").select(
        "id", posexplode(_segment_hashes()).alias("depth", "bits")
    )
    location = struct(
        *(bit_xor(f"bits.{field}").over(prefix_window).alias(field) for field in "ab")
    )
    return (
        segments.withColumn("location", location)
        .filter("depth > 0")
        .select("id", "location")
    )


def curate_captures(captures: DataFrame) -> DataFrame:
    """Label each capture with an ``outcome``: either ``kept`` or the reason to exclude it.

    ``protocol_mismatch``: a root page with status 400. ``child_404``: a 404 under a root page that also
    returned 404. ``superseded_404``: a 404 with a descendant URL that returned another status. URLs
    are compared literally, ignoring ASCII case.
    """
    not_found = captures.filter("response_code = 404")
    base_locations = _locations(base_urls(captures)).select("location").distinct()
    valid_responses = captures.filter(
        f"response_code <> 404 AND NOT ({_IS_PROTOCOL_MISMATCH})"
    )
    response_ancestors = (
        _ancestor_locations(valid_responses).select("location").distinct()
    )
    reasons = union_all(
        [
            join_aggregate(
                _ancestor_locations(not_found), base_locations, ["location"]
            ).selectExpr("id", "true AS is_child"),
            join_aggregate(
                _locations(not_found), response_ancestors, ["location"]
            ).selectExpr("id", "false AS is_child"),
        ]
    )
    primary_reasons = reasons.groupBy("id").agg(F.max("is_child").alias("is_child"))
    classified_404s = not_found.join(primary_reasons, "id", "left").selectExpr(
        *captures.columns,
        "CASE is_child WHEN true THEN 'child_404' WHEN false THEN 'superseded_404' ELSE 'kept' END AS outcome",
    )
    other_outcome = expr(f"IF({_IS_PROTOCOL_MISMATCH}, 'protocol_mismatch', 'kept')")
    return classified_404s.unionByName(
        captures.filter("NOT response_code <=> 404").withColumn(
            "outcome", other_outcome
        )
    )


def uncaptured_endpoints(
    hosts: DataFrame, services: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return open web endpoints without a usable capture, with the number of ``attempts`` made so far."""
    attempt_counts = captures.groupBy(
        url_host("url").alias("host"), url_port("url").alias("port")
    ).agg(
        count("*").alias("attempts"), expr("count_if(response_code <> 400) AS usable")
    )
    endpoints = (
        web_endpoints(hosts, services)
        .distinct()
        .withColumn("host", ascii_lower("address"))
    )
    return (
        endpoints.join(attempt_counts, ["host", "port"], "left")
        .filter("coalesce(usable, 0) = 0")
        .selectExpr("address", "port", "coalesce(attempts, 0) AS attempts")
    )
