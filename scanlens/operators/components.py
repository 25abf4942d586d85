"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, xxhash64

from scanlens.operators.joins import find_hot_keys, salted_join
from scanlens.storage import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and a ``component`` label for every endpoint of the undirected edges (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-ranked
    node in its neighbourhood, with a new ranking on each pass. The graph shrinks by a constant fraction per
    pass, so even a long chain needs only O(log n) passes. The first pass ranks by id, which immediately
    collapses a star centred on its smallest node. Joins are salted to handle skew from high-degree nodes.
    The label is one of the component's nodes.
    """
    edges = write_scratch_table(edges)
    passes = []
    while not passes or not edges.isEmpty():
        rank = xxhash64("other", lit(len(passes))) if passes else col("other")
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        nodes = write_scratch_table(
            neighbours.groupBy("node").agg(
                min_by("other", rank).alias("component"), count("*").alias("links")
            )
        )
        assignments = nodes.drop("links")
        hot_keys = find_hot_keys(nodes.select("node", "links"))
        passes.append((assignments, hot_keys))
        for endpoint in ("a", "b"):
            edges = salted_join(
                edges,
                assignments.withColumnRenamed("node", endpoint),
                endpoint,
                hot_keys,
            )
            edges = edges.withColumnRenamed("component", f"new_{endpoint}")
        contracted = edges.filter("new_a <> new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = write_scratch_table(contracted.distinct())
    labels, _ = passes.pop()
    for assignments, hot_keys in reversed(passes):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = salted_join(
            assignments, final_labels, "component", hot_keys, "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels
