"""Entity resolution: find host rows that likely represent the same machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trim

from scanlens.functions.text import ascii_lower
from scanlens.operators.components import connected_components
from scanlens.operators.joins import find_hot_keys, salted_join
from scanlens.storage import write_scratch_table


def _with_duplicate_group_stats(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate ``key``, adding their group's minimum id (``first``) and size (``rows``)."""
    group_stats = df.groupBy(key).agg(
        F.min("id").alias("first"), count("*").alias("rows")
    )
    duplicate_groups = write_scratch_table(group_stats.filter("rows > 1"))
    return salted_join(
        df, duplicate_groups, key, find_hot_keys(duplicate_groups.select(key, "rows"))
    )


def asset_groups(hosts: DataFrame) -> DataFrame:
    """Group host rows that are transitively linked by a shared address, MAC or name.

    Values are trimmed and ASCII-lowercased before comparison. Empty values and the name ``localhost``
    are ignored. ``asset_id`` is the smallest host id in the group.
    """
    identifiers = (
        hosts.unpivot("id", ["address", "mac", "name"], "kind", "value")
        .withColumn("value", ascii_lower(trim("value")))
        .filter("value <> '' AND NOT (kind = 'name' AND value = 'localhost')")
        .selectExpr("id", "concat(kind, '=', value) AS identifier")
    )
    # Link each row to the lowest id with the same identifier. This star graph avoids generating all pairs.
    edges = (
        _with_duplicate_group_stats(identifiers, "identifier")
        .filter("id <> first")
        .selectExpr("first AS a", "id AS b")
    )
    members = write_scratch_table(
        connected_components(edges).withColumnRenamed("node", "id")
    )
    return (
        hosts.select("id")
        .join(_with_duplicate_group_stats(members, "component"), "id", "left")
        .selectExpr(
            "id AS host_id",
            "coalesce(first, id) AS asset_id",
            "coalesce(rows, 1) AS group_size",
        )
    )
