"""Track changes to ports and findings across repeated scans.

Observations can be heavily skewed towards one address, so no window partition holds a key's full
history. The first window pass compares adjacent rows within each day. The second moves only each day's
first and last rows to a shared partition to compare them across days; all other rows stay partitioned by day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

from scanlens.functions.text import null_if_empty
from scanlens.storage import materialize

_EPOCH_DAY_SQL = "floor(unix_seconds(observed_at) / 86400)"
_PORT_KEY = ["address", "proto", "port"]
_FINDING_KEY = [*_PORT_KEY, "plugin_id"]


def _merge_adjacent_periods(periods: DataFrame, window: WindowSpec) -> DataFrame:
    running_change_count = count_if(expr("NOT value <=> previous")).over(window)
    return (
        periods.withColumn("period", running_change_count)
        .groupBy(*_PORT_KEY, "day", "period", "value")
        .agg(
            F.min("observed_at").alias("observed_at"),
            max_by("valid_to", "observed_at").alias("valid_to"),
            min_by("previous", "observed_at").alias("previous"),
            F.sum("observations").alias("observations"),
        )
    )


def _build_validity_periods(scanned_ports: DataFrame, column: str) -> DataFrame:
    """Return one row per period in which a port's ``column`` was unchanged. Timestamp ties use the maximum value."""
    daily_window = Window.partitionBy(*_PORT_KEY, "day").orderBy("observed_at")
    previous = lag("value").over(daily_window)
    valid_to = lead("observed_at").over(daily_window)
    daily_periods = (
        scanned_ports.dropna(subset=["proto", "port", column])
        .groupBy(*_PORT_KEY, "observed_at")
        .agg(F.max(column).alias("value"))
        .withColumn("day", expr(_EPOCH_DAY_SQL))
        .withColumns(
            {"previous": previous, "valid_to": valid_to, "observations": lit(1)}
        )
        .transform(_merge_adjacent_periods, daily_window)
    )
    # Set day to null for each day's first and last periods so they share a partition and can merge across days.
    return (
        daily_periods.withColumn(
            "day", expr("IF(previous IS NULL OR valid_to IS NULL, NULL, day)")
        )
        .withColumns(
            {
                "previous": coalesce("previous", previous),
                "valid_to": coalesce("valid_to", valid_to),
            }
        )
        .transform(_merge_adjacent_periods, daily_window)
        .select(
            *_PORT_KEY, "value", "observed_at", "valid_to", "previous", "observations"
        )
        .withColumnsRenamed(
            {
                "value": column,
                "observed_at": "valid_from",
                "previous": f"previous_{column}",
            }
        )
    )


def port_state_history(scanned_ports: DataFrame) -> DataFrame:
    """Return one row per period in which a port's state was unchanged. Scans that omit the port are ignored."""
    return _build_validity_periods(scanned_ports, "state")


def banner_history(scanned_ports: DataFrame) -> DataFrame:
    """Return one row per period in which a port's banner was unchanged. Scans without a banner are ignored."""
    return _build_validity_periods(
        scanned_ports.withColumn("banner", null_if_empty("info")), "banner"
    )


def _visits(items: DataFrame) -> DataFrame:
    """Return each distinct ``address`` and ``observed_at``, with the address's next scan time as ``next_visit``."""
    daily_window = Window.partitionBy("address", "day").orderBy("observed_at")
    next_scan_time = lead("observed_at").over(daily_window)
    return (
        items.select("address", "observed_at")
        .distinct()
        .withColumn("day", expr(_EPOCH_DAY_SQL))
        .withColumns(
            {"next_visit": next_scan_time, "place": row_number().over(daily_window)}
        )
        .withColumn("day", expr("IF(place = 1 OR next_visit IS NULL, NULL, day)"))
        .select(
            "address",
            "observed_at",
            coalesce("next_visit", next_scan_time).alias("next_visit"),
        )
    )


def finding_lifecycle(items: DataFrame) -> DataFrame:
    """Return when each finding was first seen, last seen and finally fixed, and how often it was reopened.

    An observed finding is expected in the next scan of its address. One that is seen but not expected is
    new or reopened; one that is expected but not seen is fixed.
    """
    items = materialize(items.select(*_FINDING_KEY, "observed_at"))
    return (
        items.filter("plugin_id IS NOT NULL")
        .join(_visits(items), ["address", "observed_at"])
        .selectExpr(
            *_FINDING_KEY,
            "stack(2, observed_at, true, next_visit, false) AS (visit, seen)",
        )
        .groupBy(*_FINDING_KEY, "visit")
        .agg(expr("bool_or(seen) AS seen"), expr("bool_or(NOT seen) AS expected"))
        .groupBy(*_FINDING_KEY)
        .agg(
            F.min("visit").alias("first_seen"),
            expr("max(IF(seen, visit, NULL)) AS last_seen"),
            count_if("seen").alias("sightings"),
            expr("nullif(max(visit), max(IF(seen, visit, NULL))) AS fixed_at"),
            expr("count_if(seen AND NOT expected) - 1 AS reopened"),
        )
    )


def fix_times(lifecycles: DataFrame) -> DataFrame:
    """Count fixed, open and reopened findings per plugin, and compute the mean days to fix."""
    seconds_to_fix_sql = "unix_seconds(fixed_at) - unix_seconds(first_seen)"
    return lifecycles.groupBy("plugin_id").agg(
        count("fixed_at").alias("fixed"),
        expr("count_if(fixed_at IS NULL) AS still_open"),
        expr("count_if(reopened > 0) AS came_back"),
        expr(
            f"try_divide(sum({seconds_to_fix_sql}), count(fixed_at) * 86400) AS mean_days_to_fix"
        ),
        expr("min(first_seen) FILTER (WHERE fixed_at IS NULL) AS oldest_open_since"),
    )
