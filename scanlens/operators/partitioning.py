"""Repartitioning helpers for inputs too small to be scanned in parallel on all cores."""

from pyspark.sql import DataFrame

_SMALL_INPUT_BYTES_PER_CORE = 8 * 1024 * 1024
# Spark defaults to an estimate of exabytes when size statistics are unavailable.
_UNKNOWN_SIZE_THRESHOLD = 1 << 56


def _estimate_plan_bytes(plan) -> int | None:
    estimate = int(str(plan.stats().sizeInBytes()))
    return estimate if estimate < _UNKNOWN_SIZE_THRESHOLD else None


def estimated_bytes(rows: DataFrame) -> int | None:
    """Return Spark's size estimate for ``rows``: the file size for a stored table, ``None`` for a database source."""
    return _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan())


def source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the sources of ``rows``. Unlike the full plan's estimate, joins do not inflate it."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        _estimate_plan_bytes(sources.apply(index)) or 0
        for index in range(sources.size())
    )


def core_count_if_underutilized(rows: DataFrame) -> int | None:
    """Return the number of cores if scanning ``rows`` would leave many of them idle, otherwise ``None``."""
    if rows.isStreaming:
        return None
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(rows)
    return (
        cores
        if size is not None and size < cores * _SMALL_INPUT_BYTES_PER_CORE
        else None
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    cores = core_count_if_underutilized(rows)
    return rows.repartition(cores) if cores else rows


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, preventing AQE from coalescing small but compute-heavy ones."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
