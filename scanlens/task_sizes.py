"""Bound partition sizes so that per-task memory does not grow with the input size."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scanlens.operators.partitioning import source_bytes

# Spark measures these in compressed bytes. Scan results are 10-20x larger in task memory.
_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK_BYTES = 16 << 20
_SHUFFLED_PER_STORED_BYTE = 4
_MAX_PARTITIONS = 200_000

_lock = threading.Lock()
# Maps each session to its original config and the input sizes of its active ``bounded_tasks`` contexts.
_active_sessions: dict[SparkSession, tuple[dict[str, str | None], list[int]]] = {}


def _parse_bytes(size: str) -> int:
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) << 10 * (1 + "kmgtp".index(size[-1]))
    )


def _apply_size_config(
    spark: SparkSession, own: dict[str, str | None], sizes: list[int]
) -> None:
    config = dict(own)
    if sizes:
        default_partitions = int(
            own[_PARTITIONS] or spark.conf.get("spark.sql.shuffle.partitions")
        )
        required_partitions = min(
            max(sizes) * _SHUFFLED_PER_STORED_BYTE // TASK_BYTES, _MAX_PARTITIONS
        )
        config |= (
            {_PARTITIONS: str(required_partitions)}
            if required_partitions > default_partitions
            else {}
        )
        config |= {
            key: str(min(_parse_bytes(spark.conf.get(key)), TASK_BYTES))
            for key in _SIZE_SETTINGS
        }
    for key, value in config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily limit tasks on ``tables`` to about ``TASK_BYTES``, keeping any lower session limits.

    Unlike a fixed ``repartition``, this still lets AQE coalesce small partitions and split skewed ones. Contexts
    may overlap, including across threads; the original session config is restored when the last one exits.
    """
    spark = tables[0].sparkSession
    input_bytes = sum(map(source_bytes, tables))
    with _lock:
        current_config = {
            key: spark.conf.get(key, None) for key in (*_SIZE_SETTINGS, _PARTITIONS)
        }
        original_config, active_sizes = _active_sessions.setdefault(
            spark, (current_config, [])
        )
        active_sizes.append(input_bytes)
        _apply_size_config(spark, original_config, active_sizes)
    try:
        yield
    finally:
        with _lock:
            active_sizes.remove(input_bytes)
            _apply_size_config(spark, original_config, active_sizes)
            if not active_sizes:
                del _active_sessions[spark]
