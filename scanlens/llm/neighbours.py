"""Compute a global ``lead`` without moving the whole table into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    collect_set,
    desc,
    explode,
    from_json,
    get,
    lead,
    lit,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from scanlens.operators.joins import unique_column_name
from scanlens.operators.partitioning import repartition_without_coalescing

_RANGES_PER_PARTITION = 16
_SAMPLES_PER_RANGE = 8


def _sample_range_bounds(keys: DataFrame, num_ranges: int) -> tuple[Column, int]:
    """Return a sorted array of upper ``key`` bounds for about ``num_ranges`` balanced ranges, and its length.

    The bounds are sampled by hash and affect only load balancing.
    """
    step = max(keys.count() // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sampled_keys = sort_array(
        collect_set(when(xxhash64("key") % step == 0, col("key")))
    )
    split_points = F.filter(
        sampled_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
    )
    upper_bounds = keys.agg(
        array_union(split_points, array(F.max("key"))).alias("tops")
    )
    bounds_json, length = upper_bounds.select(to_json("tops"), size("tops")).first()
    return from_json(lit(bounds_json), upper_bounds.schema["tops"].dataType), length


def _count_below(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of ``sorted_array`` that are less than ``value``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return aggregate(
        lit([1 << power for power in reversed(range(length.bit_length()))]),
        lit(0),
        advance,
    )


def with_next_row(df: DataFrame, key: Column, columns: dict[str, str]) -> DataFrame:
    """Add columns from the next row in descending ``key`` order, wrapping from the last row to the first.

    ``columns`` maps output names to source columns. ``key`` must be non-null (e.g. ``document_key``), and rows with
    equal keys are adjacent. A single row is its own successor, and empty input returns an empty result.

    Rows are shuffled once into key ranges. To handle boundaries, the highest row of each range is replicated into
    the range above, wrapping from the top range to the lowest.
    """
    sort_col, range_col, is_replica_col = (
        unique_column_name(df, prefix) for prefix in ("_order", "_home", "_guest")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    upper_bounds, num_ranges = _sample_range_bounds(
        df.select(key.alias("key")), num_partitions * _RANGES_PER_PARTITION
    )
    replica_flags = when(
        get(upper_bounds, col(range_col)) == col(sort_col), lit([False, True])
    ).otherwise(lit([False]))
    bucketed = (
        df.withColumn(sort_col, key)
        .withColumn(range_col, _count_below(col(sort_col), upper_bounds, num_ranges))
        .withColumn(is_replica_col, explode(replica_flags))
        .withColumn(
            range_col, (col(range_col) + col(is_replica_col).cast("int")) % num_ranges
        )
    )
    range_window = Window.partitionBy(range_col).orderBy(is_replica_col, desc(sort_col))
    paired = repartition_without_coalescing(bucketed, range_col).withColumns(
        {
            name: lead(source_col).over(range_window)
            for name, source_col in columns.items()
        }
    )
    return paired.filter(~col(is_replica_col)).drop(sort_col, range_col, is_replica_col)
