"""Consecutive row numbering that avoids a single-partition window.

Rows are counted within their existing partitions. Only the length of each run, one per partition and
label, is collected to the driver and converted into an offset.
"""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from scanlens.functions.literals import constant_table
from scanlens.storage import materialize, write_scratch_table

# Maximum number of offsets to broadcast (about 10 MB).
_MAX_BROADCAST_RUNS = 100_000
_NUMBERS_PER_BLOCK = 4096


def _number_rows_by_run(
    rows: DataFrame,
    label: Column,
    output_column: str,
    restart: bool,
    save: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Number rows by label, then by physical order. Each label's rows must be contiguous within a partition."""
    # Materialize to pin each row's partition and ID; a task retry could otherwise change them after counting.
    materialized = save(
        rows.withColumns(
            {
                "_label": label,
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    runs = (
        materialized.groupBy("_label", "_partition")
        .agg(F.min("_place"), count("*"))
        .collect()
    )
    offset_records, running_counts = [], Counter()
    for run_label, partition_id, first_row_id, run_length in sorted(runs):
        counter_key = run_label if restart else None
        offset = running_counts[counter_key] + 1 - first_row_id
        offset_records.append(
            {"_label": run_label, "_partition": partition_id, "_shift": offset}
        )
        running_counts[counter_key] += run_length
    offsets = constant_table(
        rows.sparkSession,
        offset_records,
        "_label string, _partition int, _shift bigint",
    )
    join_strategy = (
        "broadcast" if len(offset_records) <= _MAX_BROADCAST_RUNS else "shuffle_hash"
    )
    joined = materialized.join(
        offsets.hint(join_strategy), ["_label", "_partition"], "left"
    )
    return joined.select(*rows.columns, expr("_place + _shift").alias(output_column))


def with_position(
    rows: DataFrame, order_by: list[Column | str], per: str | None = None
) -> DataFrame:
    """Add ``position``, the 1-based row number when sorted by ``order_by``.

    ``per`` names a low-cardinality string column, such as the request name; numbering restarts for each value.
    """
    if per is None:
        return _number_rows_by_run(
            rows.orderBy(*order_by), lit(""), "position", restart=False
        )
    return _number_rows_by_run(
        rows.orderBy(per, *order_by), col(per), "position", restart=True
    )


def with_position_in_files(records: DataFrame) -> DataFrame:
    """Add ``position`` to records read directly from files, ordered by file name, then by order within the file."""
    return _number_rows_by_run(
        records, col("_metadata.file_name"), "position", restart=False
    )


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` in the current physical row order, without a shuffle.

    The rows are written in a columnar format, so each downstream step reads only the columns it needs.
    """
    return _number_rows_by_run(
        rows, lit(""), "row_no", restart=False, save=write_scratch_table
    )


def renumber_within_groups(
    rows: DataFrame, group_column: str, number_column: str
) -> DataFrame:
    """Add ``position``, renumbering the distinct values of ``number_column`` consecutively within each group.

    Rows are ranked within blocks of numbers, so only a large group's block counts go to a single task.
    """
    bucketed = rows.withColumn(
        "_block", expr(f"{number_column} DIV {_NUMBERS_PER_BLOCK}")
    )
    block_key = [group_column, "_block"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("_block")
    ) - col("count")
    offsets = (
        bucketed.groupBy(*block_key)
        .count()
        .select(*block_key, preceding_count.alias("_earlier"))
    )
    position = col("_earlier") + row_number().over(
        Window.partitionBy(*block_key).orderBy(number_column)
    )
    return bucketed.join(offsets, block_key).select(
        *rows.columns, position.alias("position")
    )
