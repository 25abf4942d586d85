"""Test that shuffle partition counts scale with input size. Size estimates are mocked to simulate large tables."""

import pytest
from pyspark.sql import DataFrameWriter

from scanlens import task_sizes
from scanlens.queries import all_queries
from scanlens.session import settings

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def partitions_of_writes(spark, folder, monkeypatch):
    """Yield a function that runs a query and maps each written table's columns to its shuffle partition count."""

    def run_query(query_name: str) -> dict[tuple[str, ...], int]:
        def write_spy(df) -> DataFrameWriter:
            partition_counts[tuple(df.columns)] = int(
                spark.conf.get(INITIAL_PARTITIONS_KEY, None) or default_partitions
            )
            return DataFrameWriter(df)

        partition_counts = {}
        default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        monkeypatch.setattr(
            task_sizes, "source_bytes", lambda _: task_sizes.TASK_BYTES // 2 + 1
        )
        monkeypatch.setattr(type(spark.range(0)), "write", property(write_spy))
        all_queries()[query_name](spark, folder)
        assert spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None
        return partition_counts

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield run_query


def test_overlapping_contexts_size_for_largest_input_and_restore_session_config(spark):
    small_context, large_context = (
        task_sizes.bounded_tasks(spark.range(num_rows))
        for num_rows in (1 << 24, 1 << 26)
    )
    for configured_size, expected_bytes in (("1g", 16 << 20), ("4KB", 4096)):
        with settings(
            spark, {ADVISORY_SIZE_KEY: configured_size}
        ), task_sizes.bounded_tasks(spark.range(1)):
            assert int(spark.conf.get(ADVISORY_SIZE_KEY)) == expected_bytes
    original_conf = spark.conf.getAll
    small_context.__enter__()
    assert spark.conf.get(INITIAL_PARTITIONS_KEY) == "32"
    with large_context:
        small_context.__exit__(None, None, None)
        assert spark.conf.get(INITIAL_PARTITIONS_KEY) == "128"
    assert spark.conf.getAll == original_conf


def test_assessment_import_and_report_partitions_scale_with_input_size(
    partitions_of_writes,
):
    partition_counts = partitions_of_writes("assessment_run")
    for column in ("stored_id", "worklist", "section"):
        assert (
            min(
                count
                for columns, count in partition_counts.items()
                if column in columns
            )
            >= 10
        )


def test_host_score_partitions_scale_with_input_size(partitions_of_writes):
    partition_counts = partitions_of_writes("unusual_host_scores")
    assert [
        count
        for columns, count in partition_counts.items()
        if {"trait", "score"} & set(columns)
    ] == [6, 6]


@pytest.mark.parametrize("table", ["hosts", "services", "vulns"])
def test_export_sort_partitions_scale_with_input_size(partitions_of_writes, table):
    assert list(partitions_of_writes(f"export_{table}_csv").values()) == [2]
