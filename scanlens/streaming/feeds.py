"""Streaming sources: file streams over input folders, and replays of stored tables."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scanlens.operators.partitioning import core_count_if_underutilized
from scanlens.plans.workspace import Workspace
from scanlens.schemas import SCHEMAS
from scanlens.session import settings, run_concurrently
from scanlens.sources.estate import Estate
from scanlens.sources.files import load_incoming_files
from scanlens.storage import count_files, exists

# Spark's file source keeps each micro-batch's file names in driver memory.
_FILES_PER_BATCH = 10_000


def _read_stream(
    spark: SparkSession, files_per_batch: int, *source: str, **options
) -> DataFrame:
    # By default the file source skips files that are a week older than the newest one it has seen.
    options = {"maxFileAge": "36500d", "recursiveFileLookup": True, **options}
    return spark.readStream.load(*source, maxFilesPerTrigger=files_per_batch, **options)


def watch(estate: Estate, table: str, files_per_batch: int | None) -> DataFrame:
    """Return a streaming DataFrame over the Parquet or raw files that arrive in the folder of ``table``.

    Raw exports have the same form as ``Estate.dropped_files``, so each micro-batch can open them in parallel.
    """
    read_stream = partial(
        _read_stream, estate.spark, files_per_batch or _FILES_PER_BATCH
    )
    folder = estate.location(table)
    if folder is None:
        raise ValueError(f"No folder is given to watch for {table}.")
    if not estate.is_loose(table):
        return read_stream(folder, "parquet", SCHEMAS[table])
    files_df = load_incoming_files(read_stream, folder)
    return (
        files_df.drop("body")
        if table == "scan_files"
        else files_df.select("file_name", "body")
    )


def _count_data_files(spark: SparkSession, folder: str) -> int:
    num_files = count_files(spark, folder)
    return num_files - (num_files > 1 and exists(spark, f"{folder}/_SUCCESS"))


def replay(workspace: Workspace, table: str, batches: int = 3) -> DataFrame:
    """Stream a stored Parquet table in about ``batches`` micro-batches, to backfill a streaming job.

    A micro-batch consists of whole files, so a table with too few files is repartitioned once into the workspace.
    """
    df = workspace.estate.table(table)
    folder = workspace.estate.location(table)
    if _count_data_files(workspace.spark, folder) < max(batches, 2):
        snapshot = workspace.latest(f"replay/{table}")
        if table not in snapshot:
            num_files = batches * math.ceil(max(df.rdd.getNumPartitions(), 1) / batches)
            snapshot = snapshot.publish({table: df.repartition(num_files)})
        folder = snapshot.folder(table)
    files_per_batch = max(_count_data_files(workspace.spark, folder) // batches, 1)
    return _read_stream(
        workspace.spark, files_per_batch, folder, "parquet", SCHEMAS[table]
    )


def backfill(
    workspace: Workspace, job: Callable[..., StreamingQuery], *tables: str
) -> None:
    """Replay stored tables through a streaming job and block until it has processed them."""
    spark = workspace.spark
    partitions_key = "spark.sql.shuffle.partitions"
    streams = run_concurrently(
        spark, *(partial(replay, workspace, table) for table in tables)
    )
    # A streaming query keeps the config it started with, and its state partitions are never coalesced,
    # so cap shuffle partitions at the core count for small tables.
    core_counts = [
        core_count_if_underutilized(workspace.estate.table(table)) for table in tables
    ]
    overrides = (
        {partitions_key: str(min(*core_counts, int(spark.conf.get(partitions_key))))}
        if all(core_counts)
        else {}
    )
    with settings(spark, overrides):
        query = job(workspace, *streams)
    query.awaitTermination()
