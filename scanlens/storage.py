"""Utilities for shared cluster storage: scratch directories, reliable checkpoints and small control files."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

_tables_in_scope: ContextVar[list] = ContextVar("tables_in_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="scanlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/scanlens/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet with Zstandard, which compresses repetitive scan text much better than Spark's default codec."""
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")


def write_scratch_files(spark: SparkSession, write: Callable[[str], None]) -> str:
    """Call ``write`` with a new scratch directory path and return that path.

    The directory is deleted when the enclosing ``scratch_scope`` exits, or otherwise when the application does.
    """
    scratch_dir = new_scratch_path(spark, "table")
    write(scratch_dir)
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(hadoop_path)
    _tables_in_scope.get([]).append((file_system, hadoop_path))
    return scratch_dir


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which allows column pruning and gives Spark accurate size statistics.

    A checkpoint from ``materialize`` inherits its plan's size estimate. Iterative joins would multiply that
    estimate on every iteration until query planning stalls.
    """
    scratch_dir = write_scratch_files(rows.sparkSession, partial(write_parquet, rows))
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables written in the block on exit, so they do not accumulate in a long-running stream."""
    token = _tables_in_scope.set(scratch_tables := [])
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for file_system, hadoop_path in scratch_tables:
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of ``compute`` to a scratch table and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(write_scratch_table, compute())


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _matches(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths that match the glob ``pattern``."""
    return [status.getPath().getName() for status in _matches(spark, pattern)]


def find_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last path, in sorted order, that matches the glob ``pattern``, or ``None``."""
    matches = _matches(spark, pattern)
    return matches[-1].getPath().getName() if matches else None


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of ``path`` relative to the root of its file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def count_files(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def set_modification_time(spark: SparkSession, path: str, modified_millis: int) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.setTimes(hadoop_path, modified_millis, -1)


def read_control_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_control_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file. Raises ``FileExistsError`` rather than overwriting an existing one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)
