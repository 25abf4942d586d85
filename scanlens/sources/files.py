"""List and read raw files under a directory, identified by their relative paths.

A file collection is either such a directory or a Parquet table with one row per file. Directories are listed
breadth-first and read on the executors, so the driver never holds the file listing.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
    xxhash64,
)

from scanlens import storage
from scanlens.functions.literals import constant_table
from scanlens.operators.joins import union_all
from scanlens.operators.partitioning import repartition_without_coalescing
from scanlens.task_files import resolve_filesystem, modified_millis

# Rewriting a file changes its modification time or size.
FILE_VERSION_COLUMNS = ["file_name", "modified_at", "size"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By convention, these paths are in-progress writes or a tool's internal files.
HIDDEN_FILE_PATTERN = r"(^|/)\.|\._COPYING_\z"
_CHECKSUM_FILE_PATTERN = r"(^|/)\.[^/]*\.crc\z"

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _list_entries(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_filesystem(root)
    for prefix in (
        prefix for batch in batches for prefix in batch["prefix"].to_pylist()
    ):
        entries = file_system.get_file_info(
            fs.FileSelector(f"{base_path}/{prefix}", allow_not_found=True)
        )
        files_and_dirs = (
            entry
            for entry in entries
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        )
        for chunk in batched(files_and_dirs, _ENTRIES_PER_BATCH):
            yield pa.record_batch(
                {
                    "file_name": [prefix + entry.base_name for entry in chunk],
                    "millis": pa.array(map(modified_millis, chunk), pa.int64()),
                    "size": pa.array([entry.size for entry in chunk], pa.int64()),
                }
            )


def list_folder(
    spark: SparkSession, folder: str, skipped: DataFrame | None = None
) -> DataFrame:
    """Snapshot the ``file_name``, ``modified_at``, ``size`` and ``hidden`` flag of every file under ``folder``.

    Subdirectories in the ``folder`` column of ``skipped`` are not traversed. A missing directory yields no rows.
    """
    list_entries = partial(_list_entries, storage.qualify_path(spark, folder))
    prefixes = constant_table(spark, [{"prefix": ""}], "prefix string")
    listings = []
    while True:
        entries = prefixes.mapInArrow(
            list_entries, "file_name string, millis bigint, size bigint"
        )
        listings.append(storage.write_scratch_table(entries))
        subfolders = (
            listings[-1].filter("size IS NULL").selectExpr("file_name AS folder")
        )
        if skipped is not None:
            subfolders = subfolders.join(skipped, "folder", "left_anti")
        if subfolders.isEmpty():
            break
        prefixes = repartition_without_coalescing(
            subfolders.selectExpr("folder || '/' AS prefix"), "prefix"
        )
    name = col("file_name")
    files = union_all(listings).filter(
        isnotnull("size") & ~name.rlike(_CHECKSUM_FILE_PATTERN)
    )
    return files.select(
        name, timestamp_millis("millis"), "size", name.rlike(HIDDEN_FILE_PATTERN)
    ).toDF(*FILE_VERSION_COLUMNS, "hidden")


def _read_bodies(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_filesystem(root)
    bodies, buffered_bytes = {}, 0
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        with suppress(FileNotFoundError), file_system.open_input_stream(
            f"{base_path}/{name}", compression=None
        ) as file:
            bodies[name] = file.read()
            buffered_bytes += len(name) + len(bodies[name])
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(
                {"file_name": list(bodies), "content": list(bodies.values())}
            )
            bodies, buffered_bytes = {}, 0
    if bodies:
        yield pa.record_batch(
            {"file_name": list(bodies), "content": list(bodies.values())}
        )


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Return the ``file_name`` and full UTF-8 ``body`` of each listed file, skipping hidden and deleted files."""
    read_bodies = partial(
        _read_bodies, storage.qualify_path(listing.sparkSession, folder)
    )
    file_names = repartition_without_coalescing(
        listing.filter("NOT hidden").select("file_name"), "file_name"
    )
    contents = file_names.mapInArrow(read_bodies, "file_name string, content binary")
    return contents.selectExpr("file_name", "make_valid_utf8(string(content)) AS body")


def load_incoming_files(load: Callable[..., DataFrame], folder: str) -> DataFrame:
    """Load the listing columns and ``body`` of the files Spark's file stream source discovers under ``folder``.

    The source skips empty files and names that start with ``_`` or a dot. A file is opened only if the query
    uses its body.
    """
    files = load(folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True)
    root_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{storage.depth(files.sparkSession, folder)}}}/"
    encoded_name = regexp_replace("_metadata.file_path", root_pattern, "")
    name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    body = make_valid_utf8(col("content").cast("string"))
    return files.select(name, "modificationTime", "length", lit(False), body).toDF(
        *FILE_VERSION_COLUMNS, "hidden", "body"
    )


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``FILE_VERSION_COLUMNS`` of a stored table's data files."""
    files = spark.read.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return files.drop("content").toDF(*FILE_VERSION_COLUMNS)


def listing_fingerprint() -> Column:
    """Aggregate a listing into a fingerprint that changes whenever a file is added, removed or rewritten."""
    return concat_ws("-", count("*"), F.hex(bit_xor(xxhash64(*FILE_VERSION_COLUMNS))))


def as_rule_files(files: DataFrame) -> DataFrame:
    """Convert raw files to the rule file schema, deriving ``kind`` from the file name prefix."""
    kind = regexp_extract("file_name", "(?:^|/)(banner|page)[^/]*$", 1).alias("kind")
    return files.select("file_name", kind, "body")
