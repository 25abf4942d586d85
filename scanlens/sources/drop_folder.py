"""Read raw scan export files of any size in parallel, split into the parts described in ``xml_records``.

Only the listed files are opened, one byte range per task. Files are split after host record end tags, with a few
dozen records per part. If a part ends inside a comment or CDATA section, the end tag was literal text, so the part
is merged with the next one.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lag,
    lead,
    least,
    lit,
    make_valid_utf8,
    octet_length,
)

from scanlens.operators.partitioning import repartition_without_coalescing
from scanlens.sources.exports import format_name, per_format
from scanlens.sources.nmap import NMAP
from scanlens.sources.xml_records import (
    FILE_KEY,
    as_parts,
    count_records,
    ends_in_comment_or_cdata,
)
from scanlens.storage import qualify_path, write_scratch_table
from scanlens.task_files import resolve_filesystem

PIECES_PER_PART = 64
RANGE_BYTES = 16 << 20

_SEARCH_BYTES = 64 << 10
# Compressed files are not valid exports and have no tags to split on, so they are skipped.
_COMPRESSED = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


def _find_split_offset(file: pa.NativeFile, tag: bytes, start: int, limit: int) -> int:
    """Return the first offset at or after ``start`` that begins the file or follows ``tag``, capped at ``limit``."""
    if start == 0:
        return 0
    for block_start in range(max(start - len(tag), 0), limit, _SEARCH_BYTES):
        if (
            tag_index := file.read_at(_SEARCH_BYTES + len(tag), block_start).find(tag)
        ) >= 0:
            return min(block_start + tag_index + len(tag), limit)
    return limit


def _read_ranges(
    root: str, pieces: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the parts that start within each byte range, with their file offset as ``place``."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        columns = (
            batch[name].to_pylist()
            for name in ("file_name", "size", "tag", "start", "stop")
        )
        for row, (name, size, tag, start, stop) in enumerate(zip(*columns)):
            content = b""
            with suppress(FileNotFoundError), filesystem.open_input_file(
                f"{base_path}/{name}"
            ) as file:
                if (split_start := _find_split_offset(file, tag, start, stop)) < stop:
                    content = file.read_at(
                        _find_split_offset(file, tag, stop, size) - split_start,
                        split_start,
                    )
            if content:
                tag_ends = [
                    match.end() for match in re.finditer(re.escape(tag), content)
                ]
                offsets = sorted({0, *tag_ends[pieces - 1 :: pieces], len(content)})
                parts = {
                    "place": [split_start + offset for offset in offsets[:-1]],
                    "content": [
                        content[part_start:part_end]
                        for part_start, part_end in pairwise(offsets)
                    ],
                }
                yield pa.record_batch(
                    {
                        key: batch[key].take([row] * (len(offsets) - 1))
                        for key in FILE_KEY
                    }
                    | parts
                )


def _materialize_part_stats(parts: DataFrame) -> DataFrame:
    stats = {
        "open": format_name().isNotNull() & ends_in_comment_or_cdata(),
        "records": per_format(count_records),
        "bytes": octet_length(make_valid_utf8("body")),
    }
    return write_scratch_table(
        parts.select(*FILE_KEY, "place", "body").withColumns(stats)
    )


def _cut(listing: DataFrame, folder: str) -> DataFrame:
    tag = coalesce(per_format(lambda export: export.end_tag), lit(NMAP.end_tag)).cast(
        "binary"
    )
    ranges = (
        listing.filter(
            expr("size > 0 AND NOT hidden") & ~col("file_name").rlike(_COMPRESSED)
        )
        .select(
            *FILE_KEY,
            "size",
            tag.alias("tag"),
            expr(f"explode(sequence(0, size - 1, {RANGE_BYTES})) AS start"),
        )
        .withColumn("stop", least(col("start") + RANGE_BYTES, "size"))
    )
    read_ranges = partial(
        _read_ranges, qualify_path(listing.sparkSession, folder), PIECES_PER_PART
    )
    schema = "file_name string, modified_at timestamp, place bigint, content binary"
    parts = repartition_without_coalescing(ranges, "file_name", "start").mapInArrow(
        read_ranges, schema
    )
    return _materialize_part_stats(
        parts.withColumn("body", col("content").cast("string"))
    )


def _with_part_offsets(parts: DataFrame) -> DataFrame:
    window = Window.partitionBy(*FILE_KEY).orderBy("place")
    lookback = 1

    def sum_preceding(column: str) -> Column:
        return coalesce(F.sum(column).over(window) - col(column), lit(0))

    while (
        not parts.select(lag("open").over(window).alias("continues"))
        .filter("continues")
        .isEmpty()
    ):
        # Double the lookback on each pass so that a comment spanning thousands of records needs few passes.
        is_run_start = ~coalesce(
            F.max("open").over(window.rowsBetween(-lookback, -1)), lit(False)
        )
        runs = parts.select(
            *FILE_KEY,
            "place",
            F.sum(is_run_start.cast("int")).over(window).alias("run"),
        )
        body = concat_ws("", expr("sort_array(collect_list(struct(place, body))).body"))
        grouped = parts.join(runs, [*FILE_KEY, "place"]).groupBy(*FILE_KEY, "run")
        parts = _materialize_part_stats(
            grouped.agg(F.min("place").alias("place"), body.alias("body"))
        )
        lookback = 2 * lookback
    offsets = parts.select(
        *FILE_KEY,
        "place",
        sum_preceding("bytes").alias("offset"),
        sum_preceding("records").cast("int").alias("records_before"),
        lead("place").over(window).isNull().alias("is_last"),
    )
    return parts.join(offsets, [*FILE_KEY, "place"]).select(
        *FILE_KEY, "body", "offset", "records_before", "is_last"
    )


def read_parts(listing: DataFrame, folder: str) -> DataFrame:
    """Read the files in a ``listing`` of ``folder`` as parts. An unreadable file yields one part with a null body."""
    parts = _cut(listing, folder)
    unread_files = listing.join(parts, FILE_KEY, "left_anti").selectExpr(
        *FILE_KEY, "IF(size = 0, '', NULL) AS body"
    )
    return _with_part_offsets(parts).unionByName(as_parts(unread_files))
