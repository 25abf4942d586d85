"""Memory-mapped lookup tables of any size, available to every task.

Executors write the tables as shard files. Tasks memory-map the shards, so all tasks on a machine share one copy and
load only the pages they access.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from scanlens.storage import write_scratch_files

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


def _pack_shard(
    arrange: BatchTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition as a single Arrow batch that supports zero-copy reads once memory-mapped."""
    if input_batches := list(batches):
        shard = arrange(pa.concat_batches(input_batches))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, shard.schema) as writer:
            writer.write_batch(shard)
        yield pa.record_batch({"shard": pa.array([sink.getvalue().to_pybytes()])})


def publish_shards(
    df: DataFrame, arrange: BatchTransform = lambda shard: shard
) -> list[str]:
    """Write one shard per partition to shared storage, distribute them to all executors, and return their names."""
    spark = df.sparkSession
    # The text writer copies the bytes unchanged, and Arrow ignores the trailing line feed.
    shards = df.mapInArrow(partial(_pack_shard, arrange), "shard binary").selectExpr(
        "string(shard)"
    )
    shard_dir = write_scratch_files(
        spark, shards.write.option("compression", "none").text
    )
    paths = [
        row.path
        for row in spark.read.format("binaryFile")
        .load(shard_dir)
        .select("path")
        .collect()
    ]
    for path in paths:
        spark.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


def memory_map_shards(names: list[str]) -> list[pa.RecordBatch]:
    return [
        pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_next_batch()
        for name in names
    ]
