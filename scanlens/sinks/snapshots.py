"""Publish multiple outputs atomically as versioned snapshots.

A job writes to a new directory under ``data/`` and then creates a small versioned manifest under
``commits/``. Nothing is overwritten or deleted, so an interrupted job only leaves an orphaned directory
that no manifest references. Unchanged tables are carried over by reference rather than copied, as
are the unchanged buckets of a table that is bucketed by address.
"""

import json
import uuid
from dataclasses import dataclass, field
from functools import partial
from itertools import filterfalse
from math import gcd
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, substring_index, xxhash64
from pyspark.sql.types import StructType

from scanlens import storage
from scanlens.session import run_concurrently

# An append-only table is compacted into a single directory once it has this many.
_MAX_FOLDERS_PER_TABLE = 64
# Retained rows are rebalanced if they would span more files per bucket than this.
_MAX_FILES_PER_BUCKET = 96
_CELLS_PER_BUCKET = 16


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning by ``address`` into ``count`` buckets. ``changed`` holds the modified ones; None means all."""

    count: int
    changed: frozenset[int] | None = None

    def number(self) -> Column:
        """Return the bucket ID. Each /24 maps to one bucket because scans cover neighbouring addresses."""
        return pmod(xxhash64(substring_index("address", ".", 3)), self.count).alias(
            "bucket"
        )

    def cell(self, key: list[str], num_cores: int) -> Column:
        """Return a sub-bucket ID, salted with a hash of ``key`` so that no task processes a whole bucket."""
        num_sub_buckets = max(_CELLS_PER_BUCKET, 4 * num_cores // self.count)
        return self.number() * num_sub_buckets + pmod(xxhash64(*key), num_sub_buckets)

    def include(self, folder: str) -> bool:
        """Return whether ``folder`` belongs to a changed bucket."""
        return self.changed is None or int(folder.rpartition("=")[2]) in self.changed


@dataclass(frozen=True)
class Snapshot:
    """A published version of the outputs under ``root``. Version 0 is the empty initial snapshot."""

    spark: SparkSession
    root: str
    version: int = 0
    outputs: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str, version: int) -> "Snapshot":
        manifest = json.loads(
            storage.read_control_file(spark, _manifest_path(root, version))
        )
        return cls(spark, root, version, **manifest)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Snapshot":
        manifest = storage.find_last_matching_name(spark, f"{root}/commits/*.json")
        return (
            cls.at(spark, root, int(manifest.removesuffix(".json")))
            if manifest
            else cls(spark, root)
        )

    def __contains__(self, name: str) -> bool:
        return name in self.outputs

    def folder(self, name: str) -> str:
        """Return the directory that an output was last written to."""
        output = self.outputs[name]
        return f"{self.root}/{output.get('last_buckets') or output['folders'][-1]}"

    def bucket_count(self, name: str) -> int | None:
        """Return a table's number of buckets, or None if it is not bucketed."""
        return self.outputs.get(name, {}).get("buckets")

    def table(self, name: str, buckets: Buckets | None = None) -> DataFrame:
        """Read a table, pruning to the changed buckets if its bucket count matches ``buckets``."""
        folders = self.outputs[name]["folders"]
        if buckets and buckets.count == self.bucket_count(name):
            folders = filter(buckets.include, folders)
        reader = self.spark.read.schema(
            StructType.fromJson(self.outputs[name]["schema"])
        )
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))

    def draft(self) -> "Draft":
        """Start a draft of the next version."""
        return Draft(self)

    def publish(self, tables: dict[str, DataFrame], **notes: Any) -> "Snapshot":
        """Write ``tables`` concurrently and commit them as the next version."""
        draft = self.draft()
        draft.write_all(tables)
        return draft.commit(**notes)


class Draft:
    """The next version of a snapshot, invisible to readers until it is committed."""

    def __init__(self, base: Snapshot):
        self.base = base
        self._folder = f"data/{base.version + 1}-{uuid.uuid4().hex}"
        self._outputs = dict(base.outputs)

    def folder(self, name: str) -> str:
        """Reserve a directory for an output that the caller writes, such as a text report."""
        self._outputs[name] = {"folders": [f"{self._folder}/{name}"]}
        return f"{self.base.root}/{self._folder}/{name}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        buckets: Buckets | None = None,
        retained: DataFrame | None = None,
    ) -> DataFrame:
        """Replace a table, or its changed ``buckets``, and return the written rows for downstream steps.

        Rows ``retained`` from the table's previous version are copied as well, usually without a shuffle.
        """
        return self.write_arranged(
            name, _rebalance_for_write(rows, buckets), buckets, retained
        )

    def write_arranged(
        self,
        name: str,
        rows: DataFrame,
        buckets: Buckets | None,
        retained: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``write``, but skip the shuffle for ``rows`` whose partitions each already hold only a few buckets."""
        if retained is not None:
            rows = rows.unionByName(
                _rebalance_for_write(retained, buckets)
                if self._is_scattered(name, retained, buckets)
                else retained
            )
        path, spark = self.folder(name), self.base.spark
        output = self._outputs[name]
        if buckets is None or buckets.count == 1:
            storage.write_parquet(rows, path)
        else:
            storage.write_parquet(rows.select("*", buckets.number()), path, "bucket")
            existing_folders = (
                self.base.outputs[name]["folders"] if name in self.base else []
            )
            new_folders = [
                f"{self._folder}/{name}/{bucket}"
                for bucket in storage.names(spark, f"{path}/bucket=*")
            ]
            output["last_buckets"] = f"{self._folder}/{name}"
            output["folders"] = [
                *filterfalse(buckets.include, existing_folders),
                *new_folders,
            ]
        output.update(schema=rows.schema.jsonValue(), buckets=buckets and buckets.count)
        return spark.read.schema(rows.schema).parquet(path, recursiveFileLookup=True)

    def _is_scattered(
        self, name: str, retained: DataFrame, buckets: Buckets | None
    ) -> bool:
        """Return whether copying ``retained`` file by file would leave too many files in the changed buckets."""
        if buckets is None or not (
            previous_bucket_count := self.base.bucket_count(name)
        ):
            return True
        num_files = (
            len(retained.inputFiles())
            * buckets.count
            // gcd(buckets.count, previous_bucket_count)
        )
        return num_files > _MAX_FILES_PER_BUCKET * (
            buckets.count if buckets.changed is None else len(buckets.changed)
        )

    def write_all(
        self, tables: dict[str, DataFrame], buckets: Buckets | None = None
    ) -> dict[str, DataFrame]:
        steps = (
            partial(self.write, name, rows, buckets) for name, rows in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.base.spark, *steps)))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table without rewriting existing data, unless it is due for compaction."""
        existing_folders = (
            self.base.outputs[name]["folders"] if name in self.base else []
        )
        if len(existing_folders) >= _MAX_FOLDERS_PER_TABLE:
            rows = self.base.table(name).unionByName(rows)
            existing_folders = []
        self.write(name, rows)
        self._outputs[name]["folders"][:0] = existing_folders

    def leave_out(self, *names: str) -> None:
        """Drop outputs from this version. Their files remain available to readers of earlier versions."""
        for name in names:
            self._outputs.pop(name, None)

    def preview(self) -> Snapshot:
        """Return a snapshot of the draft's current state without committing it."""
        return Snapshot(
            self.base.spark, self.base.root, self.base.version + 1, dict(self._outputs)
        )

    def commit(self, **notes: Any) -> Snapshot:
        """Publish the draft. Raises ``FileExistsError`` if another job published this version first."""
        base, version = self.base, self.base.version + 1
        manifest = {"outputs": self._outputs, "notes": {**base.notes, **notes}}
        storage.create_control_file(
            base.spark, _manifest_path(base.root, version), json.dumps(manifest)
        )
        return Snapshot(base.spark, base.root, version, **manifest)


def _rebalance_for_write(rows: DataFrame, buckets: Buckets | None) -> DataFrame:
    if buckets is None or buckets.count == 1:
        return rows
    return rows.select("*", buckets.number()).hint("rebalance", "bucket").drop("bucket")


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/commits/{version:010d}.json"
