"""Versioned storage for job outputs."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scanlens.inventory import INVENTORY_TABLES, Inventory
from scanlens.operators.partitioning import estimated_bytes
from scanlens.schemas import column_types
from scanlens.sinks.snapshots import Buckets, Snapshot
from scanlens.sources.estate import Data, Estate
from scanlens.storage import new_scratch_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """A read-only source estate and an output ``folder`` with one snapshot series per output type.

    The inventory starts as the estate's tables. Each job that modifies a table publishes a new version
    to the ``inventory`` series, which later jobs read. Incrementally updated tables are split into buckets
    of about ``bucket_bytes``. The count is capped at ``max_buckets`` because the manifest lists every bucket.
    """

    estate: Estate
    folder: str
    bucket_bytes: int = 64 * 1024 * 1024
    max_buckets: int = 16_384

    @classmethod
    def scratch(cls, spark: SparkSession, data: Data, purpose: str) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory."""
        scratch_path = new_scratch_path(spark, purpose)
        logger.info("Writing to %s", scratch_path)
        return cls(Estate.of(spark, data), scratch_path)

    @property
    def spark(self) -> SparkSession:
        return self.estate.spark

    def latest(self, series: str = "inventory") -> Snapshot:
        return Snapshot.latest(self.spark, f"{self.folder}/{series}")

    def version(self, version_number: int | None) -> Snapshot:
        """Return an inventory snapshot by version: ``None`` for the latest, 0 for the estate's source tables."""
        if version_number is None:
            return self.latest()
        root = f"{self.folder}/inventory"
        return (
            Snapshot.at(self.spark, root, version_number)
            if version_number
            else Snapshot(self.spark, root)
        )

    def table(self, name: str, snapshot: Snapshot) -> DataFrame:
        """Read an inventory table as of ``snapshot``, falling back to the estate's source table."""
        return (
            snapshot.table(name).selectExpr(*column_types(name))
            if name in snapshot
            else self.estate.table(name)
        )

    def inventory(self, snapshot: Snapshot | None = None) -> Inventory:
        """Load the inventory as of ``snapshot``, which defaults to the latest."""
        snapshot = snapshot or self.latest()
        return Inventory.load(lambda name: self.table(name, snapshot))

    def current_estate(self) -> Estate:
        """Return the estate overlaid with the latest snapshot's tables, for querying job outputs.

        Web captures, pages and exports with an explicit path in the estate are newer, so they take precedence.
        """
        snapshot = self.latest()
        overridable = {
            name for name in snapshot.outputs if not self.estate.names_location_of(name)
        }
        estate = self.estate.relocated(
            {
                name: snapshot.folder(name)
                for name in overridable & {"scan_files", "page_sources"}
            }
        )
        table_names = [*INVENTORY_TABLES, *overridable & {"web_results"}]
        return estate.with_tables(
            {
                name: partial(self.table, name, snapshot)
                for name in table_names
                if name in snapshot
            }
        )

    def buckets(
        self,
        snapshot: Snapshot,
        tables: Sequence[str],
        changes_df: DataFrame,
        table_dfs: Iterable[DataFrame] | None = None,
    ) -> Buckets:
        """Return the buckets of ``tables`` affected by the addresses in ``changes_df``.

        Tables are rebucketed if they do not yet share a bucket count or if ``table_dfs`` have outgrown their buckets.
        On growth, the bucket count at least doubles to keep rebucketing infrequent.
        """
        table_dfs = table_dfs or [
            snapshot.table(name) for name in tables if name in snapshot
        ]
        max_table_bytes = max((estimated_bytes(df) or 0 for df in table_dfs), default=0)
        required_count = min(
            1 << (max_table_bytes // self.bucket_bytes).bit_length(), self.max_buckets
        )
        bucket_count, *other_counts = {
            snapshot.bucket_count(name) or 0 for name in tables
        }
        if other_counts or bucket_count < required_count or bucket_count == 1:
            return Buckets(required_count)
        affected_buckets = (
            changes_df.select(Buckets(bucket_count).number()).distinct().collect()
        )
        return Buckets(bucket_count, frozenset(row.bucket for row in affected_buckets))
