"""The five tables that describe a scanned network."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

INVENTORY_TABLES = ("hosts", "services", "vulns", "refs", "vulns_refs")


@dataclass(frozen=True)
class Inventory:
    """Hosts, their services and findings (``vulns``), and the references that findings cite.

    Only ``id`` columns are unique. Foreign keys may be orphaned, and natural keys (e.g. address) may be duplicated.
    """

    hosts: DataFrame
    services: DataFrame
    vulns: DataFrame
    refs: DataFrame
    vulns_refs: DataFrame

    @classmethod
    def load(cls, read_table: Callable[[str], DataFrame]) -> "Inventory":
        """Load an inventory by calling ``read_table`` with each table name."""
        return cls(*map(read_table, INVENTORY_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in INVENTORY_TABLES}
