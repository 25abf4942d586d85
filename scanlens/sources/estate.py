"""Locate and load the input data collected for a network."""

from collections.abc import Callable
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from scanlens import storage
from scanlens.functions.literals import constant_table
from scanlens.inventory import INVENTORY_TABLES, Inventory
from scanlens.rules import RuleSet, Rules
from scanlens.schemas import SCHEMAS
from scanlens.session import run_concurrently
from scanlens.sources.drop_folder import read_parts
from scanlens.sources.files import (
    as_rule_files,
    is_parquet_path,
    list_folder,
    read_files,
    table_files,
)
from scanlens.sources.rule_files import (
    BANNER_RULES,
    PAGE_RULES,
    RuleFormat,
    load_rule_set,
    load_rules,
)
from scanlens.sources.rule_tables import load_table_rules, read_rule_table
from scanlens.sources.stores import Store
from scanlens.sources.tables import read_table

# Tables with one row per file, which can also be supplied as directories of raw files.
FILE_COLLECTIONS = ("scan_files", "rule_files", "page_sources")
# Key in ``locations`` for a persisted rule table.
RULE_TABLE = "rule_table"


class Estate:
    """The input tables of a network, loaded lazily.

    A table is read from ``<folder>/<name>.parquet`` unless ``locations`` overrides its path. If that table
    does not exist for scan exports, rule files or saved pages, the raw files in ``<folder>/<name>`` are
    read instead. If ``database`` (Spark JDBC options) is set, the five inventory tables are read over
    JDBC. Without a ``folder``, all other tables are empty, as for a network that was never assessed.
    The ``rule_table`` location points to a persisted rule table, which overrides the active rule files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike | None = None,
        locations: dict[str, str] | None = None,
        database: dict[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._locations = locations or {}
        self._database = database
        self._replaced: dict[str, Callable[[], DataFrame]] = {}

    @classmethod
    def of(cls, spark: SparkSession, data: "Data") -> "Estate":
        """Create an estate from a data directory, or return an existing estate unchanged."""
        return data if isinstance(data, Estate) else cls(spark, data)

    def with_tables(self, readers: dict[str, Callable[[], DataFrame]]) -> "Estate":
        """Return a copy that loads the given tables through ``readers``."""
        estate = Estate(self.spark, self._folder, self._locations, self._database)
        estate._replaced = self._replaced | readers
        return estate

    def relocated(self, locations: dict[str, str]) -> "Estate":
        """Return a copy with the given table locations overridden."""
        estate = self.with_tables({})
        estate._locations = self._locations | locations
        return estate

    def names_location_of(self, name: str) -> bool:
        return name in self._locations

    def location(self, name: str) -> str | None:
        if name in self._locations or self._folder is None:
            return self._locations.get(name)
        table_path = f"{self._folder}/{name}.parquet"
        use_raw_files = name in FILE_COLLECTIONS and not storage.exists(
            self.spark, table_path
        )
        return f"{self._folder}/{name}" if use_raw_files else table_path

    def table(self, name: str, verify: bool = False) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]()
        if self._database and name in INVENTORY_TABLES:
            return Store(database=self._database).read(self.spark, name)[0]
        path = self.location(name)
        if path is None:
            return constant_table(self.spark, [], SCHEMAS[name])
        if not self.is_loose(name):
            return read_table(self.spark, path, name, verify)
        if name == "scan_files":
            return self.open_exports(self.dropped_files)
        files = read_files(self.listing(name), path)
        return files if name == "page_sources" else as_rule_files(files)

    def listing(self, name: str) -> DataFrame:
        """List the name, modification time and size of a table's raw files or Parquet data files."""
        if (path := self.location(name)) is None:
            return constant_table(
                self.spark, [], "file_name string, modified_at timestamp, size bigint"
            )
        return (list_folder if self.is_loose(name) else table_files)(self.spark, path)

    def is_loose(self, name: str) -> bool:
        """Return whether a table is backed by a directory of raw files."""
        path = self.location(name) if name in FILE_COLLECTIONS else None
        return path is not None and not is_parquet_path(path)

    @property
    def dropped_files(self) -> DataFrame:
        """One row per file in ``scan_files``, for filtering by name and modification time before reading contents."""
        return (self.listing if self.is_loose("scan_files") else self.table)(
            "scan_files"
        )

    def open_exports(self, files: DataFrame) -> DataFrame:
        """Load the ``scan_files`` rows for a subset of ``dropped_files``."""
        return (
            files
            if "body" in files.columns
            else read_parts(files, self.location("scan_files"))
        )

    @cached_property
    def hosts(self) -> DataFrame:
        return self.table("hosts")

    @cached_property
    def services(self) -> DataFrame:
        return self.table("services")

    @cached_property
    def vulns(self) -> DataFrame:
        return self.table("vulns")

    @cached_property
    def inventory(self) -> Inventory:
        return Inventory(
            self.hosts,
            self.services,
            self.vulns,
            self.table("refs"),
            self.table("vulns_refs"),
        )

    @property
    def scan_files(self) -> DataFrame:
        return self.table("scan_files")

    @property
    def rule_files(self) -> DataFrame:
        return self.table("rule_files")

    @property
    def page_sources(self) -> DataFrame:
        return self.table("page_sources")

    def rules(self, rule_format: RuleFormat) -> Rules:
        """Load the currently active rules of one kind. Raises ``InvalidRules``."""
        if path := self._locations.get(RULE_TABLE):
            return load_table_rules(
                read_rule_table(self.spark, path), rule_format, path
            )
        return load_rules(self.rule_files, rule_format)

    def rule_book(self) -> RuleSet:
        """Load the active banner and page rules."""
        if RULE_TABLE not in self._locations:
            return load_rule_set(self.rule_files)
        return RuleSet(
            *run_concurrently(
                self.spark,
                lambda: self.rules(BANNER_RULES),
                lambda: self.rules(PAGE_RULES),
            )
        )


# Input to a built-in query: a data directory or an existing estate.
Data = str | PathLike | Estate
