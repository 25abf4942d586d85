"""Helpers for building tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from scanlens.schemas import SCHEMAS, column_types
from scanlens.sinks.snapshots import Draft

EXAMPLES = Path(__file__).parents[1] / "examples"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in column_types(table_name).items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_tables(folder: Path) -> dict[str, list[dict]]:
    return {
        table_name: pq.read_table(folder / f"{table_name}.parquet").to_pylist()
        for table_name in SCHEMAS
    }


def write_file_with_mtime(
    folder: Path, name: str, body: str, modified: int = 1000
) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(body.encode())
    os.utime(folder / name, (modified, modified))


def read_text_output(folder: str | Path) -> str:
    """Concatenate the Spark part files under ``folder`` in path order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(folder).rglob("part-*"))
    )


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of normalized tuples."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = (row.values() for row in records(rows))
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert not missing and not extra, f"missing {missing[:3]}, extra {extra[:3]}"


class SimulatedCrash(Exception):
    pass


def crash_at_commit(monkeypatch, root_suffix: str, after: bool = False) -> None:
    """Simulate a crash just before (or ``after``) the next commit to a snapshot root ending in ``root_suffix``."""
    original_commit = Draft.commit

    def fail_once(draft, **metadata):
        if not draft.base.root.endswith(root_suffix):
            return original_commit(draft, **metadata)
        monkeypatch.setattr(Draft, "commit", original_commit)
        if after:
            original_commit(draft, **metadata)
        raise SimulatedCrash

    monkeypatch.setattr(Draft, "commit", fail_once)


# Keep small test tables spread across several partitions to mimic large tables.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
