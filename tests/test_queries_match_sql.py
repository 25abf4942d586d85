"""Test that every query with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from scanlens.queries import (
    analysis,
    assessment,
    browsing,
    findings,
    labelling,
    overview,
    scanner,
    streams,
)
from tests import messy
from tests.support import assert_rows_equal, read_tables, run_sql, write_tables

QUERY_SQL_CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (
        findings,
        labelling,
        assessment,
        browsing,
        overview,
        scanner,
        analysis,
        streams,
    )
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.fixture(scope="module")
def mixed_folder(data_root, tmp_path_factory) -> str:
    """Write the sample tables plus generated dirty data to a temporary directory and return its path."""
    sample_tables = read_tables(data_root / "sf0.001")
    messy_tables = messy.estate(seed=3, first_id=1_000_000)
    tables = {name: rows + messy_tables[name] for name, rows in sample_tables.items()}
    extra_rules = {
        "banner_rules.csv": messy.BANNER_LINES,
        "page_rules.csv": messy.PAGE_LINES,
    }
    tables["rule_files"] = [
        file | {"body": file["body"] + extra_rules.get(file["file_name"], "")}
        for file in sample_tables["rule_files"]
    ]
    return write_tables(tmp_path_factory.mktemp("mixed"), tables)


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, mixed_folder, query, sql):
    actual = query(spark, mixed_folder)
    expected = run_sql(mixed_folder, sql)
    assert expected.num_rows > 0
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)
