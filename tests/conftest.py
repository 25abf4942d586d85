import os
from pathlib import Path

import pytest

from scanlens import Estate, build_session
from scanlens.plans.workspace import Workspace
from tests import messy
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    derby_home = f"-Dderby.system.home={folder}"
    config = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC {derby_home}",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables() -> dict[str, list[dict]]:
    """Return a small dataset with nulls, ties, duplicates and dangling foreign keys."""
    return messy.estate(seed=7)


@pytest.fixture(scope="session")
def folder(tables, tmp_path_factory) -> str:
    """Write ``tables`` to a temporary data folder and return its path."""
    return write_tables(tmp_path_factory.mktemp("estate"), tables)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from dicts using a table's schema; omitted columns are null."""
    return lambda table, rows: spark.createDataFrame(make_arrow_table(table, rows))


@pytest.fixture
def workspace_of(spark, tmp_path):
    """Return a factory that builds a workspace from the given tables; omitted tables are empty."""

    def make_workspace(locations=None, **rows_by_table):
        data_dir = write_tables(
            tmp_path / "data", {"rule_files": messy.RULE_FILES, **rows_by_table}
        )
        return Workspace(Estate(spark, data_dir, locations), str(tmp_path / "work"))

    return make_workspace
