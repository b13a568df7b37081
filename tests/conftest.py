"""Shared fixtures: one local Spark session and DuckDB views over test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from the
environment variable TEST_DATA_DIR; the dirty copy of the tables ('odd', with
nulls, repeated rows and repeated keys) lies beside them.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from bankstar.session import build_session

SOURCE_TABLES = ("district", "account", "client", "disp", "card", "loan", "standing_order",
                 "trans", "transfer")


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test table sets", 2)
    return Path(root)


def table_dir(name: str) -> str:
    """A table set: 'sf0.001', 'sf0.01', 'sf0.1', or the dirty copy 'odd'."""
    direct = data_root() / name
    if direct.is_dir():
        return str(direct)
    return str(data_root().parent / name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bankstar-test-")
    session = build_session(
        "local[4]", app_name="bankstar-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch + "/checkpoints",
               "spark.driver.memory": "4g",
               # Small enough that the busiest test account is salted.
               "spark.bankstar.hotKeyRows": "500"})
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="bankstar-out-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
