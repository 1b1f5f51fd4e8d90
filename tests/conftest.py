"""Shared fixtures: one local Spark session, the test tables and a DuckDB over them."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from saleslake.schemas import TABLES
from saleslake.session import builder


def tables_dir(name: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = builder("local[8]", app_name="saleslake-tests", shuffle_partitions=8).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="saleslake-tests-"))
    yield session
    session.stop()


def open_duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def tables() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables):
    con = open_duck(tables)
    yield con
    con.close()
