"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the `odd`
folder of nulls and repeats comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["arrivals", "label_lines", "city_demographics", "airport_codes"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="portolan-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("portolan-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Keep the cluster's shared checkpoint folder when one is configured; a bare
    # local session gets a folder of its own.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def root(request) -> str:
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")


_duck: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of `root` registered as views."""
    if root not in _duck:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in RAW_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        _duck[root] = con
    return _duck[root]
