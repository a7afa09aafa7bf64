"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = (
    "sensor_readings", "readings_delta", "maintenance_orders", "asset_register", "rule_limits", "order_lines", "equipment_models",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rigpulse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rigpulse-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def duck():
    """Factory: a DuckDB connection with the input tables of one scale as views."""
    cons = {}

    def connect(scale: str = "sf0.01"):
        if scale not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in INPUT_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
            cons[scale] = con
        return cons[scale]

    yield connect
    for con in cons.values():
        con.close()
