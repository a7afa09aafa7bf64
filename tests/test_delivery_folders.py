"""Streams over tables that arrive as folders of part files, as Spark writes them."""

from __future__ import annotations

import time

import pytest

from rigpulse.plans import runs
from rigpulse.session import work_root
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def in_folders(spark):
    """The feed and the order log of the smallest table set, each a folder of three files named part-*."""
    root = work_root(spark, "in-folders")
    for table in ("sensor_readings", "maintenance_orders"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [
        "streaming_bronze_ingest",
        "silence_alarm",
        "streaming_activity_sessions",
        "streaming_hourly_rollup",
        "streaming_order_state",
        "streaming_sliding_temperature",
        "streaming_warning_alerts",
        "streaming_star",
    ],
)
def test_a_folder_of_files_gives_the_rows_of_one_file(spark, in_folders, job):
    found, expected = (spark_rows(getattr(runs, job)(spark, d).drop("measurement_id")) for d in (in_folders, data_dir("sf0.001")))
    assert found
    assert_same_rows(found, expected)


def test_lateness_follows_the_order_in_which_files_arrived(spark):
    """A small file, then a larger one that Spark reads first; its made-up readings lie two hours behind."""
    source = work_root(spark, "arrivals")
    for hours, copies in (([0, 5], 1), ([3], 5000)):
        rows = spark.createDataFrame([(f"2024-01-05 0{h}:00:00",) for h in hours], "timestamp string").crossJoin(spark.range(copies))
        rows = rows.selectExpr("'SITE-1' AS functional_location", "timestamp", "uuid() AS equipment_type")
        rows.coalesce(1).write.mode("append").parquet(f"{source}/sensor_readings.parquet")
        time.sleep(1.1)
    (got,) = runs.streaming_late_reading_monitor(spark, source).collect()
    assert (got["readings"], got["late_readings"], got["max_lateness_hours"], got["avg_lateness_hours"]) == (5002, 5000, 2.0, 2.0)
