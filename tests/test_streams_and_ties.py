"""Late and repeated rows in the bronze stream, tied rows in ordered scans, and values at the edges of cleaning."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from rigpulse.functions.numbers import parse_measure
from rigpulse.functions.timeparse import parse_feed_time
from rigpulse.operators import orders, sequence
from rigpulse.operators.cleaning import bronze_clean
from rigpulse.schemas import FEED_COLUMNS
from rigpulse.session import work_root
from rigpulse.streaming import feeds
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows


def test_stream_keeps_late_rows_and_drops_late_copies(spark):
    """Three files: readings, the same ones again with one made-up reading 60 days older, and one file after a stop."""
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/sensor_readings.parquet").select(*FEED_COLUMNS)
    some = feed.orderBy(*FEED_COLUMNS).limit(300)
    old = some.dropna().limit(1).withColumn("timestamp", F.lit("2023-10-01 00:00:00.000000"))
    root = work_root(spark, "late-rows")
    source, table, checkpoint = f"{root}/in", f"{root}/bronze", f"{root}/checkpoint"
    arrived = []
    for n, part in enumerate([some, some.limit(100).unionByName(old), feed.limit(500)]):
        part.coalesce(1).write.mode("append").parquet(source)
        arrived.append(part)
        if n != 1:  # the second file is there before the stream starts again
            feeds.start_bronze_ingest(spark, source, table, checkpoint, glob="*.parquet").awaitTermination()
    whole = spark.read.parquet(source)
    expected = spark_rows(bronze_clean(whole))
    assert_same_rows(spark_rows(feeds.read_bronze(spark, table)), expected)
    feeds.add_batch(whole, 0, table)  # a replay
    assert_same_rows(spark_rows(feeds.read_bronze(spark, table)), expected)


def test_tied_rows_count_together(spark):
    """Whatever order tied rows come in, all of them fall into the episode that starts at their time."""
    start = dt.datetime(2024, 1, 1)
    rows = [("P", start + dt.timedelta(hours=10 * (i // 3)), "WARNING", float(i), 1.0) for i in range(300)]
    silver = spark.createDataFrame(
        rows, "functional_location string, timestamp timestamp, equipment_status string, temperature double, vibration double"
    )
    for order in (F.col("temperature"), F.desc("temperature"), F.rand(3)):
        found = sequence.warning_episodes(silver.orderBy(order)).collect()
        assert [r["warnings"] for r in found] == [3] * 100


def test_trailing_mean_of_infinite_values_is_the_same_by_both_methods(spark):
    start = dt.datetime(2024, 1, 1)
    values = [1.0, math.inf, 3.0, None, math.nan, -math.inf, 5.0, 6.0]
    rows = spark.createDataFrame(
        [("P", start + dt.timedelta(hours=9 * i), v) for i, v in enumerate(values)],
        "functional_location string, timestamp timestamp, temperature double",
    )
    assert_same_rows(spark_rows(sequence.rolling_by_totals(rows)), spark_rows(sequence.rolling_by_slices(rows)))


def test_white_space_and_line_breaks(spark):
    texts = spark.createDataFrame([("\t12.5\n", "2024-01-01 00:00:00\n"), (" 1 ", "2024-01-01")], "n string, t string")
    found = texts.select(parse_measure("n"), parse_feed_time("t").isNull()).collect()
    assert [tuple(r) for r in found] == [(12.5, True), (1.0, False)]


def test_order_reopened_and_order_still_open(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [
        (1, 1, "P", 1, "OPEN", day),
        (1, 2, "P", 1, "CLOSED", day + dt.timedelta(hours=20)),
        (1, 3, "P", 1, "OPEN", day + dt.timedelta(hours=90)),
        (1, 4, "P", 1, "CLOSED", day + dt.timedelta(hours=100)),
        (2, 1, "P", None, "OPEN", day),
        (3, 1, "P", 1, "OPEN", day),
        (3, 2, "P", 1, "CANCELLED", day + dt.timedelta(hours=90)),
        (4, 1, "P", 1, "OPEN", day),
        (4, 2, "P", 1, "CLOSED", day + dt.timedelta(hours=24)),
    ]
    log = spark.createDataFrame(
        rows, "order_id bigint, revision int, functional_location string, priority int, status string, updated_at timestamp"
    )
    found = {r["order_id"]: (r["allowance_hours"], r["hours_active"]) for r in orders.order_sla_breaches(log, "2024-04-01 00:00:00").collect()}
    assert found == {1: (24, 30.0), 2: (336, 744.0)}
