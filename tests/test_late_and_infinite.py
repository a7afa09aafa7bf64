"""Late warnings, infinite readings and split CSV files, on made-up readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rigpulse.operators import stats
from rigpulse.session import work_root
from rigpulse.sources import lake
from rigpulse.streaming import alerts

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
READING = "functional_location string, timestamp timestamp, temperature double, pressure double, vibration double, flow_rate double"
SILVER = f"{READING}, equipment_type string"


def test_every_late_warning_alerts_once(spark):
    """A warning 60 days late, one repeated hotter in a later file, one replayed, and a calm reading."""
    root = work_root(spark, "test")
    late, hot, calm = START - dt.timedelta(days=60), START, START + dt.timedelta(hours=1)
    files = [
        [("P1", hot, 900.0, 1.0, 0.1, 1.0), ("P1", calm, 20.0, 1.0, 0.1, 1.0)],
        [("P2", late, None, 9000.0, 0.1, 1.0), ("P1", hot, 950.0, 2.0, 0.1, 1.0)],
        [("P2", late, None, 9000.0, 0.1, 1.0), ("P1", hot, 910.0, 3.0, 0.1, 1.0)],
    ]
    for rows in files:
        spark.createDataFrame(rows, READING).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(READING).parquet(f"{root}/in")
        alerts.start_alert_stream(stream, f"{root}/alerts", f"{root}/progress").awaitTermination()
    found = {(r["functional_location"], r["temperature"], r["pressure"], r["cause"]) for r in alerts.read_alerts(spark, f"{root}/alerts").collect()}
    assert found == {("P1", 950.0, 2.0, "temperature"), ("P2", None, 9000.0, "pressure")}
    assert alerts.read_alerts(spark, f"{root}/alerts").count() == 2


def _levels(spark, infinite: bool):
    rows = []
    for position in range(4):
        for day in range(40):
            value = 50.0 + (day * 7 + position) % 5 + (30 if position == 3 and day > 20 else 0) + (400 if day == 9 else 0)
            rows.append((f"P{position}", START + dt.timedelta(days=day), value, 1.0, 0.1, 1.0, "PUMP"))
    if infinite:
        rows.append(("P0", START + dt.timedelta(days=50), float("inf"), 1.0, 0.1, 1.0, "PUMP"))
    return spark.createDataFrame(rows, SILVER)


def test_infinite_reading_changes_nothing_elsewhere(spark):
    for analysis in (stats.sensor_zscore_outliers, stats.sensor_drift):
        plain, odd = ({tuple(r) for r in analysis(_levels(spark, x)).where("functional_location != 'P0'").collect()} for x in (False, True))
        assert plain
        assert odd == plain
    own = stats.sensor_zscore_outliers(_levels(spark, True)).where("functional_location = 'P0'")
    assert own.count() == 0


def test_csv_files_are_split_unless_text_has_line_breaks(spark):
    path = f"{work_root(spark, 'test')}/csv"
    rows = spark.range(20_000).select("id", F.concat(F.lit('a,"b" '), "id").alias("label"))
    lake.csv_write(rows.coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert not lake.has_line_breaks(rows)
        read = lake.csv_scan(spark, path, rows.schema)
        assert read.rdd.getNumPartitions() > 3
        assert read.exceptAll(rows).count() == 0
        broken = rows.withColumn("label", F.when(F.col("id") == 7, "x\ny").otherwise(F.col("label")))
        assert lake.has_line_breaks(broken)
        lake.csv_write(broken.coalesce(1), f"{path}2")
        assert lake.csv_scan(spark, f"{path}2", rows.schema, line_breaks=True).exceptAll(broken).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
