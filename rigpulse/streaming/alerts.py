"""Alerts on warning readings of the stream, however late a reading arrives.

Each micro-batch stores its own warning readings, in a folder that a replay
replaces. Repeats of a reading are merged when alerts are read, so one that
arrives in a later batch raises no second alert and no state is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigpulse.functions.rules import DEFAULT_THRESHOLDS, Thresholds, equipment_status
from rigpulse.schemas import SENSORS
from rigpulse.streaming.sinks import store_batch

IDENTITY = ["functional_location", "timestamp"]


def hottest_rows(readings: DataFrame) -> DataFrame:
    """One row of sensor values per position and time: the one with the greatest temperature, NULLs last."""
    hottest = F.max(F.struct(F.col("temperature").isNotNull().alias("known"), *SENSORS)).alias("r")
    return readings.groupBy(*IDENTITY).agg(hottest).select(*IDENTITY, *(f"r.{s}" for s in SENSORS))


def exceeded_limit(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Name of the first sensor above its warning limit."""
    t = thresholds
    return (
        F.when(F.col("temperature") > t.warn_temperature, "temperature")
        .when(F.col("pressure") > t.warn_pressure, "pressure")
        .when(F.col("vibration") > t.warn_vibration, "vibration")
        .when(F.col("flow_rate") > t.warn_flow_rate, "flow_rate")
    )


def start_alert_stream(
    readings: DataFrame, path: str, checkpoint_path: str, thresholds: Thresholds = DEFAULT_THRESHOLDS, available_now: bool = True
) -> StreamingQuery:
    """Start storing the warning readings of a stream at ``path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(hottest_rows(batch.where(equipment_status(thresholds) == "WARNING")), batch_id, path)

    writer = readings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, path: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One alert for each position and time with a warning reading so far, with the first limit it exceeds."""
    columns = ", ".join(f"{s} double" for s in SENSORS)
    stored = spark.read.schema(f"functional_location string, timestamp timestamp, {columns}").parquet(path)
    return hottest_rows(stored).withColumn("cause", exceeded_limit(thresholds))
