"""Activity sessions per position over the reading stream, however late a reading arrives.

Each micro-batch is reduced to spans: runs of readings at one position that
follow each other within the gap. A batch's spans are stored in a folder of
its own, which a replay replaces, and sessions are put together from the
spans of all batches when they are read. So a late reading may still join
two sessions, no state is kept, and a busy position is scanned in time
buckets instead of by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigpulse.operators.sequence import carry_forward, position_bucket_widths, running_count, with_bucket
from rigpulse.streaming.sinks import store_batch

GAP_HOURS = 2.0


def merge_spans(spans: DataFrame, gap_hours: float = GAP_HOURS, widths: DataFrame | None = None) -> DataFrame:
    """Join spans ``(functional_location, first, last, readings)`` that lie less than ``gap_hours`` apart."""
    keys, order = ["functional_location"], [F.col("first")]
    seen = carry_forward(with_bucket(spans, ts="first", widths=widths), keys, order, {"_seen": F.col("last")})
    pause = F.unix_micros("first") - F.unix_micros("_seen")
    starts = F.col("_seen").isNull() | (pause >= F.lit(round(gap_hours * 3_600_000_000)))
    return (
        running_count(seen.withColumn("_start", starts), keys, order, F.col("_start"), "_span")
        .groupBy("functional_location", "_span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings"))
        .drop("_span")
    )


def reading_spans(readings: DataFrame, gap_hours: float = GAP_HOURS) -> DataFrame:
    """The spans of a batch of readings; repeated readings are counted."""
    times = readings.groupBy("functional_location", F.col("timestamp").alias("first")).agg(F.count("*").alias("readings"))
    return merge_spans(times.withColumn("last", F.col("first")), gap_hours, position_bucket_widths(readings))


def start_session_stream(
    readings: DataFrame, path: str, checkpoint_path: str, gap_hours: float = GAP_HOURS, available_now: bool = True
) -> StreamingQuery:
    """Start storing the spans of a stream of readings at ``path``."""
    writer = readings.select("functional_location", "timestamp").writeStream.foreachBatch(
        lambda batch, batch_id: store_batch(reading_spans(batch, gap_hours), batch_id, path)
    ).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_sessions(spark: SparkSession, path: str, gap_hours: float = GAP_HOURS) -> DataFrame:
    """The sessions of all readings so far; a session ends ``gap_hours`` after its last reading."""
    spans = spark.read.schema("functional_location string, first timestamp, last timestamp, readings bigint").parquet(path)
    gap = F.make_dt_interval(secs=F.lit(gap_hours * 3600))
    return merge_spans(spans, gap_hours).select(
        "functional_location", F.col("first").alias("session_start"), (F.col("last") + gap).alias("session_end"), "readings"
    )
