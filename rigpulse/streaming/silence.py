"""Alarms on positions that stop reporting, raised while they are silent.

A silent position sends nothing that could trigger an alarm, so every
micro-batch looks at all positions: their spans of reporting, a few small
rows each, are merged with the batch's, and the gaps between spans are the
silences. The time of the stream is its newest reading. Because spans merge
however late a reading arrives, a late one withdraws or corrects the alarm it
disproves.

Spans and alarms are each stored in two slots that batches replace in turn.
A batch reads the slot of the batch before and writes its own, so a replay
gives the same tables, and their size does not grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigpulse.session import materialize
from rigpulse.sources.lake import overwrite_partitions, path_exists
from rigpulse.streaming.sessions import merge_spans, reading_spans

SILENT_HOURS = 72


def silences(spans: DataFrame, silent_hours: int = SILENT_HOURS) -> DataFrame:
    """``functional_location, silent_since, raised_at, ended_at`` for spans that lie more than ``silent_hours`` apart."""
    newest = spans.agg(F.max("last")).first()[0]
    allowed = F.make_dt_interval(hours=F.lit(silent_hours))
    following = F.lead("first").over(Window.partitionBy("functional_location").orderBy("first"))
    return (
        spans.withColumn("ended_at", following)
        .where(F.coalesce("ended_at", F.lit(newest)) > F.col("last") + allowed)
        .select("functional_location", F.col("last").alias("silent_since"), (F.col("last") + allowed).alias("raised_at"), "ended_at")
    )


def _slot(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batch ``batch_id`` stored at ``path``."""
    if not path_exists(spark, f"{path}/slot={batch_id % 2}"):
        return None
    return spark.read.parquet(path).where((F.col("slot") == batch_id % 2) & (F.col("batch_id") == batch_id)).drop("slot", "batch_id")


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    overwrite_partitions(rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)}), path, "slot")


def update_alarms(batch: DataFrame, batch_id: int, path: str, silent_hours: int = SILENT_HOURS) -> None:
    """Add a micro-batch of readings to the stored spans, and store the alarms as of now."""
    spark = batch.sparkSession
    gap = silent_hours + 1 / 3_600_000_000  # a microsecond more, as readings that far apart still belong together
    spans, before = reading_spans(batch, gap), _slot(spark, f"{path}/spans", batch_id - 1)
    if before is not None:
        spans = merge_spans(spans.unionByName(before), gap)
    spans = materialize(spans)
    _store(spans, f"{path}/spans", batch_id)
    _store(silences(spans, silent_hours), f"{path}/alarms", batch_id)
    _store(spark.createDataFrame([(0,)], "spans int"), f"{path}/batches", batch_id)


def start_silence_stream(
    readings: DataFrame, path: str, checkpoint_path: str, silent_hours: int = SILENT_HOURS, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the alarms at ``path`` up to date with a stream of readings."""
    writer = (
        readings.select("functional_location", "timestamp")
        .writeStream.foreachBatch(lambda batch, batch_id: update_alarms(batch, batch_id, path, silent_hours))
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    """The alarms as of the last micro-batch; those without ``ended_at`` are still on."""
    newest = spark.read.parquet(f"{path}/batches").agg(F.max("batch_id")).first()[0]
    columns = "functional_location string, silent_since timestamp, raised_at timestamp, ended_at timestamp"
    found = _slot(spark, f"{path}/alarms", newest)
    return found if found is not None else spark.createDataFrame([], columns)
