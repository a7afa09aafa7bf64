"""Live aggregations over the reading and order streams.

Windowed aggregations keep their state in the streaming checkpoint, bounded
by a watermark equal to the lateness allowance, and run in update mode: each
micro-batch emits the keys it changed, which an idempotent upsert sink
(:mod:`rigpulse.streaming.sinks`) writes into a partitioned table. The final
table therefore holds every window, including those the watermark has not
closed yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigpulse.functions.numbers import present_or_null
from rigpulse.functions.timeparse import utc_date
from rigpulse.operators.orders import merge_order_log
from rigpulse.schemas import ORDER_COLUMNS
from rigpulse.session import materialize
from rigpulse.streaming.sinks import store_batch, upsert_by_key

# How late a reading may be for a window to stay open.
DEFAULT_LATENESS = "16 days"


def _run(df: DataFrame, handler, checkpoint_path: str, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def hourly_rollup(readings: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per position and hour: readings, mean temperature and peak vibration (NaN and NULL skipped)."""
    return (
        readings.withWatermark("timestamp", lateness)
        .groupBy("functional_location", F.window("timestamp", "1 hour"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(present_or_null("temperature")).alias("avg_temperature"),
            F.max(present_or_null("vibration")).alias("max_vibration"),
        )
        .select("functional_location", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "readings", "avg_temperature", "max_vibration")
    )


def sliding_temperature(readings: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per equipment type: mean temperature over 1-hour windows starting every 15 minutes."""
    return (
        readings.withWatermark("timestamp", lateness)
        .groupBy("equipment_type", F.window("timestamp", "1 hour", "15 minutes"))
        .agg(F.count("*").alias("readings"), F.avg(present_or_null("temperature")).alias("avg_temperature"))
        .select("equipment_type", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "readings", "avg_temperature")
    )


def start_upsert_stream(
    spark: SparkSession,
    df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    keys: list[str],
    day_col: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run an update-mode aggregation into a day-partitioned table, upserting each batch by ``keys``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch.withColumn("_day", utc_date(day_col)))
        upsert_by_key(spark, rows, table_path, keys, "_day")

    return _run(df, handle, checkpoint_path, "update", available_now)


def start_order_state_stream(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str, glob: str = "maintenance_orders*", available_now: bool = True
) -> StreamingQuery:
    """Keep the current state of every work order from the streaming change log.

    Each micro-batch is merged into the state table with the same rule as the
    batch job, so late or repeated revisions never regress an order.
    """
    from rigpulse.streaming.feeds import arriving_files

    schema = spark.read.parquet(f"{source_dir.rstrip('/')}/{glob}").schema
    log = arriving_files(spark, source_dir, glob, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        from rigpulse.sources.lake import utc_instants

        merge_order_log(spark, materialize(utc_instants(batch.select(*ORDER_COLUMNS))), table_path)

    return _run(log, handle, checkpoint_path, "append", available_now)


def arrival() -> list[Column]:
    """Where a row of a Parquet stream stands in arrival order: its ``block`` of a file, older files first, and its ``row``.

    A task may read blocks of several files in any order, so its own row order doesn't tell.
    """
    block = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start")
    return [block.alias("block"), F.col("_metadata.row_index").alias("row")]


def batch_lateness(batch: DataFrame, high_water) -> DataFrame:
    """Lateness figures of one batch of arrivals, per site and reading day.

    A reading's lateness is how far its time lies behind the newest reading
    time seen before it in arrival order (earlier batches' high-water mark and
    earlier rows of the batch), or 0 when it is the newest so far. Rows arrive
    in the order of their columns ``block`` and ``row`` (see :func:`arrival`),
    or as the batch holds them where it lacks these.
    """
    from rigpulse.operators.sequence import carry_forward

    placed = {"block", "row"} <= set(batch.columns)
    rows = batch.select(
        "functional_location",
        "timestamp",
        (F.col("block") if placed else F.spark_partition_id()).alias("_bucket"),
        (F.col("row") if placed else F.monotonically_increasing_id()).alias("_seq"),
    )
    rows = materialize(rows)
    prior = carry_forward(rows, [], [F.col("_seq")], {"_seen": F.col("timestamp")})
    seen = F.greatest(F.col("_seen"), F.lit(high_water).cast("timestamp")) if high_water is not None else F.col("_seen")
    lag_h = F.greatest((F.unix_micros(seen) - F.unix_micros("timestamp")) / F.lit(3_600_000_000.0), F.lit(0.0))
    per = prior.select(
        F.upper(F.split("functional_location", "-")[0]).alias("site_code"),
        utc_date("timestamp").alias("reading_date"),
        F.coalesce(lag_h, F.lit(0.0)).alias("lag"),
    )
    return per.groupBy("site_code", "reading_date").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("lag") > 0).alias("late_readings"),
        F.sum("lag").alias("total_lateness_hours"),
        F.max("lag").alias("max_lateness_hours"),
    )


def read_lateness(spark: SparkSession, table_path: str) -> DataFrame:
    """Lateness per site and reading day over all batches that :func:`start_lateness_monitor` has stored."""
    late = F.sum("late_readings")
    return (
        spark.read.parquet(table_path)
        .groupBy("site_code", "reading_date")
        .agg(
            F.sum("readings").alias("readings"),
            late.alias("late_readings"),
            F.max("max_lateness_hours").alias("max_lateness_hours"),
            F.when(late > 0, F.sum("total_lateness_hours") / late).alias("avg_lateness_hours"),
        )
    )


def start_lateness_monitor(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Measure how late feed readings arrive, per site and reading day, as files stream in.

    Each batch stores its own figures, and beside them the newest reading time
    it saw, so lateness carries across batches and restarts and a replayed
    batch replaces what it stored before.
    """
    from rigpulse.functions.timeparse import parse_feed_time
    from rigpulse.sources.lake import path_exists
    from rigpulse.streaming.feeds import feed_stream

    marks = f"{table_path}_high_water"
    arrivals = feed_stream(spark, source_dir).select(
        "functional_location", parse_feed_time("timestamp").alias("timestamp"), *arrival()
    ).where(F.col("timestamp").isNotNull() & F.col("functional_location").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        high = None
        if path_exists(spark, marks):
            high = spark.read.parquet(marks).where(F.col("batch_id") < batch_id).agg(F.max("high_water")).first()[0]
        rows = materialize(batch)
        store_batch(batch_lateness(rows, high), batch_id, table_path)
        store_batch(rows.agg(F.max("timestamp").alias("high_water")), batch_id, marks)

    return _run(arrivals, handle, checkpoint_path, "append", available_now)
