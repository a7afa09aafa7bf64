"""Streaming ingest of arriving feed files into bronze.

Files landing in a folder are read as a stream under the declared feed
schema and cleaned as in batch cleaning. However late a row arrives, it is
kept, and a copy of a row is dropped, however long ago the first one came:
every stored row carries a 128-bit hash of its delivered values, and a
micro-batch is compared with the stored rows of the reading days it touches.
Each micro-batch is written once, to a folder of its own, so a replay after
a failure neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rigpulse.functions.timeparse import utc_date
from rigpulse.operators.cleaning import cast_measures, parse_timestamps, uppercase_labels
from rigpulse.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, FEED_COLUMNS, FEED_SCHEMA
from rigpulse.sources.lake import path_exists, write_partitioned

_ROW_HASHES = ["row_hash_1", "row_hash_2"]
# What the stored table holds besides the bronze columns; the last two are its folders.
_STORED_SCHEMA = T.StructType(
    [
        *BRONZE_SCHEMA.fields,
        *(T.StructField(name, T.LongType()) for name in (*_ROW_HASHES, "batch_id")),
        T.StructField("reading_day", T.DateType()),
    ]
)


# A micro-batch takes files up to this size together, so a folder of many small files is a few batches.
BATCH_BYTES = 1024**3


def arriving_files(spark: SparkSession, source_dir: str, glob: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream, in arrival order.

    Whatever has a name matching ``glob`` is read: a single file, or a folder
    with the part files of a delivery, whose own names don't matter.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{source_dir.rstrip('/')}/{glob}")


def feed_stream(spark: SparkSession, source_dir: str, glob: str = "sensor_readings*", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Feed files arriving in ``source_dir`` (see :func:`arriving_files`) under the declared feed schema."""
    return arriving_files(spark, source_dir, glob, FEED_SCHEMA, batch_bytes)


def add_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Clean one micro-batch of raw feed rows and store those that no earlier batch has.

    Incomplete rows are dropped before de-duplication here (batch cleaning
    drops them after); both orders keep the same rows, since whether a row is
    complete depends only on its values. A batch already stored is left as it is.
    """
    spark = batch.sparkSession
    target = f"{table_path}/batch_id={batch_id}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    parsed = parse_timestamps(batch.select(*FEED_COLUMNS)).dropna(how="any")
    cols = [F.col(c) for c in FEED_COLUMNS]
    hashes = {name: F.xxhash64(F.lit(n), *cols) for n, name in enumerate(_ROW_HASHES, 1)}
    rows = parsed.withColumns({**hashes, "reading_day": utc_date("timestamp")}).dropDuplicates(_ROW_HASHES)
    if path_exists(spark, table_path):
        days = [r[0] for r in rows.select("reading_day").distinct().collect()]  # one value for each day in the batch
        stored = _stored(spark, table_path).where(F.col("reading_day").isin(days) & (F.col("batch_id") < batch_id))
        rows = rows.join(stored.select(*_ROW_HASHES), _ROW_HASHES, "left_anti")
    cleaned = uppercase_labels(cast_measures(rows)).select(*BRONZE_COLUMNS, *_ROW_HASHES, "reading_day")
    write_partitioned(cleaned, target, "reading_day")


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(table_path)


def read_bronze(spark: SparkSession, table_path: str, batch_id: int | None = None) -> DataFrame:
    """The bronze readings stored so far by :func:`start_bronze_ingest`, or those that one micro-batch added."""
    stored = _stored(spark, table_path)
    if batch_id is not None:
        stored = stored.where(F.col("batch_id") == batch_id)
    return stored.select(*BRONZE_COLUMNS)


def start_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    glob: str = "sensor_readings*",
) -> StreamingQuery:
    """Start adding cleaned feed rows to the bronze table at ``table_path``."""
    writer = (
        feed_stream(spark, source_dir, glob)
        .writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bronze_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """The bronze table written by :func:`start_bronze_ingest`, read as a stream of its files."""
    return spark.readStream.schema(_STORED_SCHEMA).parquet(table_path).select(*BRONZE_COLUMNS)
