"""Every version of each reading, with the time from which it was known.

A report made on a past day can be repeated from the readings as they were
known then, before later corrections. The feed's rows are known from the
start; each delivery adds a version of the readings it names and closes the
one before. Versions are stored by reading day, and a delivery reads and
rewrites only the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigpulse.functions.timeparse import utc_date
from rigpulse.operators.cleaning import parse_timestamps, split_named, uppercase_labels
from rigpulse.operators.corrections import DELTA_CONTENT, IDENTITY
from rigpulse.schemas import BRONZE_COLUMNS
from rigpulse.sources.lake import overwrite_partitions, read_partitions, write_partitioned

VERSION_COLUMNS = [*BRONZE_COLUMNS, "known_from", "known_to"]


def delivered_versions(delta: DataFrame) -> DataFrame:
    """Cleaned rows of later deliveries, each known from its ``delivered_at``; repeats within a delivery count once."""
    parsed = parse_timestamps(delta.select(*DELTA_CONTENT, "delivered_at"))
    rows = uppercase_labels(parsed.dropna(how="any")).distinct()
    return rows.select(*DELTA_CONTENT, F.lit(None).cast("double").alias("anomaly_score"), F.col("delivered_at").alias("known_from"))


def _closed(rows: DataFrame) -> DataFrame:
    """Set ``known_to`` of every row to the start of its reading's next version."""
    versions = rows.select(*IDENTITY, F.col("known_from").alias("_from")).distinct()
    by_time = Window.partitionBy(*IDENTITY).orderBy(F.col("_from").asc_nulls_first())  # a reading's few versions
    ends = versions.withColumn("known_to", F.lead("_from").over(by_time))
    return rows.join(ends, IDENTITY).where(F.col("known_from").eqNullSafe(F.col("_from"))).select(*VERSION_COLUMNS)


def store_versions(bronze: DataFrame, path: str) -> None:
    """Store cleaned feed readings as the first versions, known from the start."""
    unknown = F.lit(None).cast("timestamp")
    rows = bronze.select(*BRONZE_COLUMNS).withColumns({"known_from": unknown, "known_to": unknown})
    write_partitioned(rows.withColumn("reading_date", utc_date("timestamp")), path, "reading_date")


def add_versions(spark: SparkSession, path: str, delivered: DataFrame) -> None:
    """Add the rows of :func:`delivered_versions` to the stored history; adding them again changes nothing.

    Deliveries may be added in any order.
    """
    days = delivered.select(utc_date("timestamp").alias("reading_date"))
    stored = read_partitions(spark, path, "reading_date", days).select(*VERSION_COLUMNS)
    unnamed, named = split_named(stored, delivered.select(*IDENTITY))
    named = named.drop("known_to")
    first, later = named.where("known_from IS NULL"), named.where("known_from IS NOT NULL")
    rows = first.unionByName(later.unionByName(delivered).distinct())
    merged = unnamed.unionByName(_closed(rows))
    overwrite_partitions(merged.withColumn("reading_date", utc_date("timestamp")), path, "reading_date")


def readings_known_at(spark: SparkSession, path: str, moment: str | None = None) -> DataFrame:
    """The readings as known at a UTC time; without one, those known now."""
    rows = spark.read.parquet(path)
    if moment is None:
        return rows.where("known_to IS NULL").select(*BRONZE_COLUMNS)
    at = F.lit(f"{moment}Z").cast("timestamp")
    known = (F.col("known_from").isNull() | (F.col("known_from") <= at)) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return rows.where(known).select(*BRONZE_COLUMNS)
