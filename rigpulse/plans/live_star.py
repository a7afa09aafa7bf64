"""A stored star that takes in new readings instead of being rebuilt.

The four member tables (``dim_location``, ``dim_equipment``,
``equipment_bridge``, ``dim_date``) only grow: members they lack are
appended and numbered after the highest key in use, so a key that a report
has seen keeps its meaning. The fact gains and loses readings in one of two
ways:

* :func:`load_delivery` merges corrections and late readings. This fact is
  partitioned by reading day, and beside its own columns it stores each
  reading's time, delivery time and a hash of its values, by which a
  delivery finds the rows that it replaces.
* :func:`add_stream_batch` takes bronze, silver and the star one micro-batch
  further. Each batch has a folder of its own in every layer.

Members are stored before the fact rows that name them. A load that stops
half-way and is repeated finds the members it had added and goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rigpulse.functions.timeparse import utc_date
from rigpulse.operators import star as star_ops
from rigpulse.operators.cleaning import split_named
from rigpulse.operators.corrections import IDENTITY, MERGED_COLUMNS, upsert_readings
from rigpulse.operators.enrich import silver_enrich
from rigpulse.operators.keys import sequential_ids
from rigpulse.schemas import BRIDGE_COLUMNS, BRONZE_COLUMNS, DIM_EQUIPMENT_COLUMNS, DIM_LOCATION_COLUMNS, FACT_COLUMNS, SILVER_SCHEMA
from rigpulse.session import materialize, materialize_table
from rigpulse.sources.lake import overwrite_partitions, path_exists, read_partitions, write_partitioned
from rigpulse.streaming import feeds

_HASHES = ["row_hash_1", "row_hash_2"]
_VERSION = ["timestamp", "delivered_at", *_HASHES]


def _next_key(stored: DataFrame, key: str) -> int:
    return stored.agg(F.coalesce(F.max(key) + 1, F.lit(0))).first()[0]


def _add_members(spark: SparkSession, path: str, members: DataFrame, key: str | None = None) -> DataFrame:
    """Append the ``members`` that the table at ``path`` lacks, numbered by ``key``, and return the whole table."""
    names = members.columns
    schema = T.StructType([*members.schema.fields, *([T.StructField(key, T.LongType())] if key else [])])
    exists = path_exists(spark, path)
    new = members.distinct()
    if exists:
        stored = spark.read.schema(schema).parquet(path)
        new = new.join(stored.select(*names), names, "left_anti")
    new = materialize(new)
    if not exists or not new.isEmpty():
        if key:
            first = _next_key(stored, key) if exists else 0
            new = sequential_ids(new, key, names).withColumn(key, F.col(key) + F.lit(first))
        new.select(*schema.names).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _add_silver_members(spark: SparkSession, root: str, silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring the four member tables up to date with ``silver``; returns the location and equipment dimensions."""
    loc = _add_members(spark, f"{root}/dim_location", silver.select("country", "region"), "location_id")
    eq = _add_members(spark, f"{root}/dim_equipment", silver.select("equipment_type", "manufacturer"), "equipment_id")
    _add_members(spark, f"{root}/equipment_bridge", star_ops.equipment_bridge(silver, eq).select(*BRIDGE_COLUMNS))
    _add_members(spark, f"{root}/dim_date", star_ops.dim_date(silver))
    return loc.select(*DIM_LOCATION_COLUMNS), eq.select(*DIM_EQUIPMENT_COLUMNS)


def _fact_rows(silver: DataFrame, loc: DataFrame, eq: DataFrame, first_id: int, keep: list[str]) -> DataFrame:
    keyed = star_ops.join_equipment_key(star_ops.join_location_key(silver, loc), eq)
    rows = sequential_ids(keyed.select(*FACT_COLUMNS[1:], *keep), "measurement_id", ["functional_location", *keep])
    return rows.withColumn("measurement_id", F.col("measurement_id") + F.lit(first_id)).select(*FACT_COLUMNS, *keep)


def read_star_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored fact row with its equipment model and location, looked up through its stored keys."""
    fact = spark.read.parquet(f"{root}/fact_measurements").select(*FACT_COLUMNS)
    eq = spark.read.parquet(f"{root}/dim_equipment")
    loc = spark.read.parquet(f"{root}/dim_location")
    rest = [c for c in FACT_COLUMNS[2:] if c not in ("equipment_id", "location_id")]
    return fact.join(eq, "equipment_id").join(loc, "location_id").select(
        "measurement_id", "functional_location", "equipment_type", "manufacturer", "country", "region", *rest
    )


# ---------------------------------------------------------------- deliveries


def _versions(readings: DataFrame, as_of) -> DataFrame:
    """Silver columns of readings that carry ``delivered_at``, with the hash of each reading's values."""
    hashes = {name: F.xxhash64(F.lit(n), *[F.col(c) for c in MERGED_COLUMNS]) for n, name in enumerate(_HASHES, 1)}
    return silver_enrich(readings.withColumns(hashes), as_of, keep=["delivered_at", *_HASHES])


def store_star(spark: SparkSession, bronze: DataFrame, root: str, as_of) -> None:
    """Build the star of ``bronze`` at ``root``, ready for later deliveries."""
    feed = bronze.select(*BRONZE_COLUMNS).withColumn("delivered_at", F.lit(None).cast("timestamp"))
    silver = materialize_table(_versions(feed, as_of), "silver")
    loc, eq = _add_silver_members(spark, root, silver)
    fact = _fact_rows(silver, loc, eq, 0, _VERSION)
    write_partitioned(fact.withColumn("reading_date", utc_date("timestamp")), f"{root}/fact_measurements", "reading_date")


def load_delivery(spark: SparkSession, delta_clean: DataFrame, root: str, as_of) -> None:
    """Merge a cleaned delivery into the star at ``root``.

    For each position and time the readings delivered last stay. Other readings keep their ``measurement_id``, and
    loading a delivery again changes nothing. Only the reading days that the delivery touches are read and rewritten.
    """
    path = f"{root}/fact_measurements"
    nothing = spark.createDataFrame([], delta_clean.withColumn("anomaly_score", F.lit(None).cast("double")).select(*MERGED_COLUMNS).schema)
    versions = materialize_table(_versions(upsert_readings(nothing, delta_clean), as_of), "delivery")
    stored = read_partitions(spark, path, "reading_date", versions.select(utc_date("timestamp").alias("reading_date")))
    unnamed, stored = split_named(stored, versions.select(*IDENTITY))
    known = stored.groupBy(*IDENTITY).agg(F.max("delivered_at").alias("_known"))
    new = (
        versions.join(known, IDENTITY, "left")
        .where(F.col("_known").isNull() | (F.col("delivered_at") >= F.col("_known")))
        .drop("_known")
        .join(stored.select(*IDENTITY, *_HASHES), [*IDENTITY, *_HASHES], "left_anti")
    )
    new = materialize_table(new, "new_readings")
    if new.isEmpty():
        return
    loc, eq = _add_silver_members(spark, root, new)
    first_id = _next_key(spark.read.parquet(path), "measurement_id")
    added = _fact_rows(new, loc, eq, first_id, _VERSION).withColumn("reading_date", utc_date("timestamp"))
    newest = new.groupBy(*IDENTITY).agg(F.max("delivered_at").alias("_newest"))
    replaced = F.col("_newest").isNotNull() & (F.col("delivered_at").isNull() | (F.col("delivered_at") < F.col("_newest")))
    kept = stored.join(newest, IDENTITY, "left").where(~replaced).select(*added.columns)
    overwrite_partitions(unnamed.select(*added.columns).unionByName(kept).unionByName(added), path, "reading_date")


# ---------------------------------------------------------------- streams


def add_stream_batch(batch: DataFrame, batch_id: int, root: str, as_of) -> None:
    """Take one micro-batch of raw feed rows through bronze, silver and the star at ``root``.

    Each layer skips a batch that it already holds, so a batch may be repeated after a stop at any point.
    """
    spark = batch.sparkSession
    feeds.add_batch(batch, batch_id, f"{root}/bronze")
    silver_path, fact_path = f"{root}/silver/batch_id={batch_id}", f"{root}/gold/fact_measurements/batch_id={batch_id}"
    if not path_exists(spark, f"{silver_path}/_SUCCESS"):
        new = feeds.read_bronze(spark, f"{root}/bronze", batch_id)
        silver_enrich(new, as_of).write.mode("overwrite").parquet(silver_path)
    if not path_exists(spark, f"{fact_path}/_SUCCESS"):
        silver = spark.read.schema(SILVER_SCHEMA).parquet(silver_path)
        loc, eq = _add_silver_members(spark, f"{root}/gold", silver)
        first_id = 0
        if batch_id > 0:
            earlier = spark.read.schema("measurement_id bigint, batch_id bigint").parquet(f"{root}/gold/fact_measurements")
            first_id = _next_key(earlier.where(F.col("batch_id") < batch_id), "measurement_id")
        _fact_rows(silver, loc, eq, first_id, []).write.mode("overwrite").parquet(fact_path)


def start_star_stream(
    spark: SparkSession, source_dir: str, root: str, as_of, available_now: bool = True, glob: str = "sensor_readings*"
) -> StreamingQuery:
    """Start keeping all three layers at ``root`` current with the feed files that arrive in ``source_dir``."""
    writer = (
        feeds.feed_stream(spark, source_dir, glob)
        .writeStream.foreachBatch(lambda batch, batch_id: add_stream_batch(batch, batch_id, root, as_of))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
