"""Idempotent table sinks for ``foreachBatch``.

A micro-batch may be replayed after a failure (its output written, its
commit not yet recorded), so both sinks give the same table when the same
batch is applied twice. Tables are partitioned, and a batch reads and
rewrites only the partitions it touches; merged rows are materialized before
the overwrite so a table is never read while it is being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigpulse.session import materialize
from rigpulse.sources.lake import overwrite_partitions, path_exists, read_partitions


def upsert_by_key(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Replace rows of ``path`` whose ``keys`` appear in ``batch`` and add the rest.

    ``partition_col`` must be a function of ``keys``, so every row of a key
    lives in one partition.
    """
    merged = batch
    if path_exists(spark, path):
        stored = read_partitions(spark, path, partition_col, batch)
        merged = stored.join(batch.select(*keys).distinct(), keys, "left_anti").select(*batch.columns).unionByName(batch)
    overwrite_partitions(materialize(merged), path, partition_col)


def store_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store a batch's rows under its own ``batch_id`` partition, which a replay replaces."""
    overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path, "batch_id")
