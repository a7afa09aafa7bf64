"""Cheap approximate answers and reproducible samples.

These trade exactness for a single pass with bounded memory per group:
HyperLogLog++ for distinct counts, Spark's percentile sketch for quantiles,
and hash-based Bernoulli draws for samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.functions.timeparse import utc_date
from rigpulse.schemas import BRONZE_COLUMNS


def approx_daily_positions(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting positions per UTC day (HyperLogLog++), with the exact row count.

    Repeated rows cannot change a distinct-count sketch.
    """
    return bronze.groupBy(utc_date("timestamp").alias("reading_date")).agg(
        F.approx_count_distinct("functional_location", rsd).alias("approx_positions"),
        F.count("*").alias("readings"),
    )


def heavy_hitter_positions(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Positions producing at least ``share`` of all rows, with their row counts.

    Counts are exact: a partially aggregated ``groupBy`` reduces a hot
    position map-side, and the total is a scalar subquery, not a join.
    """
    total = bronze.select(F.count("*")).scalar()
    counts = bronze.groupBy("functional_location").agg(F.count("*").alias("approx_readings"))
    return counts.where(F.col("approx_readings") >= total * F.lit(share)).select("functional_location", "approx_readings")


def stratified_reading_sample(bronze_with_draw: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Keep each row independently with probability ``fraction``, using its ``_draw``.

    Draws come from :func:`rigpulse.operators.cleaning.bronze_clean_with_draw`
    and depend only on row content and seed, so every equipment type is
    sampled at the same rate and the same seed and input give the same rows
    however the data is partitioned.
    """
    return bronze_with_draw.where(F.col("_draw") < fraction).select(*BRONZE_COLUMNS)
