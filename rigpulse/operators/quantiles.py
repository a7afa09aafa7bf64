"""Sensor percentiles for any range of dates, from stored daily summaries.

A summary is a KLL sketch: a few thousand values that stand for all of a
day's, and that merge with those of other days without losing accuracy. A
new day is summarised once; later questions read only summaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigpulse.functions.numbers import is_present
from rigpulse.functions.timeparse import utc_date
from rigpulse.operators.stats import PERCENTILES, unpivot_sensors
from rigpulse.sources.lake import write_partitioned

# Ranks are then off by under half a percent of the values in 99 of 100 cases, and by 1% practically never.
SKETCH_SIZE = 1200
SERIES = ["equipment_type", "sensor"]


def daily_summaries(bronze: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``equipment_type, sensor, reading_date, values, sketch`` for each day with values; NULL and NaN are none."""
    long = unpivot_sensors(bronze, ["equipment_type", "timestamp"]).where(is_present("value"))
    return long.groupBy(*SERIES, utc_date("timestamp").alias("reading_date")).agg(
        F.count("*").alias("values"), F.kll_sketch_agg_double("value", sketch_size).alias("sketch")
    )


def store_summaries(bronze: DataFrame, path: str) -> None:
    """Summarise readings at ``path`` by date; dates stored before are replaced as a whole."""
    write_partitioned(daily_summaries(bronze), path, "reading_date", dynamic=True)


def _merged(summaries: DataFrame, keys: list[str]) -> DataFrame:
    sketch = F.kll_merge_agg_double("sketch").alias("sketch")
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES]
    return summaries.groupBy(*keys).agg(F.sum("values").alias("values"), sketch).select(*keys, "values", *quantiles)


def percentiles_between(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """``equipment_type, sensor, values, p50, p95, p99`` over the dates from ``first`` to ``last``."""
    return _merged(spark.read.parquet(path).where(F.col("reading_date").between(F.lit(first), F.lit(last))), SERIES)


def trailing_percentiles(spark: SparkSession, path: str, days: int = 28) -> DataFrame:
    """The same for each stored date, over the ``days`` ending with it."""
    stored = spark.read.parquet(path)
    covers = F.explode(F.sequence(F.col("reading_date"), F.date_add("reading_date", days - 1))).alias("_date")
    spread = stored.select(*SERIES, "values", "sketch", covers).withColumnRenamed("_date", "reading_date")
    keys = [*SERIES, "reading_date"]
    return _merged(spread.join(stored.select(*keys), keys, "left_semi"), keys)
