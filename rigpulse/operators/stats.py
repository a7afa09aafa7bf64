"""Aggregate analyses over silver readings.

Every analysis here is a ``groupBy`` (or ``rollup``) whose partial
aggregation runs before the shuffle, so a position that carries a large share
of all readings is reduced map-side and never lands whole in one task.
"Latest row per group" questions use ``max``/``min`` of a struct whose first
fields are the ordering keys: an associative aggregate, not a window.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigpulse.functions.numbers import is_finite, is_present, present_or_null
from rigpulse.functions.timeparse import hours_between, utc_date, utc_month_start
from rigpulse.schemas import DAILY_STATS_COLUMNS, SENSORS
from rigpulse.session import materialize, small_side


def _sensor_aggs(prefixes=("min", "max", "avg")) -> list[Column]:
    fns = {"min": F.min, "max": F.max, "avg": F.avg}
    return [fns[p](present_or_null(s)).alias(f"{p}_{s}") for s in SENSORS for p in prefixes]


def daily_position_stats(silver: DataFrame) -> DataFrame:
    """Per position and UTC reading day: row count, sensor min/max/avg, warnings and maintenance flags."""
    return (
        silver.groupBy("functional_location", utc_date("timestamp").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            *_sensor_aggs(),
            F.count_if(F.col("equipment_status") == "WARNING").alias("warnings"),
            F.count_if(F.col("maintenance_needed") == "YES").alias("maintenance_flags"),
        )
        .select(*DAILY_STATS_COLUMNS)
    )


def warning_rate_by_type_month(silver: DataFrame) -> DataFrame:
    """Monthly share of warnings and maintenance flags per equipment model."""
    return silver.groupBy("equipment_type", "manufacturer", utc_month_start("timestamp").alias("month_start")).agg(
        F.count("*").alias("readings"),
        F.avg(F.when(F.col("equipment_status") == "WARNING", 1.0).otherwise(0.0)).alias("warning_rate"),
        F.avg(F.when(F.col("maintenance_needed") == "YES", 1.0).otherwise(0.0)).alias("maintenance_rate"),
    )


def location_rollup(silver: DataFrame) -> DataFrame:
    """Readings, warnings and distinct positions by (country, region), by country, and in total."""
    gid = F.grouping_id("country", "region")
    return (
        silver.rollup("country", "region")
        .agg(
            gid.alias("_gid"),
            F.count("*").alias("readings"),
            F.count_if(F.col("equipment_status") == "WARNING").alias("warnings"),
            F.count_distinct("functional_location").alias("positions"),
        )
        .select(
            "country",
            "region",
            F.when(F.col("_gid") == 0, "region").when(F.col("_gid") == 1, "country").otherwise("total").alias("level"),
            "readings",
            "warnings",
            "positions",
        )
    )


def status_flag_crosstab(silver: DataFrame) -> DataFrame:
    """Counts of each (status, maintenance) pair per equipment type."""

    def pair(status: str, flag: str) -> Column:
        return F.count_if((F.col("equipment_status") == status) & (F.col("maintenance_needed") == flag))

    return silver.groupBy("equipment_type").agg(
        pair("NORMAL", "NO").alias("normal_no"),
        pair("NORMAL", "YES").alias("normal_yes"),
        pair("WARNING", "NO").alias("warning_no"),
        pair("WARNING", "YES").alias("warning_yes"),
        F.count("*").alias("total"),
    )


def top_warning_positions(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` positions with the most warning readings (ties by position), ranked 1..k.

    Counting is a partially aggregated ``groupBy``; the top-k is Spark's
    ordered take (per-partition heaps), so only ``k`` rows per partition move.
    """
    is_warn = F.col("equipment_status") == "WARNING"
    counted = silver.groupBy("functional_location").agg(
        F.count_if(is_warn).alias("warnings"),
        F.count("*").alias("readings"),
        F.max(F.when(is_warn, F.col("timestamp"))).alias("last_warning"),
    )
    top = counted.where(F.col("warnings") > 0).orderBy(F.desc("warnings"), F.asc("functional_location")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("warnings"), F.asc("functional_location")))
    return top.select(rank.cast("int").alias("rank"), "functional_location", "warnings", "readings", "last_warning")


def position_latest_status(silver: DataFrame) -> DataFrame:
    """Latest reading of each position; ties prefer WARNING, then YES, then the hottest (NULL last)."""
    latest = F.max(
        F.struct(
            F.col("timestamp"),
            (F.col("equipment_status") == "WARNING").alias("w"),
            (F.col("maintenance_needed") == "YES").alias("y"),
            F.col("temperature").isNotNull().alias("tn"),
            F.col("temperature"),
            F.col("equipment_type"),
            F.col("manufacturer"),
            F.col("pressure"),
            F.col("vibration"),
            F.col("flow_rate"),
            F.col("equipment_status"),
            F.col("maintenance_needed"),
        )
    ).alias("r")
    return silver.groupBy("functional_location").agg(latest).select(
        "functional_location",
        "r.timestamp",
        "r.equipment_type",
        "r.manufacturer",
        "r.temperature",
        "r.pressure",
        "r.vibration",
        "r.flow_rate",
        "r.equipment_status",
        "r.maintenance_needed",
    )


def equipment_age_profile(silver: DataFrame) -> DataFrame:
    """Positions and those needing maintenance per (type, whole years of age), from each position's latest row.

    Ties on the latest time prefer the youngest age, then YES, then the
    alphabetically first type.
    """
    pick = F.min(
        F.struct(
            (-F.unix_micros("timestamp")).alias("neg_ts"),
            F.col("equipment_age_days"),
            F.when(F.col("maintenance_needed") == "YES", 0).otherwise(1).alias("yes_first"),
            F.col("equipment_type"),
            F.col("maintenance_needed"),
        )
    ).alias("r")
    latest = silver.groupBy("functional_location").agg(pick)
    band = F.greatest(F.floor(F.col("r.equipment_age_days") / 365), F.lit(0)).cast("int")
    return latest.groupBy(F.col("r.equipment_type").alias("equipment_type"), band.alias("age_band")).agg(
        F.count("*").alias("positions"),
        F.count_if(F.col("r.maintenance_needed") == "YES").alias("needing_maintenance"),
    )


def fiscal_maintenance_summary(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Fact rows by fiscal period of their last maintenance day, split by maintenance flag."""
    days = materialize(dim_date_df.select("date", "fiscal_year", "fiscal_quarter"))
    joined = fact.select(
        "functional_location", "equipment_age_days", "maintenance_needed", utc_date("last_maintenance_date").alias("date")
    ).join(small_side(days), "date", "inner")
    return joined.groupBy("fiscal_year", "fiscal_quarter", "maintenance_needed").agg(
        F.count("*").alias("readings"),
        F.count_distinct("functional_location").alias("positions"),
        F.avg("equipment_age_days").cast("double").alias("avg_equipment_age_days"),
    )


def stale_positions(bronze: DataFrame, silent_hours: float = 72.0) -> DataFrame:
    """Positions whose latest reading lies more than ``silent_hours`` before the feed's end."""
    feed_end = bronze.select(F.max("timestamp")).scalar()
    per = bronze.groupBy("functional_location").agg(F.max("timestamp").alias("last_reading"), F.count("*").alias("readings"))
    return (
        per.withColumn("hours_silent", hours_between(feed_end, F.col("last_reading")))
        .where(F.col("hours_silent") > silent_hours)
        .select("functional_location", "last_reading", "hours_silent", "readings")
    )


def unpivot_sensors(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and sensor: ``keep`` columns, ``sensor`` name and ``value``."""
    pairs = ", ".join(f"'{s}', `{s}`" for s in SENSORS)
    return df.selectExpr(*[f"`{c}`" for c in keep], f"stack({len(SENSORS)}, {pairs}) as (sensor, value)")


PERCENTILES = (50, 95, 99)


def sensor_percentiles_by_type(bronze: DataFrame, percentiles=PERCENTILES, num_partitions: int | None = None) -> DataFrame:
    """Exact percentiles per (type, sensor): the smallest observed v with at least p% of values <= v.

    Values are first counted per distinct value (a partially aggregated
    ``groupBy``). Nothing bounds how many distinct values one (type, sensor)
    has, so the counts are range-partitioned over (type, sensor, value): one
    group spreads over consecutive partitions, running counts are taken
    within each partition, and each partition's offset into its group comes
    from a small table of per-partition totals. No task ever holds a whole
    group.
    """
    long = unpivot_sensors(bronze, ["equipment_type"])
    present = long.where(is_present("value"))
    group = ["equipment_type", "sensor"]
    counts = present.groupBy(*group, "value").agg(F.count("*").alias("n"))
    parts = num_partitions or max(1, int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = materialize(
        counts.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in group], F.col("value"))
        .withColumn("_part", F.spark_partition_id())
    )
    per_part = ranged.groupBy(*group, "_part").agg(F.sum("n").alias("_pn"))
    offsets = materialize(
        per_part.select(
            *group,
            "_part",
            F.coalesce(
                F.sum("_pn").over(Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_offset"),
            F.sum("_pn").over(Window.partitionBy(*group)).alias("total"),
        )
    )
    local = Window.partitionBy(*group, "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = (
        ranged.withColumn("_local", F.sum("n").over(local))
        .join(small_side(offsets), [*group, "_part"])
        .withColumn("cum", F.col("_local") + F.col("_offset"))
    )
    picks = cum.groupBy(*group).agg(
        *[F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("value"))).alias(f"p{p}") for p in percentiles]
    )
    totals = long.groupBy(*group).agg(F.count_if(is_present("value")).alias("values"))
    return totals.join(picks, group, "left").select(*group, "values", *[f"p{p}" for p in percentiles])


def approx_sensor_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate p50/p95/p99 per (type, sensor); rank error about 1/``accuracy``."""
    long = unpivot_sensors(bronze, ["equipment_type"])
    q = F.percentile_approx(present_or_null("value"), [0.5, 0.95, 0.99], accuracy).alias("q")
    return long.groupBy("equipment_type", "sensor").agg(F.count_if(is_present("value")).alias("values"), q).select(
        "equipment_type", "sensor", "values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def sensor_zscore_outliers(silver: DataFrame, threshold: float = 3.0, min_values: int = 10) -> DataFrame:
    """Readings more than ``threshold`` sample standard deviations from their position's mean, per sensor.

    A position with an infinite value has no deviation, and so no outliers.
    Position statistics are aggregated, materialized and joined back; the
    join broadcasts them only when their row count allows it.
    """
    long = unpivot_sensors(silver, ["functional_location", "timestamp"]).where(is_present("value"))
    stats = materialize(
        long.groupBy("functional_location", "sensor").agg(
            F.avg("value").alias("mean"), F.stddev_samp("value").alias("dev"), F.count("*").alias("n")
        ).where((F.col("dev") > 0) & is_finite("dev") & (F.col("n") >= min_values))
    )
    z = (F.col("value") - F.col("mean")) / F.col("dev")
    return (
        long.join(small_side(stats), ["functional_location", "sensor"], "inner")
        .withColumn("zscore", z)
        .where(F.abs("zscore") > threshold)
        .select("functional_location", "timestamp", "sensor", "value", "zscore")
    )


def sensor_drift(silver: DataFrame, k: float = 0.5, h: float = 5.0) -> DataFrame:
    """Slow drifts of a position's daily sensor mean away from its equipment type's level (CUSUM).

    Each (position, type, sensor) series of daily means (NaN and NULL
    skipped) is standardized by the mean and sample deviation of all daily
    means of that type and sensor; days with an infinite value are left out. Two one-sided cumulative sums run over the
    days, ``S = max(0, S_prev + z - k)`` upwards and the same with ``-z``
    downwards; a series drifts in a direction on the days its sum exceeds
    ``h``. The recursion equals the running sum minus its running minimum
    (floored at 0), so it is a window over the series' days: one row per
    position and day, never per reading. One row per series and direction
    that drifts: the first such day, the number of such days and the peak sum.
    """
    long = unpivot_sensors(silver, ["functional_location", "equipment_type", "timestamp"]).where(is_present("value"))
    series = ["functional_location", "equipment_type", "sensor"]
    daily = long.groupBy(*series, utc_date("timestamp").alias("day")).agg(F.avg("value").alias("daily_mean")).where(is_finite("daily_mean"))
    level = materialize(
        daily.groupBy("equipment_type", "sensor").agg(F.avg("daily_mean").alias("_mu"), F.stddev_samp("daily_mean").alias("_sd"))
    )
    z = (F.col("daily_mean") - F.col("_mu")) / F.col("_sd")
    scored = daily.join(small_side(level), ["equipment_type", "sensor"]).where(F.col("_sd") > 0).withColumn("_z", z)
    sides = scored.select(*series, "day", F.explode(F.array(
        F.struct(F.lit("up").alias("direction"), (F.col("_z") - F.lit(k)).alias("x")),
        F.struct(F.lit("down").alias("direction"), (-F.col("_z") - F.lit(k)).alias("x")),
    )).alias("_s")).select(*series, "day", "_s.direction", "_s.x")
    w = Window.partitionBy(*series, "direction").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = sides.withColumn("_p", F.sum("x").over(w))
    cusum = running.withColumn("cusum", F.col("_p") - F.least(F.min("_p").over(w), F.lit(0.0)))
    alarms = cusum.where(F.col("cusum") > h)
    return alarms.groupBy(*series, "direction").agg(
        F.min("day").alias("first_drift_day"), F.count("*").alias("drift_days"), F.max("cusum").alias("peak_cusum")
    )
