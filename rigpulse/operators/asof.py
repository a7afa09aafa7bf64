"""Time-correct joins of readings to the register and to work orders.

``readings_install_asof`` is an interval join: equality on position plus a
validity range, evaluated as a join condition after the equi-join on
position. The register side is broadcast only when its counted size allows.

``reading_last_order_asof`` is an as-of join. Joining every reading to every
earlier order of its position would emit all pairs, so instead readings and
orders are merged into one time-ordered stream per position and each reading
takes the latest order seen so far: a running ``max`` over (opened_at,
order_id), computed with the bucketed scan of :mod:`rigpulse.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.functions.numbers import WHITE_SPACE
from rigpulse.functions.timeparse import hours_between
from rigpulse.operators.sequence import DAY_SECONDS, carry_forward, with_bucket
from rigpulse.session import materialize, small_side


def readings_install_asof(bronze: DataFrame, register: DataFrame) -> DataFrame:
    """Each reading with every register row valid at its time (left join; repeats kept)."""
    reg = materialize(
        register.select(
            F.col("functional_location").alias("_fl"),
            "install_id",
            F.col("equipment_type").alias("registered_type"),
            F.col("manufacturer").alias("registered_manufacturer"),
            "installed_at",
            "removed_at",
        )
    )
    r = bronze.select(
        "functional_location",
        "timestamp",
        F.col("equipment_type").alias("reading_type"),
        F.col("manufacturer").alias("reading_manufacturer"),
    )
    cond = (
        (r["functional_location"] == reg["_fl"])
        & (reg["installed_at"] <= r["timestamp"])
        & (reg["removed_at"].isNull() | (r["timestamp"] < reg["removed_at"]))
    )
    return r.join(small_side(reg), cond, "left").select(
        "functional_location", "timestamp", "reading_type", "reading_manufacturer", "install_id", "registered_type", "registered_manufacturer"
    )


def register_feed_mismatch(bronze: DataFrame, register: DataFrame) -> DataFrame:
    """Positions whose readings name a model that no valid register row has, or have no valid row.

    Models compare after trimming and upper-casing. Readings are first
    counted per distinct (position, time, model), so repeats are weighed
    without being joined one by one.
    """
    keys = ["functional_location", "timestamp", "reading_type", "reading_manufacturer"]
    readings = bronze.groupBy(
        "functional_location", "timestamp", F.col("equipment_type").alias("reading_type"), F.col("manufacturer").alias("reading_manufacturer")
    ).agg(F.count("*").alias("_n"))
    asof = readings_install_asof(
        readings.select(
            "functional_location", "timestamp", F.col("reading_type").alias("equipment_type"), F.col("reading_manufacturer").alias("manufacturer")
        ).distinct(),
        register,
    )

    def norm(c):
        return F.upper(F.btrim(F.col(c), F.lit(WHITE_SPACE)))

    same = (norm("reading_type") == norm("registered_type")) & (norm("reading_manufacturer") == norm("registered_manufacturer"))
    verdict = asof.groupBy(*keys).agg(
        F.max(F.coalesce(same, F.lit(False))).alias("_matched"), F.max(F.col("install_id").isNotNull()).alias("_registered")
    )
    bad = readings.join(verdict, keys, "left").where(~F.col("_matched"))
    return bad.groupBy("functional_location").agg(
        F.sum("_n").alias("mismatched"),
        F.sum(F.when(~F.col("_registered"), F.col("_n")).otherwise(0)).alias("unregistered"),
        F.min("timestamp").alias("first_mismatch"),
    )


def reading_last_order_asof(
    bronze: DataFrame, current_orders: DataFrame, bucket_seconds: int = DAY_SECONDS, widths: DataFrame | None = None
) -> DataFrame:
    """Each reading with the latest order opened at its position at or before its time.

    Ties on ``opened_at`` go to the greatest ``order_id``; a reading with no
    such order gets NULLs.
    """
    readings = bronze.select(
        "functional_location", F.col("timestamp").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("struct<opened_at:timestamp,order_id:bigint,order_type:string>").alias("_order")
    )
    orders = current_orders.select(
        "functional_location",
        F.col("opened_at").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("opened_at"), F.col("order_id"), F.upper("order_type").alias("order_type")).alias("_order"),
    )
    stream = with_bucket(readings.unionByName(orders), ts="_t", seconds=bucket_seconds, widths=widths)
    # Orders sort before readings at the same instant, so "at or before" includes equality.
    scanned = carry_forward(
        stream, ["functional_location"], [F.col("_t"), F.col("_kind"), F.col("_order")], {"_last": F.col("_order")}, inclusive=True
    )
    return scanned.where(F.col("_kind") == 1).select(
        "functional_location",
        F.col("_t").alias("timestamp"),
        F.col("_last.order_id").alias("order_id"),
        F.col("_last.order_type").alias("order_type"),
        F.col("_last.opened_at").alias("opened_at"),
        hours_between(F.col("_t"), F.col("_last.opened_at")).alias("hours_since_order"),
    )


def register_coverage(bronze: DataFrame, register: DataFrame) -> DataFrame:
    """Positions where the feed and the asset register disagree about what is installed when.

    Per position: its readings, those at times no registered installation
    covers (``unregistered_readings``, with the first such time), its
    installations after collapsing double registrations, and those that
    never report a reading while installed (``silent_installations``). Only
    positions with something to repair are returned. Readings are reduced to
    one row per (position, time) with their count before the interval join,
    and the join broadcasts the register only when its counted size allows.
    """
    from rigpulse.operators.orders import register_dedup

    units = materialize(register_dedup(register).select("install_id", "functional_location", "installed_at", "removed_at"))
    times = bronze.groupBy("functional_location", "timestamp").agg(F.count("*").alias("_n"))
    reg = units.select(F.col("functional_location").alias("_fl"), "install_id", "installed_at", "removed_at")
    cond = (
        (times["functional_location"] == reg["_fl"])
        & (reg["installed_at"] <= times["timestamp"])
        & (reg["removed_at"].isNull() | (times["timestamp"] < reg["removed_at"]))
    )
    matched = times.join(small_side(reg), cond, "left").select("functional_location", "timestamp", "_n", "install_id")
    per_time = matched.groupBy("functional_location", "timestamp").agg(
        F.max("_n").alias("_n"), F.max(F.col("install_id").isNotNull()).alias("_covered")
    )
    reading_side = per_time.groupBy("functional_location").agg(
        F.sum("_n").alias("readings"),
        F.sum(F.when(~F.col("_covered"), F.col("_n")).otherwise(0)).alias("unregistered_readings"),
        F.min(F.when(~F.col("_covered"), F.col("timestamp"))).alias("first_unregistered"),
    )
    reporting = matched.where(F.col("install_id").isNotNull()).select("install_id").distinct().withColumn("_reports", F.lit(True))
    unit_side = units.join(reporting, "install_id", "left").groupBy("functional_location").agg(
        F.count("*").alias("installations"), F.count_if(F.col("_reports").isNull()).alias("silent_installations")
    )
    both = reading_side.join(unit_side, "functional_location", "full_outer")
    zero = F.lit(0).cast("long")
    out = both.select(
        "functional_location",
        F.coalesce("readings", zero).alias("readings"),
        F.coalesce("unregistered_readings", zero).alias("unregistered_readings"),
        "first_unregistered",
        F.coalesce("installations", zero).alias("installations"),
        F.coalesce("silent_installations", zero).alias("silent_installations"),
    )
    return out.where((F.col("unregistered_readings") > 0) | (F.col("silent_installations") > 0))
