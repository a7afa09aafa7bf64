"""Planning the spare-part store from the parts booked on work orders."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.functions.timeparse import utc_date
from rigpulse.operators.upkeep import _label
from rigpulse.session import materialize, small_side


def booked_parts(lines: DataFrame) -> DataFrame:
    """``order_id, item, quantity, booked_at`` of the part lines that name an item; a NaN quantity counts as 0."""
    return lines.where(_label("kind") == "PART").select(
        "order_id", _label("item").alias("item"), F.nanvl("quantity", F.lit(0.0)).alias("quantity"), "booked_at"
    ).where(F.length("item") > 0)


def spare_parts_demand(
    lines: DataFrame, first_week: dt.date, weeks: int = 17, smoothing: float = 0.1, lead_weeks: int = 2, covered: float = 0.9
) -> DataFrame:
    """Expected weekly need and safety stock per part, most of which are needed only now and then.

    Croston's method smooths the sizes of a part's demands and the weeks
    between them apart; their ratio, with the Syntetos-Boylan correction, is
    the weekly need. The safety stock is what the need over ``lead_weeks``
    lacks to cover a share ``covered`` of all stretches of so many weeks.
    Weeks start with ``first_week``; returned parts lower their week's demand, to 0 at least.
    """
    week = F.floor(F.date_diff(utc_date("booked_at"), F.lit(first_week)) / 7).cast("int")
    weekly = (
        booked_parts(lines)
        .groupBy("item", week.alias("week"))
        .agg(F.sum("quantity").alias("demand"))
        .where(F.col("week").between(0, weeks - 1) & (F.col("demand") > 0))
        .groupBy("item")
        .agg(F.map_from_entries(F.collect_list(F.struct("week", "demand"))).alias("by_week"))  # an entry for each week at most
    )
    demand = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0.0)))
    start = F.struct(F.lit(0.0).alias("size"), F.lit(0.0).alias("gap"), F.lit(0).alias("last"), F.lit(0).alias("week"))

    def smoothed(s, x):
        week, first = s["week"] + 1, s["last"] == 0
        size = F.when(first, x).otherwise(s["size"] + smoothing * (x - s["size"]))
        gap = F.when(first, week.cast("double")).otherwise(s["gap"] + smoothing * (week - s["last"] - s["gap"]))
        return F.when(x > 0, F.struct(size.alias("size"), gap.alias("gap"), week.alias("last"), week.alias("week"))).otherwise(
            F.struct(s["size"].alias("size"), s["gap"].alias("gap"), s["last"].alias("last"), week.alias("week"))
        )

    stretches = F.transform(
        F.sequence(F.lit(1), F.lit(weeks - lead_weeks + 1)),
        lambda w: F.aggregate(F.slice("demand", w, lead_weeks), F.lit(0.0), lambda a, x: a + x),
    )
    enough = math.ceil(covered * (weeks - lead_weeks + 1) - 1e-9)
    return (
        weekly.withColumn("demand", demand)
        .withColumn("s", F.aggregate("demand", start, smoothed))
        .withColumn("weekly_need", (1 - smoothing / 2) * F.col("s.size") / F.col("s.gap"))
        .select(
            "item",
            F.size("by_week").cast("long").alias("demand_weeks"),
            F.aggregate("demand", F.lit(0.0), lambda a, x: a + x).alias("total_demand"),
            "weekly_need",
            F.greatest(F.lit(0.0), F.element_at(F.array_sort(stretches), enough) - lead_weeks * F.col("weekly_need")).alias("safety_stock"),
        )
    )


def parts_used_together(lines: DataFrame, min_percent: int = 1, min_orders: int = 2) -> DataFrame:
    """Sets of two or more parts that at least ``min_percent`` of the orders with parts, and ``min_orders``, all use.

    An order uses a part if it kept more than it returned. Sets are found by
    frequent-pattern growth, which splits the orders by part and never lists
    sets that are rare. ``lift`` compares a set's share of orders with what
    its parts' own shares would give by chance.
    """
    used = booked_parts(lines).groupBy("order_id", "item").agg(F.sum("quantity").alias("n")).where("n > 0")
    orders = materialize(used.groupBy("order_id").agg(F.collect_list("item").alias("items")))
    n_orders = orders.count()
    needed = max(min_orders, -(-n_orders * min_percent // 100))
    if n_orders < needed:
        return lines.sparkSession.createDataFrame([], "parts string, size int, orders bigint, share double, lift double")
    # Half an order less, so that rounding can't ask for one more.
    found = materialize(FPGrowth(minSupport=(needed - 0.5) / n_orders).fit(orders).freqItemsets)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n_orders).alias("own"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    return (
        sets.select("*", F.explode("items").alias("item"))
        .join(small_side(materialize(single)), "item")
        .groupBy("items", "freq")
        .agg(F.product("own").alias("chance"))
        .select(
            F.array_join("items", ",").alias("parts"),
            F.size("items").alias("size"),
            F.col("freq").alias("orders"),
            (F.col("freq") / n_orders).alias("share"),
            (F.col("freq") / n_orders / F.col("chance")).alias("lift"),
        )
    )
