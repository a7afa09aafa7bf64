"""What comes before failures, and how long units last.

A failure is a corrective work order that was not cancelled, at the time it
was opened.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigpulse.functions import rules as R
from rigpulse.functions.timeparse import utc_date
from rigpulse.operators.upkeep import _instant, _is_corrective
from rigpulse.session import materialize


def failures(current: DataFrame) -> DataFrame:
    """``functional_location, opened_at`` of every failure among current orders."""
    return current.where(_is_corrective()).select("functional_location", "opened_at")


def model_survival_curves(units: DataFrame, current: DataFrame, first: str, end: str) -> DataFrame:
    """Share of each equipment model's units still without failure after so many days (Kaplan-Meier).

    Units are followed from their installation or ``first``, whichever is
    later, to their first failure, their removal or ``end``. Those that did
    not fail count as at risk for as long as they were followed. One row per
    model and number of days on which a unit failed.
    """
    followed = units.select(
        "install_id", "functional_location", "equipment_type", "manufacturer",
        F.greatest("installed_at", _instant(first)).alias("_start"),
        F.least("removed_at", _instant(end)).alias("_end"),
    ).where(F.col("_start") < F.col("_end"))
    opened = F.col("opened_at")
    failed = (
        followed.join(failures(current), "functional_location")
        .where((opened >= F.col("_start")) & (opened < F.col("_end")))
        .groupBy("install_id")
        .agg(F.min("opened_at").alias("_failed"))
    )
    model = ["equipment_type", "manufacturer"]
    days = F.date_diff(utc_date(F.coalesce("_failed", "_end")), utc_date("_start"))
    counts = (
        followed.join(failed, "install_id", "left")
        .groupBy(*model, days.alias("day"))
        .agg(F.count("*").alias("_units"), F.count("_failed").alias("failures"))
    )
    # At most one row for each model and day from here on.
    by_day = Window.partitionBy(*model).orderBy("day")
    at_risk = F.sum("_units").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    lasting = F.product(1 - F.col("failures") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return (
        counts.withColumn("at_risk", at_risk)
        .where(F.col("failures") > 0)
        .select(*model, "day", "at_risk", "failures", lasting.alias("survival"))
    )


def precursor_rules(thresholds: R.Thresholds = R.DEFAULT_THRESHOLDS) -> dict:
    """The rules whose hits form patterns: each sensor's warning limit and the maintenance rules."""
    sensors = ("temperature", "pressure", "vibration", "flow_rate")
    return {s: F.col(s) > getattr(thresholds, f"warn_{s}") for s in sensors} | R.maintenance_rules(thresholds)


def failure_precursors(
    silver: DataFrame, current: DataFrame, first_day: dt.date, last_day: dt.date, days: int = 7,
    min_percent: int = 2, thresholds: R.Thresholds = R.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Sequences of rule hits in the ``days`` before a failure, compared with quiet periods.

    Every position with readings has a window before each date of the range.
    Windows whose date saw a failure are compared with those that had none
    within ``days`` on either side. A window holds a pattern if its rules,
    all different, hit in that order on ever later dates.

    Patterns grow by one rule at a time, and only those that hold in at least
    ``min_percent`` of the failure windows grow on, since no longer pattern
    can hold more often than its beginning. Windows with the same hits are
    counted together: a window is one bit per day for each rule.
    """
    rules = precursor_rules(thresholds)
    names, position = list(rules), "functional_location"
    hits = (
        silver.select(position, utc_date("timestamp").alias("_day"), *[R.holds(c).alias(n) for n, c in rules.items()])
        .groupBy(position, "_day")
        .agg(*[F.max(n).alias(n) for n in names])
    )
    hits = materialize(hits)
    positions = hits.select(position).distinct()
    in_range = F.col("_date").between(F.lit(first_day), F.lit(last_day))

    def dates(day, before: int, after: int):
        return F.explode(F.sequence(F.date_sub(day, before), F.date_add(day, after))).alias("_date")

    failed = failures(current).select(position, utc_date("opened_at").alias("_day")).distinct().join(positions, position, "left_semi")
    near = materialize(
        failed.select(position, "_day", dates(F.col("_day"), days, days))
        .where(in_range)
        .groupBy(position, "_date")
        .agg(F.max(F.col("_day") == F.col("_date")).alias("_failure"))
    )
    n_failures = near.where("_failure").count()
    n_quiet = positions.count() * ((last_day - first_day).days + 1) - near.count()
    if not n_failures:
        return silver.sparkSession.createDataFrame([], "pattern string, failure_windows bigint, quiet_windows bigint, lift double")

    day_bit = F.expr(f"shiftleft(1, {days} - date_diff(_date, _day))")  # the earliest day has the lowest bit
    windows = (
        hits.where(reduce(lambda a, b: a | b, (F.col(n) for n in names)))
        .select("*", F.explode(F.sequence(F.date_add("_day", 1), F.date_add("_day", days))).alias("_date"))
        .where(in_range)
        .groupBy(position, "_date")
        .agg(F.array(*[F.sum(F.when(F.col(n), day_bit).otherwise(0)).cast("int") for n in names]).alias("_hits"))
        .join(near, [position, "_date"], "left")
        .where("_failure IS NULL OR _failure")
        .groupBy("_hits")
        .agg(F.count("_failure").alias("_failures"), F.count_if(F.col("_failure").isNull()).alias("_quiet"))
    )
    held = materialize(windows).select("*", F.array().cast("array<int>").alias("_pattern"), F.lit(0).alias("_at"))
    found = []
    for _ in range(min(days, len(names))):
        rule = F.explode(F.array_except(F.sequence(F.lit(0), F.lit(len(names) - 1)), "_pattern"))
        # The first day with a hit after the one that completed the pattern so far.
        later = F.get("_hits", F.col("_rule")).bitwiseAND(-F.greatest(F.col("_at") * 2, F.lit(1)))
        grown = (
            held.withColumn("_rule", rule)
            .withColumn("_at", later.bitwiseAND(-later))
            .where("_at > 0")
            .withColumn("_pattern", F.concat("_pattern", F.array("_rule")))
            .drop("_rule")
        )
        grown = materialize(grown)
        frequent = materialize(
            grown.groupBy("_pattern")
            .agg(F.sum("_failures").alias("failure_windows"), F.sum("_quiet").alias("quiet_windows"))
            .where(F.col("failure_windows") * 100 >= n_failures * min_percent)
        )
        found.append(frequent)
        if frequent.isEmpty():
            break
        # Eight rules make a bounded number of patterns.
        held = grown.join(F.broadcast(frequent.select("_pattern")), "_pattern", "left_semi")
    labels = F.array(*map(F.lit, names))
    share = F.col("failure_windows") / n_failures
    return reduce(DataFrame.unionByName, found).select(
        F.array_join(F.transform("_pattern", lambda r: F.get(labels, r)), " > ").alias("pattern"),
        "failure_windows",
        "quiet_windows",
        F.when(F.col("quiet_windows") > 0, share / (F.col("quiet_windows") / n_quiet)).alias("lift"),
    )
