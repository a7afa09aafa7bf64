"""How well equipment is looked after: overdue services, exceeded ratings, costs, availability and unanswered warnings.

These analyses join readings, work orders, the asset register and the
catalogue of equipment models. Readings are always reduced to one row per
position, position-day or installation before they meet the other tables,
and orders meet warning episodes in time-ordered scans, so a position with
a large share of all rows never produces pairs of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigpulse.functions import rules as R
from rigpulse.functions.numbers import WHITE_SPACE, present_or_null
from rigpulse.functions.timeparse import utc_date
from rigpulse.operators.orders import OPEN_STATUSES, order_status_history, register_dedup
from rigpulse.operators.sequence import carry_forward, running_sums, with_bucket
from rigpulse.schemas import SENSORS
from rigpulse.session import materialize, small_side

_HOUR = 3_600_000_000  # microseconds


def _instant(as_of) -> Column:
    """Midnight UTC at the start of the day ``as_of``, or the UTC time it names."""
    return F.lit(f"{as_of}Z" if " " in str(as_of) else f"{as_of} 00:00:00Z").cast("timestamp")


def _label(c: str) -> Column:
    """Text compared without regard to letter case and surrounding white space."""
    return F.upper(F.btrim(F.col(c), F.lit(WHITE_SPACE)))


def _is_corrective() -> Column:
    return (F.upper("order_type") == "CORRECTIVE") & (F.col("status") != "CANCELLED")


def with_model_data(units: DataFrame, models: DataFrame, columns: list[str]) -> DataFrame:
    """Installations with ``columns`` of their model; of several entries for a model, each column's smallest value."""
    per_model = models.groupBy(_label("equipment_type").alias("_type"), _label("manufacturer").alias("_maker")).agg(
        *[F.min(c).alias(c) for c in columns]
    )
    keyed = units.withColumns({"_type": _label("equipment_type"), "_maker": _label("manufacturer")})
    return keyed.join(small_side(materialize(per_model)), ["_type", "_maker"]).drop("_type", "_maker")


def overdue_services(bronze: DataFrame, current: DataFrame, register: DataFrame, models: DataFrame, as_of) -> DataFrame:
    """Units in place at ``as_of`` whose last service lies further back than their model's service interval.

    A unit counts as serviced when it was installed, on the last maintenance day its position's readings name, and when
    a work order there was closed. Units of models without an interval are left out.
    """
    day = F.lit(str(as_of)).cast("date")
    readings = bronze.select("functional_location", utc_date("last_maintenance_date").alias("_day"))
    closed = current.where(F.col("status") == "CLOSED").select("functional_location", utc_date("closed_at").alias("_day"))
    # One row for each position from either side before they are put together.
    served = [df.where(F.col("_day") < day).groupBy("functional_location").agg(F.max("_day").alias("_day")) for df in (readings, closed)]
    last = served[0].unionByName(served[1]).groupBy("functional_location").agg(F.max("_day").alias("_served"))
    start = _instant(as_of)
    units = register_dedup(register).where(
        (F.col("installed_at") < start) & (F.col("removed_at").isNull() | (F.col("removed_at") >= start))
    )
    return (
        with_model_data(units, models, ["service_interval_days"])
        .join(last, "functional_location", "left")
        .withColumn("last_service", F.greatest(utc_date("installed_at"), F.col("_served")))
        .withColumn("days_overdue", F.datediff(day, "last_service") - F.col("service_interval_days"))
        .where(F.col("days_overdue") > 0)
        .select(
            "install_id", "functional_location", "equipment_type", "manufacturer", "last_service", "service_interval_days", "days_overdue"
        )
    )


def rated_limit_exceedances(bronze: DataFrame, register: DataFrame, models: DataFrame) -> DataFrame:
    """Per installation and measure, how often and how far readings went above the limit its model is rated for.

    A reading counts for every installation that stood at its position at its time. NULL and NaN are no values.
    """
    limits = [f"max_{s}" for s in SENSORS]
    units = with_model_data(register_dedup(register), models, limits).select(
        F.col("functional_location").alias("_fl"), "install_id", "installed_at", "removed_at", *limits
    )
    readings = bronze.distinct().select("functional_location", "timestamp", *SENSORS)
    valid = (
        (F.col("functional_location") == F.col("_fl"))
        & (F.col("installed_at") <= F.col("timestamp"))
        & (F.col("removed_at").isNull() | (F.col("timestamp") < F.col("removed_at")))
    )
    found = []
    for s in SENSORS:
        value, above = present_or_null(s), present_or_null(s) > F.col(f"max_{s}")
        found.append(
            F.struct(
                F.lit(s).alias("measure"),
                F.max(f"max_{s}").alias("rated_limit"),
                F.count(value).alias("readings"),
                F.count_if(above).alias("exceedances"),
                F.max(value).alias("worst_value"),
                F.min(F.when(above, F.col("timestamp"))).alias("first_exceeded"),
                F.max(F.when(above, F.col("timestamp"))).alias("last_exceeded"),
            )
        )
    per_unit = readings.join(small_side(materialize(units)), valid).groupBy("install_id", "functional_location").agg(F.array(*found).alias("_m"))
    return per_unit.select("install_id", "functional_location", F.inline("_m")).where(F.col("exceedances") > 0)


def order_cost_breakdown(current: DataFrame, lines: DataFrame, register: DataFrame) -> DataFrame:
    """Cost of closed work orders per equipment model and order type, split into labour and parts.

    An order belongs to the unit that stood at its position when it was opened (the one installed last, if several);
    without one its model is UNKNOWN. Missing quantities and prices count as 0.
    """
    kind = _label("kind")
    hours = F.coalesce(present_or_null("quantity"), F.lit(0.0))
    amount = F.coalesce(present_or_null(F.col("quantity") * F.col("unit_price")), F.lit(0.0))
    booked = lines.groupBy("order_id").agg(
        F.sum(F.when(kind == "LABOUR", hours)).alias("labour_hours"),
        F.sum(F.when(kind == "LABOUR", amount)).alias("labour_cost"),
        F.sum(F.when(kind == "PART", amount)).alias("parts_cost"),
    )
    closed = current.where(F.col("status") == "CLOSED").select(
        "order_id", "functional_location", F.upper("order_type").alias("order_type"), "opened_at", present_or_null("cost").alias("cost")
    )
    units = materialize(
        register_dedup(register).select("functional_location", "install_id", "equipment_type", "manufacturer", "installed_at", "removed_at")
    )
    latest = F.max(F.struct("installed_at", -F.col("install_id"), "equipment_type", "manufacturer")).alias("_unit")
    owners = (
        closed.select("order_id", "functional_location", "opened_at")
        .join(small_side(units), "functional_location")
        .where((F.col("installed_at") <= F.col("opened_at")) & (F.col("removed_at").isNull() | (F.col("removed_at") > F.col("opened_at"))))
        .groupBy("order_id")
        .agg(latest)
        .select("order_id", "_unit.equipment_type", "_unit.manufacturer")
    )

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)

    return (
        closed.join(owners, "order_id", "left")
        .join(booked, "order_id", "left")
        .groupBy(
            F.coalesce("equipment_type", F.lit("UNKNOWN")).alias("equipment_type"),
            F.coalesce("manufacturer", F.lit("UNKNOWN")).alias("manufacturer"),
            "order_type",
        )
        .agg(F.count("*").alias("orders"), total("labour_hours"), total("labour_cost"), total("parts_cost"), total("cost"))
        .withColumnRenamed("cost", "order_total")
    )


def position_availability(log: DataFrame, register: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Share of each month that every registered position was not held down by corrective work orders.

    A position is down while at least one of its corrective orders is open or in progress. Each such period adds one at
    its start and takes one away at its end; the position is down while the running sum is above zero, so overlapping
    orders count once and no order is compared with another.
    """
    orders = log.groupBy("order_id").agg(
        F.max(F.struct("revision", "functional_location", "order_type", "status")).alias("r")
    ).select("order_id", "r.functional_location", "r.order_type", "r.status").where(_is_corrective())
    months = F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    month_us = F.unix_date("month_start") * F.lit(24 * _HOUR)
    next_us = F.unix_date(F.add_months("month_start", 1)) * F.lit(24 * _HOUR)
    down = (
        order_status_history(log)
        .where(F.col("status").isin(*OPEN_STATUSES))
        .select("order_id", "valid_from", "valid_to")
        .join(orders.select("order_id", "functional_location"), "order_id")
        .select("functional_location", "valid_from", "valid_to", months)
        .withColumn("_from", F.greatest(F.unix_micros("valid_from"), month_us))
        .withColumn("_to", F.least(F.unix_micros("valid_to"), next_us))
        .where(F.col("_from") < F.col("_to"))
    )
    edges = (
        down.select("functional_location", "month_start", F.inline(F.array(
            F.struct(F.col("_from").alias("_us"), F.lit(1).alias("_step")), F.struct(F.col("_to").alias("_us"), F.lit(-1).alias("_step"))
        )))
        .groupBy("functional_location", "month_start", "_us")
        .agg(F.sum("_step").alias("_step"))
        .where(F.col("_step") != 0)
        .withColumn("_t", F.timestamp_micros("_us"))
    )
    keys = ["functional_location", "month_start"]
    counted = running_sums(with_bucket(edges, ts="_t"), keys, [F.col("_t")], {"_open": "_step"})
    stops, resumes = F.col("_open") == F.col("_step"), F.col("_open") == 0
    since = F.col("_us") - month_us  # from the month's start, so that sums stay small
    per_month = counted.groupBy(*keys).agg(
        (F.sum(F.when(resumes, since).when(stops, -since).otherwise(0)) / F.lit(float(_HOUR))).alias("down_hours"),
        F.count_if(stops).alias("stops"),
    )
    every = register.select("functional_location").distinct().select("functional_location", months)
    hours = (next_us - month_us) / F.lit(float(_HOUR))
    return every.join(per_month, keys, "left").select(
        *keys,
        F.coalesce("down_hours", F.lit(0.0)).alias("down_hours"),
        F.coalesce("stops", F.lit(0)).cast("long").alias("stops"),
        (1 - F.coalesce("down_hours", F.lit(0.0)) / hours).alias("availability"),
    )


def rule_backtest(
    silver: DataFrame, current: DataFrame, first_day: dt.date, last_day: dt.date, horizon_days: int = 7,
    thresholds: R.Thresholds = R.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """How often a rule that fired at a position was followed by a corrective order within ``horizon_days``.

    Readings are reduced to one row per position and day with one flag per rule. ``any_reading`` holds for every
    reading and gives the baseline.
    """
    rules = {**R.maintenance_rules(thresholds), "warning": R.warning_condition(thresholds), "any_reading": F.lit(True)}
    day = utc_date("timestamp")
    keys = ["functional_location", "day"]
    days = materialize(
        silver.where(day.between(F.lit(first_day), F.lit(last_day)))
        .groupBy("functional_location", day.alias("day"))
        .agg(*[F.max(R.holds(cond)).alias(name) for name, cond in rules.items()])
    )
    before = F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    failures = (
        current.where(_is_corrective())
        .select("order_id", "functional_location", "opened_at", before.alias("_n"))
        .select("order_id", "functional_location", F.date_sub(utc_date("opened_at"), F.col("_n")).alias("day"))
    )
    followed = days.join(failures.select(*keys).distinct().withColumn("_followed", F.lit(True)), keys, "left")
    preceded = failures.join(days, keys).groupBy("order_id").agg(*[F.max(name).alias(name) for name in rules])

    def per_rule(df: DataFrame, **counts) -> DataFrame:
        rows = [F.struct(F.lit(name).alias("rule_name"), *[F.count_if(c(name)).alias(k) for k, c in counts.items()]) for name in rules]
        return df.agg(F.array(*rows).alias("_r")).select(F.inline("_r"))

    fired = per_rule(followed, fired_days=F.col, followed_days=lambda name: F.col(name) & F.col("_followed"))
    return fired.join(per_rule(preceded, failures_preceded=F.col), "rule_name").select(
        "rule_name",
        "fired_days",
        "followed_days",
        F.when(F.col("fired_days") > 0, F.col("followed_days") / F.col("fired_days")).alias("followed_share"),
        "failures_preceded",
    )


def unattended_warnings(episodes: DataFrame, current: DataFrame, as_of, respond_hours: int = 72) -> DataFrame:
    """Warning episodes that no work order answered within ``respond_hours`` of their end.

    An order answers an episode if it was opened by then and not closed before the episode began. Of the orders opened
    by then, the one closed last decides, so each episode needs only the running maximum of the closing times. Episodes
    whose time to respond is not over at ``as_of`` are left out.
    """
    orders = current.where(F.col("status") != "CANCELLED").select("functional_location", "opened_at", "closed_at")
    respond_by = F.col("_episode.episode_end") + F.make_dt_interval(hours=F.lit(respond_hours))
    waiting = episodes.select(
        "functional_location", F.struct("episode_start", "episode_end", "warnings").alias("_episode")
    ).where(respond_by <= _instant(as_of))
    never = F.lit("9999-12-31 00:00:00Z").cast("timestamp")

    def last_before(rows: DataFrame, at: Column, marks: DataFrame, inclusive: bool, out: str) -> DataFrame:
        """The episodes ``rows`` with the greatest ``_mark`` among ``marks`` up to the time ``at``."""
        ours = rows.withColumns({"_t": at, "_late": F.lit(inclusive), "_mark": F.lit(None).cast("timestamp")})
        both = ours.unionByName(marks.withColumn("_late", F.lit(not inclusive)), allowMissingColumns=True)
        scanned = carry_forward(with_bucket(both, ts="_t"), ["functional_location"], [F.col("_t"), F.col("_late")], {out: F.col("_mark")})
        return scanned.where(F.col("_episode").isNotNull()).select(*rows.columns, out)

    opened = orders.select("functional_location", F.col("opened_at").alias("_t"), F.coalesce("closed_at", never).alias("_mark"))
    closed = orders.where(F.col("closed_at").isNotNull()).select(
        "functional_location", F.col("closed_at").alias("_t"), F.col("closed_at").alias("_mark")
    )
    answered = last_before(waiting, respond_by, opened, True, "_open_until")
    missed = answered.where(F.col("_open_until").isNull() | (F.col("_open_until") < F.col("_episode.episode_start"))).drop("_open_until")
    return last_before(missed, F.col("_episode.episode_start"), closed, False, "last_closed_at").select(
        "functional_location", "_episode.episode_start", "_episode.episode_end", "_episode.warnings", "last_closed_at"
    )
