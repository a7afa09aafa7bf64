"""Work orders and the asset register.

The order log holds one row per revision of a work order and arrives out of
order with re-exported copies. Current state is the highest revision, found
with an associative ``max`` over (revision, row), so revisions that arrive
late can never replace a higher one and re-applying any part of the log
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.functions.timeparse import days_between, utc_date, utc_month_start
from rigpulse.schemas import ORDER_COLUMNS
from rigpulse.session import materialize, small_side

OPEN_STATUSES = ("OPEN", "IN_PROGRESS")

REGISTER_COLUMNS = [
    "install_id", "functional_location", "equipment_type", "manufacturer", "serial_number",
    "installed_at", "removed_at", "site_code", "country", "region",
]


def order_current_state(log: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One row per order: its highest revision, order_type upper-cased, and ``revisions`` seen.

    ``seen`` is an earlier result of this function carrying ``_revisions``
    (the set of revision numbers seen so far); merging a log into it gives
    the same result as computing over everything at once.
    """
    rows = log.select(*ORDER_COLUMNS).withColumn("_revisions", F.array(F.col("revision")))
    if seen is not None:
        rows = rows.unionByName(seen.select(*ORDER_COLUMNS, "_revisions"))
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "revision")]
    merged = rows.groupBy("order_id").agg(
        F.max(F.struct(F.col("revision"), *[F.col(c) for c in rest])).alias("r"),
        # A set of arrays: re-exported copies collapse map-side, so a group holds each revision once.
        F.array_distinct(F.flatten(F.collect_set("_revisions"))).alias("_revisions"),
    )
    return merged.select(
        "order_id",
        "r.revision",
        "r.functional_location",
        F.upper("r.order_type").alias("order_type"),
        *[f"r.{c}" for c in rest if c not in ("functional_location", "order_type")],
        F.size("_revisions").cast("long").alias("revisions"),
        F.array_sort("_revisions").alias("_revisions"),
    ).select(*ORDER_COLUMNS, "revisions", "_revisions")


# Revisions per bucket of the ordered scan over one order's revisions.
REVISION_BUCKET = 1024


def order_status_history(log: DataFrame) -> DataFrame:
    """Status periods of each order: one row per revision, valid until the next revision.

    Each revision's period ends where the next revision of its order starts.
    The next revision is found by the bucketed scan of the reading analyses
    (buckets of ``REVISION_BUCKET`` revision numbers), and the current
    revision by a partially aggregated maximum, so even an order with an
    enormous number of revisions is never handled whole by one task.
    """
    from rigpulse.operators.sequence import carry_neighbours

    rows = log.select("order_id", "revision", "status", "updated_at").distinct()
    bucketed = rows.withColumn("_bucket", F.floor(F.col("revision") / F.lit(REVISION_BUCKET)).cast("long"))
    scanned = carry_neighbours(bucketed, ["order_id"], [F.col("revision")], {"next": F.struct("revision", "updated_at")})
    latest = rows.groupBy("order_id").agg(F.max("revision").alias("_last"))
    return scanned.join(latest, "order_id").select(
        "order_id",
        "revision",
        "status",
        F.col("updated_at").alias("valid_from"),
        F.col("_n_next.updated_at").alias("valid_to"),
        (F.col("revision") == F.col("_last")).alias("is_current"),
    )


# Hours an order may be open or in progress, by priority; any other priority counts as the last.
SLA_HOURS = {1: 24, 2: 72, 3: 168, 4: 336}


def order_sla_breaches(log: DataFrame, as_of: str, allowances: dict[int, int] = SLA_HOURS) -> DataFrame:
    """Orders whose total time in OPEN or IN_PROGRESS up to ``as_of`` (UTC) exceeds the allowance of their priority.

    Each revision's status lasts until the order's next revision, the last one's until ``as_of``. Time after reopening
    adds up, and cancelled orders are left out.
    """
    end = F.lit(f"{as_of}Z").cast("timestamp")
    known = log.where(F.col("updated_at") <= end).select(
        "order_id", "revision", "functional_location", "priority", "status", "updated_at"
    )
    hours = (F.unix_micros(F.coalesce("valid_to", end)) - F.unix_micros("valid_from")) / F.lit(3_600_000_000.0)
    active = (
        order_status_history(known)
        .where(F.col("status").isin("OPEN", "IN_PROGRESS"))
        .groupBy("order_id")
        .agg(F.sum(F.greatest(hours, F.lit(0.0))).alias("hours_active"))
    )
    last = known.groupBy("order_id").agg(
        F.max(F.struct("revision", "functional_location", "priority", "status")).alias("r")
    )
    allowed = F.lit(allowances[max(allowances)])
    for priority, most in allowances.items():
        allowed = F.when(F.col("priority") == priority, most).otherwise(allowed)
    return (
        last.select("order_id", "r.functional_location", "r.priority", "r.status")
        .where(F.col("status").isin("OPEN", "IN_PROGRESS", "CLOSED"))
        .join(active, "order_id")
        .withColumn("allowance_hours", allowed.cast("int"))
        .where(F.col("hours_active") > F.col("allowance_hours"))
        .select(
            "order_id",
            "functional_location",
            "priority",
            "status",
            "allowance_hours",
            "hours_active",
            (F.col("hours_active") - F.col("allowance_hours")).alias("hours_over"),
        )
    )


def register_dedup(register: DataFrame) -> DataFrame:
    """One row per installation (same position, type, manufacturer and install time), the smallest id kept."""
    rest = [c for c in REGISTER_COLUMNS if c != "install_id"]
    keys = ["functional_location", "equipment_type", "manufacturer", "installed_at"]
    picked = register.groupBy(*keys).agg(
        F.min(F.struct(F.col("install_id"), *[F.col(c) for c in rest])).alias("r"), F.count("*").alias("registrations")
    )
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in REGISTER_COLUMNS], "registrations")


def position_sites(register: DataFrame) -> DataFrame:
    """One row per registered position with its site, country and region (first by install id)."""
    return register.groupBy("functional_location").agg(
        F.min(F.struct("install_id", "site_code", "country", "region")).alias("r")
    ).select("functional_location", "r.site_code", "r.country", "r.region")


def open_order_backlog(
    history: DataFrame,
    current: DataFrame,
    register: DataFrame,
    first_day: dt.date = dt.date(2024, 1, 1),
    last_day: dt.date = dt.date(2024, 3, 31),
) -> DataFrame:
    """Open work orders per site at the end of each day in ``[first_day, last_day]``.

    A status period [valid_from, valid_to) is expanded to the days whose last
    instant it covers, at most one row per day of the range, then counted.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    # The last day d with d's end before valid_to is the date of valid_to minus one day.
    start = F.greatest(utc_date("valid_from"), lo)
    end = F.least(F.coalesce(utc_date(F.col("valid_to") - F.expr("INTERVAL 1 DAY")), hi), hi)
    periods = history.where(F.col("status").isin(*OPEN_STATUSES)).where(start <= end)
    days = periods.select("order_id", F.explode(F.sequence(start, end)).alias("day"))
    prio = current.select("order_id", "priority")
    sites = materialize(position_sites(register).select("functional_location", "site_code"))
    orders = current.select("order_id", "functional_location").join(small_side(sites), "functional_location", "left")
    return (
        days.join(orders, "order_id", "inner")
        .join(prio, "order_id", "left")
        .withColumn("site_code", F.coalesce("site_code", F.lit("UNKNOWN")))
        .groupBy("site_code", "day")
        .agg(F.count("*").alias("open_orders"), F.count_if(F.col("priority") == 1).alias("high_priority"))
    )


def maintenance_cost_by_region(current: DataFrame, register: DataFrame) -> DataFrame:
    """Closed-order cost per (country, region, month closed, order type)."""
    places = materialize(position_sites(register).select("functional_location", "country", "region"))
    closed = current.where(F.col("status") == "CLOSED").join(small_side(places), "functional_location", "left")
    return (
        closed.withColumns(
            {
                "country": F.coalesce("country", F.lit("UNKNOWN")),
                "region": F.coalesce("region", F.lit("UNKNOWN")),
                "month_start": utc_month_start("closed_at"),
                "order_type": F.upper("order_type"),
            }
        )
        .groupBy("country", "region", "month_start", "order_type")
        .agg(
            F.count("*").alias("orders"),
            F.sum("cost").alias("total_cost"),
            F.count("cost").alias("costed_orders"),
        )
        .withColumn("total_cost", F.coalesce("total_cost", F.lit(0.0)))
        .withColumn("avg_cost", F.when(F.col("costed_orders") > 0, F.col("total_cost") / F.col("costed_orders")))
    )


def mtbf_by_model(current: DataFrame, register: DataFrame) -> DataFrame:
    """Mean days between consecutive corrective orders of one installation, per equipment model.

    The consecutive gaps of an installation sum to its last minus its first
    order time, so the mean needs only per-installation min, max and count:
    no ordering, no window.
    """
    installs = register_dedup(register)
    corrective = current.where((F.upper("order_type") == "CORRECTIVE") & (F.col("status") != "CANCELLED"))
    valid = (
        (F.col("installed_at") <= F.col("opened_at"))
        & (F.col("removed_at").isNull() | (F.col("removed_at") > F.col("opened_at")))
    )
    matched = corrective.select("order_id", "functional_location", "opened_at").join(
        installs.select("install_id", "functional_location", "equipment_type", "manufacturer", "installed_at", "removed_at"),
        "functional_location",
    ).where(valid)
    per_install = matched.groupBy("install_id", "equipment_type", "manufacturer").agg(
        F.count("*").alias("n"), F.min("opened_at").alias("first"), F.max("opened_at").alias("last")
    )
    return (
        per_install.groupBy("equipment_type", "manufacturer")
        .agg(
            F.count("*").alias("installations"),
            F.sum("n").alias("corrective_orders"),
            F.sum(F.col("n") - 1).alias("gaps"),
            F.sum(days_between("last", "first")).alias("_span_days"),
        )
        .withColumn("mtbf_days", F.when(F.col("gaps") > 0, F.col("_span_days") / F.col("gaps")))
        .select("equipment_type", "manufacturer", "installations", "corrective_orders", F.col("gaps").cast("long"), "mtbf_days")
    )


# Order numbers in one partition of the stored current state.
ORDERS_PER_PARTITION = 100_000


def merge_order_log(spark, log: DataFrame, path: str, partition_orders: int = ORDERS_PER_PARTITION) -> None:
    """Merge log rows into the stored current-state table at ``path``, in place.

    The table is partitioned by ranges of ``order_id``. Orders are numbered as
    they are opened, so new rows touch few, mostly recent ranges, and only
    those are read, merged and rewritten. The merged rows
    are materialized before the overwrite, so the table is never read while
    it is being replaced. Applying the same rows again changes nothing.
    """
    from rigpulse.sources.lake import overwrite_partitions, path_exists, read_partitions

    bucket = F.coalesce(F.floor(F.col("order_id") / partition_orders), F.lit(-1)).cast("int")
    incoming = log.select(*ORDER_COLUMNS).withColumn("_bucket", bucket)
    if path_exists(spark, path):
        seen = read_partitions(spark, path, "_bucket", incoming)
        merged = order_current_state(incoming.drop("_bucket"), seen.drop("_bucket"))
    else:
        merged = order_current_state(incoming.drop("_bucket"))
    overwrite_partitions(materialize(merged.withColumn("_bucket", bucket)), path, "_bucket")


def repeat_failures(current: DataFrame, window_days: int = 30, bucket_seconds: int = 30 * 86400) -> DataFrame:
    """Corrective orders opened within ``window_days`` after an earlier corrective order at the same
    position was closed: the usual sign of a repair that did not hold.

    ``current`` is :func:`order_current_state`. For each corrective order the
    previous failure is the corrective order at its position with the latest
    ``closed_at`` strictly before this order's ``opened_at`` (ties to the
    greatest order id). Closings and openings are merged into one
    time-ordered stream per position and each opening takes the latest
    closing seen so far, the bucketed as-of scan of the reading analyses, so
    no order is paired with every earlier order of its position.
    """
    from rigpulse.operators.sequence import carry_forward, with_bucket

    corrective = current.where((F.upper("order_type") == "CORRECTIVE") & (F.col("status") != "CANCELLED"))
    payload = "struct<closed_at:timestamp,order_id:bigint>"
    closings = corrective.where((F.col("status") == "CLOSED") & F.col("closed_at").isNotNull()).select(
        "functional_location",
        F.col("closed_at").alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(F.col("closed_at"), F.col("order_id")).alias("_close"),
        F.lit(None).cast("bigint").alias("order_id"),
    )
    openings = corrective.select(
        "functional_location", F.col("opened_at").alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast(payload).alias("_close"), "order_id"
    )
    # Openings sort before closings at the same instant: a closing counts only when strictly earlier.
    stream = with_bucket(closings.unionByName(openings), ts="_t", seconds=bucket_seconds)
    scanned = carry_forward(stream, ["functional_location"], [F.col("_t"), F.col("_kind"), F.col("_close")], {"_prev": F.col("_close")})
    days = (F.unix_micros("_t") - F.unix_micros("_prev.closed_at")) / F.lit(86_400_000_000.0)
    return scanned.where((F.col("_kind") == 0) & F.col("_prev").isNotNull() & (days <= window_days)).select(
        "functional_location",
        "order_id",
        F.col("_t").alias("opened_at"),
        F.col("_prev.order_id").alias("previous_order_id"),
        F.col("_prev.closed_at").alias("previous_closed_at"),
        days.alias("days_since_previous"),
    )


def maintenance_effect(silver: DataFrame, current: DataFrame, days: int = 7) -> DataFrame:
    """Sensor levels before and after each closed work order at its position.

    For every closed order, readings of its position on the ``days`` calendar
    days before the closing day and on the ``days`` days after it (UTC; the
    closing day itself belongs to neither side) give, per side, the reading
    count, mean temperature and vibration (NaN and NULL skipped) and the
    share of WARNING readings. Readings are first reduced to one row per
    position and day; each order then expands to its ``2 * days`` days and
    joins those rows on (position, day), so a busy position never meets all
    its orders at once.
    """
    from rigpulse.functions.numbers import present_or_null

    temp, vib = present_or_null("temperature"), present_or_null("vibration")
    daily = silver.groupBy("functional_location", utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("n"),
        F.sum(temp).alias("st"),
        F.count(temp).alias("ct"),
        F.sum(vib).alias("sv"),
        F.count(vib).alias("cv"),
        F.count_if(F.col("equipment_status") == "WARNING").alias("w"),
    )
    closed = current.where((F.col("status") == "CLOSED") & F.col("closed_at").isNotNull()).select(
        "order_id", "functional_location", "order_type", "closed_at", utc_date("closed_at").alias("_cday")
    )
    spans = (
        closed.select("order_id", "functional_location", "_cday", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("_off"))
        .where(F.col("_off") != 0)
        .select("order_id", "functional_location", F.date_add("_cday", F.col("_off")).alias("day"), (F.col("_off") < 0).alias("_before"))
    )
    joined = spans.join(daily, ["functional_location", "day"])

    def side(c: str, before: bool):
        return F.sum(F.when(F.col("_before") == F.lit(before), F.col(c)))

    per_order = joined.groupBy("order_id").agg(
        *[side(c, b).alias(f"{'b' if b else 'a'}_{c}") for b in (True, False) for c in ("n", "st", "ct", "sv", "cv", "w")]
    )
    out = closed.join(per_order, "order_id", "left")
    cols = []
    for prefix, name in (("b", "before"), ("a", "after")):
        n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0)).cast("long")
        cols += [
            n.alias(f"{name}_readings"),
            (F.col(f"{prefix}_st") / F.col(f"{prefix}_ct")).alias(f"{name}_avg_temperature"),
            (F.col(f"{prefix}_sv") / F.col(f"{prefix}_cv")).alias(f"{name}_avg_vibration"),
            F.when(n > 0, F.col(f"{prefix}_w") / n).alias(f"{name}_warning_share"),
        ]
    return out.select("order_id", "functional_location", "order_type", "closed_at", *cols)
