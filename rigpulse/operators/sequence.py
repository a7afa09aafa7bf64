"""Ordered, per-position analyses: transitions, episodes, runs, gap filling, rolling means.

These need each row's neighbours in time, which a window partitioned by
position alone would compute in one task per position; a position that
carries a third of all readings would then run in a single task. Instead
every scan here is partitioned by (position, time bucket): within a bucket
Spark's window functions do the work, and a small per-bucket summary (one
row per position and bucket) carries values across bucket edges. Carries
are associative (max, min, sum), so the result equals a scan over the whole
position, whatever the bucket widths.

Buckets are a day wide unless a table of per-position widths is given
(:func:`position_bucket_widths`): a position so busy that a day would hold
more than about a million rows then gets narrower buckets.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigpulse.functions.numbers import is_present, present_or_null
from rigpulse.functions.timeparse import epoch_bucket
from rigpulse.operators.stats import unpivot_sensors
from rigpulse.schemas import BRONZE_COLUMNS, SENSORS
from rigpulse.session import materialize, materialize_table, small_side

DAY_SECONDS = 86400
_B = "_bucket"


# Rows a time bucket of one position should hold at most, roughly.
BUCKET_ROWS = 1_000_000


def position_bucket_widths(
    readings: DataFrame, ts: str = "timestamp", bucket_rows: int = BUCKET_ROWS, max_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Per position, a bucket width in seconds (1 to ``max_seconds``) holding about ``bucket_rows`` rows.

    The position's busiest hour sets the width, so readings delivered in a burst are split too. Widths only steer how the work is split, never the result, so they may
    be estimated from any frame with the positions' readings, such as the
    raw feed with its times parsed: one partially aggregated pass over two
    columns. The result is small and materialized.
    """
    hour = F.floor(F.unix_seconds(F.col(ts)) / 3600)
    per_hour = readings.where(F.col(ts).isNotNull()).groupBy("functional_location", hour.alias("_hour")).agg(F.count("*").alias("_rows"))
    width = F.floor(F.lit(bucket_rows * 3600) / F.max("_rows")).cast("long")
    return materialize(
        per_hour.groupBy("functional_location").agg(F.greatest(F.lit(1), F.least(F.lit(max_seconds), width)).cast("long").alias("_width"))
    )


def with_bucket(df: DataFrame, ts: str = "timestamp", seconds: int = DAY_SECONDS, widths: DataFrame | None = None) -> DataFrame:
    """Add the time-bucket column: ``seconds`` wide, or per position from ``widths``.

    ``widths`` (see :func:`position_bucket_widths`) is joined on
    ``functional_location``: a broadcast when the table is small, otherwise a
    shuffled join whose skewed partitions adaptive execution splits.
    Positions missing from it get ``seconds``.
    """
    if widths is None:
        return df.withColumn(_B, epoch_bucket(ts, seconds))
    joined = df.join(small_side(widths.select("functional_location", "_width")), ["functional_location"], "left")
    width = F.coalesce(F.col("_width"), F.lit(seconds))
    return joined.withColumn(_B, F.floor(F.unix_seconds(F.col(ts)) / width).cast("long")).drop("_width")


def carry_forward(df: DataFrame, keys: list[str], order: list[Column], payloads: dict[str, Column], inclusive: bool = False) -> DataFrame:
    """For each row and payload, the largest payload among earlier rows of the same keys.

    ``df`` must carry the bucket column (see :func:`with_bucket`), and each
    payload must order like ``order`` (a struct led by the ordering fields),
    so "largest earlier" is "latest earlier"; NULL payloads are skipped.
    ``inclusive`` also counts the row itself.
    """
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = df.withColumns({f"_l_{k}": F.max(p).over(w) for k, p in payloads.items()})
    per_bucket = df.groupBy(*keys, _B).agg(*[F.max(p).alias(f"_b_{k}") for k, p in payloads.items()])
    prior = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, *[F.max(f"_b_{k}").over(prior).alias(f"_c_{k}") for k in payloads])
    out = local.join(carry, [*keys, _B], "left")
    return out.withColumns({k: F.greatest(f"_l_{k}", f"_c_{k}") for k in payloads}).drop(
        *[f"_l_{k}" for k in payloads], *[f"_c_{k}" for k in payloads]
    )


def carry_neighbours(df: DataFrame, keys: list[str], order: list[Column], payloads: dict[str, Column]) -> DataFrame:
    """Both directions at once: ``_p_<name>`` is the largest payload among earlier rows and
    ``_n_<name>`` the smallest among later rows of the same keys.

    The forward half equals :func:`carry_forward`; the backward half is its
    mirror. Both share one shuffle, one per-bucket aggregate and one join.
    Later rows are scanned from the last one back: a frame that grows is
    added to row by row, one that shrinks is computed anew for every row.
    ``order`` holds plain columns, which must not tie within the keys.
    """
    earlier = (Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(*earlier)
    after = Window.partitionBy(*keys, _B).orderBy(*(c.desc() for c in order)).rowsBetween(*earlier)
    local = df.withColumns(
        {
            **{f"_lp_{k}": F.max(p).over(before) for k, p in payloads.items()},
            **{f"_ln_{k}": F.min(p).over(after) for k, p in payloads.items()},
        }
    )
    per_bucket = df.groupBy(*keys, _B).agg(
        *[F.max(p).alias(f"_bp_{k}") for k, p in payloads.items()],
        *[F.min(p).alias(f"_bn_{k}") for k, p in payloads.items()],
    )
    w = Window.partitionBy(*keys)
    carry = per_bucket.select(
        *keys,
        _B,
        *[F.max(f"_bp_{k}").over(w.orderBy(_B).rowsBetween(*earlier)).alias(f"_cp_{k}") for k in payloads],
        *[F.min(f"_bn_{k}").over(w.orderBy(F.desc(_B)).rowsBetween(*earlier)).alias(f"_cn_{k}") for k in payloads],
    )
    out = local.join(carry, [*keys, _B], "left")
    merged = {}
    for k in payloads:
        merged[f"_p_{k}"] = F.greatest(f"_lp_{k}", f"_cp_{k}")
        merged[f"_n_{k}"] = F.least(f"_ln_{k}", f"_cn_{k}")
    temps = [f"_{x}_{k}" for k in payloads for x in ("lp", "ln", "cp", "cn")]
    return out.withColumns(merged).drop(*temps)


def running_count(df: DataFrame, keys: list[str], order: list[Column], flag: Column, out: str) -> DataFrame:
    """Inclusive running count of rows where ``flag`` holds, per keys, in ``order``.

    Rows that tie in ``order`` count together and get the same number, whatever order they come in.
    """
    w = Window.partitionBy(*keys, _B).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    one = F.when(flag, 1).otherwise(0)
    local = df.withColumn("_l_run", F.sum(one).over(w))
    per_bucket = df.groupBy(*keys, _B).agg(F.sum(one).alias("_b_run"))
    prior = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, F.coalesce(F.sum("_b_run").over(prior), F.lit(0)).alias("_c_run"))
    return local.join(carry, [*keys, _B], "left").withColumn(out, (F.col("_l_run") + F.col("_c_run")).cast("long")).drop(
        "_l_run", "_c_run"
    )


def running_sums(df: DataFrame, keys: list[str], order: list[Column], sums: dict[str, str]) -> DataFrame:
    """Inclusive running sums of columns per keys, in ``order`` (bucketed, like :func:`running_count`).

    ``sums`` maps each output column to the column it sums; NULLs add
    nothing. ``order`` must not tie within the keys.
    """
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumns({f"_l_{k}": F.sum(c).over(w) for k, c in sums.items()})
    per_bucket = df.groupBy(*keys, _B).agg(*[F.sum(c).alias(f"_b_{k}") for k, c in sums.items()])
    prior = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, *[F.sum(f"_b_{k}").over(prior).alias(f"_c_{k}") for k in sums])
    out = local.join(carry, [*keys, _B], "left")
    return out.withColumns(
        {k: F.coalesce(F.col(f"_l_{k}"), F.lit(0)) + F.coalesce(F.col(f"_c_{k}"), F.lit(0)) for k in sums}
    ).drop(*[f"_l_{k}" for k in sums], *[f"_c_{k}" for k in sums])


# ---------------------------------------------------------------- analyses


def status_transitions(silver: DataFrame, bucket_seconds: int = DAY_SECONDS, widths: DataFrame | None = None) -> DataFrame:
    """Every change of status at a position between consecutive reading times.

    Readings sharing a time merge into one status, WARNING if any is.
    """
    per_time = silver.groupBy("functional_location", "timestamp").agg(
        F.max(F.col("equipment_status") == "WARNING").alias("_warn")
    ).withColumn("status", F.when(F.col("_warn"), "WARNING").otherwise("NORMAL"))
    b = with_bucket(per_time, seconds=bucket_seconds, widths=widths)
    prev = carry_forward(
        b, ["functional_location"], [F.col("timestamp")], {"_prev": F.struct(F.col("timestamp"), F.col("status"))}
    )
    return prev.where(F.col("_prev").isNotNull() & (F.col("_prev.status") != F.col("status"))).select(
        "functional_location", "timestamp", F.col("_prev.status").alias("from_status"), F.col("status").alias("to_status")
    )


def warning_episodes(silver: DataFrame, gap_hours: float = 6.0, bucket_seconds: int = DAY_SECONDS, widths: DataFrame | None = None) -> DataFrame:
    """Warning readings grouped into episodes; a gap longer than ``gap_hours`` starts a new one."""
    warn = silver.where(F.col("equipment_status") == "WARNING").distinct()
    b = with_bucket(warn, seconds=bucket_seconds, widths=widths)
    keys, order = ["functional_location"], [F.col("timestamp")]
    prev = carry_forward(b, keys, order, {"_prev_ts": F.col("timestamp")})
    gap = F.unix_micros("timestamp") - F.unix_micros("_prev_ts")
    starts = prev.withColumn("_start", F.col("_prev_ts").isNull() | (gap > F.lit(int(gap_hours * 3_600_000_000))))
    numbered = running_count(starts, keys, order, F.col("_start"), "_episode")
    return numbered.groupBy("functional_location", "_episode").agg(
        F.min("timestamp").alias("episode_start"),
        F.max("timestamp").alias("episode_end"),
        F.count("*").alias("warnings"),
        F.max(present_or_null("temperature")).alias("max_temperature"),
        F.max(present_or_null("vibration")).alias("max_vibration"),
    ).drop("_episode")


def flatline_sensors(bronze: DataFrame, min_run: int = 5, bucket_seconds: int = DAY_SECONDS, widths: DataFrame | None = None) -> DataFrame:
    """Runs of at least ``min_run`` consecutive identical non-NULL values of one sensor at a position.

    Rows are ordered by time, then value (NULL first); NaN equals NaN.
    """
    rows = bronze.distinct().select("functional_location", "timestamp", *SENSORS)
    long = unpivot_sensors(materialize_table(rows, "flatline"), ["functional_location", "timestamp"])  # read by several steps
    b = with_bucket(long, seconds=bucket_seconds, widths=widths)
    keys = ["functional_location", "sensor"]
    order = [F.col("timestamp"), F.col("value").asc_nulls_first()]
    payload = F.struct(F.col("timestamp"), F.col("value").isNotNull().alias("nn"), F.col("value"))
    prev = carry_forward(b, keys, order, {"_prev": payload})
    start = (
        F.col("value").isNull()
        | F.col("_prev").isNull()
        | F.col("_prev.value").isNull()
        | ~(F.col("_prev.value") == F.col("value"))
    )
    numbered = running_count(prev.withColumn("_start", start), keys, order, F.col("_start"), "_run")
    runs = numbered.where(F.col("value").isNotNull()).groupBy(*keys, "_run").agg(
        F.max("value").alias("value"),
        F.min("timestamp").alias("run_start"),
        F.max("timestamp").alias("run_end"),
        F.count("*").alias("run_length"),
    )
    return runs.where(F.col("run_length") >= min_run).select(
        "functional_location", "sensor", "value", "run_start", "run_end", "run_length"
    )


def sensor_gap_fill(bronze: DataFrame, bucket_seconds: int = DAY_SECONDS, widths: DataFrame | None = None) -> DataFrame:
    """Fill missing sensor values by linear interpolation in time between a position's neighbours.

    A value is missing when NULL or NaN. Neighbours are the latest present
    value strictly before and the earliest strictly after (the mean when
    several share a time). Without both it stays NULL. ``filled`` counts the
    sensors filled in the row. Only rows with a missing value are joined to
    their neighbours.
    """
    rows = materialize_table(bronze.select(*BRONZE_COLUMNS).distinct(), "gap_fill")  # read by several steps
    per_time = rows.groupBy("functional_location", "timestamp").agg(
        *[F.avg(present_or_null(s)).alias(f"_m_{s}") for s in SENSORS]
    )
    b = with_bucket(per_time, seconds=bucket_seconds, widths=widths)
    keys, order = ["functional_location"], [F.col("timestamp")]

    def point(s):
        return F.when(F.col(f"_m_{s}").isNotNull(), F.struct(F.col("timestamp").alias("t"), F.col(f"_m_{s}").alias("v")))

    both = carry_neighbours(b, keys, order, {s: point(s) for s in SENSORS})
    neighbours = both.select("functional_location", "timestamp", *[f"_p_{s}" for s in SENSORS], *[f"_n_{s}" for s in SENSORS])
    incomplete = reduce(or_, (~is_present(s) for s in SENSORS))
    joined = rows.where(incomplete).join(neighbours, ["functional_location", "timestamp"], "left")
    t = F.unix_micros("timestamp")
    fills, flags = {}, []
    for s in SENSORS:
        p, n = F.col(f"_p_{s}"), F.col(f"_n_{s}")
        t1, t2 = F.unix_micros(p["t"]), F.unix_micros(n["t"])
        interp = p["v"] + (n["v"] - p["v"]) * (t - t1) / (t2 - t1)
        can = p.isNotNull() & n.isNotNull()
        missing = ~is_present(s)
        fills[s] = F.when(missing, F.when(can, interp)).otherwise(F.col(s))
        flags.append(F.when(missing & can, 1).otherwise(0))
    # One projection, so ``filled`` tests the values before they are replaced.
    filled = joined.withColumns({**fills, "filled": sum(flags[1:], flags[0]).cast("int")})
    return rows.where(~incomplete).withColumn("filled", F.lit(0)).unionByName(filled.select(*BRONZE_COLUMNS, "filled"))


# Exact type for running sums of sensor values: differences of two running sums are then exact.
EXACT_SUM = "decimal(38,12)"

# Readings of a position in one window up to which each window is added up by itself.
CROWDED_ROWS = 1_000


def rolling_temperature_24h(
    silver: DataFrame, window_hours: int = 24, bucket_seconds: int = DAY_SECONDS, widths: DataFrame | None = None
) -> DataFrame:
    """Trailing mean temperature over (t - window, t] at each reading of a position.

    Identical readings collapse first; all readings at t are inside the
    window; the mean skips NaN and NULL and ``readings_24h`` counts every row.
    Ordinary positions are cut into window-wide time slices, each slice also
    receiving the previous slice's rows as context, so every window lies in
    one (position, slice) partition. Where a position has more than
    ``CROWDED_ROWS`` readings in a slice, its windows are not added up one by
    one (see :func:`rolling_by_ends`). Positions so busy that ``widths`` gives
    them buckets narrower than the window use running totals instead (see
    :func:`rolling_by_totals`), which split them as finely as needed.
    """
    rows = silver.distinct().select("functional_location", "timestamp", "temperature")
    if widths is None:
        return rolling_by_slices(rows, window_hours)
    rows = materialize_table(rows, "trailing_mean")  # read once for each method
    busy = small_side(materialize(widths.where(F.col("_width") < window_hours * 3600).select("functional_location")))
    calm = rows.join(busy, "functional_location", "left_anti")
    hot = rows.join(busy, "functional_location", "left_semi")
    per_slice = calm.groupBy("functional_location", epoch_bucket("timestamp", window_hours * 3600)).count()
    crowded = small_side(materialize(per_slice.where(F.col("count") > CROWDED_ROWS).select("functional_location").distinct()))
    by_slices = rolling_by_slices(calm.join(crowded, "functional_location", "left_anti"), window_hours)
    by_ends = rolling_by_ends(calm.join(crowded, "functional_location", "left_semi"), window_hours)
    return by_slices.unionByName(by_ends).unionByName(rolling_by_totals(hot, window_hours, bucket_seconds, widths))


def rolling_by_slices(rows: DataFrame, window_hours: int = 24) -> DataFrame:
    """The trailing mean by window-wide slices with the previous slice as context (rows read twice)."""
    width = window_hours * 3600
    b = rows.withColumn("_own", epoch_bucket("timestamp", width))
    spread = b.withColumn("_slot", F.explode(F.array(F.col("_own"), F.col("_own") + 1)))
    span = window_hours * 3_600_000_000 - 1
    w = Window.partitionBy("functional_location", "_slot").orderBy(F.unix_micros("timestamp")).rangeBetween(-span, 0)
    out = spread.select(
        "functional_location",
        "timestamp",
        "temperature",
        "_own",
        "_slot",
        F.avg(present_or_null("temperature")).over(w).alias("avg_temperature_24h"),
        F.count("*").over(w).alias("readings_24h"),
    )
    return out.where(F.col("_own") == F.col("_slot")).select(
        "functional_location", "timestamp", "temperature", "avg_temperature_24h", "readings_24h"
    )


def rolling_by_ends(rows: DataFrame, window_hours: int = 24) -> DataFrame:
    """The result of :func:`rolling_by_slices` in time that grows with the readings, not with those in each window.

    A window is the start of its own slice up to t and the end of the slice
    before, from t - window on. Moved on by one window, those earlier rows
    are the ones later than t. So both parts are running sums, one from
    either end of the slice, and no window is added up row by row.
    """
    width = window_hours * 3600
    b = rows.withColumn("_own", epoch_bucket("timestamp", width))
    spread = b.withColumn("_slot", F.explode(F.array(F.col("_own"), F.col("_own") + 1)))
    own = F.col("_own") == F.col("_slot")
    at = F.unix_micros("timestamp") + F.when(own, 0).otherwise(width * 1_000_000)
    slot = Window.partitionBy("functional_location", "_slot")
    start = slot.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    end = slot.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    value = present_or_null("temperature")

    def total(aggregate, of: Column) -> Column:
        parts = aggregate(F.when(own, of)).over(start), aggregate(F.when(~own, of)).over(end)
        return F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))

    sums = spread.withColumn("_at", at).select(
        "functional_location",
        "timestamp",
        "temperature",
        own.alias("_is_own"),
        total(F.sum, value).alias("_sum"),
        total(F.count, value).alias("_values"),
        total(F.count, F.lit(1)).alias("readings_24h"),
    )
    mean = F.when(F.col("_values") > 0, F.col("_sum") / F.col("_values"))
    return sums.where("_is_own").select(
        "functional_location", "timestamp", "temperature", mean.alias("avg_temperature_24h"), "readings_24h"
    )


def rolling_by_totals(
    rows: DataFrame, window_hours: int = 24, bucket_seconds: int = DAY_SECONDS, widths: DataFrame | None = None
) -> DataFrame:
    """The trailing mean as a difference of two running totals per position.

    The total up to t minus the total up to the last time at or before
    t - window. A look-up point at t - window, contributing nothing, is
    placed in the same time-ordered stream as the readings, so one bucketed
    running-sum scan (see the module notes) yields both totals, whatever the
    bucket widths. Totals are exact decimals, so the subtraction loses
    nothing. Infinite values have running counts of their own.
    """
    value = present_or_null("temperature")
    above, below = value == float("inf"), value == float("-inf")
    per_time = rows.groupBy("functional_location", "timestamp").agg(
        F.sum(F.when(~above & ~below, value).cast(EXACT_SUM)).alias("_s"),
        F.count(value).alias("_c"),
        F.count("*").alias("_r"),
        F.count_if(above).alias("_a"),
        F.count_if(below).alias("_d"),
    )
    keys = ["functional_location"]
    readings = per_time.select(*keys, F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"), "_s", "_c", "_r", "_a", "_d", F.col("timestamp").alias("_ref"))
    lookups = per_time.select(
        *keys,
        (F.col("timestamp") - F.make_interval(hours=F.lit(window_hours))).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(EXACT_SUM).alias("_s"),
        F.lit(None).cast("long").alias("_c"),
        F.lit(None).cast("long").alias("_r"),
        F.lit(None).cast("long").alias("_a"),
        F.lit(None).cast("long").alias("_d"),
        F.col("timestamp").alias("_ref"),
    )
    # Readings sort before look-ups at the same instant, so a reading exactly one window back is left out.
    stream = with_bucket(readings.unionByName(lookups), ts="_t", seconds=bucket_seconds, widths=widths)
    sums = ["_s", "_c", "_r", "_a", "_d"]
    totals = running_sums(stream, keys, [F.col("_t"), F.col("_kind")], {t.upper(): t for t in sums})
    upto = totals.where(F.col("_kind") == 0).select(*keys, F.col("_ref").alias("timestamp"), *(t.upper() for t in sums))
    back = totals.where(F.col("_kind") == 1).select(
        *keys, F.col("_ref").alias("timestamp"), *(F.col(t.upper()).alias(f"_b{t[1:].upper()}") for t in sums)
    )
    c = F.col("_C") - F.col("_bC")
    up, down = F.col("_A") > F.col("_bA"), F.col("_D") > F.col("_bD")
    stats = upto.join(back, [*keys, "timestamp"]).select(
        *keys,
        "timestamp",
        F.when(up & down, float("nan"))
        .when(up, float("inf"))
        .when(down, float("-inf"))
        .when(c > 0, F.coalesce((F.col("_S") - F.col("_bS")).cast("double"), F.lit(0.0)) / c)
        .alias("avg_temperature_24h"),
        (F.col("_R") - F.col("_bR")).cast("long").alias("readings_24h"),
    )
    return rows.join(stats, [*keys, "timestamp"], "left").select(
        "functional_location", "timestamp", "temperature", "avg_temperature_24h", "readings_24h"
    )


def equipment_history_scd2(bronze: DataFrame) -> DataFrame:
    """Which model stood at each position, with first and last sighting, as a type-2 history.

    The groups of a position are few (one per installation seen), so the
    window that marks the current ones is small.
    """
    groups = bronze.groupBy("functional_location", "equipment_type", "manufacturer", "installation_date").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count("*").alias("readings")
    )
    latest = F.max("last_seen").over(Window.partitionBy("functional_location"))
    return groups.withColumn("is_current", F.col("last_seen") == latest)
