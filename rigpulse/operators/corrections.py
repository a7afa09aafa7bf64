"""Late deliveries: merging corrections and late readings into stored readings.

A reading's identity is (functional_location, timestamp) after cleaning.
Per identity the version with the latest ``delivered_at`` wins, and rows of
the original feed count as delivered before every later delivery. All
per-identity decisions use windows or aggregates keyed by the identity
itself, whose groups are a handful of versions, never a whole position.

Stored readings are partitioned by reading day; a merge reads and rewrites
only the days a delivery touches (dynamic partition overwrite, which replaces
files after all new ones are written).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigpulse.functions.timeparse import utc_date
from rigpulse.operators.cleaning import parse_timestamps, split_named, uppercase_labels
from rigpulse.operators.enrich import silver_enrich
from rigpulse.operators.stats import daily_position_stats
from rigpulse.schemas import BRONZE_COLUMNS, DAILY_STATS_COLUMNS, FEED_COLUMNS, SENSORS
from rigpulse.session import materialize
from rigpulse.sources.lake import overwrite_partitions, path_exists, read_partitions, write_partitioned

IDENTITY = ["functional_location", "timestamp"]
DELTA_CONTENT = [c for c in FEED_COLUMNS if c != "anomaly_score"]
MERGED_COLUMNS = BRONZE_COLUMNS + ["delivered_at"]


def clean_delivery(delta: DataFrame) -> DataFrame:
    """Clean a later delivery by the feed's rules; delivery columns do not count for repeats.

    Of rows repeated in content, the one from the latest delivery is kept.
    """
    parsed = parse_timestamps(delta.select(*DELTA_CONTENT, "delivered_at", "delivery_id"))
    deduped = parsed.groupBy(*DELTA_CONTENT).agg(F.max(F.struct("delivered_at", "delivery_id")).alias("_d"))
    rows = deduped.select(*DELTA_CONTENT, "_d.delivered_at", "_d.delivery_id")
    return uppercase_labels(rows.dropna(how="any"))


def _delivery_as_readings(delta_clean: DataFrame) -> DataFrame:
    return delta_clean.withColumn("anomaly_score", F.lit(None).cast("double")).select(*MERGED_COLUMNS)


def upsert_readings(current: DataFrame, delta_clean: DataFrame) -> DataFrame:
    """Merge cleaned delivery rows into readings that carry ``delivered_at`` (NULL for feed rows).

    Per identity the rows with the latest ``delivered_at`` win; identical
    delivered winners collapse to one row, while feed rows of identities no
    delivery touched keep their repeats. Merging the same delivery again
    gives the same rows.

    Readings that no delivery names pass as they are. ``current`` is computed
    several times, so it must be a scan of stored files or a materialized frame.
    """
    current, delivery = current.select(*MERGED_COLUMNS), _delivery_as_readings(delta_clean)
    named = delivery.select(*IDENTITY).unionByName(current.where(F.col("delivered_at").isNotNull()).select(*IDENTITY))
    untouched, touched = split_named(current, named)
    rows = touched.unionByName(delivery)
    # A partially aggregated max, joined back, rather than a window per identity: many
    # copies of one reading never have to meet in a single task.
    latest = rows.groupBy(*IDENTITY).agg(F.max("delivered_at").alias("_latest"))
    ranked = rows.join(latest, IDENTITY, "inner")
    feed_only = ranked.where(F.col("_latest").isNull()).select(*MERGED_COLUMNS)
    delivered = ranked.where(F.col("delivered_at") == F.col("_latest")).select(*MERGED_COLUMNS).distinct()
    return untouched.unionByName(feed_only).unionByName(delivered)


def store_readings(bronze: DataFrame, path: str) -> None:
    """Store cleaned readings as the day-partitioned table that deliveries merge into."""
    rows = bronze.select(*BRONZE_COLUMNS).withColumn("delivered_at", F.lit(None).cast("timestamp"))
    write_partitioned(rows.withColumn("reading_date", utc_date("timestamp")), path, "reading_date")


def merge_delivery(spark: SparkSession, path: str, delta_clean: DataFrame) -> DataFrame:
    """Merge a cleaned delivery into the stored readings at ``path``, in place.

    Only the reading days the delivery touches are read and rewritten.
    Returns the merged rows of those days.
    """
    days = delta_clean.select(utc_date("timestamp").alias("reading_date"))
    if path_exists(spark, path):
        stored = read_partitions(spark, path, "reading_date", days)
        merged = upsert_readings(stored.select(*MERGED_COLUMNS), delta_clean)
    else:
        merged = _delivery_as_readings(delta_clean)
    overwrite_partitions(merged.withColumn("reading_date", utc_date("timestamp")), path, "reading_date")
    return read_partitions(spark, path, "reading_date", days).drop("reading_date")


def _representative(df: DataFrame, cols: list[str]) -> Column:
    """Struct of ``cols`` from the row with the greatest temperature, NULLs last."""
    return F.max(
        F.struct(F.col("temperature").isNotNull().alias("_tn"), F.col("temperature").alias("_temp"), *[F.col(c) for c in cols])
    )


def delta_corrections_audit(bronze: DataFrame, delta_clean: DataFrame) -> DataFrame:
    """Readings the delivery changed, with sensor values before and after.

    The winning delivered version is compared with the feed's row (the
    hottest, NULLs last, when the feed holds several); NULL equals NULL and
    NaN equals NaN. ``versions`` counts the distinct delivered rows.
    """
    old = bronze.groupBy(*IDENTITY).agg(_representative(bronze, list(SENSORS)).alias("o"))
    content = [c for c in DELTA_CONTENT if c not in IDENTITY]
    # Latest delivery first in the struct: its max is the hottest row (NULLs last) of the
    # latest delivery, found by one partially aggregated pass.
    new = delta_clean.groupBy(*IDENTITY).agg(
        F.max(F.struct(
            F.col("delivered_at"), F.col("temperature").isNotNull().alias("_tn"), *[F.col(c) for c in SENSORS]
        )).alias("n"),
        F.count_distinct(F.struct(*[F.col(c) for c in content])).alias("versions"),
    )
    j = old.join(new, IDENTITY, "inner")
    changed = None
    for s in SENSORS:
        diff = ~F.col(f"o.{s}").eqNullSafe(F.col(f"n.{s}"))
        changed = diff if changed is None else (changed | diff)
    cols = []
    for s in SENSORS:
        cols += [F.col(f"o.{s}").alias(f"old_{s}"), F.col(f"n.{s}").alias(f"new_{s}")]
    return j.where(changed).select(*IDENTITY, *cols, F.col("n.delivered_at").alias("delivered_at"), "versions")


def silver_snapshot_diff(old_silver: DataFrame, new_silver: DataFrame) -> DataFrame:
    """Identities added, removed or with changed flags between two silver snapshots."""
    flags = ["equipment_status", "maintenance_needed"]
    o = old_silver.groupBy(*IDENTITY).agg(_representative(old_silver, flags).alias("o"))
    n = new_silver.groupBy(*IDENTITY).agg(_representative(new_silver, flags).alias("n"))
    j = o.join(n, IDENTITY, "full_outer")
    change = (
        F.when(F.col("n").isNull(), "removed")
        .when(F.col("o").isNull(), "added")
        .when(
            (F.col("o.equipment_status") != F.col("n.equipment_status"))
            | (F.col("o.maintenance_needed") != F.col("n.maintenance_needed")),
            "flag_changed",
        )
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *IDENTITY,
        "change",
        F.col("o.equipment_status").alias("old_status"),
        F.col("n.equipment_status").alias("new_status"),
        F.col("o.maintenance_needed").alias("old_maintenance"),
        F.col("n.maintenance_needed").alias("new_maintenance"),
    )


def store_daily_stats(stats: DataFrame, path: str) -> None:
    write_partitioned(stats.select(*DAILY_STATS_COLUMNS), path, "reading_date")


def backfill_daily_stats(spark: SparkSession, stats_path: str, merged_readings: DataFrame, delta_clean: DataFrame, as_of) -> DataFrame:
    """Recompute the daily statistics a delivery touches and merge them into the stored table.

    ``merged_readings`` are the readings after the delivery was merged (at
    least all rows of the touched days). Touched (position, day) keys are
    recomputed from them and replace the stored rows; other keys of the
    touched days are kept as stored. Returns the recomputed rows.
    """
    keys = delta_clean.select("functional_location", utc_date("timestamp").alias("reading_date")).distinct()
    rows = merged_readings.select(*BRONZE_COLUMNS).withColumn("reading_date", utc_date("timestamp"))
    touched_rows = rows.join(keys, ["functional_location", "reading_date"], "left_semi").drop("reading_date")
    fresh = materialize(daily_position_stats(silver_enrich(touched_rows, as_of)))
    stored = read_partitions(spark, stats_path, "reading_date", keys)
    kept = stored.join(keys, ["functional_location", "reading_date"], "left_anti").select(*DAILY_STATS_COLUMNS)
    overwrite_partitions(kept.unionByName(fresh), stats_path, "reading_date")
    return fresh


def merged_delivery_scan(feed: DataFrame, delta: DataFrame) -> DataFrame:
    """The raw feed and a later delivery as one table, columns matched by name.

    Feed sensor text becomes double by the cleaning rule; delivery values pass
    unchanged. Missing columns are NULL; nothing else is cleaned.
    """
    from rigpulse.operators.cleaning import cast_measures

    out = FEED_COLUMNS + ["delivered_at", "delivery_id"]
    return cast_measures(feed.select(*FEED_COLUMNS)).unionByName(delta, allowMissingColumns=True).select(*out)
