"""Merges into stored tables touch only the partitions they need, and a replayed batch changes nothing."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rigpulse.operators import corrections, orders
from rigpulse.operators.cleaning import bronze_clean, bronze_quarantine, split_named
from rigpulse.plans import runs
from rigpulse.schemas import FEED_COLUMNS, FEED_SCHEMA
from rigpulse.session import materialize, work_root
from rigpulse.sources.lake import read_partitions, snapshot_write, write_partitioned
from rigpulse.streaming import rollups, sinks
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows


def _files(spark, path: str) -> set[str]:
    return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}


def test_only_touched_partitions_are_read(spark):
    path = f"{work_root(spark, 'pruned')}/days"
    days = spark.range(40).select("id", F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("day"))
    write_partitioned(days, path, "day")
    found = read_partitions(spark, path, "day", days.where("id in (3, 30)"))
    assert sorted(r["id"] for r in found.collect()) == [3, 30]
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("]")[0]
    assert "day" in filters and " IN " in filters.upper()


def test_order_merge_leaves_other_ranges_alone(spark):
    log = runs._orders(spark, data_dir("sf0.001"))
    path = f"{work_root(spark, 'orders')}/state"
    ids = sorted(r[0] for r in log.select("order_id").distinct().collect())
    orders.merge_order_log(spark, log.where("revision <= 1"), path, partition_orders=20)
    before = _files(spark, path)
    orders.merge_order_log(spark, log.where(F.col("order_id") == ids[-1]), path, partition_orders=20)
    assert len(before - _files(spark, path)) == 1
    orders.merge_order_log(spark, log, path, partition_orders=20)
    got = spark.read.parquet(path).drop("_revisions", "_bucket")
    assert_same_rows(spark_rows(got), spark_rows(orders.order_current_state(log).drop("_revisions")))


def test_upserts_replace_rows_by_key(spark):
    path = f"{work_root(spark, 'upserts')}/rows"
    schema = "k int, v string, part int"
    for batch in [[(1, "a", 0), (2, "a", 1)], [(2, "b", 1), (3, "b", 1)], [(2, "b", 1), (3, "b", 1)]]:
        sinks.upsert_by_key(spark, spark.createDataFrame(batch, schema), path, ["k"], "part")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "part").collect())
    assert got == [(1, "a", 0), (2, "b", 1), (3, "b", 1)]


def test_replayed_batch_does_not_count_readings_twice(spark):
    path = f"{work_root(spark, 'lateness')}/figures"
    start = dt.datetime(2024, 1, 5)
    for batch_id, hours in [(0, [0, 5, 3]), (1, [4, 9]), (1, [4, 9])]:
        rows = spark.createDataFrame(
            [("SITE-1", start + dt.timedelta(hours=h)) for h in hours], "functional_location string, timestamp timestamp"
        ).coalesce(1)
        seen = start + dt.timedelta(hours=5) if batch_id else None
        sinks.store_batch(rollups.batch_lateness(rows, seen), batch_id, path)
    (got,) = rollups.read_lateness(spark, path).collect()
    assert tuple(got) == ("SITE", start.date(), 5, 2, 2.0, 1.5)


def test_rejected_rows_are_copies_only_by_their_original_text(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/sensor_readings.parquet").select(*FEED_COLUMNS)
    one = feed.dropna().where("NOT isnan(efficiency)").limit(1)
    space, t = (one.withColumn("timestamp", F.lit(f"2024-01-01{c}08:00:00")) for c in " T")
    whole = space.unionByName(t)
    gap = whole.withColumn("country", F.lit(None).cast("string"))

    def reasons(rows):
        stored = f"{work_root(spark, 'quarantine')}/feed"
        rows.write.parquet(stored)
        return sorted(r["reason"] for r in bronze_quarantine(spark.read.parquet(stored)).collect())

    assert reasons(whole) == ["duplicate"]
    assert reasons(gap) == ["missing", "missing"]
    assert reasons(gap.unionByName(gap)) == ["duplicate", "duplicate", "missing", "missing"]


def test_readings_that_no_delivery_names_are_not_exchanged(spark):
    stored = materialize(spark.createDataFrame([(f"P-{n}", n) for n in range(50)], "functional_location string, n int"))
    named = spark.createDataFrame([("P-3",), ("P-7",), ("P-7",)], "functional_location string")
    untouched, touched = split_named(stored, named)
    assert {r.n for r in touched.collect()} == {3, 7}
    assert {r.n for r in untouched.collect()} == set(range(50)) - {3, 7}
    assert "hashpartitioning" not in untouched._jdf.queryExecution().executedPlan().toString()
    everything = split_named(stored, named, hash_limit=1)
    assert [part.count() for part in everything] == [0, 50]


def test_repeats_with_differently_written_times_are_one_reading(spark):
    """Made-up readings: one time written in three ways, and another time on the same day."""
    row = dict.fromkeys(FEED_COLUMNS, "1") | {"installation_date": "2020-01-01", "last_maintenance_date": "2023-12-01"}
    times = ["2024-01-02", "2024-01-02 00:00:00", "2024-01-02T00:00:00.000", "2024-01-02 00:00:01", "2024-01-02 25:00:00"]
    types = {f.name: f.dataType for f in FEED_SCHEMA.fields}
    raw = spark.createDataFrame([tuple((row | {"timestamp": t})[c] for c in FEED_COLUMNS) for t in times], ", ".join(f"{c} string" for c in FEED_COLUMNS))
    cleaned = bronze_clean(materialize(raw.select(*[F.col(c).cast(types[c]) for c in FEED_COLUMNS])))
    assert sorted(r.s for r in cleaned.select(F.unix_seconds("timestamp").alias("s")).collect()) == [1704153600, 1704153601]


def test_snapshots_are_stored_in_the_smaller_codec(spark, tmp_path):
    path = snapshot_write(spark.range(10), str(tmp_path), "bronze", "readings", "2024-01-01")
    (part,) = list(Path(path).glob("*.parquet"))[:1]
    assert pq.ParquetFile(part).metadata.row_group(0).column(0).compression == "ZSTD"


def test_backfill_cleans_the_delivery_once(spark, monkeypatch):
    merge, plans = corrections.merge_delivery, []

    def merge_delivery(session, path, delta):
        plans.append(delta._jdf.queryExecution().executedPlan().toString())
        return merge(session, path, delta)

    monkeypatch.setattr(corrections, "merge_delivery", merge_delivery)
    assert runs.daily_stats_backfill(spark, data_dir("sf0.001")).count() > 0
    assert len(plans) == 1 and "Exchange" not in plans[0]
