"""The star that takes in deliveries and streams, and the log of daily runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rigpulse.operators import corrections
from rigpulse.operators.enrich import silver_enrich
from rigpulse.plans import daily, live_star, runs
from rigpulse.schemas import BRONZE_COLUMNS, FEED_COLUMNS
from rigpulse.session import work_root
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows

AS_OF = dt.date(2024, 4, 1)


def _labels(star_rows):
    return star_rows.drop("measurement_id")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivery_changes_only_what_it_touches(spark, scale):
    path = data_dir(scale)
    root = work_root(spark, "star")
    live_star.store_star(spark, runs.bronze(spark, path), root, AS_OF)
    dims = {n: set(spark_rows(spark.read.parquet(f"{root}/{n}"))) for n in ("dim_location", "dim_equipment")}
    keys = ["measurement_id", "functional_location", "timestamp"]
    before = set(spark_rows(spark.read.parquet(f"{root}/fact_measurements").select(*keys)))

    delta = corrections.clean_delivery(runs.read_input(spark, path, "readings_delta"))
    live_star.load_delivery(spark, delta, root, AS_OF)
    loaded = live_star.read_star_rows(spark, root)
    merged = silver_enrich(runs.delta_upsert(spark, path).select(*BRONZE_COLUMNS), AS_OF)
    rows = spark_rows(loaded)
    assert_same_rows(spark_rows(_labels(loaded)), spark_rows(merged.select(*_labels(loaded).columns)))
    assert len({r[0] for r in rows}) == len(rows)

    touched = set(spark_rows(delta.select("functional_location", "timestamp")))
    after = set(spark_rows(spark.read.parquet(f"{root}/fact_measurements").select(*keys)))
    assert {r for r in before if r[1:] not in touched} == {r for r in after if r[1:] not in touched}
    for name, members in dims.items():
        now = spark_rows(spark.read.parquet(f"{root}/{name}"))
        assert members <= set(now) and len({r[-1] for r in now}) == len(now) == len({r[:-1] for r in now})

    live_star.load_delivery(spark, delta, root, AS_OF)
    assert_same_rows(spark_rows(live_star.read_star_rows(spark, root)), rows)


def test_stream_ends_with_the_batch_result_after_a_stop_and_a_replay(spark):
    """Two files with shared rows; the second batch is cut short after its members were stored, then repeated."""
    feed = runs.feed(spark, data_dir("sf0.001")).select(*FEED_COLUMNS)
    root = work_root(spark, "live")
    parts = [feed.where(F.hash("timestamp") % 3 != k) for k in (0, 1)]
    live_star.add_stream_batch(parts[0], 0, root, AS_OF)
    first = {str(r) for r in spark_rows(live_star.read_star_rows(spark, f"{root}/gold"))}  # as text, where NaN equals NaN
    new = silver_enrich(runs.cleaning.bronze_clean(parts[1]), AS_OF)
    live_star._add_silver_members(spark, f"{root}/gold", new)
    for _ in range(2):
        live_star.add_stream_batch(parts[1], 1, root, AS_OF)
    found = live_star.read_star_rows(spark, f"{root}/gold")
    rows = spark_rows(found)
    assert first <= {str(r) for r in rows} and len({r[0] for r in rows}) == len(rows)
    whole = runs.silver(spark, data_dir("sf0.001"))
    assert_same_rows(spark_rows(_labels(found)), spark_rows(whole.select(*_labels(found).columns)))


def test_streamed_star_equals_silver(spark):
    found = _labels(runs.streaming_star(spark, data_dir("odd")))
    assert_same_rows(spark_rows(found), spark_rows(runs.silver(spark, data_dir("odd")).select(*found.columns)))


def test_run_log_keeps_the_latest_run_and_failures(spark, monkeypatch):
    feed = runs.feed(spark, data_dir("sf0.001"))
    root = work_root(spark, "log")
    daily.daily_run(spark, feed, root, "2024-03-31")
    daily.daily_run(spark, feed, root, "2024-04-01")

    def broken(*args):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(daily, "silver_build", broken)
    with pytest.raises(RuntimeError, match="made up"):
        daily.daily_run(spark, feed, root, "2024-04-01")
    log = {(str(r["run_date"]), r["stage"]): r for r in daily.read_run_log(spark, root).collect()}
    assert {k: r["state"] for k, r in log.items()} == {
        ("2024-03-31", "bronze_ingest"): "OK",
        ("2024-03-31", "silver_build"): "OK",
        ("2024-03-31", "gold_build"): "OK",
        ("2024-04-01", "bronze_ingest"): "OK",
        ("2024-04-01", "silver_build"): "FAILED",
    }
    cleaned = runs.bronze(spark, data_dir("sf0.001")).count()
    assert log["2024-03-31", "silver_build"]["row_count"] == cleaned
    assert log["2024-04-01", "silver_build"]["row_count"] is None
    assert all(r["seconds"] >= 0 for r in log.values())
