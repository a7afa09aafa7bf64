"""The daily stages: reruns, restarts after a stop, untouched other dates, loud failures."""

from __future__ import annotations

import datetime as dt

import pytest

from rigpulse.plans import daily, runs
from rigpulse.schemas import STAR_TABLES
from rigpulse.session import work_root
from rigpulse.sources import lake
from tests.conftest import data_dir
from tests.helpers import normalize

DAY = dt.date(2024, 4, 1)
NEXT = dt.date(2024, 4, 2)


def stored(spark, root, run_date):
    """Every stored table of a date as a multiset of rows (NaN equal to NaN)."""
    tables = {"bronze": daily.read_bronze(spark, root, run_date), "silver": daily.read_silver(spark, root, run_date)}
    tables.update(lake.star_scan(spark, root, run_date))
    return {name: normalize(map(tuple, df.collect())) for name, df in tables.items()}


@pytest.fixture(scope="module")
def feed(spark):
    return runs.feed(spark, data_dir("sf0.001"))


def test_rerun_for_the_same_date_changes_nothing(spark, feed):
    root = work_root(spark, "daily-test")
    first = sorted(map(tuple, daily.daily_run(spark, feed, root, DAY).collect()))
    before = stored(spark, root, DAY)
    second = sorted(map(tuple, daily.daily_run(spark, feed, root, DAY).collect()))
    assert first == second
    assert stored(spark, root, DAY) == before
    assert all(ok for *_, ok in first)
    assert {r[0] for r in first} == {"bronze", "silver", *STAR_TABLES}


def test_restart_after_a_stop_ends_like_an_uninterrupted_run(spark, feed):
    whole = work_root(spark, "daily-test")
    daily.daily_run(spark, feed, whole, DAY)
    stopped = work_root(spark, "daily-test")
    daily.bronze_ingest(spark, feed, stopped, DAY)
    daily.silver_build(spark, stopped, DAY)  # stopped before gold
    daily.daily_run(spark, feed, stopped, DAY)
    assert stored(spark, stopped, DAY) == stored(spark, whole, DAY)


def test_other_dates_stay_untouched(spark, feed):
    root = work_root(spark, "daily-test")
    daily.daily_run(spark, feed, root, DAY)
    before = stored(spark, root, DAY)
    daily.daily_run(spark, feed.limit(50), root, NEXT)
    assert stored(spark, root, DAY) == before
    assert sum(stored(spark, root, NEXT)["bronze"].values()) <= 50


def test_a_missing_snapshot_fails_loudly(spark):
    root = work_root(spark, "daily-test")
    with pytest.raises(Exception):
        daily.silver_build(spark, root, DAY)


def test_verification_flags_short_and_missing_copies(spark):
    root = work_root(spark, "verify-test")
    full = spark.range(10).toDF("x")
    full.write.parquet(f"{root}/complete")
    full.limit(7).write.parquet(f"{root}/short")
    got = {
        r["table_name"]: (r["source_rows"], r["target_rows"], r["ok"])
        for r in daily.verify_load(spark, {"complete": full, "short": full, "missing": full}, root).collect()
    }
    assert got == {"complete": (10, 10, True), "short": (10, 7, False), "missing": (10, 0, False)}
