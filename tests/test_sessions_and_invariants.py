"""Sessions over hand-built reading times, bucket widths, and row-count invariants between layers."""

from __future__ import annotations

import datetime as dt
import random

from rigpulse.operators import star as star_ops
from rigpulse.operators.sequence import position_bucket_widths
from rigpulse.plans import runs
from rigpulse.session import work_root
from rigpulse.streaming import sessions, sinks
from tests.conftest import data_dir

START = dt.datetime(2024, 1, 1)


def _readings(spark, hours):
    rows = [("P", START + dt.timedelta(hours=h)) for h in hours]
    return spark.createDataFrame(rows, "functional_location string, timestamp timestamp")


def _hours(spans):
    """Spans as (first hour, last hour, readings)."""
    found = spans.select("first", "last", "readings").collect()
    return sorted(((a - START).total_seconds() / 3600, (b - START).total_seconds() / 3600, n) for a, b, n in found)


def _by_hand(hours, gap=2):
    out = []
    for h in sorted(hours):
        if out and h - out[-1][1] < gap:
            out[-1] = (out[-1][0], h, out[-1][2] + 1)
        else:
            out.append((h, h, 1))
    return out


def test_spans_split_where_the_gap_reaches_the_limit(spark):
    # out of order, with a repeat
    assert _hours(sessions.reading_spans(_readings(spark, [5, 0, 1, 3, 3]))) == [(0, 1, 2), (3, 3, 2), (5, 5, 1)]
    assert _hours(sessions.reading_spans(_readings(spark, [0, 1.75]))) == [(0, 1.75, 2)]
    assert _hours(sessions.reading_spans(_readings(spark, []))) == []


def test_sessions_of_late_and_replayed_batches_equal_those_of_all_readings(spark):
    """Readings of 60 days in random order, in four batches, one of them stored twice."""
    rng = random.Random(3)
    hours = [rng.randrange(60 * 24 * 4) / 4 for _ in range(900)]
    path = f"{work_root(spark, 'spans')}/spans"
    for batch_id in (0, 1, 1, 2, 3):
        sinks.store_batch(sessions.reading_spans(_readings(spark, hours[batch_id::4])), batch_id, path)
    found = sessions.read_sessions(spark, path).collect()
    assert sorted(
        ((r["session_start"] - START).total_seconds() / 3600, (r["session_end"] - START).total_seconds() / 3600 - 2, r["readings"]) for r in found
    ) == _by_hand(hours)


def test_a_burst_narrows_the_buckets_of_a_quiet_position(spark):
    """3,600 readings within one hour of a position that else reports once a day."""
    burst = _readings(spark, [24 * d for d in range(30)] + [1 + s / 3600 for s in range(3600)])
    assert position_bucket_widths(burst, bucket_rows=60).first()["_width"] == 60
    assert position_bucket_widths(burst).first()["_width"] == 86400


def test_silver_keeps_every_bronze_row_and_the_fact_one_row_per_reading(spark):
    d = data_dir("sf0.01")
    bronze = runs.bronze_clean(spark, d)
    silver = runs.silver_enrich(spark, d)
    assert silver.count() == bronze.count()
    assert silver.where("equipment_status IS NULL OR maintenance_needed IS NULL").count() == 0
    fact = star_ops.fact_measurements(silver, star_ops.dim_location(silver), star_ops.dim_equipment(silver))
    assert fact.count() == silver.count()
    assert fact.select("measurement_id").distinct().count() == silver.count()
