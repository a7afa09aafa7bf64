"""Physical-plan checks: the rules add no shuffle, cleaning shuffles once, scans read only needed columns,
and no job evaluates rows in Python."""

from __future__ import annotations

import re

import pytest

from rigpulse.operators import cleaning, enrich, models, sequence
from rigpulse.operators import star as star_ops
from rigpulse.plans import daily, runs
from rigpulse.schemas import BRONZE_SCHEMA
from rigpulse.session import work_root
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_bronze(spark):
    path = f"{work_root(spark, 'plan-test')}/bronze"
    runs.bronze_clean(spark, data_dir("sf0.001")).write.parquet(path)
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def test_rules_are_projections_without_a_shuffle(stored_bronze):
    plan = plan_of(enrich.silver_enrich(stored_bronze, runs.DEFAULT_RUN_DATE))
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_cleaning_filters_before_its_single_shuffle(spark):
    plan = plan_of(runs.bronze_clean(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    # The incomplete-row filter is applied below (before) the de-duplication shuffle.
    assert plan.index("Exchange hashpartitioning") < plan.index("atleastnnonnulls")


def test_rows_without_a_copy_are_not_exchanged(spark):
    raw = runs.feed(spark, data_dir("sf0.001"))
    single, copied = cleaning.split_copies(raw, raw.columns)
    assert "Exchange hashpartitioning" not in plan_of(single)
    assert single.count() == single.distinct().count() > 10 * copied.count() > 0
    assert single.count() + copied.count() == raw.count()


@pytest.mark.parametrize("hash_limit", [0, 10])
def test_copies_are_dropped_whatever_the_limit_of_hashes(spark, hash_limit):
    path = f"{work_root(spark, 'plan-test')}/rows"
    rows = [(1, None), (1, None), (1, "a"), (2, "a"), (2, "a"), (2, "a"), (None, None)]  # made up for the test
    spark.createDataFrame(rows, "a int, b string").repartition(3).write.parquet(path)
    found = cleaning.dedup_rows(spark.read.parquet(path), hash_limit)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(set(rows), key=repr)


def test_different_rows_of_one_hash_are_compared_by_value(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "a int, b string")  # made up for the test
    single, copied = cleaning.split_copies(rows, ["a"])
    assert [tuple(r) for r in single.collect()] == [(2, "c")]
    assert sorted(map(tuple, copied.dropDuplicates().collect())) == [(1, "a"), (1, "b")]


def test_points_are_spread_over_partitions_of_limited_size(spark):
    points = spark.range(0, 1000, 1, 2)
    sizes = models.spread_points(points, 1000, 100).rdd.glom().map(len).collect()
    assert len(sizes) == 10 and max(sizes) < 150 and sum(sizes) == 1000
    assert models.spread_points(points, 1000, 500) is points


def test_readback_scans_only_the_columns_it_needs(spark):
    root = work_root(spark, "plan-test")
    feed = runs.feed(spark, data_dir("sf0.001"))
    daily.bronze_ingest(spark, feed, root, runs.DEFAULT_RUN_DATE)
    daily.silver_build(spark, root, runs.DEFAULT_RUN_DATE)
    daily.gold_build(spark, root, runs.DEFAULT_RUN_DATE)
    plan = plan_of(star_ops.star_readback(daily.read_star(spark, root, runs.DEFAULT_RUN_DATE)))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    fact_scans = [s for s in scans if "maintenance_needed" in s]
    assert fact_scans and all("vibration" not in s and "flow_rate" not in s for s in fact_scans)


@pytest.mark.parametrize(
    "job",
    ["bronze_clean", "silver_enrich", "daily_position_stats", "status_transitions", "position_latest_status",
     "sensor_gap_fill", "rolling_temperature_24h", "reading_last_order_asof", "order_current_state", "feed_quality_profile"],
)
def test_no_python_evaluation(spark, job):
    plan = plan_of(getattr(runs, job)(spark, data_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


def test_preview_is_a_top_n_without_a_global_sort(spark):
    plan = plan_of(runs.readings_preview(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def _frame_starts(df) -> set[str]:
    """Where window frames start. Spark adds up one that doesn't start with the first row anew for every row."""
    return set(re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan_of(df).lower()))


def test_gaps_are_filled_by_frames_that_only_grow(spark):
    assert _frame_starts(runs.sensor_gap_fill(spark, data_dir("sf0.001"))) == {"unboundedpreceding$()"}


def test_a_crowded_position_has_frames_that_only_grow(spark, monkeypatch):
    """One reading a minute for two days, with made-up values; the mean is that of the last 1,440."""
    rows = spark.range(2880).selectExpr(
        "'P' AS functional_location", "timestamp_seconds(1704067200 + id * 60) AS timestamp", "double(id) AS temperature"
    )
    widths = spark.createDataFrame([("P", 86400)], "functional_location string, _width long")
    used = []
    monkeypatch.setattr(sequence, "rolling_by_ends", lambda *a, f=sequence.rolling_by_ends: used.append(f(*a)) or used[-1])
    found = sequence.rolling_temperature_24h(rows, widths=widths).orderBy("timestamp").collect()
    assert [(r["readings_24h"], r["avg_temperature_24h"]) for r in found] == [
        (min(i + 1, 1440), (i + max(0, i - 1439)) / 2) for i in range(2880)
    ]
    assert used[0].count() == 2880 and _frame_starts(used[0]) == {"unboundedpreceding$()"}


def test_stuck_sensors_are_searched_in_readings_cleaned_once(spark):
    assert "atleastnnonnulls" not in plan_of(runs.flatline_sensors(spark, data_dir("sf0.001")))
