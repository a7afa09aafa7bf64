"""Spare parts, stored quantiles, reading versions and note search on made-up rows, against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rigpulse.operators import notes, parts, quantiles, versions
from rigpulse.plans import runs
from rigpulse.schemas import BRONZE_COLUMNS, SENSORS
from rigpulse.session import work_root
from tests.conftest import data_dir

MONDAY = dt.date(2023, 12, 4)
LINES = "order_id bigint, kind string, item string, quantity double, booked_at timestamp"


def _lines(seed: int, n: int) -> list[tuple]:
    r = random.Random(seed)
    start = dt.datetime(2023, 12, 2, tzinfo=dt.timezone.utc)
    kinds, items = ["PART", "part", " PART", "LABOUR"], ["SP-1", "sp-2 ", "SP-3", "SP-4", "SP-5", "SP-6", " ", None]
    amounts = [1.0, 2.0, 5.0, -1.0, float("nan")]
    return [(r.randrange(n // 5), r.choice(kinds), r.choice(items), r.choice(amounts), start + dt.timedelta(hours=r.uniform(0, 2950))) for _ in range(n)]


def _booked(lines):
    for order, kind, item, quantity, at in lines:
        if kind.strip().upper() == "PART" and (item or "").strip():
            yield order, item.strip().upper(), 0.0 if math.isnan(quantity) else quantity, at


@pytest.mark.parametrize("n", [25, 400])
def test_spare_parts_demand(spark, n):
    lines = _lines(n, n)
    weekly = defaultdict(lambda: [0.0] * 17)
    for _, item, quantity, at in _booked(lines):
        week = (at.date() - MONDAY).days // 7
        if 0 <= week < 17:
            weekly[item][week] += quantity
    expected = {}
    for item, sums in weekly.items():
        demand, size, gap, last = [max(0.0, x) for x in sums], None, None, 0
        for week, x in enumerate(demand, 1):
            if x > 0:
                size = x if size is None else size + 0.1 * (x - size)
                gap = week if gap is None else gap + 0.1 * (week - last - gap)
                last = week
        if size is not None:
            need = 0.95 * size / gap
            pairs = [a + b for a, b in zip(demand, demand[1:])]
            stock = next(s for s in sorted([0.0, *(x - 2 * need for x in pairs)]) if s >= 0 and sum(x <= 2 * need + s + 1e-9 for x in pairs) >= 14.4)
            expected[item] = (sum(x > 0 for x in demand), sum(demand), need, stock)
    found = parts.spare_parts_demand(spark.createDataFrame(lines, LINES), MONDAY).collect()
    assert {r["item"]: tuple(r)[1:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}


@pytest.mark.parametrize("min_percent", [1, 7, 10])
def test_parts_used_together(spark, min_percent):
    lines = _lines(5, 700)
    sums = defaultdict(float)
    for order, item, quantity, _ in _booked(lines):
        sums[order, item] += quantity
    orders = defaultdict(set)
    for (order, item), total in sums.items():
        if total > 0:
            orders[order].add(item)
    n = len(orders)
    share = lambda items: sum(set(items) <= own for own in orders.values()) / n
    expected = {}
    for size in range(2, 7):
        for items in combinations(sorted({i for own in orders.values() for i in own}), size):
            count = round(share(items) * n)
            if count >= 2 and 100 * count >= min_percent * n:
                expected[",".join(items)] = (size, count, share(items), share(items) / math.prod(share([i]) for i in items))
    found = parts.parts_used_together(spark.createDataFrame(lines, LINES), min_percent).collect()
    assert len(found) == len(expected) > 0
    assert {r["parts"]: tuple(r)[1:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}


def test_no_parts(spark):
    empty = spark.createDataFrame([], LINES)
    assert parts.spare_parts_demand(empty, MONDAY).count() == parts.parts_used_together(empty).count() == 0


def _within_bound(values: list[float], p: int, estimate: float) -> bool:
    n, slack = len(values), 1 + len(values) / 100
    inside = [v for rank, v in enumerate(sorted(values), 1) if abs(rank - n * p / 100) <= slack]
    return inside[0] <= estimate <= inside[-1]


def test_quantile_history_stays_within_its_bound(spark):
    """For every date's 28 days, for all dates at once, and after one date is summarised again."""
    readings = runs.bronze(spark, data_dir("sf0.01"))
    rows = readings.select("equipment_type", "timestamp", *SENSORS).collect()
    by_day = defaultdict(list)
    for r in rows:
        for s in SENSORS:
            if r[s] is not None and not math.isnan(r[s]):
                by_day[r["equipment_type"], s, r["timestamp"].date()].append(r[s])
    path = f"{work_root(spark, 'test')}/daily"
    quantiles.store_summaries(readings, path)
    day = dt.date(2024, 2, 1)
    quantiles.store_summaries(readings.where(F.to_date("timestamp") == F.lit(day)), path)
    found = {tuple(r)[:3]: r for r in quantiles.trailing_percentiles(spark, path).collect()}
    assert found.keys() == by_day.keys()
    for (kind, sensor, date), r in found.items():
        values = [v for d in range(28) for v in by_day.get((kind, sensor, date - dt.timedelta(days=d)), [])]
        assert r["values"] == len(values)
        assert all(_within_bound(values, p, r[f"p{p}"]) for p in (50, 95, 99))
    for r in quantiles.percentiles_between(spark, path, dt.date(2024, 1, 1), dt.date(2024, 3, 31)).collect():
        values = [v for (kind, sensor, _), own in by_day.items() if (kind, sensor) == (r["equipment_type"], r["sensor"]) for v in own]
        assert r["values"] == len(values)
        assert all(_within_bound(values, p, r[f"p{p}"]) for p in (50, 95, 99))


def test_reading_versions(spark):
    """Deliveries in either order and twice give the same history; a past moment shows the readings of then."""
    bronze, delta = runs.bronze(spark, data_dir("odd")), runs.read_input(spark, data_dir("odd"), "readings_delta")
    delivered = versions.delivered_versions(delta).cache()
    middle = delivered.agg(F.percentile_approx(F.unix_seconds("known_from"), 0.5)).first()[0]
    early, late = (delivered.where(f"unix_seconds(known_from) {op} {middle}") for op in ("<=", ">"))
    tables = []
    for steps in ([early, late], [late, early, late]):
        path = f"{work_root(spark, 'test')}/versions"
        versions.store_versions(bronze, path)
        for step in steps:
            versions.add_versions(spark, path, step)
        tables.append(spark.read.parquet(path).select(*versions.VERSION_COLUMNS))
    assert tables[0].exceptAll(tables[1]).count() == tables[1].exceptAll(tables[0]).count() == 0
    first_known = versions.readings_known_at(spark, path, "2000-01-01 00:00:00")
    assert first_known.exceptAll(bronze.select(*BRONZE_COLUMNS)).count() == bronze.exceptAll(first_known).count() == 0
    merged, now = runs.delta_upsert(spark, data_dir("odd")).select(*BRONZE_COLUMNS), versions.readings_known_at(spark, path)
    assert now.select(*versions.IDENTITY).distinct().count() == merged.select(*versions.IDENTITY).distinct().count()
    assert now.exceptAll(merged).count() == 0


def test_note_search(spark):
    path = f"{work_root(spark, 'test')}/index"
    rows = [(1, "CLOSED", "Pump seal leaking; SEAL replaced"), (2, "OPEN", "seal"), (3, "CLOSED", None), (4, "CLOSED", "--"), (5, "CLOSED", "Łożyska seal"), (6, "CLOSED", "łożyska Seal"), (7, "CLOSED", "lozyska")]
    notes.build_note_index(spark.createDataFrame(rows, "order_id bigint, status string, notes string"), path)
    found = notes.search_notes(spark, path, ["seal", "łożyska", "unknown", "?"], k=2).collect()
    assert sorted((r["problem"], r["rank"], r["order_id"]) for r in found) == [("seal", 1, 5), ("seal", 2, 6), ("łożyska", 1, 5), ("łożyska", 2, 6)]
