"""Silence alarms over arriving files, and failure patterns against a plain search; all readings and orders are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from rigpulse.operators.reliability import failure_precursors, model_survival_curves
from rigpulse.session import work_root
from rigpulse.streaming import silence

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def test_silence_alarms_follow_the_stream(spark):
    """An alarm is raised while the position is silent, ends, and is corrected by a late reading; a replay changes nothing."""
    root = work_root(spark, "test")
    schema = "functional_location string, timestamp timestamp"

    def arrive(*readings):
        spark.createDataFrame([(p, _at(h)) for p, h in readings], schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(schema).parquet(f"{root}/in")
        silence.start_silence_stream(stream, f"{root}/out", f"{root}/progress").awaitTermination()
        return alarms()

    def alarms():
        hours = lambda t: None if t is None else (t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600
        rows = silence.read_alarms(spark, f"{root}/out").collect()
        return sorted(((r["functional_location"], hours(r["silent_since"]), hours(r["ended_at"])) for r in rows), key=str)

    assert arrive(("A", 0), ("A", 72), ("B", 0), ("B", 1)) == []
    assert arrive(("A", 100)) == [("B", 1, None)]
    assert arrive(("B", 200), ("B", 200)) == [("A", 100, None), ("B", 1, 200)]
    assert arrive(("B", 60), ("B", 128)) == [("A", 100, None)]
    again = spark.createDataFrame([("B", _at(60)), ("B", _at(128))], schema)
    silence.update_alarms(again, 3, f"{root}/out")
    assert alarms() == [("A", 100, None)]
    assert arrive(("C", 300)) == [("A", 100, None), ("B", 200, None)]


SILVER = "functional_location string, timestamp timestamp, equipment_type string, equipment_age_days int, temperature double, pressure double, vibration double, flow_rate double"
ORDERS = "functional_location string, order_type string, status string, opened_at timestamp"


def _made_up(seed: int):
    r = random.Random(seed)
    readings, orders = [], []
    for p in range(12):
        for day in range(60):
            if r.random() < 0.8:
                values = [r.choice([50.0, 101.0]), r.choice([1.0, 401.0, None]), r.choice([1.0, 9.0]), r.choice([50.0, 500.0, 1001.0])]
                readings.append((f"P{p}", _at(24 * day + r.randrange(24)), r.choice(["PUMP", "VALVE"]), 10, *values))
        for _ in range(r.randrange(5)):
            orders.append((f"P{p}", r.choice(["CORRECTIVE", "PREVENTIVE"]), r.choice(["CLOSED", "OPEN", "CANCELLED"]), _at(24 * r.uniform(0, 60))))
    return readings, [*orders, ("elsewhere", "CORRECTIVE", "OPEN", _at(600))]


def test_failure_precursors_match_a_plain_search(spark):
    readings, orders = _made_up(3)
    first, last = START.date() + dt.timedelta(days=7), START.date() + dt.timedelta(days=55)
    checks = {
        "temperature": lambda x: x[4] > 100, "pressure": lambda x: x[5] is not None and x[5] > 400, "vibration": lambda x: x[6] > 8,
        "flow_rate": lambda x: x[7] > 1000, "aged_stress": lambda x: False, "critical": lambda x: x[4] > 95 and x[6] > 7 and (x[5] or 0) > 350,
        "pump_low_flow": lambda x: x[2] == "PUMP" and x[7] < 100, "exchanger_hot": lambda x: False,
    }
    hits: dict = {}
    for x in readings:
        hits.setdefault((x[0], x[1].date()), set()).update(n for n, check in checks.items() if check(x))
    failed = {(p, t.date()) for p, kind, status, t in orders if kind == "CORRECTIVE" and status != "CANCELLED"}
    held, totals = {True: Counter(), False: Counter()}, Counter()
    for p in {x[0] for x in readings}:
        for n in range((last - first).days + 1):
            date = first + dt.timedelta(days=n)
            failure = (p, date) in failed
            if not failure and any((p, date + dt.timedelta(days=d)) in failed for d in range(-7, 8)):
                continue
            totals[failure] += 1
            days = [hits.get((p, date - dt.timedelta(days=d)), set()) for d in range(7, 0, -1)]
            patterns = {(): -1}
            while patterns:
                longer: dict = {}
                for pattern, at in patterns.items():
                    for rule in set(checks) - set(pattern):
                        day = next((d for d in range(at + 1, 7) if rule in days[d]), None)
                        if day is not None:
                            longer[*pattern, rule] = day
                held[failure].update(longer.keys())
                patterns = longer
    expected = {
        " > ".join(k): (n, held[False][k], n / totals[True] / (held[False][k] / totals[False]) if held[False][k] else None)
        for k, n in held[True].items()
        if 100 * n >= 10 * totals[True]
    }
    found = failure_precursors(
        spark.createDataFrame(readings, SILVER), spark.createDataFrame(orders, ORDERS), first, last, min_percent=10
    ).collect()
    got = {r["pattern"]: (r["failure_windows"], r["quiet_windows"], r["lift"]) for r in found}
    assert len(found) == len(expected) > 50
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
    assert all(got[k][2] == v[2] or abs(got[k][2] - v[2]) < 1e-9 for k, v in expected.items())
    assert max(k.count(">") for k in got) >= 2


def test_precursors_without_failures(spark):
    readings, _ = _made_up(4)
    none = failure_precursors(spark.createDataFrame(readings, SILVER), spark.createDataFrame([], ORDERS), START.date(), START.date())
    assert none.count() == 0


def test_survival_of_units_that_fail_or_leave(spark):
    """Four made-up units: one fails on day 2, one leaves on day 3, one fails on day 5, one never fails."""
    units = "install_id int, functional_location string, equipment_type string, manufacturer string, installed_at timestamp, removed_at timestamp"
    rows = [(n, f"P{n}", "PUMP", "M", _at(0), _at(72) if n == 1 else None) for n in range(4)]
    orders = [("P0", "CORRECTIVE", "OPEN", _at(50)), ("P1", "CORRECTIVE", "OPEN", _at(72)), ("P2", "CORRECTIVE", "CLOSED", _at(130)), ("P2", "CORRECTIVE", "CLOSED", _at(140)), ("P3", "CORRECTIVE", "CANCELLED", _at(9))]
    found = model_survival_curves(spark.createDataFrame(rows, units), spark.createDataFrame(orders, ORDERS), "2023-12-01", "2024-01-31")
    assert sorted(tuple(r)[2:] for r in found.collect()) == [(2, 4, 1, 0.75), (5, 2, 1, 0.375)]
