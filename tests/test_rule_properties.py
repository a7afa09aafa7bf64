"""Property test: the Spark rules agree with a plain-Python statement of them on random rows.

Every row here is generated for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rigpulse.operators import cleaning, enrich
from rigpulse.schemas import FEED_COLUMNS, FEED_SCHEMA

AS_OF = dt.date(2024, 4, 1)
LIMITS = [5, 7, 8, 85, 90, 95, 100, 350, 400, 1000]


def number_text():
    near = st.sampled_from(LIMITS).flatmap(lambda v: st.sampled_from([str(v), f"{v}.0", f"{v + 0.001}", f"{v - 0.001}"]))
    free = st.floats(min_value=-50, max_value=1500, allow_nan=False).map(lambda x: f"{x:.3f}")
    odd = st.sampled_from(["NaN", "n/a", "ERR", "", " 12.5", "1e3"])
    return st.one_of(near, free, odd)


row = st.fixed_dictionaries(
    {
        "temperature": number_text(),
        "pressure": number_text(),
        "vibration": number_text(),
        "flow_rate": number_text(),
        "equipment_type": st.sampled_from(["Pump", "PUMP", "Heat Exchanger", "Heat Exchanger ", "Valve", "Turbine"]),
        "installation_date": st.sampled_from(["2023-04-01 00:00:00", "2023-04-02 00:00:00", "2015-06-01", "2024-05-01 08:00:00"]),
    }
)


def as_number(text):
    """The cleaning rule for sensor text: trimmed decimal or NaN text, else missing."""
    try:
        return float(text.strip()) if text.strip() else None
    except ValueError:
        return None


def gt(v, limit):
    return v is not None and (math.isnan(v) or v > limit)


def lt(v, limit):
    return v is not None and not math.isnan(v) and v < limit


def expected_flags(r):
    t, p, v, f = (as_number(r[c]) for c in ("temperature", "pressure", "vibration", "flow_rate"))
    kind = r["equipment_type"].upper()
    installed = dt.date.fromisoformat(r["installation_date"][:10])
    age = (AS_OF - installed).days
    status = "WARNING" if gt(t, 100) or gt(p, 400) or gt(v, 8) or gt(f, 1000) else "NORMAL"
    needs = (
        (age > 365 and (gt(t, 90) or gt(v, 5)))
        or (gt(t, 95) and gt(v, 7) and gt(p, 350))
        or (kind == "PUMP" and lt(f, 100))
        or (kind == "HEAT EXCHANGER" and gt(t, 85))
    )
    return status, "YES" if needs else "NO"


def feed_row(i, r):
    base = {
        "timestamp": f"2024-02-01 10:00:{i % 60:02d}.{i:06d}",
        "functional_location": f"TST-0001-PMP-{i:05d}",
        "manufacturer": "Acme",
        "country": "Norway",
        "region": "North Sea",
        "last_maintenance_date": "2024-01-15",
        "maintenance_type": "Preventive",
        "days_since_last_maintenance": 17,
        "year": 2024,
        "month": 2,
        "day": 1,
        "hour": 10,
        "equipment_age": 4,
        "efficiency": 80.0,
        "anomaly_score": 0.1,
        **r,
    }
    return tuple(base[c] for c in FEED_COLUMNS)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_flags_follow_the_rules(spark, rows):
    raw = spark.createDataFrame([feed_row(i, r) for i, r in enumerate(rows)], FEED_SCHEMA)
    got = {
        r["functional_location"]: (r["equipment_status"], r["maintenance_needed"])
        for r in enrich.silver_enrich(cleaning.bronze_clean(raw), AS_OF).collect()
    }
    assert len(got) == len(rows)
    for i, r in enumerate(rows):
        assert got[f"TST-0001-PMP-{i:05d}"] == expected_flags(r), r


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "B", "b", None]), st.integers(min_value=-3, max_value=3) | st.none()),
        min_size=0,
        max_size=60,
    ),
    st.integers(min_value=1, max_value=9),
)
def test_sequential_ids_are_dense_unique_and_partition_free(spark, rows, parts):
    from rigpulse.operators.keys import sequential_ids

    df = spark.createDataFrame(rows, "k string, v int")
    one = sorted(map(tuple, sequential_ids(df.repartition(1), "id", ["k", "v"], num_partitions=3).collect()), key=repr)
    many = sorted(map(tuple, sequential_ids(df.repartition(parts), "id", ["k", "v"], num_partitions=parts).collect()), key=repr)
    assert one == many
    assert sorted(r[2] for r in one) == list(range(len(rows)))
    # Ids follow the order of the natural key, NULLs first.
    ordered = sorted(one, key=lambda r: r[2])
    keys = [((r[0] is not None, r[0] or ""), (r[1] is not None, r[1] or 0)) for r in ordered]
    assert keys == sorted(keys)


series_row = st.tuples(
    st.sampled_from(["P-1", "P-2", "P-3"]),
    st.integers(min_value=0, max_value=3 * 24 * 60),  # minute of a three-day span; repeats likely
    st.booleans(),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(series_row, min_size=1, max_size=80), st.integers(min_value=1, max_value=6))
def test_bucketed_scans_match_brute_force_on_generated_series(spark, rows, per_bucket):
    from rigpulse.operators import sequence

    start = dt.datetime(2024, 1, 1)
    data = [
        (p, start + dt.timedelta(minutes=m), "WARNING" if w else "NORMAL", float(m % 97), float(m % 13))
        for p, m, w in rows
    ]
    silver = spark.createDataFrame(
        data, "functional_location string, timestamp timestamp, equipment_status string, temperature double, vibration double"
    )
    widths = sequence.position_bucket_widths(silver, bucket_rows=per_bucket)

    got = sorted(tuple(r) for r in sequence.status_transitions(silver, widths=widths).collect())
    expected = []
    for p in sorted({r[0] for r in data}):
        by_time = {}
        for q, t, s, _, _ in data:
            if q == p:
                by_time[t] = "WARNING" if s == "WARNING" or by_time.get(t) == "WARNING" else "NORMAL"
        times = sorted(by_time)
        expected += [(p, t1, by_time[t0], by_time[t1]) for t0, t1 in zip(times, times[1:]) if by_time[t0] != by_time[t1]]
    assert got == sorted(expected)

    episodes = sorted((r[0], r[1], r[2], r[3]) for r in sequence.warning_episodes(silver, widths=widths).collect())
    expected_episodes = []
    for p in sorted({r[0] for r in data}):
        warn = sorted({(t, temp, vib) for q, t, s, temp, vib in data if q == p and s == "WARNING"})
        current = None
        for t, _, _ in warn:
            if current and t - current[1] <= dt.timedelta(hours=6):
                current = (current[0], t, current[2] + 1)
            else:
                if current:
                    expected_episodes.append((p, *current))
                current = (t, t, 1)
        if current:
            expected_episodes.append((p, *current))
    assert episodes == sorted(expected_episodes)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["P-1", "P-2"]), st.integers(min_value=0, max_value=40)), min_size=1, max_size=40),
    st.lists(
        st.tuples(st.sampled_from(["P-1", "P-2", "P-9"]), st.integers(min_value=0, max_value=40), st.integers(min_value=1, max_value=30)),
        min_size=0,
        max_size=15,
        unique_by=lambda o: o[2],
    ),
    st.integers(min_value=1, max_value=4),
)
def test_as_of_orders_match_brute_force(spark, readings, orders, per_bucket):
    from rigpulse.operators import asof, sequence

    start = dt.datetime(2024, 1, 1)
    hour = dt.timedelta(hours=1)
    bronze = spark.createDataFrame(
        [(p, start + h * hour) for p, h in readings], "functional_location string, timestamp timestamp"
    )
    current = spark.createDataFrame(
        [(o, p, start + h * hour, "Corrective") for p, h, o in orders],
        "order_id long, functional_location string, opened_at timestamp, order_type string",
    )
    widths = sequence.position_bucket_widths(bronze, bucket_rows=per_bucket)
    got = sorted((r[0], r[1], r[2]) for r in asof.reading_last_order_asof(bronze, current, widths=widths).collect())
    expected = []
    for p, h in readings:
        t = start + h * hour
        match = [(start + oh * hour, o) for q, oh, o in orders if q == p and start + oh * hour <= t]
        expected.append((p, t, max(match)[1] if match else None))
    assert got == sorted(expected, key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["P-1", "P-2"]),
            st.integers(min_value=0, max_value=96).map(lambda h: h * 30),  # half-hour steps: exact 24-hour gaps occur
            st.one_of(st.none(), st.just(float("nan")), st.integers(min_value=20, max_value=120).map(float)),
        ),
        min_size=1,
        max_size=60,
    ),
    st.integers(min_value=1, max_value=5),
)
def test_trailing_mean_matches_brute_force(spark, rows, per_bucket):
    from rigpulse.operators import sequence

    start = dt.datetime(2024, 1, 1)
    data = [(p, start + dt.timedelta(minutes=m), t) for p, m, t in rows]
    frame = spark.createDataFrame(data, "functional_location string, timestamp timestamp, temperature double").distinct()
    distinct_rows = {(p, t, None if v is None else ("nan" if math.isnan(v) else v)) for p, t, v in data}
    expected = []
    for p, t, v in distinct_rows:
        window = [w for q, s, w in distinct_rows if q == p and t - dt.timedelta(hours=24) < s <= t]
        present = [w for w in window if w is not None and w != "nan"]
        expected.append((p, t, sum(present) / len(present) if present else None, len(window)))
    widths = sequence.position_bucket_widths(frame, bucket_rows=per_bucket)
    for got_rows in (sequence.rolling_by_slices(frame), sequence.rolling_by_totals(frame, widths=widths)):
        got = [(r[0], r[1], r[3], r[4]) for r in got_rows.collect()]
        assert len(got) == len(expected)
        exp = {(p, t): (a, n) for p, t, a, n in expected}
        for p, t, a, n in got:
            ea, en = exp[(p, t)]
            assert n == en
            assert (a is None and ea is None) or abs(a - ea) <= 1e-9 * max(1.0, abs(ea))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["P-1", "P-2"]),
            st.integers(min_value=0, max_value=200),
            st.one_of(st.none(), st.just(float("nan")), st.integers(min_value=0, max_value=100).map(float)),
        ),
        min_size=1,
        max_size=50,
    ),
    st.integers(min_value=1, max_value=4),
)
def test_gap_fill_matches_brute_force_interpolation(spark, rows, per_bucket):
    from rigpulse.operators import sequence
    from rigpulse.schemas import BRONZE_SCHEMA

    start = dt.datetime(2024, 1, 1)
    base = dict(equipment_type="PUMP", manufacturer="ACME", installation_date=start, country="NORWAY", region="NORTH SEA",
                pressure=1.0, vibration=1.0, flow_rate=1.0, last_maintenance_date=start, maintenance_type="Preventive",
                days_since_last_maintenance=1, year=2024, month=1, day=1, hour=0, equipment_age=1, efficiency=1.0,
                anomaly_score=0.5)
    data = [
        tuple({**base, "timestamp": start + dt.timedelta(minutes=10 * m), "functional_location": p, "temperature": v}[f.name]
              for f in BRONZE_SCHEMA.fields)
        for p, m, v in rows
    ]
    bronze = spark.createDataFrame(data, BRONZE_SCHEMA)
    widths = sequence.position_bucket_widths(bronze, bucket_rows=per_bucket)
    got = {(r["functional_location"], r["timestamp"], r["temperature"] if r["temperature"] is None or not math.isnan(r["temperature"]) else "nan")
           for r in bronze.collect()}  # the input rows, for the count
    filled = sequence.sensor_gap_fill(bronze, widths=widths).collect()
    assert len(filled) == len(got)

    def present(v):
        return v is not None and not math.isnan(v)

    for r in filled:
        p, t = r["functional_location"], r["timestamp"]
        same = [(start + dt.timedelta(minutes=10 * m), v) for q, m, v in rows if q == p]
        if r["filled"] == 0 and present(r["temperature"]):
            # A present reading keeps its own value.
            assert r["temperature"] in [v for s, v in same if s == t and present(v)]
            continue
        before = [s for s, v in same if s < t and present(v)]
        after = [s for s, v in same if s > t and present(v)]
        if not before or not after:
            assert r["temperature"] is None and r["filled"] == 0
            continue
        t1, t2 = max(before), min(after)
        v1 = np.mean([v for s, v in same if s == t1 and present(v)])
        v2 = np.mean([v for s, v in same if s == t2 and present(v)])
        expect = v1 + (v2 - v1) * (t - t1).total_seconds() / (t2 - t1).total_seconds()
        assert r["filled"] == 1 and abs(r["temperature"] - expect) <= 1e-9 * max(1.0, abs(expect))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["P-1", "P-2"]),
            st.integers(min_value=0, max_value=40),
            st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.0])),
        ),
        min_size=1,
        max_size=60,
    ),
    st.integers(min_value=1, max_value=4),
)
def test_flatline_runs_match_brute_force(spark, rows, per_bucket):
    from rigpulse.operators import sequence
    from rigpulse.schemas import BRONZE_SCHEMA

    start = dt.datetime(2024, 1, 1)
    base = dict(equipment_type="PUMP", manufacturer="ACME", installation_date=start, country="NORWAY", region="NORTH SEA",
                pressure=1.0, vibration=1.0, flow_rate=1.0, last_maintenance_date=start, maintenance_type="Preventive",
                days_since_last_maintenance=1, year=2024, month=1, day=1, hour=0, equipment_age=1, efficiency=1.0,
                anomaly_score=0.5)
    data = [
        tuple({**base, "timestamp": start + dt.timedelta(minutes=m), "functional_location": p, "temperature": v}[f.name]
              for f in BRONZE_SCHEMA.fields)
        for p, m, v in rows
    ]
    bronze = spark.createDataFrame(data, BRONZE_SCHEMA)
    widths = sequence.position_bucket_widths(bronze, bucket_rows=per_bucket)
    got = sorted(
        (r["functional_location"], r["value"] if not math.isnan(r["value"]) else "nan", r["run_start"], r["run_end"], r["run_length"])
        for r in sequence.flatline_sensors(bronze, widths=widths).where("sensor = 'temperature'").collect()
    )

    def order_key(item):
        t, v = item
        rank = 0 if v is None else (2 if v == "nan" else 1)  # NULLs first, NaN above every number
        return (t, rank, 0.0 if rank != 1 else v)

    expected = []
    for p in ("P-1", "P-2"):
        distinct = {(start + dt.timedelta(minutes=m), None if v is None else ("nan" if math.isnan(v) else v)) for q, m, v in rows if q == p}
        seq = sorted(distinct, key=order_key)
        run = []
        for t, v in seq + [(None, None)]:
            if run and v is not None and v == run[-1][1]:
                run.append((t, v))
                continue
            if len(run) >= 5:
                expected.append((p, run[0][1], run[0][0], run[-1][0], len(run)))
            run = [(t, v)] if v is not None else []
    assert got == sorted(expected)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["P-1", "P-2"]),
            st.integers(min_value=0, max_value=90),  # opening day
            st.one_of(st.none(), st.integers(min_value=0, max_value=40)),  # days until closed, or still open
            st.sampled_from(["Corrective", "CORRECTIVE", "Preventive"]),
        ),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([1, 24 * 3600]),
)
def test_repeat_failures_match_brute_force(spark, orders, bucket_seconds):
    from rigpulse.operators import orders as orders_ops

    start = dt.datetime(2024, 1, 1)
    day = dt.timedelta(days=1)
    rows = []
    for i, (p, opened, days_open, kind) in enumerate(orders):
        closed = None if days_open is None else start + (opened + days_open) * day
        rows.append((i + 1, p, kind, "CLOSED" if closed else "OPEN", start + opened * day, closed))
    current = spark.createDataFrame(
        rows, "order_id long, functional_location string, order_type string, status string, opened_at timestamp, closed_at timestamp"
    )
    got = sorted(
        (r["order_id"], r["previous_order_id"])
        for r in orders_ops.repeat_failures(current, bucket_seconds=bucket_seconds).collect()
    )
    corrective = [r for r in rows if r[2].upper() == "CORRECTIVE"]
    expected = []
    for oid, p, _, _, opened, _ in corrective:
        earlier = [(c[5], c[0]) for c in corrective if c[1] == p and c[3] == "CLOSED" and c[5] < opened]
        if earlier:
            closed_at, prev = max(earlier)
            if (opened - closed_at) <= 30 * day:
                expected.append((oid, prev))
    assert got == sorted(expected)
