"""Hand-built rows at the edges: rule limits, NULL and NaN sensors, malformed text, calendar months, keys.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rigpulse.operators import cleaning, enrich
from rigpulse.operators import star as star_ops
from rigpulse.schemas import BRONZE_COLUMNS, FEED_COLUMNS, FEED_SCHEMA

AS_OF = dt.date(2024, 4, 1)
NAN = float("nan")


def feed_row(**over):
    """One feed row of text, as delivered; defaults describe a healthy pump."""
    row = {
        "timestamp": "2024-02-01 10:00:00.000000",
        "functional_location": "TST-0001-PMP-00001",
        "equipment_type": "Pump",
        "manufacturer": "Acme",
        "installation_date": "2020-01-01 00:00:00",
        "country": "Norway",
        "region": "North Sea",
        "temperature": "50",
        "pressure": "200",
        "vibration": "2",
        "flow_rate": "500",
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
    }
    row.update(over)
    return tuple(row[c] for c in FEED_COLUMNS)


def silver_of(spark, rows):
    raw = spark.createDataFrame(rows, FEED_SCHEMA)
    return enrich.silver_enrich(cleaning.bronze_clean(raw), AS_OF)


def flags(spark, **over):
    r = silver_of(spark, [feed_row(**over)]).select("equipment_status", "maintenance_needed").collect()
    assert len(r) == 1
    return tuple(r[0])


@pytest.mark.parametrize(
    "over, expected",
    [
        ({}, ("NORMAL", "NO")),
        ({"temperature": "100"}, ("NORMAL", "YES")),  # at the limit: not a warning; aged and hot (> 90)
        ({"temperature": "100.0001"}, ("WARNING", "YES")),
        ({"pressure": "400"}, ("NORMAL", "NO")),
        ({"pressure": "400.5"}, ("WARNING", "NO")),
        ({"vibration": "8"}, ("NORMAL", "YES")),  # aged and shaking (> 5)
        ({"vibration": "8.01"}, ("WARNING", "YES")),
        ({"flow_rate": "1000"}, ("NORMAL", "NO")),
        ({"flow_rate": "1000.1"}, ("WARNING", "NO")),
        ({"flow_rate": "100"}, ("NORMAL", "NO")),  # pump low flow is strict
        ({"flow_rate": "99.9"}, ("NORMAL", "YES")),
        ({"equipment_type": "Valve", "flow_rate": "10"}, ("NORMAL", "NO")),
        ({"equipment_type": "Heat Exchanger", "temperature": "85"}, ("NORMAL", "NO")),
        ({"equipment_type": "Heat Exchanger", "temperature": "85.5"}, ("NORMAL", "YES")),
        ({"equipment_type": "Heat Exchanger ", "temperature": "88"}, ("NORMAL", "NO")),  # trailing space: no match
        ({"temperature": "90.5"}, ("NORMAL", "YES")),  # aged stress
        ({"installation_date": "2023-06-01 00:00:00", "temperature": "90.5"}, ("NORMAL", "NO")),  # young
        ({"installation_date": "2023-04-01 00:00:00", "temperature": "90.5"}, ("NORMAL", "YES")),  # 366 days
        ({"installation_date": "2023-04-02 00:00:00", "temperature": "90.5"}, ("NORMAL", "NO")),  # exactly 365
        ({"installation_date": "2023-06-01 00:00:00", "temperature": "96", "vibration": "7.5", "pressure": "351"},
         ("NORMAL", "YES")),  # critical at any age
        ({"installation_date": "2023-06-01 00:00:00", "temperature": "96", "vibration": "7.5", "pressure": "350"},
         ("NORMAL", "NO")),
        ({"temperature": "n/a", "pressure": "ERR", "vibration": "", "flow_rate": " 600"}, ("NORMAL", "NO")),
        ({"temperature": "NaN"}, ("WARNING", "YES")),  # NaN exceeds every upper limit
        ({"flow_rate": "NaN"}, ("WARNING", "NO")),  # and falls under no lower one
    ],
)
def test_rule_edges(spark, over, expected):
    assert flags(spark, **over) == expected


def test_age_counts_calendar_days_to_as_of(spark):
    s = silver_of(spark, [feed_row(installation_date="2024-03-31 23:59:59"), feed_row(installation_date="2024-05-01", hour=11)])
    ages = sorted(r[0] for r in s.select("equipment_age_days").collect())
    assert ages == [-30, 1]


def test_cleaning_order_and_odd_text(spark):
    rows = [
        feed_row(),
        feed_row(),  # exact repeat: dropped
        feed_row(equipment_type="PUMP"),  # differs only in case: survives, identical after upper-casing
        feed_row(timestamp="not a date"),  # malformed time: dropped
        feed_row(timestamp="31/01/2024 08:00"),
        feed_row(timestamp="2024-13-45 10:00:00"),
        feed_row(timestamp=""),
        feed_row(timestamp="2024-02-01T10:00:00", hour=12),  # ISO form parses
        feed_row(installation_date="unknown", hour=13),  # malformed installation time: dropped
        feed_row(installation_date="2020-01-01", hour=14),  # date only parses
        feed_row(temperature="ERR", hour=15),  # malformed sensor: kept as NULL
        feed_row(manufacturer=None, hour=16),  # incomplete: dropped
        feed_row(efficiency=NAN, hour=17),  # NaN counts as missing: dropped
        feed_row(functional_location="tst-0001-pmp-00001", country="norway", hour=18),
    ]
    bronze = cleaning.bronze_clean(spark.createDataFrame(rows, FEED_SCHEMA))
    out = bronze.collect()
    assert bronze.columns == BRONZE_COLUMNS
    hours = sorted(r["hour"] for r in out)
    assert hours == [10, 10, 12, 14, 15, 18]
    assert {r["equipment_type"] for r in out} == {"PUMP"}
    assert [r["temperature"] for r in out if r["hour"] == 15] == [None]
    assert [(r["functional_location"], r["country"]) for r in out if r["hour"] == 18] == [("TST-0001-PMP-00001", "NORWAY")]
    iso = [r["timestamp"] for r in out if r["hour"] == 12][0]
    assert iso.replace(tzinfo=None) == dt.datetime(2024, 2, 1, 10, 0)


def test_cleaning_is_not_idempotent_on_case_copies(spark):
    rows = [feed_row(), feed_row(equipment_type="PUMP")]
    bronze = cleaning.bronze_clean(spark.createDataFrame(rows, FEED_SCHEMA))
    assert bronze.count() == 2
    assert bronze.distinct().count() == 1


def test_dimension_keys_ignore_partitioning(spark):
    rows = [feed_row(country=c, region=r, equipment_type=t, manufacturer=m, hour=h)
            for h, (c, r, t, m) in enumerate([
                ("Norway", "North Sea", "Pump", "Acme"), ("Brazil", "Campos", "Valve", "Acme"),
                ("Norway", "Barents", "Pump", "Borg"), ("Canada", "Alberta", "Turbine", "Acme"),
                ("Brazil", "Santos", "Compressor", "Cobalt"), ("Canada", "Alberta", "Valve", "Dyna"),
            ])]
    silver = silver_of(spark, rows)
    seen = []
    for parts in (1, 3, 7):
        with_parts = silver.repartition(parts)
        loc = {(r[0], r[1]): r[2] for r in star_ops.dim_location(with_parts).collect()}
        eq = {(r[0], r[1]): r[2] for r in star_ops.dim_equipment(with_parts).collect()}
        seen.append((loc, eq))
    assert seen[0] == seen[1] == seen[2]
    loc, eq = seen[0]
    assert sorted(loc.values()) == list(range(len(loc))) and sorted(eq.values()) == list(range(len(eq)))


def test_fact_keys_unique_and_resolving(spark):
    rows = [feed_row(hour=h, temperature=str(50 + h)) for h in range(24)] + [feed_row(), feed_row(equipment_type="PUMP")]
    silver = silver_of(spark, rows)
    loc, eq = star_ops.dim_location(silver), star_ops.dim_equipment(silver)
    fact = star_ops.fact_measurements(silver, loc, eq)
    ids = [r[0] for r in fact.select("measurement_id").collect()]
    assert len(ids) == silver.count() == len(set(ids))
    assert fact.join(eq, "equipment_id", "left_anti").count() == 0
    assert fact.join(loc, "location_id", "left_anti").count() == 0
    again = star_ops.fact_measurements(silver.repartition(5), loc, eq)
    key = ["measurement_id", "functional_location", "temperature"]
    assert sorted(map(tuple, fact.select(*key).collect())) == sorted(map(tuple, again.select(*key).collect()))


@pytest.mark.parametrize("match", ["model", "position"])
def test_large_fact_is_sorted_by_more_tasks(spark, monkeypatch, match):
    monkeypatch.setattr("rigpulse.operators.keys.SORTED_ROWS", 2)
    silver = silver_of(spark, [feed_row(hour=h, temperature=str(h)) for h in range(40)])
    loc, eq = star_ops.dim_location(silver), star_ops.dim_equipment(silver)
    fact = star_ops.fact_measurements(silver, loc, eq, bridge=star_ops.equipment_bridge(silver, eq), match=match)
    found = fact.orderBy("measurement_id").select("measurement_id", "temperature").collect()
    assert [tuple(r) for r in found] == [(n, float(n)) for n in range(40)]
    assert len(fact.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_null_natural_key_gets_a_row_but_no_match(spark):
    silver = silver_of(spark, [feed_row()]).withColumn("region", F.lit(None).cast("string"))
    loc = star_ops.dim_location(silver)
    assert loc.where(F.col("region").isNull()).count() == 1
    fact = star_ops.fact_measurements(silver, loc, star_ops.dim_equipment(silver))
    assert fact.first()["location_id"] is None


def test_snapshot_diff_compares_the_hottest_row_of_an_identity(spark):
    from rigpulse.operators import corrections

    t = dt.datetime(2024, 2, 1, 10, 0)
    schema = "functional_location string, timestamp timestamp, temperature double, equipment_status string, maintenance_needed string"
    # Two different old rows share an identity; the hotter one is NORMAL/NO, the cooler one WARNING/YES.
    old = spark.createDataFrame(
        [("TST-1", t, 99.0, "NORMAL", "NO"), ("TST-1", t, 50.0, "WARNING", "YES"), ("TST-2", t, None, "WARNING", "NO"),
         ("TST-2", t, 10.0, "NORMAL", "NO")],
        schema,
    )
    new = spark.createDataFrame([("TST-1", t, 99.0, "NORMAL", "NO"), ("TST-2", t, 10.0, "NORMAL", "NO")], schema)
    # The hottest row (NULLs last) stands for its identity on each side, so nothing changed.
    assert corrections.silver_snapshot_diff(old, new).count() == 0
    hotter_warning = new.union(spark.createDataFrame([("TST-1", t, 120.0, "WARNING", "YES")], schema))
    rows = corrections.silver_snapshot_diff(old, hotter_warning).collect()
    assert [(r["functional_location"], r["change"], r["old_status"], r["new_status"]) for r in rows] == [
        ("TST-1", "flag_changed", "NORMAL", "WARNING")
    ]
