"""Jobs whose result is fixed by bounds or properties rather than by exact rows.

Each is checked against a brute-force computation in pandas/numpy over the
collected inputs of a small table set, or against the bound its purpose sets.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rigpulse.functions.timeparse import parse_feed_time
from rigpulse.operators import models, sketches
from rigpulse.operators import orders as orders_ops
from rigpulse.plans import runs
from rigpulse.schemas import SENSORS
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def bronze_pdf(spark):
    return runs.bronze_clean(spark, data_dir("sf0.01")).toPandas()


def test_approx_daily_positions_error_bounds(spark, bronze_pdf):
    got = runs.approx_daily_positions(spark, data_dir("sf0.01")).toPandas().set_index("reading_date")
    day = pd.to_datetime(bronze_pdf["timestamp"]).dt.date
    exact = bronze_pdf.groupby(day)["functional_location"].nunique()
    counts = bronze_pdf.groupby(day).size()
    assert set(got.index) == set(exact.index)
    rel = []
    for d, n in exact.items():
        est = got.loc[d, "approx_positions"]
        assert got.loc[d, "readings"] == counts[d]
        if n <= 100:
            assert abs(est - n) <= 2
        assert abs(est - n) <= 0.10 * n
        rel.append(abs(est - n) / n)
    assert np.mean(np.array(rel) <= 0.05) >= 0.95


def test_approx_daily_positions_ignores_repeats(spark):
    b = runs.bronze_clean(spark, data_dir("sf0.01"))
    once = {r[0]: r[1] for r in sketches.approx_daily_positions(b).select("reading_date", "approx_positions").collect()}
    twice = {r[0]: r[1] for r in sketches.approx_daily_positions(b.unionAll(b)).select("reading_date", "approx_positions").collect()}
    assert once == twice


def test_approx_sensor_quantiles_rank_bound(spark, bronze_pdf):
    got = runs.approx_sensor_quantiles(spark, data_dir("sf0.01")).toPandas()
    assert len(got) == bronze_pdf["equipment_type"].nunique() * len(SENSORS)
    for r in got.itertuples(index=False):
        vals = bronze_pdf.loc[bronze_pdf["equipment_type"] == r.equipment_type, r.sensor].dropna()
        vals = np.sort(vals[~np.isnan(vals)].to_numpy())
        n = len(vals)
        assert r.values == n
        for p, est in ((50, r.p50), (95, r.p95), (99, r.p99)):
            target = p / 100 * n
            lo = np.searchsorted(vals, est, side="left")  # values strictly below the estimate
            hi = np.searchsorted(vals, est, side="right")  # values at or below it
            # Some rank the estimate could take lies within 1% of n of the exact rank.
            assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target - 1, (r.equipment_type, r.sensor, p)


def test_stratified_sample_is_reproducible_and_within_bounds(spark, bronze_pdf):
    first = runs.stratified_reading_sample(spark, data_dir("sf0.01"), seed=11)
    second = runs.stratified_reading_sample(spark, data_dir("sf0.01"), seed=11)
    a = sorted(map(tuple, first.collect()), key=repr)
    assert a == sorted(map(tuple, second.collect()), key=repr)
    assert first.columns == list(bronze_pdf.columns)
    kept = pd.Series([r[2] for r in a]).value_counts()
    for t, n in bronze_pdf["equipment_type"].value_counts().items():
        k = kept.get(t, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n), t
        if n >= 1000:
            assert k >= 1
    # Kept rows are input rows, unchanged.
    inputs = set(map(tuple, bronze_pdf.astype(object).where(bronze_pdf.notna(), None).itertuples(index=False)))
    for row in a:
        assert tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row) in inputs or any(
            isinstance(v, float) and math.isnan(v) for v in row
        )


def test_kmeans_result_is_a_fixed_point(spark, bronze_pdf):
    got = runs.sensor_operating_clusters(spark, data_dir("sf0.01")).toPandas().sort_values("cluster")
    x = bronze_pdf[list(SENSORS)].astype(float).to_numpy()
    x = x[np.isfinite(x).all(axis=1)]
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    cent = got[[f"{s}_z" for s in SENSORS]].to_numpy()
    assign = ((z[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert list(got["cluster"]) == [0, 1, 2, 3]
    for i in range(4):
        members = z[assign == i]
        assert len(members) == got["size"].iloc[i] > 0
        np.testing.assert_allclose(members.mean(axis=0), cent[i], rtol=1e-4, atol=1e-6)


def test_anomaly_scores_match_numpy(spark):
    silver = runs.silver(spark, data_dir("sf0.001"))
    got = models.learned_reading_anomalies(silver).toPandas()
    s = silver.toPandas()
    finite = np.isfinite(s[list(SENSORS)].astype(float)).all(axis=1)
    expected = []
    for t, part in s.groupby("equipment_type"):
        fit = part[(part["equipment_status"] == "NORMAL") & finite[part.index]][list(SENSORS)].astype(float).to_numpy()
        if len(fit) <= len(SENSORS):  # too few normal readings for a model: no score
            expected += [np.nan] * len(part)
            continue
        mu = fit.mean(axis=0)
        inv = np.linalg.pinv(np.cov(fit, rowvar=False))
        for _, r in part.iterrows():
            v = np.array([r[c] if r[c] is not None and np.isfinite(r[c]) else m for c, m in zip(SENSORS, mu)], dtype=float)
            d = v - mu
            expected.append(float(d @ inv @ d))
    assert len(got) == len(s)
    scores = got["anomaly_score"].astype(float).to_numpy()
    np.testing.assert_allclose(np.sort(scores), np.sort(np.array(expected)), rtol=1e-6, atol=1e-6)


def test_risk_model_beats_chance_on_held_out_days(spark):
    d = data_dir("sf0.01")
    assert models.held_out_risk_auc(runs.silver(spark, d), orders_ops.order_current_state(runs._orders(spark, d))) > 0.6
    pdf = runs.corrective_order_risk(spark, d).toPandas()
    assert pdf["functional_location"].is_unique
    assert pdf["risk_score"].between(0, 1).all()


def test_no_risk_label_in_training_reaches_the_test_days(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(60)]
    train, test = models.risk_split(spark.createDataFrame([(d,) for d in days], "day date"), test_days=21, horizon_days=7)
    last, first = train.agg(F.max("day")).first()[0], test.agg(F.min("day")).first()[0]
    assert last + dt.timedelta(days=7) < first
    assert test.agg(F.max("day")).first()[0] + dt.timedelta(days=7) == days[-1]


def test_remaining_life_beats_the_mean_interval_on_later_failures(spark):
    from rigpulse.operators.orders import mtbf_by_model

    d, as_of = data_dir("sf0.1"), dt.date(2024, 3, 1)
    orders, register = orders_ops.order_current_state(runs._orders(spark, d)), runs._register(spark, d)
    known = orders.where(F.col("opened_at") < F.lit(as_of))
    got = models.remaining_useful_life(runs.silver(spark, d), known, register, as_of).dropna(subset=["rul_days"])
    later = orders.where(
        (F.col("order_type") == "CORRECTIVE") & (F.col("status") != "CANCELLED") & (F.col("opened_at") >= F.lit(as_of))
    )
    first = later.groupBy("functional_location").agg(F.datediff(F.min("opened_at"), F.lit(as_of)).alias("actual"))
    mean = mtbf_by_model(known, register).select("equipment_type", "manufacturer", "mtbf_days")
    rows = got.join(first, "functional_location", "left").join(mean, ["equipment_type", "manufacturer"]).toPandas()
    rows = rows.dropna(subset=["mtbf_days"])

    def ranked(estimate):
        """Share of pairs in which the unit that failed first also had the lower estimate."""
        when = rows["actual"].fillna(np.inf).to_numpy()
        sooner = when[:, None] < when[None, :]
        e = rows[estimate].to_numpy()
        return ((e[:, None] < e[None, :]) + 0.5 * (e[:, None] == e[None, :]))[sooner].mean()

    assert ranked("rul_days") > max(0.55, ranked("mtbf_days"))


def test_remaining_life_is_null_where_nothing_can_be_said(spark):
    d = data_dir("sf0.001")
    silver, orders, register = runs.silver(spark, d), orders_ops.order_current_state(runs._orders(spark, d)), runs._register(spark, d)
    as_of = runs.DEFAULT_RUN_DATE
    none = models.remaining_useful_life(silver, orders.limit(0), register, as_of).toPandas()
    assert len(none) and none["rul_days"].isna().all()
    got = models.remaining_useful_life(silver, orders, register, as_of).toPandas()
    assert got["install_id"].is_unique and len(got) == len(none)
    assert (got["installed_at"].dt.date <= as_of).all()
    assert (got["rul_days"].dropna() > 0).all()
    assert got["rul_days"].isna().equals(got["recent_warning_share"].isna())


def test_temperature_forecast_matches_pandas(spark, bronze_pdf):
    got = runs.temperature_forecast(spark, data_dir("sf0.01")).toPandas()
    b = bronze_pdf[bronze_pdf["temperature"].notna() & np.isfinite(bronze_pdf["temperature"].astype(float))].copy()
    b["hour"] = pd.to_datetime(b["timestamp"]).dt.floor("h")
    hourly = b.groupby(["functional_location", "hour"])["temperature"].mean().reset_index()
    expected = {}
    for pos, g in hourly.groupby("functional_location"):
        last = g["hour"].max()
        level = g.loc[g["hour"] > last - pd.Timedelta(hours=24), "temperature"].mean()
        overall = g["temperature"].mean()
        seasonal = g.groupby(g["hour"].dt.hour)["temperature"].mean()
        for step in range(1, 25):
            h = last + pd.Timedelta(hours=step)
            expected[(pos, h)] = 0.5 * level + 0.5 * seasonal.get(h.hour, overall)
    got["forecast_hour"] = pd.to_datetime(got["forecast_hour"]).dt.tz_localize(None)
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        assert r.forecast_temperature == pytest.approx(expected[(r.functional_location, r.forecast_hour)], rel=1e-9)


def test_lateness_monitor_matches_arrival_order(spark):
    d = data_dir("sf0.001")
    got = runs.streaming_late_reading_monitor(spark, d).toPandas().set_index(["site_code", "reading_date"])
    rows = (
        spark.read.parquet(f"{d}/sensor_readings.parquet")
        .select("functional_location", parse_feed_time("timestamp").alias("ts"))
        .toPandas()
    )  # a single file collects in file order, which is arrival order
    rows = rows[rows["ts"].notna() & rows["functional_location"].notna()].copy()
    ts = pd.to_datetime(rows["ts"]).dt.tz_localize(None)
    seen = ts.cummax().shift(1)
    rows["lag"] = ((seen - ts).dt.total_seconds() / 3600).clip(lower=0).fillna(0)
    rows["site_code"] = rows["functional_location"].str.split("-").str[0].str.upper()
    rows["reading_date"] = ts.dt.date
    exp = rows.groupby(["site_code", "reading_date"]).agg(
        readings=("lag", "size"), late=("lag", lambda v: int((v > 0).sum())), mx=("lag", "max")
    )
    assert len(got) == len(exp)
    for key, e in exp.iterrows():
        g = got.loc[key]
        assert g["readings"] == e["readings"] and g["late_readings"] == e["late"]
        assert g["max_lateness_hours"] == pytest.approx(e["mx"], abs=1e-9)


def test_gap_fill_keeps_every_row(spark):
    d = data_dir("sf0.001")
    rows = runs.bronze_clean(spark, d).distinct().count()
    filled = runs.sensor_gap_fill(spark, d)
    assert filled.count() == rows
    assert filled.where(F.col("filled") > 0).count() > 0


def test_default_run_date_follows_the_feed():
    assert runs.DEFAULT_RUN_DATE == dt.date(2024, 4, 1)


def test_risk_model_scores_after_observed_writes(spark):
    # A write counted with DataFrame.observe leaves the session holding observation state;
    # training and scoring afterwards must still work.
    from pyspark.sql import Observation

    obs = Observation("rows")
    runs.bronze_clean(spark, data_dir("sf0.001")).observe(obs, F.count(F.lit(1)).alias("n")).write.format("noop").mode(
        "overwrite"
    ).save()
    assert obs.get["n"] > 0
    d = data_dir("sf0.001")
    assert runs.corrective_order_risk(spark, d).count() > 0
    auc = models.held_out_risk_auc(runs.silver(spark, d), orders_ops.order_current_state(runs._orders(spark, d)))
    assert 0.0 <= auc <= 1.0


def test_exact_percentiles_do_not_depend_on_partitioning(spark):
    from rigpulse.operators import stats

    b = runs.bronze_clean(spark, data_dir("sf0.001"))
    results = [
        sorted(map(tuple, stats.sensor_percentiles_by_type(b, num_partitions=n).collect()), key=repr) for n in (1, 3, 37)
    ]
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize(
    "job", ["status_transitions", "warning_episodes", "flatline_sensors", "sensor_gap_fill", "as_of", "rolling_temperature_24h"]
)
def test_bucketed_scans_do_not_depend_on_bucket_width(spark, job):
    from rigpulse.operators import asof, sequence
    from tests.helpers import assert_same_rows

    d = data_dir("sf0.001")
    b, s = runs.bronze(spark, d), runs.silver(spark, d)
    orders = orders_ops.order_current_state(runs._orders(spark, d))
    build = {
        "status_transitions": lambda **kw: sequence.status_transitions(s, **kw),
        "warning_episodes": lambda **kw: sequence.warning_episodes(s, **kw),
        "flatline_sensors": lambda **kw: sequence.flatline_sensors(b, **kw),
        "sensor_gap_fill": lambda **kw: sequence.sensor_gap_fill(b, **kw),
        "as_of": lambda **kw: asof.reading_last_order_asof(b, orders, **kw),
        "rolling_temperature_24h": lambda **kw: sequence.rolling_temperature_24h(s, **kw),
    }[job]
    wide = [tuple(r) for r in build(bucket_seconds=sequence.DAY_SECONDS).collect()]
    # Buckets of about three rows per position: every scan crosses many bucket edges.
    narrow = [tuple(r) for r in build(widths=sequence.position_bucket_widths(b, bucket_rows=3)).collect()]
    assert_same_rows(narrow, wide)


def test_repeat_failures_do_not_depend_on_bucket_width(spark):
    from tests.helpers import assert_same_rows

    current = orders_ops.order_current_state(runs._orders(spark, data_dir("sf0.01")))
    wide = [tuple(r) for r in orders_ops.repeat_failures(current).collect()]
    narrow = [tuple(r) for r in orders_ops.repeat_failures(current, bucket_seconds=3600).collect()]
    assert_same_rows(narrow, wide)
    assert wide


def test_sensor_drift_matches_the_cusum_recursion(spark):
    from rigpulse.operators import stats

    silver = runs.silver(spark, data_dir("sf0.01"))
    got = {
        (r["functional_location"], r["equipment_type"], r["sensor"], r["direction"]): (r["first_drift_day"], r["drift_days"], r["peak_cusum"])
        for r in stats.sensor_drift(silver).collect()
    }
    s = silver.toPandas()
    long = s.melt(id_vars=["functional_location", "equipment_type", "timestamp"], value_vars=list(SENSORS), var_name="sensor")
    long = long[long["value"].notna() & np.isfinite(long["value"].astype(float))]
    long["day"] = pd.to_datetime(long["timestamp"]).dt.date
    daily = long.groupby(["functional_location", "equipment_type", "sensor", "day"])["value"].mean().rename("m").reset_index()
    level = daily.groupby(["equipment_type", "sensor"])["m"].agg(["mean", "std"]).reset_index()
    daily = daily.merge(level, on=["equipment_type", "sensor"])
    daily = daily[daily["std"] > 0]
    expected = {}
    for key, g in daily.sort_values("day").groupby(["functional_location", "equipment_type", "sensor"]):
        z = ((g["m"] - g["mean"]) / g["std"]).to_numpy()
        for direction, sign in (("up", 1.0), ("down", -1.0)):
            total, hits = 0.0, []
            for day, x in zip(g["day"], sign * z - 0.5):
                total = max(0.0, total + x)  # the recursion itself
                if total > 5.0:
                    hits.append((day, total))
            if hits:
                expected[(*key, direction)] = (hits[0][0], len(hits), max(t for _, t in hits))
    assert expected and set(got) == set(expected)
    for key, (day, n, peak) in expected.items():
        assert got[key][0] == day and got[key][1] == n
        assert got[key][2] == pytest.approx(peak, rel=1e-9)


def test_both_trailing_mean_methods_agree_on_every_position(spark):
    from rigpulse.operators import sequence
    from tests.helpers import assert_same_rows

    silver = runs.silver(spark, data_dir("sf0.001"))
    rows = silver.distinct().select("functional_location", "timestamp", "temperature")
    widths = sequence.position_bucket_widths(silver, bucket_rows=2)
    by_slices = [tuple(r) for r in sequence.rolling_by_slices(rows).collect()]
    by_totals = [tuple(r) for r in sequence.rolling_by_totals(rows, widths=widths).collect()]
    assert_same_rows(by_totals, by_slices)


def test_order_history_does_not_depend_on_revision_buckets(spark, monkeypatch):
    from tests.helpers import assert_same_rows

    log = runs._orders(spark, data_dir("sf0.01"))
    wide = [tuple(r) for r in orders_ops.order_status_history(log).collect()]
    monkeypatch.setattr(orders_ops, "REVISION_BUCKET", 2)
    narrow = [tuple(r) for r in orders_ops.order_status_history(log).collect()]
    assert_same_rows(narrow, wide)
