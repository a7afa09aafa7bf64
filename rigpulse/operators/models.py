"""Learned models over the readings: operating regimes, anomalies, risk, useful life, forecasts.

Every model is trained by distributed aggregations; only the fitted model
itself (a handful of numbers per cluster, equipment type or coefficient)
reaches the driver, never the data. Scoring is a projection or a join with
the small model table, broadcast after its size is counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigpulse.functions.numbers import is_present, present_or_null
from rigpulse.functions.timeparse import epoch_hour_start, utc_date
from rigpulse.schemas import SENSORS
from rigpulse.session import materialize, materialize_table, small_side

# ---------------------------------------------------------------- k-means operating regimes


def _finite(c: str) -> Column:
    v = F.col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def standardized_sensors(bronze: DataFrame) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Rows with all four sensors finite, each standardized by mean and population deviation."""
    # Stored once: the moments and the standardized points both read it.
    rows = materialize_table(bronze.where(reduce(lambda a, b: a & b, [_finite(s) for s in SENSORS])).select(*SENSORS), "finite_sensors")
    moments = rows.agg(*[F.avg(s).alias(f"m_{s}") for s in SENSORS], *[F.stddev_pop(s).alias(f"s_{s}") for s in SENSORS]).first()
    scale = {s: (float(moments[f"m_{s}"]), float(moments[f"s_{s}"]) or 1.0) for s in SENSORS}
    z = rows.select(*[((F.col(s) - scale[s][0]) / scale[s][1]).alias(f"{s}_z") for s in SENSORS])
    return z, scale


def _assign(centroids: np.ndarray) -> Column:
    """Index of the nearest centroid (Euclidean), ties to the lower index."""
    dists = [
        reduce(lambda a, b: a + b, [(F.col(f"{s}_z") - F.lit(float(c[j]))) ** 2 for j, s in enumerate(SENSORS)])
        for c in centroids
    ]
    best, best_d = F.lit(0), dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best


def _dist_to_assigned(centroids: np.ndarray) -> Column:
    """Squared distance of a point to the centroid named by its ``cluster`` column."""
    out = None
    for i, c in enumerate(centroids):
        d = reduce(lambda a, b: a + b, [(F.col(f"{s}_z") - F.lit(float(c[j]))) ** 2 for j, s in enumerate(SENSORS)])
        out = F.when(F.col("cluster") == i, d) if out is None else out.when(F.col("cluster") == i, d)
    return out


# Spark's k-means keeps its points in memory, where they take many times their stored size.
POINTS_PER_TASK = 1_000_000


def spread_points(pts: DataFrame, total: int, most: int = POINTS_PER_TASK) -> DataFrame:
    """``pts`` in partitions of about ``most`` rows, where the stored files give fewer and larger ones."""
    parts = -(-total // most)
    return pts.repartition(parts) if parts > pts.rdd.getNumPartitions() else pts


def _start_centroids(pts: DataFrame, k: int, seed: int) -> np.ndarray:
    """Centroids of Spark's own k-means over all points, which are a few steps short of the fixed point."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=[f"{s}_z" for s in SENSORS], outputCol="features").transform(pts).select("features")
    found = KMeans(k=k, seed=seed, maxIter=100).fit(vectors).clusterCenters()
    if len(found) < k:
        raise ValueError(f"need at least {k} distinct points, found {len(found)}")
    return np.array(found)


def _lloyd_passes(pts: DataFrame, cent: np.ndarray, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """Plain Lloyd iterations, one full pass each; an emptied cluster is re-seeded with the farthest point."""
    cols = [f"{s}_z" for s in SENSORS]
    k = len(cent)
    sizes = np.zeros(k, dtype=np.int64)
    for _ in range(max_iter):
        stats = pts.withColumn("cluster", _assign(cent)).groupBy("cluster").agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in cols]).collect()
        new = cent.copy()
        sizes = np.zeros(k, dtype=np.int64)
        for r in stats:
            new[r["cluster"]] = [r[c] for c in cols]
            sizes[r["cluster"]] = r["n"]
        empty = [i for i in range(k) if sizes[i] == 0]
        if empty:
            far = pts.withColumn("cluster", _assign(cent))
            worst = far.orderBy(F.desc(_dist_to_assigned(cent))).limit(len(empty)).collect()
            for i, r in zip(empty, worst):
                new[i] = [r[c] for c in cols]
        if not empty and np.allclose(new, cent, rtol=1e-12, atol=1e-12):
            return new, sizes
        cent = new
    if (sizes > 0).all():
        raise RuntimeError(f"no fixed point after {max_iter} passes")
    return cent, sizes  # fewer distinct points than clusters


def _margin_table(pts: DataFrame, cent: np.ndarray, parts: int) -> DataFrame:
    """Each point with its nearest centroid ``a`` and margin ``m`` (second-nearest minus nearest distance).

    Stored sorted by margin, so Parquet row-group statistics let a filter on
    ``m`` skip every group of points far from any boundary.
    """
    cols = [f"{s}_z" for s in SENSORS]
    sq = [reduce(lambda a, b: a + b, [(F.col(c) - F.lit(float(v[j]))) ** 2 for j, c in enumerate(cols)]) for v in cent]
    ordered = F.array_sort(F.array(*sq))
    margin = F.sqrt(ordered[1]) - F.sqrt(ordered[0])
    table = pts.select(*cols, _assign(cent).alias("a"), margin.alias("m"))
    return materialize_table(table.repartitionByRange(parts, "m").sortWithinPartitions("m"), "kmeans_margins")


def _sums_by(df: DataFrame, keys: list[str]) -> list:
    cols = [f"{s}_z" for s in SENSORS]
    return df.groupBy(*keys).agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in cols]).collect()


def kmeans_fixed_point(
    z: DataFrame, k: int = 4, seed: int = 17, max_iter: int = 200, rescan_fraction: float = 0.5
) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd iterations until the assignment stops changing; returns (centroids, sizes).

    Spark's k-means over all points gives the start. Then one full
    pass stores every point's nearest centroid and its margin (distance to
    the second-nearest minus distance to the nearest), sorted by margin.
    When the centroids have since moved by at most D, a point whose margin
    exceeds 2 D keeps its nearest centroid (triangle inequality), so each
    later iteration re-assigns only the points with a smaller margin, a
    prefix of the stored table, and corrects the per-cluster sums by the few
    that moved. The result is the exact fixed point the full passes would
    reach. Once more than ``rescan_fraction`` of the points would need a
    look, the margins are stored afresh. If a cluster empties, plain full
    passes with re-seeding take over.
    """
    cols = [f"{s}_z" for s in SENSORS]
    pts = materialize_table(z.select(*cols), "kmeans_points")
    total = pts.count()
    parts = max(1, int(pts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cent = _start_centroids(spread_points(pts, total), k, seed)

    def rescan(at: np.ndarray):
        table = _margin_table(pts, at, parts)
        sums, counts = np.zeros((k, len(cols))), np.zeros(k, dtype=np.int64)
        for r in _sums_by(table, ["a"]):
            sums[r["a"]] = [r[c] for c in cols]
            counts[r["a"]] = r["n"]
        return table, at.copy(), sums, counts

    table, then, base_sums, base_counts = rescan(cent)
    sums, counts = base_sums.copy(), base_counts.copy()
    while True:  # each pass brings the points nearer to their centroids, so this ends
        if (counts == 0).any():
            return _lloyd_passes(pts, cent, max_iter)
        new = sums / counts[:, None]
        if np.allclose(new, cent, rtol=1e-12, atol=1e-12):
            return new, counts
        cent = new
        # Slack keeps the bound safe against rounding in the stored margins.
        bound = 2.0 * float(np.linalg.norm(cent - then, axis=1).max()) * (1 + 1e-9) + 1e-12
        moves = _sums_by(table.where(F.col("m") <= F.lit(bound)).withColumn("c", _assign(cent)), ["a", "c"])
        if sum(r["n"] for r in moves) > rescan_fraction * total:
            table, then, base_sums, base_counts = rescan(cent)
            sums, counts = base_sums.copy(), base_counts.copy()
            continue
        sums, counts = base_sums.copy(), base_counts.copy()
        for r in moves:
            if r["a"] != r["c"]:
                v = np.array([r[c] for c in cols])
                sums[r["a"]] -= v
                sums[r["c"]] += v
                counts[r["a"]] -= r["n"]
                counts[r["c"]] += r["n"]


def sensor_operating_clusters(bronze: DataFrame, k: int = 4, seed: int = 17) -> DataFrame:
    """Operating regimes: k-means (k=4) over standardized sensors, one row per cluster."""
    z, _scale = standardized_sensors(bronze)
    cent, sizes = kmeans_fixed_point(z, k, seed)
    spark = bronze.sparkSession
    rows = [(i, int(sizes[i]), *[float(x) for x in cent[i]]) for i in range(k)]
    return spark.createDataFrame(
        rows, "cluster int, size bigint, temperature_z double, pressure_z double, vibration_z double, flow_rate_z double"
    )


# ---------------------------------------------------------------- per-type anomaly model

# Upper 0.1% point of the chi-square distribution with 4 degrees of freedom.
CHI2_4DOF_999 = 18.4668


def fit_type_models(silver: DataFrame) -> DataFrame:
    """Mean and inverse covariance of the four sensors per equipment type, fitted on NORMAL readings.

    Moments come from one partially aggregated pass; the 4x4 inversions run
    on the table of moments, one row per type.
    """
    normal = silver.where((F.col("equipment_status") == "NORMAL") & reduce(lambda a, b: a & b, [_finite(s) for s in SENSORS]))
    moments = normal.groupBy("equipment_type").agg(
        F.count("*").alias("n"),
        *[F.avg(s).alias(f"mu_{s}") for s in SENSORS],
        F.array(*[F.covar_samp(a, b) for a in SENSORS for b in SENSORS]).alias("covariance"),
    )

    def inverted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inverse = [np.linalg.pinv(np.reshape(c, (4, 4))).flatten() for c in frame.pop("covariance")]
            cells = pd.DataFrame(inverse, columns=[f"inv_{i}{j}" for i in range(4) for j in range(4)], index=frame.index, dtype=float)
            yield pd.concat([frame.drop(columns="n"), cells], axis=1)

    schema = "equipment_type string, " + ", ".join(f"mu_{s} double" for s in SENSORS) + ", " + ", ".join(
        f"inv_{i}{j} double" for i in range(4) for j in range(4)
    )
    return moments.where(F.col("n") > len(SENSORS)).mapInPandas(inverted, schema)


def learned_reading_anomalies(silver: DataFrame, threshold: float = CHI2_4DOF_999) -> DataFrame:
    """Squared Mahalanobis distance of each reading from its type's normal behaviour.

    A missing sensor (NULL or NaN) is taken at the type's mean, so it adds no
    distance; readings of a type without a model get a NULL score.
    """
    model = materialize(fit_type_models(silver))
    j = silver.join(small_side(model), "equipment_type", "left")
    d = [F.coalesce(present_or_null(s), F.col(f"mu_{s}")) - F.col(f"mu_{s}") for s in SENSORS]
    score = reduce(lambda a, b: a + b, [d[i] * F.col(f"inv_{i}{k}") * d[k] for i in range(4) for k in range(4)])
    return j.select(
        "functional_location",
        "timestamp",
        "equipment_type",
        *SENSORS,
        "equipment_status",
        score.alias("anomaly_score"),
        (score > threshold).alias("is_anomaly"),
    )


# ---------------------------------------------------------------- corrective-order risk

RISK_FEATURES = [
    "readings", "avg_temperature", "max_temperature", "avg_pressure", "max_vibration", "avg_vibration",
    "min_flow_rate", "warning_share", "maintenance_share", "equipment_age_days", "corrective_last_30d",
]


def _corrective_opened(current_orders: DataFrame) -> DataFrame:
    return current_orders.where((F.upper("order_type") == "CORRECTIVE") & (F.col("status") != "CANCELLED")).select(
        "functional_location", utc_date("opened_at").alias("opened_day")
    )


def risk_features(silver: DataFrame, current_orders: DataFrame, horizon_days: int = 7, history_days: int = 30) -> DataFrame:
    """Daily features per position with the label: a corrective order opens within ``horizon_days``.

    Labels and order history are built by expanding each order into the
    bounded set of days it affects (``horizon_days`` and ``history_days`` rows
    per order), so no reading is ever paired with every order.
    """
    daily = silver.groupBy("functional_location", utc_date("timestamp").alias("day")).agg(
        F.count("*").cast("double").alias("readings"),
        F.avg(present_or_null("temperature")).alias("avg_temperature"),
        F.max(present_or_null("temperature")).alias("max_temperature"),
        F.avg(present_or_null("pressure")).alias("avg_pressure"),
        F.max(present_or_null("vibration")).alias("max_vibration"),
        F.avg(present_or_null("vibration")).alias("avg_vibration"),
        F.min(present_or_null("flow_rate")).alias("min_flow_rate"),
        F.avg(F.when(F.col("equipment_status") == "WARNING", 1.0).otherwise(0.0)).alias("warning_share"),
        F.avg(F.when(F.col("maintenance_needed") == "YES", 1.0).otherwise(0.0)).alias("maintenance_share"),
        F.avg("equipment_age_days").alias("equipment_age_days"),
    )
    opened = _corrective_opened(current_orders)
    ahead = opened.select(
        "functional_location", F.explode(F.sequence(F.date_sub("opened_day", horizon_days), F.date_sub("opened_day", 1))).alias("day")
    ).distinct().withColumn("label", F.lit(1.0))
    behind = opened.select(
        "functional_location", F.explode(F.sequence(F.col("opened_day"), F.date_add("opened_day", history_days - 1))).alias("day")
    ).groupBy("functional_location", "day").agg(F.count("*").cast("double").alias("corrective_last_30d"))
    return (
        daily.join(ahead, ["functional_location", "day"], "left")
        .join(behind, ["functional_location", "day"], "left")
        .fillna(0.0, subset=["label", "corrective_last_30d"])
        .fillna(0.0)
    )


def _fit_risk(train: DataFrame) -> Column:
    """The learned probability of a corrective order, as arithmetic on the features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    return _logistic_score(model.stages[1], model.stages[2])


def corrective_order_risk(silver: DataFrame, current_orders: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Score each position's latest day with a logistic model of "corrective order within ``horizon_days``".

    The model learns from all days whose following ``horizon_days`` the data covers.
    """
    feats = materialize(risk_features(silver, current_orders, horizon_days))
    last_day = feats.agg(F.max("day")).first()[0]
    score = _fit_risk(feats.where(F.col("day") <= F.date_sub(F.lit(last_day), horizon_days)))
    last_day_of = feats.groupBy("functional_location").agg(F.max("day").alias("_last"))
    latest = feats.join(last_day_of, "functional_location").where(F.col("day") == F.col("_last"))
    return latest.select("functional_location", F.col("day").alias("as_of_day"), score.alias("risk_score"))


def risk_split(feats: DataFrame, test_days: int = 21, horizon_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of :func:`risk_features`: the last ``test_days`` days are held out.

    Training ends ``horizon_days`` earlier, so no training label looks into
    the test period, and days too late to be labelled in full are left out.
    """
    last_day = F.lit(feats.agg(F.max("day")).first()[0])
    cutoff = F.date_sub(last_day, test_days)
    train = feats.where(F.col("day") < F.date_sub(cutoff, horizon_days))
    return train, feats.where((F.col("day") >= cutoff) & (F.col("day") <= F.date_sub(last_day, horizon_days)))


def held_out_risk_auc(silver: DataFrame, current_orders: DataFrame, test_days: int = 21, horizon_days: int = 7) -> float:
    """Area under the ROC curve of the risk model on its last days, learned without them."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    train, test = risk_split(materialize(risk_features(silver, current_orders, horizon_days)), test_days, horizon_days)
    scored = test.withColumn("_score", _fit_risk(train))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="_score").evaluate(scored)


def _logistic_score(scaler, lr) -> Column:
    """Probability of the positive class as a Column, from a fitted scaler and logistic model.

    Only the fitted numbers (one mean, deviation and weight per feature)
    leave the models, so scoring is plain arithmetic inside whole-stage code
    generation and never ships a model object to the executors. A feature
    with zero deviation scales to 0, as the scaler itself does.
    """
    z = F.lit(float(lr.intercept))
    for name, w, m, sd in zip(RISK_FEATURES, lr.coefficients.toArray(), scaler.mean.toArray(), scaler.std.toArray()):
        if sd > 0:
            z = z + F.lit(float(w)) * (F.col(name).cast("double") - F.lit(float(m))) / F.lit(float(sd))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


# ---------------------------------------------------------------- remaining useful life


LIFE_FEATURES = [
    *[f"level_{s}" for s in SENSORS], *[f"trend_{s}" for s in SENSORS],
    "warning_share", "age_years", "failures", "quiet_share",
]


def _sensor_periods(silver: DataFrame, as_of: dt.date, period_days: int) -> DataFrame:
    """Sensor means of each position over the periods that end at ``as_of`` (``back`` 0) and before, with their change."""
    day = utc_date("timestamp")
    back = F.floor((F.datediff(F.lit(as_of), day) - 1) / period_days).cast("int")
    means = silver.where(day < F.lit(as_of)).groupBy("functional_location", back.alias("back")).agg(
        *[F.avg(F.when(_finite(s), F.col(s))).alias(f"level_{s}") for s in SENSORS],
        F.avg((F.col("equipment_status") == "WARNING").cast("double")).alias("warning_share"),
    )
    before = Window.partitionBy("functional_location").orderBy(F.desc("back"))  # a row for each period
    trends = {f"trend_{s}": F.coalesce(F.col(f"level_{s}") - F.lag(f"level_{s}").over(before), F.lit(0.0)) for s in SENSORS}
    return means.withColumns(trends)


def life_periods(
    silver: DataFrame, current_orders: DataFrame, register: DataFrame, as_of: dt.date, period_days: int = 14
) -> DataFrame:
    """What was known of each installed unit at the end of each period, and how long it then ran.

    ``days`` counts to the unit's next corrective order, or, where ``failed``
    is 0, to its removal or ``as_of``. Sensor levels are relative to the mean
    of the equipment type; units without readings in a period have no row.
    """
    from rigpulse.operators.orders import register_dedup

    end = F.date_sub(F.lit(as_of), F.col("back") * period_days)
    units = register_dedup(register).select(
        "install_id", "functional_location", "equipment_type",
        utc_date("installed_at").alias("installed"), utc_date("removed_at").alias("removed"),
    )
    seen = (
        _sensor_periods(silver, as_of, period_days)
        .withColumn("period_end", end)
        .join(units, "functional_location")
        .where((F.col("installed") <= F.col("period_end")) & (F.col("removed").isNull() | (F.col("removed") > F.col("period_end"))))
    )
    failures = _corrective_opened(current_orders).where(F.col("opened_day") < F.lit(as_of))
    failures = failures.join(units.select("install_id", "functional_location", "installed", "removed"), "functional_location").where(
        (F.col("opened_day") >= F.col("installed")) & (F.col("removed").isNull() | (F.col("opened_day") <= F.col("removed")))
    )
    past = F.col("opened_day") < F.col("period_end")
    history = (
        seen.select("install_id", "period_end")
        .join(failures.select("install_id", "opened_day"), "install_id")
        .groupBy("install_id", "period_end")
        .agg(
            F.count_if(past).alias("failures"),
            F.max(F.when(past, F.col("opened_day"))).alias("last_failure"),
            F.min(F.when(~past, F.col("opened_day"))).alias("next_failure"),
        )
    )
    typical = materialize(seen.groupBy("equipment_type").agg(*[F.avg(f"level_{s}").alias(f"_{s}") for s in SENSORS]))
    until = F.coalesce("next_failure", F.least("removed", F.lit(as_of)))
    quiet = F.datediff("period_end", F.coalesce("last_failure", "installed"))
    return (
        seen.join(history, ["install_id", "period_end"], "left")
        .join(small_side(typical), "equipment_type", "left")
        .withColumns({f"level_{s}": F.coalesce(F.col(f"level_{s}") - F.col(f"_{s}"), F.lit(0.0)) for s in SENSORS})
        .withColumns(
            {
                "failures": F.coalesce("failures", F.lit(0)).cast("double"),
                "age_years": F.datediff("period_end", "installed") / 365.25,
                "quiet_share": quiet / (quiet + 30.0),
                "failed": F.col("next_failure").isNotNull().cast("double"),
                "days": F.datediff(until, "period_end") + 0.5,
            }
        )
        .select("install_id", "back", "period_end", *LIFE_FEATURES, "failed", "days")
    )


def _median_life(periods: DataFrame) -> Column:
    """Median days to the next failure, as arithmetic on the features; NULL where no failure was ever seen.

    An accelerated-failure-time model: units that have not failed yet count
    with the time they have lasted so far.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import AFTSurvivalRegression

    if periods.where("failed = 1").isEmpty():
        return F.lit(None).cast("double")
    rows = VectorAssembler(inputCols=LIFE_FEATURES, outputCol="features").transform(periods)
    model = AFTSurvivalRegression(labelCol="days", censorCol="failed", maxIter=200).fit(rows)
    log_scale = F.lit(float(model.intercept))
    for name, weight in zip(LIFE_FEATURES, model.coefficients.toArray()):
        log_scale = log_scale + F.lit(float(weight)) * F.col(name)
    return F.exp(log_scale) * F.lit(float(np.log(2) ** model.scale))


def remaining_useful_life(
    silver: DataFrame, current_orders: DataFrame, register: DataFrame, as_of: dt.date, period_days: int = 14
) -> DataFrame:
    """Median days left until the next corrective order of each unit installed at ``as_of``.

    Learned from how long all units ran on after earlier periods, given their
    sensor levels and trends, age and failures until then. ``rul_days`` is
    NULL for units without readings in the last period, and for all units
    where no failure has been seen.
    """
    from rigpulse.operators.orders import register_dedup

    periods = materialize(life_periods(silver, current_orders, register, as_of, period_days))
    life = _median_life(periods.where("back > 0"))
    now = periods.where("back = 0").select("install_id", "failures", "warning_share", life.alias("rul_days"))
    units = register_dedup(register).where(
        (utc_date("installed_at") <= F.lit(as_of)) & (F.col("removed_at").isNull() | (utc_date("removed_at") > F.lit(as_of)))
    )
    return units.join(now, "install_id", "left").select(
        "install_id",
        "functional_location",
        "equipment_type",
        "manufacturer",
        "installed_at",
        F.col("failures").cast("long").alias("failures"),
        F.col("warning_share").alias("recent_warning_share"),
        "rul_days",
    )


# ---------------------------------------------------------------- temperature forecast


def _hour_of_day(c: str) -> Column:
    """UTC hour of day (0-23), independent of the session zone."""
    return F.pmod(F.floor(F.unix_seconds(F.col(c)) / 3600), F.lit(24)).cast("int")


def temperature_forecast(readings: DataFrame, horizon_hours: int = 24, smoothing: float = 0.5, recent_hours: int = 24) -> DataFrame:
    """Hourly mean temperature forecast for the next ``horizon_hours`` hours per position.

    Forecast = ``smoothing`` x the position's mean over its last
    ``recent_hours`` hours of data + (1 - ``smoothing``) x its historical
    mean for that hour of day (the position's overall mean where the hour
    was never observed). Everything is aggregated per position and hour, so
    a busy position costs no more than its number of hours.
    """
    hourly = readings.where(is_present("temperature")).groupBy("functional_location", epoch_hour_start("timestamp").alias("hour")).agg(
        F.avg("temperature").alias("t")
    )
    last = hourly.groupBy("functional_location").agg(
        F.max("hour").alias("last_hour"), F.avg("t").alias("overall"), F.count("*").alias("hours_seen")
    )
    with_last = hourly.join(last, "functional_location")
    recent = with_last.where(F.col("hour") > F.col("last_hour") - F.expr(f"INTERVAL {recent_hours} HOURS")).groupBy("functional_location").agg(
        F.avg("t").alias("level")
    )
    profile = hourly.groupBy("functional_location", _hour_of_day("hour").alias("hod")).agg(F.avg("t").alias("seasonal"))
    steps = last.join(recent, "functional_location").select(
        "functional_location", "last_hour", "overall", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step")
    )
    steps = steps.withColumn("forecast_hour", F.col("last_hour") + F.make_interval(hours=F.col("step")))
    out = steps.join(profile, (steps["functional_location"] == profile["functional_location"]) & (_hour_of_day("forecast_hour") == profile["hod"]), "left")
    fc = F.lit(smoothing) * F.col("level") + F.lit(1 - smoothing) * F.coalesce(F.col("seasonal"), F.col("overall"))
    return out.select(steps["functional_location"], "forecast_hour", F.col("step").cast("int").alias("hours_ahead"), fc.alias("forecast_temperature"))
