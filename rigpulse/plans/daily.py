"""The daily layer jobs: feed to bronze, bronze to silver, silver to gold, publish, verify.

One ``run_date`` is resolved per run and used by every stage (as the
snapshot date and as the rules' ``as_of``), so a run that crosses midnight
stays consistent. Each stage reads what the previous stage stored, counts
the rows it writes while writing them (``DataFrame.observe``, no second
pass) and replaces only its own date's snapshot, so a stopped run restarted
for the same date ends with the same tables. Errors always propagate.

:func:`daily_run` keeps a log of its stages beside the layers: rows, start
and duration of the latest run of each date (:func:`read_run_log`).
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rigpulse.operators.cleaning import bronze_clean
from rigpulse.operators.enrich import silver_enrich
from rigpulse.operators.star import Star, dim_date, dim_equipment, dim_location, equipment_bridge, fact_measurements
from rigpulse.schemas import BRONZE_SCHEMA, FEED_SCHEMA, SILVER_SCHEMA
from rigpulse.sources import lake
from rigpulse.sources import warehouse as wh

BRONZE_TABLE = "sensor_readings"
SILVER_TABLE = "sensor_readings"
SILVER_WAREHOUSE_TABLE = "equipment_silver"


RUN_LOG_SCHEMA = "stage string, state string, row_count bigint, started_at timestamp, seconds double"


@dataclass
class StageResult:
    table_name: str
    path: str
    rows: int


def _write_counted(df: DataFrame, root: str, layer: str, table: str, run_date, name: str) -> StageResult:
    obs = Observation(f"{layer}_{table}")
    path = lake.snapshot_write(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, layer, table, run_date)
    return StageResult(name, path, int(obs.get["rows"]))


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the delivered feed under its declared 21-column schema (no inference pass)."""
    if fmt == "csv":
        return lake.csv_scan(spark, path, schema=FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).format(fmt).load(path)


def bronze_ingest(spark: SparkSession, feed: DataFrame, root: str, run_date) -> StageResult:
    """Clean the feed and store it as the bronze snapshot of ``run_date``."""
    return _write_counted(bronze_clean(feed), root, "bronze", BRONZE_TABLE, run_date, "bronze")


def read_bronze(spark: SparkSession, root: str, run_date) -> DataFrame:
    return lake.declared_schema_scan(spark, lake.snapshot_path(root, "bronze", BRONZE_TABLE, run_date), BRONZE_SCHEMA)


def read_silver(spark: SparkSession, root: str, run_date) -> DataFrame:
    return lake.declared_schema_scan(spark, lake.snapshot_path(root, "silver", SILVER_TABLE, run_date), SILVER_SCHEMA)


def silver_build(spark: SparkSession, root: str, run_date) -> StageResult:
    """Enrich the stored bronze snapshot of ``run_date`` with ``as_of = run_date`` and store silver.

    A missing bronze snapshot raises.
    """
    bronze = read_bronze(spark, root, run_date)
    return _write_counted(silver_enrich(bronze, run_date), root, "silver", SILVER_TABLE, run_date, "silver")


def gold_build(spark: SparkSession, root: str, run_date, match: str = "model", fractional_quarter: bool = False) -> list[StageResult]:
    """Build the five gold tables from the stored silver snapshot and store each under ``run_date``.

    The dimensions are stored first and the fact and bridge are keyed from
    the stored copies, so every stored fact key resolves to a stored row.
    """
    silver = read_silver(spark, root, run_date)
    results = [
        _write_counted(dim_location(silver), root, "gold", "dim_location", run_date, "dim_location"),
        _write_counted(dim_equipment(silver), root, "gold", "dim_equipment", run_date, "dim_equipment"),
    ]
    loc = lake.snapshot_scan(spark, root, "gold", "dim_location", run_date)
    eq = lake.snapshot_scan(spark, root, "gold", "dim_equipment", run_date)
    bridge = equipment_bridge(silver, eq)
    results.append(_write_counted(bridge, root, "gold", "equipment_bridge", run_date, "equipment_bridge"))
    results.append(_write_counted(dim_date(silver, fractional_quarter=fractional_quarter), root, "gold", "dim_date", run_date, "dim_date"))
    stored_bridge = lake.snapshot_scan(spark, root, "gold", "equipment_bridge", run_date)
    fact = fact_measurements(silver, loc, eq, bridge=stored_bridge, match=match)
    results.append(_write_counted(fact, root, "gold", "fact_measurements", run_date, "fact_measurements"))
    return results


def read_star(spark: SparkSession, root: str, run_date) -> Star:
    return Star(**lake.star_scan(spark, root, run_date))


def silver_publish(spark: SparkSession, root: str, run_date, target: wh.Target, table: str = SILVER_WAREHOUSE_TABLE) -> DataFrame:
    """Publish the silver snapshot as one wide warehouse table and report its shape read back.

    The snapshot is validated against the declared silver schema first.
    """
    silver = read_silver(spark, root, run_date)
    wh.ensure_namespace(spark, target)
    wh.warehouse_overwrite(spark, silver, target, table)
    back = wh.warehouse_read_table(spark, target, table)
    return back.agg(F.count("*").alias("row_count")).select("row_count", F.lit(len(back.columns)).cast("int").alias("column_count"))


def verify_counts(spark: SparkSession, pairs: list[tuple[str, int, int | None]]) -> DataFrame:
    """Verification rows from ``(table_name, source_rows, target_rows or None if missing)``."""
    rows = [(n, int(s), int(t or 0), t is not None and int(s) == int(t)) for n, s, t in pairs]
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, target_rows bigint, ok boolean")


def verify_load(spark: SparkSession, sources: dict[str, DataFrame], target: wh.Target | str) -> DataFrame:
    """Compare row counts of source tables with their copies in a target, one lazy job.

    ``target`` is a warehouse target or a lake folder holding one Parquet
    folder per table name. A missing target table counts 0 and is not ok.
    """
    parts = []
    for name, src in sources.items():
        source_rows = src.select(F.count("*")).scalar()
        if isinstance(target, str):
            path = f"{target.rstrip('/')}/{name}"
            found = lake.path_exists(spark, path)
            target_rows = spark.read.parquet(path).select(F.count("*")).scalar() if found else F.lit(0).cast("long")
        else:
            found = wh.table_exists(spark, target, name)
            target_rows = wh.warehouse_read_table(spark, target, name).select(F.count("*")).scalar() if found else F.lit(0).cast("long")
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                source_rows.cast("long").alias("source_rows"),
                target_rows.cast("long").alias("target_rows"),
            ).withColumn("ok", F.lit(found) & (F.col("source_rows") == F.col("target_rows")))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_publish(spark: SparkSession, root: str, run_date, target: wh.Target) -> DataFrame:
    """Publish the stored gold tables of ``run_date`` and verify each by counting both sides."""
    tables = lake.star_scan(spark, root, run_date)
    wh.warehouse_publish_star(spark, tables, target)
    return verify_load(spark, tables, target)


class RunLog:
    """The stages of one date's run, stored after each of them; the first one replaces the log of an earlier run."""

    def __init__(self, spark: SparkSession, root: str, run_date):
        self._spark, self._root, self._run_date = spark, root, run_date
        self._rows: list[tuple] = []

    def stage(self, name: str, work: Callable[[], Any], rows: Callable[[Any], int]) -> Any:
        """Run ``work`` and log it with the ``rows`` of its result; a failure is logged and then raised."""
        started, clock = dt.datetime.now(dt.timezone.utc), time.perf_counter()
        state, count = "FAILED", None
        try:
            result = work()
            state, count = "OK", int(rows(result))
        finally:
            self._rows.append((name, state, count, started, time.perf_counter() - clock))
            log = self._spark.createDataFrame(self._rows, RUN_LOG_SCHEMA).coalesce(1)
            lake.snapshot_write(log, self._root, "log", "daily_runs", self._run_date)
        return result


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per run date and stage of the latest :func:`daily_run` of each date."""
    log = spark.read.schema(f"{RUN_LOG_SCHEMA}, run_date date").parquet(f"{root.rstrip('/')}/log/daily_runs")
    return log.select("run_date", "stage", "state", "row_count", "started_at", "seconds")


def daily_run(spark: SparkSession, feed: DataFrame, root: str, run_date, target: wh.Target | None = None) -> DataFrame:
    """One run date end to end; returns one verification row per stored table.

    Stages run in order, each reading what the previous one stored:
    bronze, silver, gold, then (with a target) the silver and gold publish.
    ``source_rows`` is what a stage wrote; ``target_rows`` is read back from
    the warehouse when published, else from the lake. Every stage is logged.
    """
    log = RunLog(spark, root, run_date)

    def written(results: list[StageResult]) -> int:
        return sum(r.rows for r in results)

    results = log.stage("bronze_ingest", lambda: [bronze_ingest(spark, feed, root, run_date)], written)
    results += log.stage("silver_build", lambda: [silver_build(spark, root, run_date)], written)
    results += log.stage("gold_build", lambda: gold_build(spark, root, run_date), written)
    found: dict[str, int] = {}
    if target is not None:

        def publish_silver() -> dict[str, int]:
            return {"silver": silver_publish(spark, root, run_date, target).first()["row_count"]}

        def publish_gold() -> dict[str, int]:
            return {r["table_name"]: r["target_rows"] for r in gold_publish(spark, root, run_date, target).collect()}

        for name, publish in (("silver_publish", publish_silver), ("gold_publish", publish_gold)):
            found |= log.stage(name, publish, lambda counts: sum(counts.values()))
    return verify_counts(
        spark, [(r.table_name, r.rows, found[r.table_name] if r.table_name in found else spark.read.parquet(r.path).count()) for r in results]
    )
