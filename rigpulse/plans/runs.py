"""Every job and analysis as a function of ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet input tables named ``<table>.parquet``
(``sensor_readings``, ``readings_delta``, ``maintenance_orders``,
``asset_register``, ``rule_limits``, ``order_lines``, ``equipment_models``).
Jobs that store tables write under a fresh folder inside the session's shared checkpoint folder, so runs never
collide and nothing lands on a machine-local path.

The rules' ``as_of`` and the daily jobs' run date default to
:data:`DEFAULT_RUN_DATE`; schedulers pass the real run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigpulse.functions.timeparse import parse_feed_time, utc_date
from rigpulse.operators import (
    asof, cleaning, corrections, curves, enrich, models, notes, parts, preview, profile, quantiles, reliability, sequence,
    sketches, stats, upkeep, versions,
)
from rigpulse.operators import orders as orders_ops
from rigpulse.operators import star as star_ops
from rigpulse.plans import daily, live_star
from rigpulse.streaming import alerts, feeds, rollups, sessions, silence
from rigpulse.schemas import BRONZE_COLUMNS, FEED_SCHEMA
from rigpulse.session import PARQUET_CODEC, materialize, materialize_table, work_root
from rigpulse.sources import lake
from rigpulse.sources import warehouse as wh

# The day after the span of the sample feed (readings of January to March 2024).
DEFAULT_RUN_DATE = dt.date(2024, 4, 1)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table; zone-less times (UTC by convention) become instants."""
    return lake.utc_instants(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw reading feed under its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir.rstrip('/')}/sensor_readings.parquet")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings of the feed in ``data_dir`` (lazy)."""
    return cleaning.bronze_clean(feed(spark, data_dir))


def silver(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Cleaned readings with age, status and maintenance flag as of ``as_of`` (lazy)."""
    return enrich.silver_enrich(bronze(spark, data_dir), as_of)


def stored_silver(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Silver computed once and stored as Parquet in a fresh work folder, then read back.

    For jobs that read silver several times (each dimension, the key
    sampling pass and the fact): cleaning shuffles every column of the feed,
    so one stored copy, read back with only the columns each step needs, is
    far cheaper than cleaning again for every read.
    """
    path = f"{work_root(spark, 'silver')}/silver"
    silver(spark, data_dir, as_of).write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- bronze and silver


def bronze_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings: parsed times, repeats and incomplete rows dropped, typed sensors, upper-case labels."""
    return bronze(spark, data_dir)


def bronze_quarantine(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rows cleaning removes, with the reason; stored beside the bronze snapshot and read back."""
    root = work_root(spark, "bronze")
    raw = feed(spark, data_dir)
    daily.bronze_ingest(spark, raw, root, run_date)
    path = lake.snapshot_write(cleaning.bronze_quarantine(raw), root, "bronze", "quarantine", run_date)
    return spark.read.parquet(path)


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze readings with equipment age, status and maintenance flag."""
    return silver(spark, data_dir)


def rules_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver flags computed from the rule table instead of fixed limits."""
    return enrich.rules_from_config(bronze(spark, data_dir), read_input(spark, data_dir, "rule_limits"), DEFAULT_RUN_DATE)


def rule_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each maintenance rule fires and fires alone."""
    return enrich.rule_hit_summary(silver(spark, data_dir))


# ---------------------------------------------------------------- gold star


def _star(spark: SparkSession, data_dir: str, match: str = "model", fractional_quarter: bool = False) -> star_ops.Star:
    return star_ops.gold_star(stored_silver(spark, data_dir), match=match, fractional_quarter=fractional_quarter)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (country, region) of silver with a unique, partition-independent key."""
    return star_ops.dim_location(silver(spark, data_dir))


def dim_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (equipment_type, manufacturer) of silver with a unique, partition-independent key."""
    return star_ops.dim_equipment(silver(spark, data_dir))


def equipment_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which equipment model was installed at which position when, keyed by the equipment dimension."""
    s = stored_silver(spark, data_dir)
    return star_ops.equipment_bridge(s, star_ops.dim_equipment(s))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and April-start fiscal attributes of every observed last-maintenance day."""
    return star_ops.dim_date(silver(spark, data_dir))


def dim_date_literal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension with the legacy fractional fiscal quarter."""
    return star_ops.dim_date(silver(spark, data_dir), fractional_quarter=True)


def fact_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per silver reading with its location and equipment keys and its flags."""
    s = stored_silver(spark, data_dir)
    return star_ops.fact_measurements(s, star_ops.dim_location(s), star_ops.dim_equipment(s))


def fact_measurements_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact keyed through every bridge row of the reading's position."""
    s = stored_silver(spark, data_dir)
    eq = star_ops.dim_equipment(s)
    return star_ops.fact_measurements(
        s, star_ops.dim_location(s), eq, bridge=star_ops.equipment_bridge(s, eq), match="position"
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the five star tables, as one small table."""
    return star_ops.table_counts(_star(spark, data_dir).tables())


def _stored_star(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> tuple[str, star_ops.Star]:
    root = work_root(spark, "daily")
    daily.bronze_ingest(spark, feed(spark, data_dir), root, run_date)
    daily.silver_build(spark, root, run_date)
    daily.gold_build(spark, root, run_date)
    return root, daily.read_star(spark, root, run_date)


def star_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored fact reading with its equipment model and maintenance flag."""
    _root, st = _stored_star(spark, data_dir)
    return star_ops.star_readback(st)


def star_readback_via_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The read-back through the bridge, over the position-keyed fact."""
    s = stored_silver(spark, data_dir)
    loc = star_ops.dim_location(s)
    eq = star_ops.dim_equipment(s)
    bridge = materialize(star_ops.equipment_bridge(s, eq))
    fact = star_ops.fact_measurements(s, loc, eq, bridge=bridge, match="position")
    st = star_ops.Star(loc, eq, bridge, star_ops.dim_date(s), fact)
    return star_ops.star_readback(st, via_bridge=True)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks over the stored star; every count is 0 for a sound build."""
    _root, st = _stored_star(spark, data_dir)
    return star_ops.star_integrity_check(st)


# ---------------------------------------------------------------- daily jobs


def bronze_ingest(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Store the cleaned feed as the bronze snapshot of the run date; returns the snapshot read back."""
    root = work_root(spark, "daily")
    daily.bronze_ingest(spark, feed(spark, data_dir), root, run_date)
    return daily.read_bronze(spark, root, run_date).select(*BRONZE_COLUMNS)


def silver_build(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Bronze then silver snapshot of the run date; returns the silver snapshot read back."""
    root = work_root(spark, "daily")
    daily.bronze_ingest(spark, feed(spark, data_dir), root, run_date)
    daily.silver_build(spark, root, run_date)
    return daily.read_silver(spark, root, run_date)


def gold_build(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Bronze, silver and the five gold tables of the run date; returns the stored row counts."""
    root = work_root(spark, "daily")
    daily.bronze_ingest(spark, feed(spark, data_dir), root, run_date)
    daily.silver_build(spark, root, run_date)
    results = daily.gold_build(spark, root, run_date)
    return spark.createDataFrame([(r.table_name, r.rows) for r in results], "table_name string, row_count bigint")


def _catalog_target(root: str, name: str) -> wh.CatalogTarget:
    suffix = root.rstrip("/").rsplit("-", 1)[-1]
    return wh.CatalogTarget(f"{name}_{suffix}", f"{root}/warehouse/{name}")


def silver_publish(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish silver as one wide warehouse table; returns its shape read back."""
    root = work_root(spark, "daily")
    daily.bronze_ingest(spark, feed(spark, data_dir), root, run_date)
    daily.silver_build(spark, root, run_date)
    return daily.silver_publish(spark, root, run_date, _catalog_target(root, "equipment_silver"))


def gold_publish(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the five gold tables to a warehouse namespace and verify each by count."""
    root, _st = _stored_star(spark, data_dir, run_date)
    return daily.gold_publish(spark, root, run_date, _catalog_target(root, "equipment_gold"))


def verify_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Compare the stored gold tables with their published copies, per table."""
    root, _st = _stored_star(spark, data_dir, run_date)
    target = _catalog_target(root, "equipment_gold")
    wh.warehouse_publish_star(spark, lake.star_scan(spark, root, run_date), target)
    return daily.verify_load(spark, lake.star_scan(spark, root, run_date), target)


def daily_run(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Feed to bronze, silver, gold and warehouse for one date; returns the load verification."""
    root = work_root(spark, "daily")
    target = _catalog_target(root, "equipment")
    return daily.daily_run(spark, feed(spark, data_dir), root, run_date, target=target)


def run_log(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rows and seconds of every stage of the daily run, for the day before ``run_date`` and ``run_date`` itself.

    The second date runs twice, as after a correction of its feed; the log keeps the later run.
    """
    root = work_root(spark, "daily")
    target = _catalog_target(root, "equipment")
    for date in (run_date - dt.timedelta(days=1), run_date, run_date):
        daily.daily_run(spark, feed(spark, data_dir), root, date, target=target)
    return daily.read_run_log(spark, root)


# ---------------------------------------------------------------- analyses over silver


def daily_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sensor statistics per position."""
    return stats.daily_position_stats(silver(spark, data_dir))


def warning_rate_by_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of warning readings and maintenance flags per equipment type and manufacturer."""
    return stats.warning_rate_by_type_month(silver(spark, data_dir))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, warnings and positions by country and region, with country subtotals and a grand total."""
    return stats.location_rollup(silver(spark, data_dir))


def status_flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each (status, maintenance flag) pair per equipment type."""
    return stats.status_flag_crosstab(silver(spark, data_dir))


def top_warning_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 positions with the most warning readings, for the maintenance planner."""
    return stats.top_warning_positions(silver(spark, data_dir), k=20)


def position_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reading of every position with its flags: the current health board."""
    return stats.position_latest_status(silver(spark, data_dir))


def equipment_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and those needing maintenance per equipment type and whole years of age."""
    return stats.equipment_age_profile(silver(spark, data_dir))


def fiscal_maintenance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact readings by fiscal period of their last maintenance, through the date dimension."""
    s = stored_silver(spark, data_dir)
    return stats.fiscal_maintenance_summary(s, star_ops.dim_date(s))


def stale_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions silent for more than 72 hours before the end of the feed."""
    return stats.stale_positions(bronze(spark, data_dir))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions whose daily sensor means drift away from their equipment type's level (CUSUM, k = 0.5, h = 5)."""
    return stats.sensor_drift(silver(spark, data_dir))


def sensor_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p95 and p99 of each sensor per equipment type, the basis for rule limits."""
    return stats.sensor_percentiles_by_type(bronze(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate p50, p95 and p99 of each sensor per equipment type."""
    return stats.approx_sensor_quantiles(bronze(spark, data_dir))


def sensor_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their position's own level, per sensor."""
    return stats.sensor_zscore_outliers(stored_silver(spark, data_dir))


def approx_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting positions per day (HyperLogLog), with exact reading counts."""
    return sketches.approx_daily_positions(bronze(spark, data_dir))


def heavy_hitter_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions producing at least 1% of all readings: the hot keys that skew joins."""
    return sketches.heavy_hitter_positions(bronze(spark, data_dir), share=0.01)


def stratified_reading_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A reproducible 1% Bernoulli sample of cleaned readings (same rate for every type)."""
    return sketches.stratified_reading_sample(cleaning.bronze_clean_with_draw(feed(spark, data_dir), seed), 0.01)


# ---------------------------------------------------------------- ordered per-position analyses


def bucket_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position time-bucket widths for the ordered scans, estimated from the raw feed.

    Two columns of the feed, positions upper-cased and times parsed as
    cleaning does, and one partially aggregated pass: far cheaper than
    cleaning, and repeats only make a busy position's buckets a little
    narrower than needed.
    """
    raw = feed(spark, data_dir).select(
        F.upper("functional_location").alias("functional_location"), parse_feed_time("timestamp").alias("timestamp")
    )
    return sequence.position_bucket_widths(raw)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of equipment status at a position, in reading-time order."""
    return sequence.status_transitions(silver(spark, data_dir), widths=bucket_widths(spark, data_dir))


def warning_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each position's warning readings grouped into episodes separated by quiet gaps over 6 hours."""
    return sequence.warning_episodes(silver(spark, data_dir), widths=bucket_widths(spark, data_dir))


def flatline_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stuck sensors: runs of at least 5 identical consecutive values at one position."""
    return sequence.flatline_sensors(bronze(spark, data_dir), widths=bucket_widths(spark, data_dir))


def sensor_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing sensor values filled by straight-line interpolation between a position's neighbouring readings."""
    return sequence.sensor_gap_fill(bronze(spark, data_dir), widths=bucket_widths(spark, data_dir))


def rolling_temperature_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean temperature at each reading of a position."""
    return sequence.rolling_temperature_24h(silver(spark, data_dir), widths=bucket_widths(spark, data_dir))


def equipment_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of which equipment model stood at each position, as seen in the feed."""
    return sequence.equipment_history_scd2(bronze(spark, data_dir))


# ---------------------------------------------------------------- work orders and the register


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "maintenance_orders")


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "asset_register")


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every work order, merged into a stored state table and read back.

    The log is merged in two halves, the second re-applying part of the
    first, to exercise the incremental merge the stored table relies on.
    """
    root = work_root(spark, "orders")
    path = f"{root}/order_current_state"
    log = _orders(spark, data_dir)
    orders_ops.merge_order_log(spark, log.where(F.col("revision") <= 1), path)
    orders_ops.merge_order_log(spark, log, path)
    return spark.read.parquet(path).drop("_revisions", "_bucket")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status periods of every work order: when it entered and left each status."""
    return orders_ops.order_status_history(_orders(spark, data_dir))


def order_sla_breaches(spark: SparkSession, data_dir: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Work orders that were open or in progress for longer than their priority allows."""
    return orders_ops.order_sla_breaches(_orders(spark, data_dir), as_of)


def register_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset register with double registrations of one installation collapsed to one row."""
    return orders_ops.register_dedup(_register(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open work orders per site at the end of each day of the quarter."""
    log = _orders(spark, data_dir)
    return orders_ops.open_order_backlog(
        orders_ops.order_status_history(log), orders_ops.order_current_state(log), _register(spark, data_dir)
    )


def maintenance_cost_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed work-order cost per region, month closed and order type."""
    return orders_ops.maintenance_cost_by_region(orders_ops.order_current_state(_orders(spark, data_dir)), _register(spark, data_dir))


def mtbf_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between corrective work orders per equipment type and manufacturer."""
    return orders_ops.mtbf_by_model(orders_ops.order_current_state(_orders(spark, data_dir)), _register(spark, data_dir))


def repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrective orders opened within 30 days of the previous corrective order's closing at the same position."""
    return orders_ops.repeat_failures(orders_ops.order_current_state(_orders(spark, data_dir)))


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor levels in the 7 days before and after each closed work order at its position."""
    return orders_ops.maintenance_effect(silver(spark, data_dir), orders_ops.order_current_state(_orders(spark, data_dir)))


def readings_install_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the registered installation valid at its time."""
    return asof.readings_install_asof(bronze(spark, data_dir), _register(spark, data_dir))


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings no registered installation covers, and installations that never report, per position."""
    return asof.register_coverage(bronze(spark, data_dir), _register(spark, data_dir))


def register_feed_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions whose readings name a model the register does not show at that time."""
    return asof.register_feed_mismatch(bronze(spark, data_dir), _register(spark, data_dir))


def reading_last_order_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the latest work order opened at its position at or before it."""
    return asof.reading_last_order_asof(
        bronze(spark, data_dir), orders_ops.order_current_state(_orders(spark, data_dir)), widths=bucket_widths(spark, data_dir)
    )


# ---------------------------------------------------------------- upkeep of the equipment


def _current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_ops.order_current_state(_orders(spark, data_dir))


def overdue_services(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Installed units whose last service lies further back than their model's service interval."""
    return upkeep.overdue_services(
        bronze(spark, data_dir), _current_orders(spark, data_dir), _register(spark, data_dir), read_input(spark, data_dir, "equipment_models"), as_of
    )


def rated_limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installations that ran above the limits their model is rated for, per measure."""
    return upkeep.rated_limit_exceedances(
        bronze(spark, data_dir), _register(spark, data_dir), read_input(spark, data_dir, "equipment_models")
    )


def order_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour and parts cost of closed work orders per equipment model and order type."""
    return upkeep.order_cost_breakdown(
        _current_orders(spark, data_dir), read_input(spark, data_dir, "order_lines"), _register(spark, data_dir)
    )


def position_availability(
    spark: SparkSession, data_dir: str, first_month: dt.date = dt.date(2024, 1, 1), last_month: dt.date = dt.date(2024, 3, 1)
) -> DataFrame:
    """Monthly share of time that each position was not held down by corrective work orders."""
    return upkeep.position_availability(_orders(spark, data_dir), _register(spark, data_dir), first_month, last_month)


def rule_backtest(
    spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2024, 1, 1), last_day: dt.date = dt.date(2024, 3, 24)
) -> DataFrame:
    """How often each warning and maintenance rule was followed by a corrective order within a week."""
    return upkeep.rule_backtest(silver(spark, data_dir), _current_orders(spark, data_dir), first_day, last_day)


def unattended_warnings(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Warning episodes that no work order answered within 72 hours."""
    return upkeep.unattended_warnings(warning_episodes(spark, data_dir), _current_orders(spark, data_dir), as_of)


# ---------------------------------------------------------------- failures and lifetimes


def failure_precursors(
    spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2024, 1, 8), last_day: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """Sequences of rule hits that come before failures more often than in quiet periods."""
    return reliability.failure_precursors(silver(spark, data_dir), _current_orders(spark, data_dir), first_day, last_day)


def model_survival_curves(spark: SparkSession, data_dir: str, first: str = "2023-12-01", end: str = "2024-04-01") -> DataFrame:
    """Share of units per equipment model still without failure after n days, units that never failed included."""
    units = orders_ops.register_dedup(_register(spark, data_dir))
    return reliability.model_survival_curves(units, _current_orders(spark, data_dir), first, end)


def odd_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's temperature curve lies from the most similar day of the same equipment type and region."""
    return curves.odd_days(bronze(spark, data_dir))


def quantile_history(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Sensor percentiles per equipment type over the 28 days before each date, from stored daily summaries."""
    path = f"{work_root(spark, 'quantiles')}/daily"
    quantiles.store_summaries(bronze(spark, data_dir), path)
    return quantiles.trailing_percentiles(spark, path, days)


# ---------------------------------------------------------------- spare parts and order notes


def spare_parts_demand(spark: SparkSession, data_dir: str, first_week: dt.date = dt.date(2023, 12, 4), weeks: int = 17) -> DataFrame:
    """Expected weekly need and safety stock of every spare part."""
    return parts.spare_parts_demand(read_input(spark, data_dir, "order_lines"), first_week, weeks)


def parts_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spare parts that the same work orders use together, to stock them as kits."""
    return parts.parts_used_together(read_input(spark, data_dir, "order_lines"))


SAMPLE_PROBLEMS = (
    "bearing vibration after coupling alignment", "seal and flange gasket leaking", "thermal scan of actuator",
    "Dichtung undicht", "łożyska",
)


def order_note_search(spark: SparkSession, data_dir: str, problems=SAMPLE_PROBLEMS) -> DataFrame:
    """Past work orders whose notes best match each described problem."""
    path = f"{work_root(spark, 'notes')}/index"
    notes.build_note_index(_current_orders(spark, data_dir), path)
    return notes.search_notes(spark, path, list(problems))


# ---------------------------------------------------------------- late deliveries


def _delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "readings_delta")


def delta_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with the later delivery merged in place; the stored table read back."""
    path = f"{work_root(spark, 'readings')}/readings"
    corrections.store_readings(bronze(spark, data_dir), path)
    corrections.merge_delivery(spark, path, corrections.clean_delivery(_delivery(spark, data_dir)))
    return spark.read.parquet(path).select(*corrections.MERGED_COLUMNS)


def readings_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each reading with the times from and to which it was known."""
    path = f"{work_root(spark, 'versions')}/readings"
    versions.store_versions(bronze(spark, data_dir), path)
    versions.add_versions(spark, path, versions.delivered_versions(_delivery(spark, data_dir)))
    return spark.read.parquet(path).select(*versions.VERSION_COLUMNS)


def star_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later delivery loaded into the stored star, whose keys stay valid; every fact row with its labels."""
    root = f"{work_root(spark, 'star')}/gold"
    live_star.store_star(spark, bronze(spark, data_dir), root, DEFAULT_RUN_DATE)
    live_star.load_delivery(spark, corrections.clean_delivery(_delivery(spark, data_dir)), root, DEFAULT_RUN_DATE)
    return live_star.read_star_rows(spark, root)


def delta_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the later delivery changed, with sensor values before and after."""
    return corrections.delta_corrections_audit(bronze(spark, data_dir), corrections.clean_delivery(_delivery(spark, data_dir)))


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag changes between silver of the feed and silver after merging the later delivery."""
    b = materialize_table(bronze(spark, data_dir), "bronze")
    merged = corrections.upsert_readings(
        b.withColumn("delivered_at", F.lit(None).cast("timestamp")), corrections.clean_delivery(_delivery(spark, data_dir))
    )
    return corrections.silver_snapshot_diff(
        enrich.silver_enrich(b, DEFAULT_RUN_DATE), enrich.silver_enrich(merged.select(*BRONZE_COLUMNS), DEFAULT_RUN_DATE)
    )


def daily_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the daily statistics a late delivery touches and merge them into the stored table."""
    root = work_root(spark, "stats")
    stats_path, readings_path = f"{root}/daily_position_stats", f"{root}/readings"
    # Readings are stored first and the statistics computed from the stored copy, so cleaning runs once.
    corrections.store_readings(bronze(spark, data_dir), readings_path)
    stored = spark.read.parquet(readings_path).select(*BRONZE_COLUMNS)
    corrections.store_daily_stats(stats.daily_position_stats(enrich.silver_enrich(stored, DEFAULT_RUN_DATE)), stats_path)
    # Both merges look up the delivery's days and keys several times.
    delta = materialize_table(corrections.clean_delivery(_delivery(spark, data_dir)), "delivery")
    merged = corrections.merge_delivery(spark, readings_path, delta)
    return corrections.backfill_daily_stats(spark, stats_path, merged, delta, DEFAULT_RUN_DATE)


def merged_delivery_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed and the later delivery read as one table despite their schema drift."""
    return corrections.merged_delivery_scan(feed(spark, data_dir), _delivery(spark, data_dir))


# ---------------------------------------------------------------- feed landing and quality


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: rows, missing, malformed and distinct values."""
    return profile.feed_quality_profile(feed(spark, data_dir))


def feed_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as CSV with a header, then read it back under the declared feed schema."""
    raw, path = feed(spark, data_dir), f"{work_root(spark, 'landing')}/sensor_readings_csv"
    lake.csv_write(raw, path)
    return lake.csv_scan(spark, path, schema=FEED_SCHEMA, line_breaks=lake.has_line_breaks(raw))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as CSV with a header, then read it back with column types inferred from the text.

    Inference costs one extra pass over the files and its result follows the
    data (a column with any malformed value stays text), which is why the
    daily ingest reads under the declared schema instead; this job shows
    what inference makes of a delivery.
    """
    raw, path = feed(spark, data_dir), f"{work_root(spark, 'landing')}/sensor_readings_csv"
    lake.csv_write(raw, path)
    return lake.csv_scan(spark, path, line_breaks=lake.has_line_breaks(raw))


# ---------------------------------------------------------------- streams


def _stream_bronze(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = work_root(spark, "stream")
    table = f"{root}/bronze"
    feeds.start_bronze_ingest(spark, data_dir, table, f"{root}/checkpoints/bronze").awaitTermination()
    return root, table


def streaming_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving feed files streamed into bronze; a restart from the checkpoint adds nothing twice."""
    root, table = _stream_bronze(spark, data_dir)
    feeds.start_bronze_ingest(spark, data_dir, table, f"{root}/checkpoints/bronze").awaitTermination()
    return feeds.read_bronze(spark, table)


def streaming_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and the star kept current while feed files arrive; every fact row with its labels."""
    root = work_root(spark, "stream")
    live_star.start_star_stream(spark, data_dir, root, DEFAULT_RUN_DATE).awaitTermination()
    return live_star.read_star_rows(spark, f"{root}/gold")


def _stream_rollup(spark: SparkSession, data_dir: str, name: str, build, keys: list[str], day_col: str) -> DataFrame:
    root, table = _stream_bronze(spark, data_dir)
    out = f"{root}/{name}"
    live = build(feeds.bronze_stream(spark, table))
    rollups.start_upsert_stream(spark, live, out, f"{root}/checkpoints/{name}", keys, day_col).awaitTermination()
    return spark.read.parquet(out).drop("_day")


def streaming_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sensor rollup per position over the bronze stream, late readings included."""
    return _stream_rollup(spark, data_dir, "hourly", rollups.hourly_rollup, ["functional_location", "window_start"], "window_start")


def streaming_sliding_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding one-hour mean temperature per equipment type, every 15 minutes."""
    return _stream_rollup(spark, data_dir, "sliding", rollups.sliding_temperature, ["equipment_type", "window_start"], "window_start")


def streaming_warning_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per warning reading from the live stream, however late it arrives."""
    root, table = _stream_bronze(spark, data_dir)
    out = f"{root}/alerts"
    alerts.start_alert_stream(feeds.bronze_stream(spark, table), out, f"{root}/checkpoints/alerts").awaitTermination()
    return alerts.read_alerts(spark, out)


def streaming_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of continuous reporting per position, split by silences of two hours or more."""
    root, table = _stream_bronze(spark, data_dir)
    out = f"{root}/sessions"
    sessions.start_session_stream(feeds.bronze_stream(spark, table), out, f"{root}/checkpoints/sessions").awaitTermination()
    return sessions.read_sessions(spark, out)


def silence_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms on positions silent for more than 72 hours, raised and corrected while readings stream in."""
    root, table = _stream_bronze(spark, data_dir)
    out = f"{root}/silence"
    silence.start_silence_stream(feeds.bronze_stream(spark, table), out, f"{root}/checkpoints/silence").awaitTermination()
    return silence.read_alarms(spark, out)


def streaming_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every work order, upserted from the streaming change log."""
    root = work_root(spark, "stream")
    out = f"{root}/order_state"
    rollups.start_order_state_stream(spark, data_dir, out, f"{root}/checkpoints/orders").awaitTermination()
    return spark.read.parquet(out).drop("_revisions", "_bucket")


def streaming_late_reading_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings arrive, per site and reading day, to size the lateness allowance."""
    root = work_root(spark, "stream")
    out = f"{root}/lateness"
    rollups.start_lateness_monitor(spark, data_dir, out, f"{root}/checkpoints/lateness").awaitTermination()
    return rollups.read_lateness(spark, out)


# ---------------------------------------------------------------- learned models


def sensor_operating_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating regimes: k-means with k = 4 over standardized sensors (a fixed point of Lloyd's steps)."""
    return models.sensor_operating_clusters(bronze(spark, data_dir), k=4)


def learned_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading scored against its equipment type's normal sensor behaviour."""
    return models.learned_reading_anomalies(stored_silver(spark, data_dir))


def corrective_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk that each position gets a corrective work order in the next 7 days, from a learned model."""
    return models.corrective_order_risk(silver(spark, data_dir), orders_ops.order_current_state(_orders(spark, data_dir)))


def remaining_useful_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days left until the next corrective failure of each installed unit, from its sensors and its order history."""
    return models.remaining_useful_life(
        silver(spark, data_dir), orders_ops.order_current_state(_orders(spark, data_dir)), _register(spark, data_dir), DEFAULT_RUN_DATE
    )


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 24 hourly mean temperatures per position."""
    return models.temperature_forecast(bronze(spark, data_dir))


# ---------------------------------------------------------------- quick looks


def readings_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent cleaned readings, ties broken by position and then every column."""
    return preview.latest_rows(bronze(spark, data_dir), n)


# ---------------------------------------------------------------- single cleaning steps over the raw feed


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with its three time columns parsed; unparseable text becomes NULL."""
    return cleaning.parse_timestamps(feed(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with rows equal in every column kept once."""
    return cleaning.dedup_rows(feed(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed without rows holding a NULL anywhere or a NaN in a floating column."""
    return cleaning.drop_incomplete(feed(spark, data_dir))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with the four sensors typed as double; malformed text becomes NULL."""
    return cleaning.cast_measures(feed(spark, data_dir))


def uppercase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with position, type, manufacturer, country and region upper-cased."""
    return cleaning.uppercase_labels(feed(spark, data_dir))


# ---------------------------------------------------------------- scans over stored snapshots


def merge_schema_scan(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Two dated snapshots of one table with different column sets, read back as one table.

    The cleaned feed is stored under ``run_date`` and the cleaned later
    delivery (no ``anomaly_score``; ``delivered_at`` and ``delivery_id`` added)
    under the next day; Parquet schema merging reads both, a column missing
    from a snapshot being NULL, and the date folder becomes ``run_date``.
    """
    root = work_root(spark, "merge")
    next_day = dt.date.fromisoformat(str(run_date)) + dt.timedelta(days=1)
    lake.snapshot_write(bronze(spark, data_dir), root, "bronze", "readings", run_date)
    lake.snapshot_write(corrections.clean_delivery(_delivery(spark, data_dir)), root, "bronze", "readings", next_day)
    merged = lake.merge_schema_scan(spark, [f"{root}/bronze/readings"])
    return merged.select(*BRONZE_COLUMNS, "delivered_at", "delivery_id", F.col("run_date").cast("date").alias("run_date"))


def warehouse_query_scan(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Readings per equipment type and maintenance flag, computed by a query inside the warehouse.

    Silver of the run date is published as the wide warehouse table, and the
    statement runs against the published copy, not the lake.
    """
    root = work_root(spark, "daily")
    daily.bronze_ingest(spark, feed(spark, data_dir), root, run_date)
    daily.silver_build(spark, root, run_date)
    target = _catalog_target(root, "equipment_silver")
    daily.silver_publish(spark, root, run_date, target)
    return wh.warehouse_query_scan(
        spark,
        target,
        f"SELECT equipment_type, maintenance_needed, count(*) AS readings FROM {daily.SILVER_WAREHOUSE_TABLE} "
        "GROUP BY equipment_type, maintenance_needed",
    )
