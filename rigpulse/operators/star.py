"""The gold star: three dimensions, a bridge and the measurement fact.

Dimensions are distinct natural keys numbered by :func:`sequential_ids`, so
their keys are the same for the same silver input however it is partitioned.
Each dimension is materialized once and then joined by the fact, which
therefore always refers to exactly the stored key values.

Joins to the dimensions broadcast them only after counting the materialized
dimension (:func:`rigpulse.session.small_side`); a dimension above the limit
falls back to a shuffled join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigpulse.functions.calendar import calendar_columns
from rigpulse.functions.timeparse import utc_date
from rigpulse.operators.keys import sequential_ids
from rigpulse.schemas import (
    BRIDGE_COLUMNS,
    DIM_EQUIPMENT_COLUMNS,
    DIM_LOCATION_COLUMNS,
    FACT_COLUMNS,
    SILVER_COLUMNS,
    STAR_TABLES,
)
from rigpulse.session import materialize, small_side


@dataclass
class Star:
    """The five gold tables of one build."""

    dim_location: DataFrame
    dim_equipment: DataFrame
    equipment_bridge: DataFrame
    dim_date: DataFrame
    fact_measurements: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def distinct_members(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of a column subset; NULL is a value."""
    return df.select(*cols).distinct()


def dim_location(silver: DataFrame) -> DataFrame:
    """Each distinct (country, region), keyed by ``location_id``."""
    members = distinct_members(silver, ["country", "region"])
    return materialize(sequential_ids(members, "location_id", ["country", "region"]).select(*DIM_LOCATION_COLUMNS))


def dim_equipment(silver: DataFrame) -> DataFrame:
    """Each distinct (equipment_type, manufacturer), keyed by ``equipment_id``."""
    members = distinct_members(silver, ["equipment_type", "manufacturer"])
    return materialize(
        sequential_ids(members, "equipment_id", ["equipment_type", "manufacturer"]).select(*DIM_EQUIPMENT_COLUMNS)
    )


def join_equipment_key(df: DataFrame, dim_equipment_df: DataFrame, how: str = "left") -> DataFrame:
    """Look up ``equipment_id`` by (equipment_type, manufacturer); plain equality."""
    return df.join(small_side(dim_equipment_df), ["equipment_type", "manufacturer"], how)


def join_location_key(df: DataFrame, dim_location_df: DataFrame, how: str = "left") -> DataFrame:
    """Look up ``location_id`` by (country, region); plain equality."""
    return df.join(small_side(dim_location_df), ["country", "region"], how)


def equipment_bridge(silver: DataFrame, dim_equipment_df: DataFrame) -> DataFrame:
    """Distinct (position, model, installation time) with the model replaced by its key."""
    members = distinct_members(silver, ["functional_location", "equipment_type", "manufacturer", "installation_date"])
    return join_equipment_key(members, dim_equipment_df).select(*BRIDGE_COLUMNS)


def dim_date(silver: DataFrame, date_col: str = "last_maintenance_date", fractional_quarter: bool = False) -> DataFrame:
    """Calendar dimension over the distinct observed days of ``date_col``.

    Days are made distinct first, so the calendar functions run once per day.
    """
    days = silver.select(utc_date(date_col).alias("date")).distinct()
    return days.select(*calendar_columns("date", fractional_quarter=fractional_quarter))


def fact_measurements(
    silver: DataFrame,
    dim_location_df: DataFrame,
    dim_equipment_df: DataFrame,
    bridge: DataFrame | None = None,
    match: str = "model",
) -> DataFrame:
    """The measurement fact, 12 columns, keyed by ``measurement_id``.

    ``match="model"`` looks the equipment key up by the reading's own model:
    one fact row per silver row. ``match="position"`` takes it from every
    bridge row of the reading's position instead, so a position with k bridge
    rows repeats each reading k times.

    ``measurement_id`` numbers rows in the order of the fact's other columns,
    so rows that tie are identical and only those columns are sorted.
    """
    located = join_location_key(silver.select(*SILVER_COLUMNS), dim_location_df)
    if match == "model":
        keyed, rows = join_equipment_key(located, dim_equipment_df), silver.count()
    elif match == "position":
        if bridge is None:
            raise ValueError("match='position' needs the bridge")
        b = materialize(bridge.select("functional_location", "equipment_id"))
        keyed = located.join(small_side(b), ["functional_location"], "left")
        rows = keyed.count()
    else:
        raise ValueError(f"unknown match {match!r}")
    own = [c for c in FACT_COLUMNS if c != "measurement_id"]
    return sequential_ids(keyed.select(*own), "measurement_id", own, rows=rows).select(*FACT_COLUMNS)


def gold_star(silver: DataFrame, match: str = "model", fractional_quarter: bool = False) -> Star:
    """Build all five gold tables from silver."""
    loc = dim_location(silver)
    eq = dim_equipment(silver)
    bridge = equipment_bridge(silver, eq)
    fact = fact_measurements(silver, loc, eq, bridge=bridge, match=match)
    return Star(loc, eq, bridge, dim_date(silver, fractional_quarter=fractional_quarter), fact)


def star_readback(star: Star, via_bridge: bool = False) -> DataFrame:
    """Name each fact reading's equipment model and its maintenance flag.

    By default the fact's own ``equipment_id`` is joined to ``dim_equipment``.
    ``via_bridge=True`` joins the fact to every bridge row of its position and
    takes the model from the bridge row's key, so k bridge rows give k times
    as many rows per fact row.
    """
    fact = star.fact_measurements.select(
        "functional_location", "equipment_id", "temperature", "pressure", "maintenance_needed"
    )
    dim = star.dim_equipment.select("equipment_id", "equipment_type", "manufacturer")
    if via_bridge:
        bridge = star.equipment_bridge.select("functional_location", F.col("equipment_id").alias("_bridge_eq"))
        fact = fact.drop("equipment_id").join(bridge, "functional_location", "inner").withColumnRenamed(
            "_bridge_eq", "equipment_id"
        )
    return fact.join(small_side(dim), "equipment_id", "inner").select(
        "functional_location", "equipment_type", "manufacturer", "temperature", "pressure", "maintenance_needed"
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table as ``(table_name, row_count)``, one lazy job."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def star_integrity_check(star: Star) -> DataFrame:
    """Broken or duplicate keys in a star, one row per check; all zero when sound."""
    loc, eq, bridge, dd, fact = (star.dim_location, star.dim_equipment, star.equipment_bridge, star.dim_date, star.fact_measurements)

    def dup_rows(df, key):
        return df.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))

    def orphans(df, key, dim):
        return df.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti").agg(F.count("*").alias("v"))

    checks = {
        "location_id_unique": dup_rows(loc, "location_id"),
        "equipment_id_unique": dup_rows(eq, "equipment_id"),
        "measurement_id_unique": dup_rows(fact, "measurement_id"),
        "fact_location_orphans": orphans(fact, "location_id", loc),
        "fact_equipment_orphans": orphans(fact, "equipment_id", eq),
        "fact_null_keys": fact.where(F.col("location_id").isNull() | F.col("equipment_id").isNull()).agg(F.count("*").alias("v")),
        "bridge_equipment_orphans": orphans(bridge, "equipment_id", eq),
        "date_missing": fact.select(utc_date("last_maintenance_date").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
        .join(dd.select("date"), "date", "left_anti")
        .agg(F.count("*").alias("v")),
    }
    parts = [df.select(F.lit(name).alias("check_name"), F.col("v").cast("long").alias("violations")) for name, df in checks.items()]
    return reduce(DataFrame.unionByName, parts)
