"""Schemas of the feed, of each layer and of the gold star."""

from __future__ import annotations

from pyspark.sql import types as T

# The four numeric sensor channels, in feed order.
SENSORS = ("temperature", "pressure", "vibration", "flow_rate")

# Label columns that cleaning upper-cases (not trimmed).
LABEL_COLUMNS = ("functional_location", "equipment_type", "manufacturer", "country", "region")

# Time columns that cleaning parses from text.
TIME_COLUMNS = ("timestamp", "installation_date", "last_maintenance_date")

_S, _I, _D, _TS, _L = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.LongType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The daily wide feed as delivered: times and sensors arrive as text.
FEED_FIELDS = [
    ("timestamp", _S),
    ("functional_location", _S),
    ("equipment_type", _S),
    ("manufacturer", _S),
    ("installation_date", _S),
    ("country", _S),
    ("region", _S),
    ("temperature", _S),
    ("pressure", _S),
    ("vibration", _S),
    ("flow_rate", _S),
    ("last_maintenance_date", _S),
    ("maintenance_type", _S),
    ("days_since_last_maintenance", _I),
    ("year", _I),
    ("month", _I),
    ("day", _I),
    ("hour", _I),
    ("equipment_age", _I),
    ("efficiency", _D),
    ("anomaly_score", _D),
]
FEED_SCHEMA = _struct(FEED_FIELDS)
FEED_COLUMNS = [n for n, _ in FEED_FIELDS]

# Cleaned readings: times parsed, sensors typed.
BRONZE_FIELDS = [
    (n, _TS if n in TIME_COLUMNS else (_D if n in SENSORS else t)) for n, t in FEED_FIELDS
]
BRONZE_SCHEMA = _struct(BRONZE_FIELDS)
BRONZE_COLUMNS = [n for n, _ in BRONZE_FIELDS]

# Silver adds age and the two flags.
SILVER_FIELDS = BRONZE_FIELDS + [
    ("equipment_age_days", _I),
    ("equipment_status", _S),
    ("maintenance_needed", _S),
]
SILVER_SCHEMA = _struct(SILVER_FIELDS)
SILVER_COLUMNS = [n for n, _ in SILVER_FIELDS]

# A later delivery: the first 20 feed columns with typed sensors, then delivery facts.
DELTA_FIELDS = [
    (n, _D if n in SENSORS else t) for n, t in FEED_FIELDS if n != "anomaly_score"
] + [("delivered_at", _TS), ("delivery_id", _L)]
DELTA_SCHEMA = _struct(DELTA_FIELDS)

# Gold star tables, columns in order.
DIM_LOCATION_COLUMNS = ["country", "region", "location_id"]
DIM_EQUIPMENT_COLUMNS = ["equipment_type", "manufacturer", "equipment_id"]
BRIDGE_COLUMNS = ["functional_location", "equipment_id", "installation_date"]
DIM_DATE_COLUMNS = [
    "date", "year", "month", "day", "quarter", "month_name", "day_of_week",
    "day_of_week_number", "day_of_year", "fiscal_year", "fiscal_quarter",
]
FACT_COLUMNS = [
    "measurement_id", "functional_location", "equipment_id", "location_id",
    "temperature", "pressure", "vibration", "flow_rate", "equipment_age_days",
    "equipment_status", "maintenance_needed", "last_maintenance_date",
]
STAR_TABLES = ("dim_location", "dim_equipment", "equipment_bridge", "dim_date", "fact_measurements")

# Daily per-position statistics (stored and backfilled).
DAILY_STATS_COLUMNS = [
    "functional_location", "reading_date", "readings",
    "min_temperature", "max_temperature", "avg_temperature",
    "min_pressure", "max_pressure", "avg_pressure",
    "min_vibration", "max_vibration", "avg_vibration",
    "min_flow_rate", "max_flow_rate", "avg_flow_rate",
    "warnings", "maintenance_flags",
]

ORDER_COLUMNS = [
    "order_id", "revision", "functional_location", "order_type", "status", "priority",
    "opened_at", "updated_at", "closed_at", "cost", "failure_code", "notes",
]
