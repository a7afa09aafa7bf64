"""Threshold rules for equipment status and maintenance need.

All limits are strict. A comparison with NULL does not hold (three-valued
logic inside ``when``), and Spark orders NaN above every number, so a NaN
sensor exceeds every upper limit and never falls under a lower one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Thresholds:
    """The fixed rule limits."""

    # Status: WARNING when any sensor exceeds its limit.
    warn_temperature: float = 100.0
    warn_pressure: float = 400.0
    warn_vibration: float = 8.0
    warn_flow_rate: float = 1000.0
    # Aged stress: older than this many days and hot or shaking.
    aged_days: int = 365
    aged_temperature: float = 90.0
    aged_vibration: float = 5.0
    # Critical: hot, shaking and pressurised together, at any age.
    critical_temperature: float = 95.0
    critical_vibration: float = 7.0
    critical_pressure: float = 350.0
    # Pumps starved of flow.
    pump_type: str = "PUMP"
    pump_min_flow: float = 100.0
    # Heat exchangers running hot.
    exchanger_type: str = "HEAT EXCHANGER"
    exchanger_temperature: float = 85.0


DEFAULT_THRESHOLDS = Thresholds()


def warning_condition(t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return (
        (F.col("temperature") > t.warn_temperature)
        | (F.col("pressure") > t.warn_pressure)
        | (F.col("vibration") > t.warn_vibration)
        | (F.col("flow_rate") > t.warn_flow_rate)
    )


def rule_aged_stress(t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return (F.col("equipment_age_days") > t.aged_days) & (
        (F.col("temperature") > t.aged_temperature) | (F.col("vibration") > t.aged_vibration)
    )


def rule_critical(t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return (
        (F.col("temperature") > t.critical_temperature)
        & (F.col("vibration") > t.critical_vibration)
        & (F.col("pressure") > t.critical_pressure)
    )


def rule_pump_low_flow(t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return (F.col("equipment_type") == t.pump_type) & (F.col("flow_rate") < t.pump_min_flow)


def rule_exchanger_hot(t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return (F.col("equipment_type") == t.exchanger_type) & (F.col("temperature") > t.exchanger_temperature)


def maintenance_rules(t: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """The four maintenance rules by name, in evaluation order."""
    return {
        "aged_stress": rule_aged_stress(t),
        "critical": rule_critical(t),
        "pump_low_flow": rule_pump_low_flow(t),
        "exchanger_hot": rule_exchanger_hot(t),
    }


def holds(cond: Column) -> Column:
    """A rule outcome as a non-NULL boolean: NULL (unknown) counts as not holding."""
    return F.coalesce(cond, F.lit(False))


def equipment_status(t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return F.when(warning_condition(t), "WARNING").otherwise("NORMAL")


def maintenance_needed(t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    any_rule = None
    for cond in maintenance_rules(t).values():
        any_rule = cond if any_rule is None else (any_rule | cond)
    return F.when(any_rule, "YES").otherwise("NO")
