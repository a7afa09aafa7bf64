"""Numeric parsing of sensor text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text accepted for a sensor value once surrounding white space is
# removed: an optional sign, digits with an optional fraction and exponent, or
# the special values NaN and Infinity (any letter case).
MEASURE_PATTERN = r"(?i)^[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)$"


WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_measure(c) -> Column:
    """Sensor text to double: white space ignored, NaN text gives NaN, bad text NULL."""
    text = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(text.rlike(MEASURE_PATTERN), text.try_cast("double"))


def is_bad_measure_text(c) -> Column:
    """True for non-NULL sensor text that is not a finite number (NaN text included)."""
    value = parse_measure(c)
    return _col(c).isNotNull() & (value.isNull() | F.isnan(value))


def is_present(c) -> Column:
    """True when a double is neither NULL nor NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def present_or_null(c) -> Column:
    """The value, or NULL when it is NaN; aggregates then skip it."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def is_finite(c) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    v = _col(c)
    return F.coalesce(F.abs(v) < float("inf"), F.lit(False))
