"""Column-level building blocks: parsing, calendar attributes and rule predicates.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it compiles into whole-stage generated code and never
leaves the JVM.
"""
from rigpulse.functions.numbers import is_present, parse_measure
from rigpulse.functions.timeparse import epoch_hour_start, parse_feed_time, utc_date, utc_month_start

__all__ = [
    "epoch_hour_start",
    "is_present",
    "parse_feed_time",
    "parse_measure",
    "utc_date",
    "utc_month_start",
]
