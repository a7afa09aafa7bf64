"""Time parsing and time-zone independent calendar helpers.

Feed times are UTC wall-clock text with no zone. Parsing appends an explicit
``Z`` so the resulting instants are right whatever the session time zone is,
and the calendar helpers derive UTC dates and hours from epoch arithmetic for
the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted feed time text: a date, optionally followed by a space or "T" and a
# time of day with up to six fractional digits.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"

_SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_time(c) -> Column:
    """Text in the feed's time format to a UTC timestamp; anything else to NULL.

    Calendar-invalid text (month 13, 30 February) also gives NULL.
    """
    text = _col(c)
    with_time = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    return F.when(text.rlike(FEED_TIME_PATTERN), F.concat(with_time, F.lit("Z")).try_cast("timestamp"))


def is_bad_time_text(c) -> Column:
    """True for non-NULL text that :func:`parse_feed_time` rejects."""
    text = _col(c)
    return text.isNotNull() & parse_feed_time(text).isNull()


def utc_date(c) -> Column:
    """Calendar date (UTC) of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(_SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(c) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def epoch_hour_start(c) -> Column:
    """The timestamp truncated to its hour, aligned to the epoch (UTC)."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def epoch_bucket(c, seconds: int) -> Column:
    """Index of the fixed-width time slice, aligned to the epoch, holding a timestamp."""
    return F.floor(F.unix_seconds(_col(c)) / F.lit(seconds)).cast("long")


def hours_between(later, earlier) -> Column:
    """Exact difference of two timestamps in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def days_between(later, earlier) -> Column:
    """Exact difference of two timestamps in days, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(86_400_000_000.0)


def ntz_as_utc(c) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant (session zone ignored)."""
    return F.concat(_col(c).cast("string"), F.lit("Z")).cast("timestamp")
