"""Parsing of incident time text into wall-clock timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occurrence and update times in extracts: month/day/four-digit year, 12-hour
# clock with AM/PM.  Single letters accept one- or two-digit fields.
INCIDENT_TIME_FORMAT = "M/d/yyyy h:mm:ss a"

# Times in the JSON interface: ISO-like text with a literal UTC suffix.
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, fmt: str) -> Column:
    """Parse text with ``fmt`` into a ``TIMESTAMP_NTZ`` wall-clock time.

    The whole text must fit the pattern and name a real calendar time;
    anything else gives null instead of an error.  ``try_to_timestamp`` only
    guards validity: its value passes through the session time zone, which
    would move times inside a daylight-saving gap.  The value itself comes
    from ``to_timestamp_ntz``, which never shifts.
    """
    c = _col(c)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def parse_incident_time(c: str | Column) -> Column:
    """Parse extract time text such as ``03/14/2019 09:05:00 PM`` or ``3/4/2015 9:05:00 PM``."""
    return parse_time(c, INCIDENT_TIME_FORMAT)


def parse_feed_time(c: str | Column) -> Column:
    """Parse JSON interface time text such as ``2019-03-14 21:05:00 UTC``."""
    return parse_time(c, FEED_TIME_FORMAT)


def parse_date(c: str | Column, fmt: str) -> Column:
    """Calendar date of text read with ``fmt`` over the whole text; null when it does not fit."""
    return F.to_date(parse_time(c, fmt))


def delay_days(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``, negative when ``end`` is earlier.

    Both are wall-clock times, so the difference is taken in microseconds
    without any time zone.
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(86_400_000_000.0)


def wall_seconds(c: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock time, without any time zone."""
    c = _col(c)
    return F.unix_date(F.to_date(c)).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
