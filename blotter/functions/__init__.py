"""Column expressions shared by the operators: time parsing, flags, literals, hashing.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from blotter.functions.times import (
    INCIDENT_TIME_FORMAT,
    FEED_TIME_FORMAT,
    parse_time,
    parse_incident_time,
    parse_feed_time,
    parse_date,
    delay_days,
)
from blotter.functions.values import (
    flag_to_int,
    coerce_value,
    canonical_text,
    split_bucket,
    is_train,
    to_int,
    to_double,
)

__all__ = [
    "INCIDENT_TIME_FORMAT",
    "FEED_TIME_FORMAT",
    "parse_time",
    "parse_incident_time",
    "parse_feed_time",
    "parse_date",
    "delay_days",
    "flag_to_int",
    "coerce_value",
    "canonical_text",
    "split_bucket",
    "is_train",
    "to_int",
    "to_double",
]
