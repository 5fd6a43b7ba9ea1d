"""Row filters over incident tables.

Every predicate is a column expression, so Spark pushes it into the scan
where the source allows (Parquet row-group statistics, partition folders).
SQL null logic applies throughout: a null value never passes a filter.
"""

from __future__ import annotations

import datetime as _dt
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import coerce_value

_COMPARE = {
    "ge": lambda c, v: c >= v,
    "le": lambda c, v: c <= v,
    "gt": lambda c, v: c > v,
    "lt": lambda c, v: c < v,
    "eq": lambda c, v: c == v,
    "ne": lambda c, v: c != v,
}


def filter_contains(df: DataFrame, column: str, keyword: str) -> DataFrame:
    """Rows whose ``column`` contains ``keyword`` upper-cased, as a literal substring.

    Only the keyword is upper-cased; the column is compared as it is.
    """
    return df.filter(F.col(column).contains(F.lit(keyword.upper())))


def street_incidents(df: DataFrame, column: str = "location_description") -> DataFrame:
    """Incidents whose location description contains ``STREET`` anywhere (case-sensitive)."""
    return filter_contains(df, column, "STREET")


def filter_true(df: DataFrame, column: str) -> DataFrame:
    """Rows where a boolean column is true."""
    return df.filter(F.col(column))


def filter_false(df: DataFrame, column: str) -> DataFrame:
    """Rows where a boolean column is false (null is dropped)."""
    return df.filter(~F.col(column))


def filter_compare(df: DataFrame, column: str, op: str, value: Any) -> DataFrame:
    """Rows where ``column <op> value``; ``op`` is one of ge, le, gt, lt, eq, ne.

    Text values are converted to the column's type first (bad text matches
    nothing); numbers are compared as numbers, never truncated.
    """
    return df.filter(_COMPARE[op](F.col(column), coerce_value(df, column, value)))


def filter_ge(df: DataFrame, column: str, value: Any) -> DataFrame:
    return filter_compare(df, column, "ge", value)


def filter_le(df: DataFrame, column: str, value: Any) -> DataFrame:
    return filter_compare(df, column, "le", value)


def filter_gt(df: DataFrame, column: str, value: Any) -> DataFrame:
    return filter_compare(df, column, "gt", value)


def filter_lt(df: DataFrame, column: str, value: Any) -> DataFrame:
    return filter_compare(df, column, "lt", value)


def filter_eq(df: DataFrame, column: str, value: Any) -> DataFrame:
    return filter_compare(df, column, "eq", value)


def filter_ne(df: DataFrame, column: str, value: Any) -> DataFrame:
    return filter_compare(df, column, "ne", value)


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose text matches a case-sensitive SQL ``LIKE`` pattern over the whole value."""
    return df.filter(F.col(column).like(pattern))


def incidents_years_ago(
    df: DataFrame,
    years_back: int = 5,
    as_of: _dt.date | str | Column | None = None,
    year_column: str = "year",
) -> DataFrame:
    """Rows whose stored year equals the year of ``as_of`` minus ``years_back``.

    ``as_of`` defaults to today's date; pass a fixed date for repeatable
    results.
    """
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.to_date(F.lit(str(as_of)))
    return df.filter(F.col(year_column) == F.year(ref) - F.lit(years_back))


def lookup_by_year(records: DataFrame, year: int, column: str = "year") -> DataFrame:
    """Records whose year text equals the integer's decimal text exactly."""
    return records.filter(F.col(column) == F.lit(str(int(year))))


def lookup_by_field(records: DataFrame, field: str, value: str, flags: tuple[str, ...] = ("arrest", "domestic")) -> DataFrame:
    """Records whose ``field``, as text, equals ``value`` exactly.

    Flag fields match ``true``/``false`` in any case.  An unknown field name
    gives an empty result with the records' schema, not an error.
    """
    if field not in records.columns:
        return records.filter(F.lit(False))
    if field in flags:
        return records.filter(F.lower(F.col(field).cast("string")) == F.lit(str(value).lower()))
    return records.filter(F.col(field).cast("string") == F.lit(str(value)))
