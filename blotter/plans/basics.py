"""Loading, cleaning, projection, filter and scalar-column jobs over the incident table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import flag_to_int as flag_int, parse_date as parse_date_expr
from blotter.operators import filters as flt
from blotter.operators.projections import select_columns as project
from blotter.plans.common import loaded_incidents, raw_incidents
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.incidents import drop_incomplete as drop_nulls


def load_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded incident table every report starts from."""
    return loaded_incidents(spark, tables_dir)


def drop_incomplete(spark: SparkSession, tables_dir: str, subset: Sequence[str] | None = None) -> DataFrame:
    """Incident rows with no null in any column (or in ``subset``)."""
    return drop_nulls(raw_incidents(spark, tables_dir).select(*INCIDENT_COLUMNS), subset)


def select_columns(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] = ("id", "year", "arrest", "upper(trim(primary_type)) AS primary_type_clean"),
) -> DataFrame:
    """Incidents projected to column names or SQL expressions."""
    return project(raw_incidents(spark, tables_dir), list(columns))


def filter_contains(spark: SparkSession, tables_dir: str, column: str = "location_description", keyword: str = "street") -> DataFrame:
    return flt.filter_contains(raw_incidents(spark, tables_dir), column, keyword)


def street_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.street_incidents(raw_incidents(spark, tables_dir))


def filter_true(spark: SparkSession, tables_dir: str, column: str = "arrest") -> DataFrame:
    return flt.filter_true(raw_incidents(spark, tables_dir), column)


def filter_false(spark: SparkSession, tables_dir: str, column: str = "domestic") -> DataFrame:
    return flt.filter_false(raw_incidents(spark, tables_dir), column)


def filter_ge(spark: SparkSession, tables_dir: str, column: str = "year", value: Any = "2015") -> DataFrame:
    return flt.filter_ge(raw_incidents(spark, tables_dir), column, value)


def filter_le(spark: SparkSession, tables_dir: str, column: str = "year", value: Any = "2015") -> DataFrame:
    return flt.filter_le(raw_incidents(spark, tables_dir), column, value)


def filter_gt(spark: SparkSession, tables_dir: str, column: str = "year", value: Any = "2015") -> DataFrame:
    return flt.filter_gt(raw_incidents(spark, tables_dir), column, value)


def filter_lt(spark: SparkSession, tables_dir: str, column: str = "year", value: Any = "2015") -> DataFrame:
    return flt.filter_lt(raw_incidents(spark, tables_dir), column, value)


def filter_eq(spark: SparkSession, tables_dir: str, column: str = "year", value: Any = "2019") -> DataFrame:
    return flt.filter_eq(raw_incidents(spark, tables_dir), column, value)


def filter_ne(spark: SparkSession, tables_dir: str, column: str = "year", value: Any = "2019") -> DataFrame:
    return flt.filter_ne(raw_incidents(spark, tables_dir), column, value)


def filter_like(spark: SparkSession, tables_dir: str, column: str = "description", pattern: str = "%FIREARM%") -> DataFrame:
    return flt.filter_like(raw_incidents(spark, tables_dir), column, pattern)


def flag_to_int(spark: SparkSession, tables_dir: str, column: str = "domestic") -> DataFrame:
    """A boolean column as 1 for true and 0 for false or null, beside the flag."""
    return raw_incidents(spark, tables_dir).select("id", column, flag_int(column).alias(f"{column}_flag"))



def parse_date(spark: SparkSession, tables_dir: str, column: str = "date", pattern: str = "M/d/yyyy h:mm:ss a",
               new_name: str = "occurred_date") -> DataFrame:
    """A calendar date parsed from a text column with a caller-given pattern."""
    return raw_incidents(spark, tables_dir).select("id", column, parse_date_expr(column, pattern).alias(new_name))


def extract_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar year of the parsed occurrence time, beside the stored year."""
    return loaded_incidents(spark, tables_dir).select("id", "year", F.year("occurred_at").alias("occurred_year"))


def arrest_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 0/1 ``label`` from the arrest flag, keeping the flag."""
    return raw_incidents(spark, tables_dir).select("id", "arrest", flag_int("arrest").alias("label"))
