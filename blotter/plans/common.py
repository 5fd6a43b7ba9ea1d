"""Shared first steps of the jobs: raw, loaded and current incident tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.versions import current_versions, typed_current_versions
from blotter.sources.incidents import load_incidents, read_incidents
from blotter.storage import table_path


def raw_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident extract with fixed names and declared types, every row."""
    return read_incidents(spark, table_path(tables_dir, "incidents"))


def loaded_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded incident table (complete rows, parsed occurrence time, month, hour)."""
    return load_incidents(raw_incidents(spark, tables_dir))


def current_incidents(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None,
                      count_name: str | None = None) -> DataFrame:
    """Current version per id with ``occurred_at`` and ``updated_at`` parsed, carrying ``columns``."""
    return typed_current_versions(raw_incidents(spark, tables_dir), columns, count_name)


def current_raw_incidents(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version per id in raw form, with ``version_count``."""
    return current_versions(raw_incidents(spark, tables_dir), columns)
