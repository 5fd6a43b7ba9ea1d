"""Reference tables: police beats, community areas and offense codes.

These are small, fixed-size lookup tables (hundreds of rows at most), which
is what makes it safe for operators to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.storage import read_table


def read_beats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "beats")


def read_community_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "community_areas")


def read_offense_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offense_codes")
