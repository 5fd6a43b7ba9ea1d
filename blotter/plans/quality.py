"""Data-quality jobs: rule checks with clean and quarantine tables, profiles and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import quality
from blotter.plans.common import raw_incidents
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.feed import feed_records
from blotter.sources.reference import read_beats, read_offense_codes
from blotter.storage import new_location


def validate_incidents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Check every incident row against the data rules; return distinct ``(id, rule)`` failures.

    One pass writes every row, with the rules it breaks, to a data set
    partitioned by ``status``: ``status=clean`` holds the rows breaking no
    rule and ``status=quarantine`` the failing rows (see ``clean_rows`` and
    ``quarantined_rows``).  The result is read back from the quarantine
    partition, so the checks run once.
    """
    flagged = quality.rule_flags(
        raw_incidents(spark, tables_dir), read_offense_codes(spark, tables_dir), read_beats(spark, tables_dir)
    )
    path = path or new_location(spark, "incidents-validated")
    status = F.when(F.size("rules") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    flagged.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(path)
    return quality.rule_violations(quarantined_rows(spark, path))


def clean_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a validated data set that break no rule."""
    return spark.read.parquet(path).filter(F.col("status") == "clean").select(*INCIDENT_COLUMNS)


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a validated data set that break at least one rule, with ``rules``."""
    return spark.read.parquet(path).filter(F.col("status") == "quarantine").select(*INCIDENT_COLUMNS, "rules")


def primary_type_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.spelling_variants(raw_incidents(spark, tables_dir), "primary_type")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_null_profile(raw_incidents(spark, tables_dir).select(*INCIDENT_COLUMNS))


def case_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.case_number_conflicts(raw_incidents(spark, tables_dir))


def arrest_flag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.arrest_flag_changes(raw_incidents(spark, tables_dir), feed_records(spark, tables_dir))
