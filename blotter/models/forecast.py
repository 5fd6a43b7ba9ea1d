"""Monthly incident counts a year ahead, from each district's level and the season.

The expected count is the district's mean monthly count over the last ``LEVEL_MONTHS`` months of
the past, times how busy that calendar month is in all districts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months of the past that make up a district's level: one whole year, so that seasons cancel out.
LEVEL_MONTHS = 12


def monthly_counts(current: DataFrame) -> DataFrame:
    """Incidents per district and month of occurrence; ``month`` counts months from year 0."""
    month = F.year("occurred_at") * 12 + F.month("occurred_at") - 1
    return current.dropna(subset=["district", "occurred_at"]).groupBy("district", month.alias("month")).agg(F.count("*").alias("n"))


def fit_levels(counts: DataFrame, first_test: Column) -> DataFrame:
    """Each district's mean monthly count just before ``first_test``."""
    recent = counts.where((F.col("month") < first_test) & (F.col("month") >= first_test - LEVEL_MONTHS))
    return recent.groupBy("district").agg((F.sum("n") / LEVEL_MONTHS).alias("level"))


def fit_seasons(counts: DataFrame, first_test: Column) -> DataFrame:
    """How busy each of the 12 calendar months is before ``first_test``, relative to the mean month."""
    months = counts.where(F.col("month") < first_test).groupBy("month").agg(F.sum("n").alias("n"))
    seasons = months.groupBy((F.col("month") % 12).alias("season")).agg(F.avg("n").alias("mean"))
    overall = seasons.agg(F.avg("mean")).scalar()
    return seasons.select("season", (F.col("mean") / overall).alias("factor"))


def forecast(months: DataFrame, levels: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add ``forecast`` to rows of district and month; a district without a past gets 0, an unseen season 1."""
    joined = months.withColumn("season", F.col("month") % 12).join(levels, "district", "left").join(seasons, "season", "left")
    expected = F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return joined.withColumn("forecast", expected).drop("season", "level", "factor")
