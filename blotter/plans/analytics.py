"""Reports over the current version of each incident: time, place, shares, samples and estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import aggregates as agg
from blotter.functions import parse_incident_time
from blotter.models.odds import odds_factors
from blotter.operators import approx, places, quality, recurrence, timeseries, trends
from blotter.plans.common import current_incidents, raw_incidents
from blotter.sources.feed import feed_records, normalize_feed
from blotter.sources.reference import read_beats, read_community_areas, read_offense_codes
from blotter.storage import new_location


def report_delay_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.report_delay_by_year(current_incidents(spark, tables_dir, ["year"]))


def approx_delay_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.approx_delay_quantiles(current_incidents(spark, tables_dir, ["primary_type"]))


def monthly_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_counts_by_type(current_incidents(spark, tables_dir, ["primary_type"]))


def rolling_28_day_counts_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.rolling_counts(current_incidents(spark, tables_dir, ["district"]), "district", 28)


def hour_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.hour_weekday_profile(current_incidents(spark, tables_dir, []))


def year_over_year_change_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.year_over_year_change(current_incidents(spark, tables_dir, ["primary_type", "year"]))


def top_blocks_by_year(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return places.top_n_values(current_incidents(spark, tables_dir, ["block", "year"]), "year", "block", n)


def top_types_by_district(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return places.top_n_values(current_incidents(spark, tables_dir, ["district", "primary_type"]), "district", "primary_type", n)


def counts_rollup_district_beat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.counts_rollup(current_incidents(spark, tables_dir, ["district", "beat"]), "district", "beat")


def arrest_rate_by_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_incidents(spark, tables_dir, ["primary_type", "year", "arrest"])
    rows = cur.filter(F.col("primary_type").isNotNull() & F.col("year").isNotNull() & F.col("arrest").isNotNull())
    return agg.share_by(rows, ["primary_type", "year"], F.col("arrest"), "incidents", "arrests", "arrest_pct")


def domestic_share_by_community_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_incidents(spark, tables_dir, ["community_area", "domestic"])
    rows = cur.filter(F.col("community_area").isNotNull() & F.col("domestic").isNotNull())
    shares = agg.share_by(rows, ["community_area"], F.col("domestic"), "incidents", "domestic_incidents", "domestic_pct")
    areas = F.broadcast(read_community_areas(spark, tables_dir).select("community_area", "name", "side"))
    return shares.join(areas, "community_area", "left").select(
        "community_area", "name", "side", "incidents", "domestic_incidents", "domestic_pct"
    )


def firearm_share_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_incidents(spark, tables_dir, ["district", "year", "description"])
    rows = cur.filter(F.col("district").isNotNull() & F.col("year").isNotNull())
    firearm = F.coalesce(F.col("description").contains("FIREARM"), F.lit(False))
    return agg.share_by(rows, ["district", "year"], firearm, "incidents", "firearm_incidents", "firearm_pct")


def incidents_per_km2_by_beat(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_incidents(spark, tables_dir, ["beat"])
    counts = cur.filter(F.col("beat").isNotNull()).groupBy("beat").agg(F.count(F.lit(1)).alias("incidents"))
    beats = read_beats(spark, tables_dir).select("beat", "district", "area_km2")
    return (
        beats.join(counts, "beat", "left")
        .withColumn("incidents", F.coalesce("incidents", F.lit(0)).cast("bigint"))
        .withColumn("per_km2", F.col("incidents") / F.col("area_km2"))
    )


def grid_cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.grid_cells(current_incidents(spark, tables_dir, ["latitude", "longitude", "arrest"]))


def nearest_beat_for_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_incidents(spark, tables_dir, ["beat", "latitude", "longitude"])
    return places.nearest_beat(cur, read_beats(spark, tables_dir))


def repeat_block_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeat_block_days(current_incidents(spark, tables_dir, ["block"]))


def approx_distinct_blocks_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_incidents(spark, tables_dir, ["district", "block"])
    return approx.approx_distinct_by(cur, "district", "block", 0.01, "distinct_blocks")


def write_block_sketches(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write a sketch of the blocks with incidents for each district and day."""
    days = current_incidents(spark, tables_dir, ["district", "block"]).withColumn("day", F.to_date("occurred_at"))
    approx.distinct_sketches(days, ["district", "day"], "block").write.mode("errorifexists").parquet(path)


def distinct_blocks_between(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """About how many blocks of each district had incidents from ``first`` to ``last``, from stored sketches."""
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(first), F.lit(last)))
    return approx.count_sketched(days, ["district"], "distinct_blocks")


def distinct_blocks_by_year(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """About how many blocks of each district had incidents in each year.

    The incidents are read once, for daily sketches; those answer this and any other period.
    """
    path = path or new_location(spark, "block-sketches")
    write_block_sketches(spark, tables_dir, path)
    years = spark.read.parquet(path).withColumn("year", F.year("day"))
    return approx.count_sketched(years, ["district", "year"], "distinct_blocks")


def approx_top_blocks(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    return approx.heavy_hitters(current_incidents(spark, tables_dir, ["block"]), "block", share)


def stratified_sample_by_type(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    cur = current_incidents(spark, tables_dir, ["primary_type"])
    return approx.stratified_sample(cur.select("id", "primary_type"), fraction, seed)


def offense_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.offense_code_mismatch(raw_incidents(spark, tables_dir), read_offense_codes(spark, tables_dir))


def arrest_rate_by_district_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest share per police district and stored year of current incidents."""
    cur = current_incidents(spark, tables_dir, ["district", "year", "arrest"])
    rows = cur.filter(F.col("district").isNotNull() & F.col("year").isNotNull() & F.col("arrest").isNotNull())
    return agg.share_by(rows, ["district", "year"], F.col("arrest"), "incidents", "arrests", "arrest_pct")


def arrest_rate_by_beat_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest share per police beat and calendar month of occurrence of current incidents."""
    cur = current_incidents(spark, tables_dir, ["beat", "arrest"])
    rows = cur.filter(F.col("beat").isNotNull() & F.col("occurred_at").isNotNull() & F.col("arrest").isNotNull())
    rows = rows.withColumns({"year": F.year("occurred_at"), "month": F.month("occurred_at")})
    return agg.share_by(rows, ["beat", "year", "month"], F.col("arrest"), "incidents", "arrests", "arrest_pct")


def beat_workload_by_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current incidents per police beat and eight-hour shift of occurrence, with each shift's share of the beat.

    Shifts start at 00:00 (1), 08:00 (2) and 16:00 (3) wall-clock time.  The
    per-beat total is a window over the aggregated counts (at most three rows
    per beat).
    """
    cur = current_incidents(spark, tables_dir, ["beat"])
    rows = cur.filter(F.col("beat").isNotNull() & F.col("occurred_at").isNotNull())
    counts = rows.groupBy("beat", (F.floor(F.hour("occurred_at") / 8) + 1).cast("int").alias("shift")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    beat_total = F.sum("incidents").over(Window.partitionBy("beat"))
    return counts.withColumn("share_pct", F.col("incidents") / beat_total * F.lit(100.0))


def repeat_location_victimization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses where incidents recur within 30 days, for prevention work."""
    return recurrence.repeat_addresses(current_incidents(spark, tables_dir, ["block", "location_description"]))


def near_repeat_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that follow another of their type within two weeks and 1,000 feet."""
    return recurrence.near_repeats(current_incidents(spark, tables_dir, ["primary_type", "x_coordinate", "y_coordinate"]))


def weekly_surge_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each week's incident count is for its district and primary type."""
    return recurrence.weekly_surges(current_incidents(spark, tables_dir, ["district", "primary_type"]))


def time_to_arrest_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per primary type, the share of incidents that led to an arrest within so many days."""
    columns = ["id", "occurred_at", "updated_at", "primary_type", "arrest"]
    table = raw_incidents(spark, tables_dir).withColumns({"occurred_at": parse_incident_time("date"), "updated_at": parse_incident_time("updated_on")})
    received, _ = normalize_feed(feed_records(spark, tables_dir))
    stored = table.select(*columns, F.lit("table").alias("source"), F.lit(None).cast("timestamp_ntz").alias("received_at"))
    return trends.time_to_arrest(stored.unionByName(received.select(*columns, F.lit("feed").alias("source"), "received_at")))


def significant_hot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells that, with their neighbours, have significantly more incidents in a year than others."""
    current = current_incidents(spark, tables_dir, ["year", "latitude", "longitude"])
    return trends.significant_cells(current, places.city_box(read_beats(spark, tables_dir)))


def district_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a district's usual number of incidents changed for good."""
    return trends.level_shifts(current_incidents(spark, tables_dir, ["district"]))


def arrest_odds_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How offence, place, year and domestic setting change the odds of an arrest."""
    factors = ["primary_type", "location_description", "domestic", "district", "year"]
    return odds_factors(current_incidents(spark, tables_dir, ["arrest", *factors]), "arrest", factors)
