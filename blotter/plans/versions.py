"""Version jobs: current versions as a table, per-year export, enrichment, and merging the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import parse_incident_time
from blotter.operators import places
from blotter.operators.asof import as_of_join
from blotter.operators.deliveries import DeliveredTable
from blotter.operators.history import change_log, repair_fields, state_periods
from blotter.operators.quality import standard_types
from blotter.operators.versions import create_version_table, merge_into_table, read_version_table
from blotter.plans.common import current_incidents, current_raw_incidents, raw_incidents
from blotter.schema import INCIDENT_FIELDS
from blotter.sources.feed import feed_records, normalize_feed
from blotter.sources.reference import read_beats, read_community_areas, read_offense_codes
from blotter.storage import new_location

CURRENT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in INCIDENT_FIELDS] + [T.StructField("version_count", T.LongType(), True)]
)


def dedupe_incident_revisions(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Keep the latest version of each incident, write it as a table and return the table."""
    path = path or new_location(spark, "incidents-current")
    current_raw_incidents(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.schema(CURRENT_SCHEMA).parquet(path)


def write_by_year(current: DataFrame, path: str) -> None:
    """Write rows as Parquet with one folder per stored year.

    Rows are first clustered by year.  Adaptive execution splits a large year
    over as many tasks as its size needs and joins small ones, so files have
    about the advised partition size.  Dynamic partition overwrite replaces only the years
    present in ``current``; other years' folders stay.  Rows with a null year
    go to the default (null) partition folder.
    """
    (
        current.hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def read_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read a per-year data set back in the current-version column order."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(path).select(*CURRENT_SCHEMA.names)


def export_incidents_by_year(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the current versions partitioned by year and return the data set read back."""
    path = path or new_location(spark, "incidents-by-year")
    write_by_year(current_raw_incidents(spark, tables_dir), path)
    return read_by_year(spark, path)


def enrich_incidents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Attach beat, area and offense-code data to each current incident; write and return the table."""
    cur = current_incidents(spark, tables_dir, ["beat", "district", "community_area", "iucr"])
    enriched = places.enrich(
        cur, read_beats(spark, tables_dir), read_community_areas(spark, tables_dir), read_offense_codes(spark, tables_dir)
    )
    path = path or new_location(spark, "incidents-enriched")
    enriched.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_feed_into_incidents(spark: SparkSession, tables_dir: str, path: str | None = None,
                               repeat: int = 1) -> DataFrame:
    """Merge feed records into a written table of current incident versions.

    The table is created from the current versions (typed), then the
    normalised feed is merged into it ``repeat`` times; merging is
    idempotent, so any ``repeat`` gives the same table.
    """
    path = path or new_location(spark, "incidents-merged")
    create_version_table(current_incidents(spark, tables_dir), path)
    changes, _ = normalize_feed(feed_records(spark, tables_dir))
    for _ in range(repeat):
        merge_into_table(path, changes)
    return read_version_table(spark, path)


def maintain_incident_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge the feed into a written incident table, one run per year of arrival; return what each run did.

    A job that was stopped goes on after its last finished run if it gets the same ``path``.
    """
    table = DeliveredTable(spark, path or new_location(spark, "incidents-maintained"))
    if table.last_run() is None:
        table.create(current_incidents(spark, tables_dir))
    changes, _ = normalize_feed(feed_records(spark, tables_dir))
    years = {row.year for row in changes.select(F.year("received_at").alias("year")).distinct().collect()}
    finished = {row.delivery for row in table.runs().select("delivery").collect()}
    left = sorted(y for y in years if str(y) not in finished)
    if left:
        table.merge(changes.withColumn("delivery", F.year("received_at").cast("string")), *map(str, left))
    runs = table.runs().where(F.col("delivery").isNotNull())
    return runs.select(F.col("delivery").cast("int").alias("received_year"), "inserted", "updated", "incidents")


def incident_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the periods of each incident's arrest flag and classification as a table, and return it.

    The state at a time is that of the row with ``valid_from`` at or before it and ``valid_to`` after it.
    """
    path = path or new_location(spark, "incident-history")
    stored = raw_incidents(spark, tables_dir).withColumn("updated_at", parse_incident_time("updated_on"))
    received, _ = normalize_feed(feed_records(spark, tables_dir))
    state_periods(stored, received).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def incident_state_at_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the incident table showed for an incident when each feed record about it arrived.

    ``table_*`` are null if the table had no version of the incident by then.
    """
    stored = raw_incidents(spark, tables_dir).select("id", parse_incident_time("updated_on").alias("table_updated_at"), "arrest", "primary_type")
    records, _ = normalize_feed(feed_records(spark, tables_dir))
    found = as_of_join(records.select("id", "received_at", "updated_at", "arrest", "primary_type"), stored, ["id"], "received_at", "table_updated_at", "stored")
    return found.select("id", "received_at", "updated_at", "arrest", "primary_type", "stored.table_updated_at",
                        F.col("stored.arrest").alias("table_arrest"), F.col("stored.primary_type").alias("table_primary_type"))


def repair_incidents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write current incidents with missing fields filled from the reference tables; return what was filled."""
    path = path or new_location(spark, "incidents-repaired")
    current = current_raw_incidents(spark, tables_dir)
    repair_fields(current, read_beats(spark, tables_dir), read_offense_codes(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    columns = ["id", "district", "ward", "community_area", "primary_type", "description", "fbi_code", "year", "filled", "complete"]
    return spark.read.parquet(path).select(*columns)


def incident_change_log(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write what each feed record changed in the incident table, with the new values; return the changes.

    A copy of the table follows by applying the written rows in order of ``received_at``.
    """
    path = path or new_location(spark, "incident-changes")
    changes, _ = normalize_feed(feed_records(spark, tables_dir))
    change_log(current_incidents(spark, tables_dir), changes).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("id", "received_at", "change", "changed_fields", "previous_updated_at")


def standardize_primary_types(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the current incidents with the code list's spelling of their type; return both spellings."""
    path = path or new_location(spark, "incidents-standard-types")
    types = standard_types(raw_incidents(spark, tables_dir), read_offense_codes(spark, tables_dir))
    current_incidents(spark, tables_dir).join(types, "primary_type", "left").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("id", "primary_type", "standard_type")
