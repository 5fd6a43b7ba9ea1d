"""Ingest jobs for raw CSV extract files: parse, type, quarantine and write in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse_incident_time
from blotter.operators import aggregates as agg
from blotter.operators.versions import compact_version_table, create_version_table, merge_into_table, undisputed_values
from blotter.plans.reports import write_count_report
from blotter.schema import INCIDENT_COLUMNS
from blotter.sinks import write_indexed_csv, write_lines
from blotter.sources.extracts import good_lines, ingest_extracts, quarantined_lines
from blotter.sources.feed import normalize_feed
from blotter.sources.incidents import load_incidents
from blotter.storage import materialize, new_location


def ingest_csv_extracts(spark: SparkSession, files_path: str, path: str | None = None) -> DataFrame:
    """Read extract files and write every line once, partitioned by ``status``; return the good rows.

    ``status=good`` holds the typed rows and ``status=quarantine`` the lines
    that did not parse, with their text and reason (see
    ``ingested_quarantine``).
    """
    path = path or new_location(spark, "extracts-ingested")
    ingest_extracts(spark, files_path).write.mode("errorifexists").partitionBy("status").parquet(path)
    return good_lines(spark.read.parquet(path))


def ingested_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines of an ingested data set."""
    return quarantined_lines(spark.read.parquet(path))


def run_extract_count_report(spark: SparkSession, files_path: str, column: str, preview_path: str,
                             export_dir: str | None = None, ascending: bool = False) -> DataFrame:
    """Count the complete incidents of a file or folder of extracts; lines that do not parse go to quarantine.

    ``column`` takes header names joined by commas, such as ``Year,Primary Type``; preview and
    export are those of ``run_count_by_column_report``.
    """
    rows = ingest_csv_extracts(spark, files_path).select(*INCIDENT_COLUMNS)
    return write_count_report(load_incidents(rows), column, preview_path, export_dir, ascending)


def refresh_arrest_report(spark: SparkSession, files_path: str, feed: DataFrame, path: str | None = None) -> DataFrame:
    """Build the current incidents from extract files and feed records, and publish yearly arrest figures.

    Under ``path`` it writes ``extracts`` (with the lines that do not parse), ``unusable`` (feed
    records without an integer id), ``records`` (all others), ``current`` (each incident's current
    version), ``report`` (yearly counts as text) and ``rates`` (CSV).  Incidents whose latest
    records disagree on year or arrest, or lack either, are in no figure.
    """
    path = path or new_location(spark, "arrest-refresh")
    extracts = ingest_csv_extracts(spark, files_path, f"{path}/extracts").where("id is not null")
    times = {"occurred_at": parse_incident_time("date"), "updated_at": parse_incident_time("updated_on")}
    received, unusable = normalize_feed(feed)
    unusable.write.parquet(f"{path}/unusable")
    create_version_table(extracts.withColumns(times), f"{path}/records")
    merge_into_table(f"{path}/records", received)
    compact_version_table(spark, f"{path}/records", f"{path}/current")

    known = undisputed_values(spark.read.parquet(f"{path}/records"), ["year", "arrest"]).dropna()
    rates = materialize(agg.arrest_rate_by_year(known))
    write_lines(agg.arrest_report_lines(rates).select("line", "year", "line_no"), f"{path}/report", order=["year", "line_no"], single_file=True)
    write_indexed_csv(rates, f"{path}/rates", [("year", "year"), ("arrest_pct", "percentage")], order=[F.col("year")])
    return rates
