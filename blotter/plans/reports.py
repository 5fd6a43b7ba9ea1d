"""Count, firearm, relative-year and arrest reports, as queries and as file-writing jobs.

The ``*_report`` queries return the report rows.  The ``run_*`` functions
are the command-line jobs: they take an input path, load it as every job
does (see ``sources.incidents.read_and_load_incidents``) and write the text
preview, exports and CSV files.  Each computes its rows once, however many files it writes;
per-year arrest counts are one conditional aggregate, not a scan per year.
"""

from __future__ import annotations

import datetime as _dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import aggregates as agg
from blotter.operators import filters as flt
from blotter.plans.common import loaded_incidents, raw_incidents
from blotter.schema import canonical_name
from blotter.sinks import write_delimited, write_indexed_csv, write_lines, write_preview
from blotter.sources.incidents import read_and_load_incidents
from blotter.storage import materialize


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per year, largest first, with positions 1, 2, ..."""
    return agg.count_by(loaded_incidents(spark, tables_dir), "year")


def count_by_column_report(spark: SparkSession, tables_dir: str, column: str = "year") -> DataFrame:
    """Incidents per value of ``column``, largest first, with positions."""
    return agg.count_by(loaded_incidents(spark, tables_dir), column)


def preview_top_rows(spark: SparkSession, tables_dir: str, column: str = "primary_type", n: int = 20) -> DataFrame:
    """The first ``n`` rows, by position, of the count report on ``column``."""
    return agg.count_by(loaded_incidents(spark, tables_dir), column).filter(F.col("position") <= n)


def firearm_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, loaded incidents whose description mentions FIREARM."""
    return agg.firearm_counts_by_year(loaded_incidents(spark, tables_dir))


def incidents_years_ago_report(spark: SparkSession, tables_dir: str, years_back: int = 5,
                               as_of: _dt.date | str | None = "2019-06-30") -> DataFrame:
    """Loaded incidents of the year ``years_back`` before ``as_of`` (``None`` means today)."""
    return flt.incidents_years_ago(loaded_incidents(spark, tables_dir), years_back, as_of)


def arrest_counts_for_year_report(spark: SparkSession, tables_dir: str, year: Any = 2018) -> DataFrame:
    """Arrest and non-arrest counts of one year (one row, zeros for an absent year)."""
    return agg.arrest_counts_for_year(loaded_incidents(spark, tables_dir), year)


def arrest_counts_all_years_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest and non-arrest counts for every year."""
    return agg.arrest_counts_by_year(loaded_incidents(spark, tables_dir))


def arrest_rate_by_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: arrests, non-arrests and the unrounded arrest percentage."""
    return agg.arrest_rate_by_year(loaded_incidents(spark, tables_dir))


def top_type_by_year_month(spark: SparkSession, tables_dir: str, count_order: str = "numeric") -> DataFrame:
    """The most frequent primary type of each year and month."""
    return agg.top_value_by(loaded_incidents(spark, tables_dir), ["year", "month"], count_order=count_order)


def top_type_by_year_location(spark: SparkSession, tables_dir: str, count_order: str = "numeric") -> DataFrame:
    """The most frequent primary type of each year and location description."""
    return agg.top_value_by(loaded_incidents(spark, tables_dir), ["year", "location_description"], count_order=count_order)


def distinct_values(spark: SparkSession, tables_dir: str, column: str = "location_description") -> DataFrame:
    """Distinct values of one incident column, null included."""
    return agg.distinct_values(raw_incidents(spark, tables_dir), column)


def distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years present in the loaded incidents."""
    return agg.distinct_values(loaded_incidents(spark, tables_dir), "year")


# ---------------------------------------------------------------- file jobs


def run_count_by_column_report(spark: SparkSession, input_path: str, column: str, preview_path: str,
                               export_dir: str | None = None, fmt: str | None = None,
                               ascending: bool = False) -> DataFrame:
    """Count incidents per value of ``column``; write a 20-row preview and an optional export.

    ``column`` may be a header name such as ``Primary Type``, or several names
    joined by commas.  Largest counts come first unless ``ascending``.
    The export is one pipe-delimited file without header, in position order.
    """
    return write_count_report(read_and_load_incidents(spark, input_path, fmt), column, preview_path, export_dir, ascending)


def write_count_report(loaded: DataFrame, column: str, preview_path: str, export_dir: str | None = None,
                       ascending: bool = False) -> DataFrame:
    """The counts of ``run_count_by_column_report`` for incidents that are already loaded."""
    names = [canonical_name(c) or c.strip() for c in column.split(",")]
    keys = ["occurred_at" if c == "date" else c for c in names]
    counts = materialize(agg.count_by(loaded, keys, ascending=ascending))
    shown = [*keys, "incident_count"]
    write_preview(counts, preview_path, order=["position"], n=20, columns=shown)
    if export_dir:
        write_delimited(counts, export_dir, sep="|", order=["position"], single_file=True, columns=shown)
    return counts


def run_firearm_counts_report(spark: SparkSession, input_path: str, text_path: str, csv_path: str,
                              fmt: str | None = None) -> DataFrame:
    """Per-year FIREARM counts as ``year,count`` lines and as a CSV with header ``Year,Count`` and an index."""
    counts = materialize(agg.firearm_counts_by_year(read_and_load_incidents(spark, input_path, fmt)))
    write_lines(agg.count_lines(counts).select("line", "year"), text_path, order=["year"], single_file=True)
    write_indexed_csv(counts, csv_path, [("year", "Year"), ("incident_count", "Count")], order=[F.col("year")])
    return counts


def run_incidents_years_ago_report(spark: SparkSession, input_path: str, preview_path: str,
                                   export_dir: str | None = None, years_back: int = 5,
                                   as_of: _dt.date | str | None = None, fmt: str | None = None) -> DataFrame:
    """Incidents of the year ``years_back`` before ``as_of`` (default today): a 20-row preview, optional export."""
    rows = materialize(flt.incidents_years_ago(read_and_load_incidents(spark, input_path, fmt), years_back, as_of))
    write_preview(rows, preview_path, order=["id", *[c for c in rows.columns if c != "id"]], n=20)
    if export_dir:
        write_delimited(rows, export_dir, sep="|")
    return rows


def run_arrest_report(spark: SparkSession, input_path: str, year: Any, text_path: str,
                      counts_csv: str | None = None, rate_csv: str | None = None,
                      fmt: str | None = None) -> DataFrame:
    """Arrest counts for one year, or for every year when ``year`` is ``"all"``.

    Writes three text lines per year (heading, arrest count, non-arrest
    count).  For all years it can also write the counts as a CSV with header
    ``year,YES,NO`` and the rates as a CSV with header ``year,percentage``,
    each with an unnamed 0-based index.
    """
    loaded = read_and_load_incidents(spark, input_path, fmt)
    if str(year).lower() == "all":
        counts = agg.arrest_counts_by_year(loaded)
    else:
        counts = agg.arrest_counts_for_year(loaded, year)
    counts = materialize(counts)
    write_lines(
        agg.arrest_report_lines(counts).select("line", "year", "line_no"),
        text_path,
        order=["year", "line_no"],
        single_file=True,
    )
    if str(year).lower() == "all":
        if counts_csv:
            write_indexed_csv(counts, counts_csv, [("year", "year"), ("arrests", "YES"), ("non_arrests", "NO")],
                              order=[F.col("year")])
        if rate_csv:
            write_indexed_csv(agg.with_arrest_pct(counts), rate_csv, [("year", "year"), ("arrest_pct", "percentage")],
                              order=[F.col("year")])
    return counts
