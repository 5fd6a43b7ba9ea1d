"""Readers: incident extracts (Parquet or CSV), raw CSV extract files, JSON records, reference tables."""

from blotter.sources.incidents import (
    standardize_columns,
    cast_incident_columns,
    read_incidents,
    drop_incomplete,
    load_incidents,
    read_and_load_incidents,
)
from blotter.sources.extracts import (
    classify_extract_lines,
    good_lines,
    ingest_extracts,
    parse_extract_lines,
    quarantined_lines,
    read_extract_lines,
)
from blotter.sources.feed import read_feed_json, normalize_feed, feed_records
from blotter.sources.reference import read_beats, read_community_areas, read_offense_codes

__all__ = [
    "standardize_columns",
    "cast_incident_columns",
    "read_incidents",
    "drop_incomplete",
    "load_incidents",
    "read_and_load_incidents",
    "read_extract_lines",
    "parse_extract_lines",
    "classify_extract_lines",
    "good_lines",
    "quarantined_lines",
    "ingest_extracts",
    "read_feed_json",
    "normalize_feed",
    "feed_records",
    "read_beats",
    "read_community_areas",
    "read_offense_codes",
]
