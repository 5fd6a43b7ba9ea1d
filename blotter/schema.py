"""Column names and types of incident records, and header name mapping.

Incident extracts arrive with three naming styles for the same 22 fields:
spaced (``Location Description``), compact (``LocationDescription``) and
snake case (``location_description``).  Every loader maps them to the snake
case names below, so operators can rely on one set of names.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The 22 fields of an incident record, in extract order, with the types a
# CSV reader infers from the published extract.
INCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("case_number", T.StringType()),
    ("date", T.StringType()),
    ("block", T.StringType()),
    ("iucr", T.StringType()),
    ("primary_type", T.StringType()),
    ("description", T.StringType()),
    ("location_description", T.StringType()),
    ("arrest", T.BooleanType()),
    ("domestic", T.BooleanType()),
    ("beat", T.IntegerType()),
    ("district", T.IntegerType()),
    ("ward", T.IntegerType()),
    ("community_area", T.IntegerType()),
    ("fbi_code", T.StringType()),
    ("x_coordinate", T.DoubleType()),
    ("y_coordinate", T.DoubleType()),
    ("year", T.IntegerType()),
    ("updated_on", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("location", T.StringType()),
]

INCIDENT_COLUMNS: list[str] = [name for name, _ in INCIDENT_FIELDS]
INCIDENT_TYPES: dict[str, T.DataType] = dict(INCIDENT_FIELDS)

INCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INCIDENT_FIELDS])

# Columns of a loaded incident table: ``date`` becomes ``occurred_at`` in
# place, and month and hour are appended.
LOADED_COLUMNS: list[str] = [
    "occurred_at" if c == "date" else c for c in INCIDENT_COLUMNS
] + ["month", "hour"]

# Columns of a typed change record and of a merged incident table: both
# times are parsed, and ``updated_on`` becomes ``updated_at`` in place.
TYPED_COLUMNS: list[str] = [
    {"date": "occurred_at", "updated_on": "updated_at"}.get(c, c) for c in INCIDENT_COLUMNS
]

# Record fields of the JSON interface: snake case, every value text except
# the two flags.
FEED_FIELDS: list[str] = ["unique_key"] + INCIDENT_COLUMNS[1:]
FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(n, T.BooleanType() if n in ("arrest", "domestic") else T.StringType(), True)
        for n in FEED_FIELDS
    ]
)
FEED_SCHEMA = T.StructType(FEED_RECORD_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType(), True)])

# Names that differ between the JSON interface and the extract.
_ALIASES = {"uniquekey": "id", "id": "id", "date": "date"}

_KEYS = {re.sub(r"[\s_]+", "", n).lower(): n for n in INCIDENT_COLUMNS}


def canonical_name(header: str) -> str | None:
    """Map a header in any naming style to its snake case field name.

    Matching ignores case, spaces and underscores, so ``Case Number``,
    ``CaseNumber`` and ``case_number`` are the same column.  ``unique_key``
    is the JSON name of ``id``.  Unknown headers give ``None``.
    """
    key = re.sub(r"[\s_]+", "", header.strip().lstrip("﻿")).lower()
    return _ALIASES.get(key) or _KEYS.get(key)


def header_mapping(headers: list[str]) -> dict[str, str]:
    """Map each known header to its field name, refusing two headers for one field."""
    mapping: dict[str, str] = {}
    seen: dict[str, str] = {}
    for h in headers:
        name = canonical_name(h)
        if name is None:
            continue
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {h!r} both name column {name!r}")
        seen[name] = h
        mapping[h] = name
    return mapping
