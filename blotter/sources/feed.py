"""Incident change records from the JSON interface.

Records carry snake case keys, ``unique_key`` for the id, every value as
text except the two flags, and times like ``2019-03-14 21:05:00 UTC``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import parse_feed_time, to_double, to_int
from blotter.schema import FEED_FIELDS, FEED_RECORD_SCHEMA, TYPED_COLUMNS
from blotter.storage import read_table

_INT_FIELDS = ("beat", "district", "ward", "community_area", "year")
_DOUBLE_FIELDS = ("x_coordinate", "y_coordinate", "latitude", "longitude")


def read_feed_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read JSON incident records with the declared record schema, no inference.

    ``multi_line=True`` reads files that each hold one JSON array of records
    (each such file is parsed by one task); ``False`` reads JSON Lines, which
    splits large files across tasks.  A key missing from a record is null.
    """
    return spark.read.schema(FEED_RECORD_SCHEMA).json(
        path, multiLine=multi_line, mode="PERMISSIVE", recursiveFileLookup=True
    )


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered feed records as stored in a folder of tables (with ``received_at``)."""
    return read_table(spark, tables_dir, "incident_feed")


def normalize_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert feed records to typed incident columns.

    Returns ``(typed, quarantine)``.  ``id`` is ``unique_key`` as a 64-bit
    integer; records whose key is not an integer go to quarantine.  ``date``
    and ``updated_on`` become the wall-clock times ``occurred_at`` and
    ``updated_at``; integer and decimal fields that do not convert become
    null; text fields keep their exact text.  ``received_at`` is kept when
    present.
    """
    key = F.col("unique_key").try_cast(T.LongType())
    exprs = []
    for c in TYPED_COLUMNS:
        if c == "id":
            exprs.append(key.alias("id"))
        elif c == "occurred_at":
            exprs.append(parse_feed_time("date").alias(c))
        elif c == "updated_at":
            exprs.append(parse_feed_time("updated_on").alias(c))
        elif c in _INT_FIELDS:
            exprs.append(to_int(c).alias(c))
        elif c in _DOUBLE_FIELDS:
            exprs.append(to_double(c).alias(c))
        else:
            exprs.append(F.col(c))
    if "received_at" in feed.columns:
        exprs.append(F.col("received_at"))
    typed = feed.filter(key.isNotNull()).select(*exprs)
    quarantine = feed.filter(key.isNull()).select(*[c for c in feed.columns if c in FEED_FIELDS or c == "received_at"])
    return typed, quarantine
