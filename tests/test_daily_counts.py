"""Daily counts by district from the feed stream.  The records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from blotter.schema import FEED_SCHEMA
from blotter.streaming.feed import read_daily_counts, start_daily_counts

DAY = dt.date(2020, 1, 1)


def _write(spark, records, path):
    """Each record has a district, a key and the days from its occurrence to its arrival."""
    rows = spark.createDataFrame(
        [(district, f"{DAY} 12:00:00 UTC", key, dt.datetime.combine(DAY, dt.time(12)) + dt.timedelta(days=late)) for district, key, late in records],
        "district string, date string, unique_key string, received_at timestamp_ntz")
    rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA)).coalesce(1).write.mode("append").parquet(path)


def test_daily_counts_read_each_record_once(spark, scratch):
    feed, out, progress = (os.path.join(scratch, name) for name in ("feed", "out", "progress"))
    read = 0
    # Key 2 comes late first, then on time; key 1 comes again in a later run.
    for records in ([("1", "1", 0), ("1", "1", 1), ("1", "2", 9), ("2", "3", 9)], [("1", "2", 2), ("1", "1", 9), ("2", "4", 3), ("1", "5", 1)]):
        _write(spark, records, feed)
        query = start_daily_counts(spark, feed, out, progress)
        query.awaitTermination()
        read += sum(p["numInputRows"] for p in query.recentProgress)
    counts = {(r.district, r.day): (r.incidents, r.on_time_incidents) for r in read_daily_counts(spark, out).collect()}
    assert counts == {(1, DAY): (3, 3), (2, DAY): (2, 0)}
    assert read == 8
