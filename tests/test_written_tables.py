"""Tables that grow by batches: version tables, stream changelogs, and quarantined feed records.

The rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from blotter.operators import places
from blotter.operators.versions import compact_version_table, create_version_table, merge_into_table, read_version_table
from blotter.schema import FEED_SCHEMA, INCIDENT_TYPES, TYPED_COLUMNS
from blotter.streaming.changelog import batch_writer, read_latest
from blotter.streaming.feed import start_feed_quarantine


def _versions(spark, rows):
    known = spark.createDataFrame([(i, dt.datetime(2020, 1, day), block, dt.datetime(2021, 1, day)) for i, day, block in rows], "id long, updated_at timestamp_ntz, block string, received_at timestamp_ntz")
    types = {**INCIDENT_TYPES, "occurred_at": "timestamp_ntz"}
    return known.select(*(F.col(c) if c in known.columns else F.lit(None).cast(types[c]).alias(c) for c in TYPED_COLUMNS), "received_at")


def _found(spark, path):
    return sorted((r.id, r.block, r.source) for r in read_version_table(spark, path).collect())


def test_merges_add_files_and_keep_one_version_per_id(spark, scratch):
    path = os.path.join(scratch, "t")
    create_version_table(_versions(spark, [(i, 5, "old") for i in range(1, 200)]).drop("received_at"), path)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*.parquet")}
    changes = _versions(spark, [(1, 6, "new"), (2, 5, "tied"), (3, 4, "stale"), (500, 1, "first")])
    want = sorted([(1, "new", "feed"), (500, "first", "feed"), *((i, "old", "table") for i in range(2, 200))])
    for _ in range(2):  # the second time stands for a replay after a stop
        merge_into_table(path, changes)
        assert _found(spark, path) == want
    assert all(os.path.getmtime(f) == t for f, t in before.items())
    compact_version_table(spark, path, f"{path}-compact")
    assert _found(spark, f"{path}-compact") == want and spark.read.parquet(f"{path}-compact").count() == 200


def test_changelog_snapshots(spark, scratch):
    path = os.path.join(scratch, "log")
    write = batch_writer(path, keys=["k"], snapshot_batches=2)
    for batch in (0, 1, 2, 3, 3, 4):  # one batch comes again
        write(spark.createDataFrame([(batch, batch), (100, batch)], "k int, v int"), batch)
        got = {r.k: r.v for r in read_latest(spark, path, ["k"]).collect()}
        assert got == {**{k: k for k in range(batch + 1)}, 100: batch}
    assert len(glob.glob(f"{path}/_snapshots/through=*/_SUCCESS")) == 2


def test_feed_records_without_a_usable_key_are_kept_apart(spark, scratch):
    keys = ["12", "x7", None]
    rows = spark.createDataFrame([(k,) for k in keys], "unique_key string")
    feed = rows.select(*(F.col(f.name) if f.name == "unique_key" else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA))
    feed.write.parquet(os.path.join(scratch, "feed"))
    for _ in range(2):
        start_feed_quarantine(spark, os.path.join(scratch, "feed"), os.path.join(scratch, "bad"), os.path.join(scratch, "ck")).awaitTermination()
    assert {r.unique_key for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()} == {"x7", None}


def test_nearest_beat_of_far_positions(spark):
    beats = spark.createDataFrame([(1, 41.80, -87.60), (2, 41.81, -87.60), (3, 41.99, -87.90)], "beat int, center_latitude double, center_longitude double")
    points = [(1, 41.805, -87.60), (2, 10.0, 20.0), (3, 60.0, -87.9), (4, 41.985, -87.89), (5, None, 1.0)]
    rows = spark.createDataFrame([(i, 9, a, b) for i, a, b in points], "id long, beat int, latitude double, longitude double")
    got = {r.id: r.nearest_beat for r in places.nearest_beat(rows, beats).collect()}
    centres = [tuple(b) for b in beats.collect()]
    assert got == {i: min(((a - x) ** 2 + (b - y) ** 2, k) for k, x, y in centres)[1] for i, a, b in points if a is not None}
