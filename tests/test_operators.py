"""Operators without reference SQL, checked against brute-force versions on small rows.

Incident rows and extract lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from blotter.operators import places, quality, timeseries
from blotter.operators.approx import stratified_sample
from blotter.operators.versions import current_versions, merge_versions
from blotter.schema import INCIDENT_COLUMNS, TYPED_COLUMNS
from blotter.sources.extracts import parse_extract_lines
from blotter.storage import read_table

HEADER = "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location"
GOOD = '7,ZZ000007,01/02/2015 03:04:05 PM,001XX N FAKE ST,0110,THEFT,"A ""Q"", B","PARK, PUBLIC",true,FALSE,0412,004,,46,08B,1170000,1880000,2015,01/03/2015 03:04:05 PM,41.8,-87.6,"(41.8, -87.6)"'


def test_extract_lines_good_and_bad(spark):
    compact = HEADER.replace(" ", "")
    lines = [("a.csv", 1, HEADER), ("a.csv", 2, GOOD), ("a.csv", 3, GOOD[:40]), ("a.csv", 4, ""),
             ("a.csv", 5, GOOD + ",extra"), ("a.csv", 6, GOOD.replace("0412", "04x2")), ("a.csv", 7, GOOD.replace('"PARK', 'PARK')),
             ("b.csv", 1, compact), ("b.csv", 2, GOOD)]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    good, bad = parse_extract_lines(df)
    g = {(r.file_name, r.line_no): r for r in good.collect()}
    assert sorted(g) == [("a.csv", 2), ("b.csv", 2)]
    r = g[("a.csv", 2)]
    assert r.description == 'A "Q", B' and r.location_description == "PARK, PUBLIC"
    assert r.arrest is True and r.domestic is False and r.beat == 412 and r.ward is None
    assert sorted(b.line_no for b in bad.collect()) == [3, 4, 5, 6, 7]


def _incident(i, updated, **kw):
    base = {c: None for c in INCIDENT_COLUMNS}
    base.update(id=i, updated_on=updated, primary_type="THEFT")
    base.update(kw)
    return tuple(base[c] for c in INCIDENT_COLUMNS)


def test_current_versions_picks_latest_and_counts(spark):
    from blotter.schema import INCIDENT_SCHEMA

    rows = [
        _incident(1, "01/02/2015 03:04:05 PM", arrest=False),
        _incident(1, "1/3/2015 3:04:05 PM", arrest=True),
        _incident(1, "1/3/2015 3:04:05 PM", arrest=True),
        _incident(2, None, arrest=True),
        _incident(2, "02/30/2015 01:00:00 AM", arrest=True),
        _incident(2, "01/01/2010 01:00:00 AM", arrest=False),
    ]
    df = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    cur = {r.id: r for r in current_versions(df).collect()}
    assert cur[1].arrest is True and cur[1].version_count == 3
    assert cur[2].updated_on == "01/01/2010 01:00:00 AM" and cur[2].version_count == 3


def _typed(spark, rows):
    cols = TYPED_COLUMNS + ["received_at"]
    full = []
    for r in rows:
        d = {c: None for c in cols}
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    from blotter.schema import INCIDENT_TYPES
    from pyspark.sql import types as T

    fields = []
    for c in cols:
        t = {"occurred_at": T.TimestampNTZType(), "updated_at": T.TimestampNTZType(), "received_at": T.TimestampNTZType()}.get(c)
        fields.append(T.StructField(c, t or INCIDENT_TYPES[c], True))
    return spark.createDataFrame(full, T.StructType(fields))


def test_merge_versions_tie_rules_and_idempotence(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    target = _typed(spark, [{"id": 1, "updated_at": t0, "block": "T1"}, {"id": 2, "updated_at": t1, "block": "T2"},
                            {"id": 3, "updated_at": None, "block": "T3"}]).drop("received_at")
    feed = _typed(spark, [
        {"id": 1, "updated_at": t1, "block": "F1", "received_at": t1},
        {"id": 2, "updated_at": t1, "block": "F2", "received_at": t1},
        {"id": 3, "updated_at": t0, "block": "F3a", "received_at": t0},
        {"id": 3, "updated_at": t0, "block": "F3b", "received_at": t1},
        {"id": 4, "updated_at": None, "block": "F4", "received_at": t0},
    ])
    once = merge_versions(target, feed)
    got = {r.id: (r.block, r.source) for r in once.collect()}
    assert got == {1: ("F1", "feed"), 2: ("T2", "table"), 3: ("F3b", "feed"), 4: ("F4", "feed")}
    twice = {r.id: (r.block, r.source) for r in merge_versions(once, feed).collect()}
    assert twice == got


def test_nearest_beat_matches_brute_force(spark, sf001):
    beats = read_table(spark, sf001, "beats")
    pts = spark.createDataFrame([(1, 111, 44.30, -93.14), (2, None, 44.20, -93.0), (3, 5, None, -93.0)],
                                "id long, beat int, latitude double, longitude double")
    got = {r.id: (r.nearest_beat, r.distance_deg) for r in places.nearest_beat(pts, beats).collect()}
    centres = [(b.beat, b.center_latitude, b.center_longitude) for b in beats.collect()]
    for i, lat, lon in [(1, 44.30, -93.14), (2, 44.20, -93.0)]:
        best = min((math.sqrt((lat - a) ** 2 + (lon - o) ** 2), b) for b, a, o in centres)
        assert got[i][0] == best[1] and got[i][1] == pytest.approx(best[0])
    assert 3 not in got


def test_rolling_counts_match_brute_force(spark):
    days = [dt.datetime(2020, 1, 1) + dt.timedelta(days=d) for d in (0, 0, 5, 27, 28, 60)]
    df = spark.createDataFrame([(1, d) for d in days] + [(2, days[0])], "district int, occurred_at timestamp_ntz")
    got = {(r.district, r.day): (r.day_count, r.rolling_28) for r in timeseries.rolling_counts(df).collect()}
    for (district, day), (_, rolling) in got.items():
        expect = sum(1 for dd, t in [(1, d) for d in days] + [(2, days[0])]
                     if dd == district and 0 <= (day - t.date()).days <= 27)
        assert rolling == expect


def test_stratified_sample_is_repeatable_and_within_bounds(spark):
    df = spark.range(0, 200_000).select("id", (F.col("id") % 3).cast("string").alias("primary_type"))
    a = stratified_sample(df, 0.01, 7)
    b = stratified_sample(df.repartition(13), 0.01, 7)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    n = 200_000 / 3
    for r in a.groupBy("primary_type").count().collect():
        assert abs(r["count"] - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_spelling_variants_and_null_profile(spark):
    df = spark.createDataFrame([("THEFT",), (" theft",), ("THEFT",), ("ARSON",), (None,), ("THEFT  ",)], "primary_type string")
    got = {r.variant: (r.canonical, r.rows) for r in quality.spelling_variants(df).collect()}
    assert got == {"THEFT": ("THEFT", 2), " theft": ("THEFT", 1), "THEFT  ": ("THEFT", 1)}
    prof = quality.column_null_profile(df).collect()[0]
    assert (prof.row_count, prof.null_count, prof.distinct_count) == (6, 1, 4)


def test_export_by_year_rewrites_only_written_years(spark, sf001, scratch):
    from blotter.plans.common import current_raw_incidents
    from blotter.plans.versions import read_by_year, write_by_year

    def snapshot():
        return sorted((tuple(r) for r in read_by_year(spark, path).collect()), key=repr)

    path = f"{scratch}/by-year"
    cur = current_raw_incidents(spark, sf001)
    write_by_year(cur, path)
    first = snapshot()
    assert len(first) == cur.count()
    year = cur.columns.index("year")
    block = cur.columns.index("block")
    write_by_year(cur.filter(F.col("year") == 2015).withColumn("block", F.lit("REWRITTEN")), path)
    after = snapshot()
    assert [r for r in after if r[year] != 2015] == [r for r in first if r[year] != 2015]
    assert all(r[block] == "REWRITTEN" for r in after if r[year] == 2015)
    assert len(after) == len(first)
    write_by_year(cur, path)
    assert snapshot() == first


def test_feed_json_lines_round_trip(spark, sf001, scratch):
    from blotter.schema import FEED_FIELDS
    from blotter.sources.feed import read_feed_json

    feed = read_table(spark, sf001, "incident_feed").select(*FEED_FIELDS)
    feed.write.json(f"{scratch}/lines")
    back = read_feed_json(spark, f"{scratch}/lines", multi_line=False)

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, feed.collect()), key=key)


def test_later_received_change_wins_across_batches(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 3, 1)
    target = _typed(spark, [{"id": 1, "updated_at": t0, "block": "T"}]).drop("received_at")
    first = _typed(spark, [{"id": 1, "updated_at": t1, "block": "X", "received_at": t0}])
    second = _typed(spark, [{"id": 1, "updated_at": t1, "block": "Y", "received_at": t1}])
    stepwise = merge_versions(merge_versions(target, first), second).collect()
    assert [(r.block, r.source) for r in stepwise] == [("Y", "feed")]
