"""Surge alerts against a plain version, over records read in any order.  The records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

from pyspark.sql import functions as F

from blotter.schema import FEED_SCHEMA
from blotter.streaming import surges

START = dt.datetime(2020, 1, 1)


def _records():
    """District, occurrence, id and arrival; one busy day in each district, some late and repeated records."""
    made, rng = [], random.Random(4)
    for district in (1, 2):
        for day in range(70):
            for _ in range(30 if day == 40 + district else rng.randint(0, 4)):
                at = START + dt.timedelta(days=day, seconds=rng.randrange(86400))
                key = len(made)
                made.append((district, at, key, at + dt.timedelta(hours=rng.choice([0, 1, 20, 90]))))
                if rng.random() < 0.2:
                    made.append((district, at, key, at + dt.timedelta(hours=rng.randint(0, 99))))
    return made


def _plain(records):
    firsts = {}
    for district, at, key, received in records:
        spot = district, at.date(), key
        firsts[spot] = min(received, firsts.get(spot, received))
    days = {}
    for (district, day, _), received in firsts.items():
        if received <= dt.datetime.combine(day, dt.time()) + dt.timedelta(days=3):
            days.setdefault((district, day), []).append(received)
    found = {}
    for (district, day), arrivals in days.items():
        past = [len(days.get((district, day - dt.timedelta(days=k)), [])) for k in range(3, 31)]
        least = statistics.mean(past) + 3 * statistics.stdev(past)
        reached = [at for n, at in enumerate(sorted(arrivals), 1) if n >= 3 and n > least]
        if reached:
            found[district, day] = (len(arrivals), round(statistics.mean(past), 9), reached[0])
    return found


def _write(spark, records, path):
    text = lambda at: at.strftime("%Y-%m-%d %H:%M:%S UTC")
    rows = spark.createDataFrame([(str(d), text(at), str(k), received) for d, at, k, received in records],
                                 "district string, date string, unique_key string, received_at timestamp_ntz")
    rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA)).coalesce(1).write.mode("append").parquet(path)


def _run(spark, scratch, batches):
    feed, out, progress = (os.path.join(scratch, name) for name in ("feed", "out", "progress"))
    for batch in batches:
        _write(spark, batch, feed)
        surges.start_surge_alerts(spark, feed, out, progress).awaitTermination()
    standing = {(r.district, r.day): (r.incident_count, round(r.usual_count, 9), r.raised_at) for r in surges.read_surge_alerts(spark, out).collect()}
    return standing, spark.read.parquet(f"{out}/alerts").collect()


def test_alerts_are_raised_once_while_records_arrive(spark, scratch):
    records = sorted(_records(), key=lambda r: r[3])
    cut = next(i for i, r in enumerate(records) if r[3] > START + dt.timedelta(days=41, hours=20))
    standing, changes = _run(spark, scratch, [records[:cut], records[cut:], []])
    assert standing == _plain(records) and {(1, dt.date(2020, 2, 11)), (2, dt.date(2020, 2, 12))} <= standing.keys()
    raised = [(r.district, r.day) for r in changes if r.change == "raised"]
    assert sorted(raised) == sorted(standing) and all(r.change != "withdrawn" for r in changes)
    # The busy day was reported before it was over, and its count brought up to date later.
    assert [r.change for r in sorted(changes, key=lambda r: r.batch_id) if (r.district, r.day) == (1, dt.date(2020, 2, 11))] == ["raised", "updated"]


def test_reading_order_does_not_matter(spark, scratch):
    records = _records()
    random.Random(1).shuffle(records)
    late = [r for r in records if r[3] > dt.datetime.combine(r[1].date(), dt.time()) + dt.timedelta(days=3)]
    standing, _ = _run(spark, scratch, [late, records[::3], records[1::3], records[2::3] + records[:50]])
    assert standing == _plain(records)
