"""Recurring incidents against plain versions.  The incidents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators import recurrence

START = dt.datetime(2020, 1, 1)


def _placed(spark, rows):
    """Incidents: id, type, x, y, hours after the start."""
    rows = [(i, kind, x, y, None if hours is None else START + dt.timedelta(hours=hours)) for i, kind, x, y, hours in rows]
    return spark.createDataFrame(rows, "id long, primary_type string, x_coordinate double, y_coordinate double, occurred_at timestamp_ntz")


def test_near_repeats_equal_comparing_all(spark):
    rng = random.Random(5)
    places = [-2002.0, -1001.0, -1000.0, -0.0, 0.0, 1000.0, 1001.0, 2000.0, 2002.0, 3003.0]
    spot = lambda: rng.choice(places) if rng.random() < 0.5 else rng.uniform(-5000, 5000)
    rows = [(i, rng.choice("ab"), spot(), spot(), rng.choice([0, 335, 336, 337, 672, rng.randrange(2000)])) for i in range(500)]
    rows += [(500 + i, "a", 0.0, 0.0, 336) for i in range(20)]  # many reports of one moment
    want = {}
    for i, kind, x, y, hours in rows:
        feet = [math.hypot(x - r[2], y - r[3]) for r in rows if r[1] == kind and 0 < hours - r[4] <= 336]
        if near := [f for f in feet if f <= 1000]:
            want[i] = (kind, len(near), pytest.approx(min(near)))
    odd = [(900, None, 0.0, 0.0, 1), (901, "a", None, 0.0, 1), (902, "a", 0.0, math.nan, 1), (903, "a", math.inf, 0.0, 1), (904, "a", 0.0, 0.0, None)]
    found = recurrence.near_repeats(_placed(spark, rows + odd)).collect()
    assert len(found) == len(want) and {r.id: (r.primary_type, r.precursors, r.nearest_feet) for r in found} == want


def test_few_copies_of_a_moment_are_joined(spark):
    moments = _placed(spark, [(i, "a", 700.0 * i, -300.0 * i, 50 * i) for i in range(100)]).select(
        "primary_type", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"), (F.col("id") * 180_000).alias("t"), F.lit(1).alias("n"))
    later, earlier = recurrence._meeting_cells(moments, 14, 1000.0)
    assert (later.count(), earlier.count()) == (200, 400)


def test_near_repeats_compute_their_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = _placed(spark, [(i, "a", 10.0 * i, 0.0, i) for i in range(50)])
    assert recurrence.near_repeats(rows.mapInArrow(count, rows.schema)).count() == 49
    assert computed.value == 50


def test_repeat_addresses_equal_comparing_all(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["1 A ST", " 1  a st", "2 B\u00a0ST"]) if i % 3 else f"{i % 40} C ST", rng.choice(["HOME", "home "]), rng.choice([0, 720, 1440, rng.randrange(20_000)])) for i in range(200)]
    found, groups = {}, {}
    for block, place, hours in rows:
        groups.setdefault((" ".join(block.split()).upper(), place.strip().upper()), []).append(hours)
    for address, times in groups.items():
        gaps = [(t, t - max(e for e in times if e < t)) for t in times if t > min(times)]
        if repeats := [t for t, gap in gaps if gap <= 720]:
            found[address] = (len(times), len(repeats), min(gap for _, gap in gaps) / 24, START + dt.timedelta(hours=max(repeats)))
    timed = [(b, p, START + dt.timedelta(hours=h)) for b, p, h in rows] + [(None, "HOME", START), ("1 A ST", None, START), ("1 A ST", "HOME", None)]
    current = spark.createDataFrame(timed, "block string, location_description string, occurred_at timestamp_ntz")
    got = recurrence.repeat_addresses(current).collect()
    assert len(got) == len(found) and {(r[0], r[1]): (r[2], r[3], pytest.approx(r[4]), r[5]) for r in got} == found


def test_repeat_addresses_shuffle_incidents_once(spark, capsys):
    recurrence.repeat_addresses(spark.createDataFrame([("1 A ST", "HOME", START)], "block string, location_description string, occurred_at timestamp_ntz")).explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
