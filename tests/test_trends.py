"""Level shifts, arrest odds and the change log against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from blotter.models.odds import odds_factors
from blotter.operators.history import change_log
from blotter.operators.trends import level_cuts, level_shifts
from blotter.plans import versions
from blotter.schema import TYPED_COLUMNS
from blotter.sources.feed import feed_records, normalize_feed


def test_cuts_equal_trying_all():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 7, 12):
        counts = rng.integers(0, 9, n).astype(float)
        for penalty in (0.5, 6.0, 40.0):
            tried = {}
            for k in range(n):
                for cuts in itertools.combinations(range(1, n), k):
                    parts = np.split(counts, cuts)
                    if min(map(len, parts)) >= 2:
                        tried[cuts] = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k
            found = tuple(level_cuts(counts, 2, penalty))
            assert not tried and not found or tried[found] == pytest.approx(min(tried.values()))


def test_planted_shifts_are_found(spark):
    start, rng = dt.datetime(2018, 1, 1), random.Random(3)
    rows = []
    for week in range(100):
        for district, usual in ((1, 12), (2, 4 if week < 40 else 20), (3, 9 if not 50 <= week < 70 else 0)):
            rows += [(district, start + dt.timedelta(days=7 * week + rng.random() * 7)) for _ in range(usual and usual + rng.choice([-1, 0, 1]))]
    rows += [(None, start), (1, None)]
    current = spark.createDataFrame(rows, "district int, occurred_at timestamp_ntz")
    found = {(r.district, (r.week_start - start.date()).days // 7): (round(r.level_before), round(r.level_after)) for r in level_shifts(current).collect()}
    assert found == {(2, 40): (4, 20), (3, 50): (9, 0), (3, 70): (0, 9)}
    assert level_shifts(current.limit(0)).count() == 0


def test_odds_maximise_the_penalised_likelihood(spark):
    rng = random.Random(4)
    rows = [(rng.random() < 0.3 + 0.3 * (a == "x"), a, b, "same") for a, b in ((rng.choice("xxyz"), rng.choice([1, 1, 2])) for _ in range(400))]
    df = spark.createDataFrame([*rows, (None, "x", 1, "same"), (True, None, 1, "same")], "arrest boolean, a string, b int, c string")
    got = {(r.factor, r.level): r for r in odds_factors(df, "arrest", ["a", "b", "c"]).collect()}
    features = np.array([[1, a == "y", a == "z", b == 2] for _, a, b, _ in rows], float)
    label, effects, cost = np.array([r[0] for r in rows], float), np.zeros(4), np.diag([0.0, 1, 1, 1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-features @ effects))
        effects += np.linalg.solve(features.T * (p * (1 - p)) @ features + cost, features.T @ (label - p) - cost @ effects)
    want = dict(zip([("a", "y"), ("a", "z"), ("b", "2")], np.exp(effects[1:]), strict=True)) | {("a", "x"): 1.0, ("b", "1"): 1.0, ("c", "same"): 1.0}
    assert {k: r.odds_ratio for k, r in got.items()} == pytest.approx(want, rel=1e-5)
    assert got["a", "y"].incident_count == sum(r[1] == "y" for r in rows)
    assert odds_factors(df.where("arrest"), "arrest", ["a"]).count() == 0


def test_change_log_follows_each_record(spark, sf0001):
    changes, _ = normalize_feed(feed_records(spark, sf0001))
    table = versions.current_incidents(spark, sf0001)
    held = {r.id: (r.asDict(), "table") for r in table.collect()}
    start = {i: dict(v) for i, (v, _) in held.items()}
    arrived = sorted((r.asDict() for r in changes.collect()), key=lambda r: (r["received_at"], r["id"]))
    moments = {}
    for r in arrived:
        moments.setdefault((r["id"], r["received_at"]), set()).add(str(r))
    unclear = {i for (i, _), found in moments.items() if len(found) > 1}
    age = lambda r: (r["updated_at"] is not None, r["updated_at"] or dt.datetime.min)
    fields, want = sorted(c for c in TYPED_COLUMNS if c != "id"), {}
    for r in arrived:
        before, source = held.get(r["id"], (None, None))
        if before is None or age(r) > age(before) or (age(r) == age(before) and source == "feed"):
            changed = [c for c in fields if r[c] != (before or {}).get(c)]
            held[r["id"]] = (r, "feed")
            if changed or before is None:
                want[r["id"], r["received_at"]] = ("update" if before else "insert", changed, before and before["updated_at"])
    log = change_log(table, changes).collect()
    got = {(r.id, r.received_at): (r.change, r.changed_fields, r.previous_updated_at) for r in log}
    clear = lambda found: {k: v for k, v in found.items() if k[0] not in unclear}
    assert len(got) == len(log) and clear(got) == clear(want) and {v[0] for v in want.values()} == {"insert", "update"}

    for r in sorted(log, key=lambda r: r.received_at):  # a copy of the table can follow
        start[r.id] = {"id": r.id, **{c: r[c] for c in fields}}
    merged = {r.id: r.asDict() for r in versions.upsert_feed_into_incidents(spark, sf0001).drop("source").collect()}
    assert {i: v for i, v in merged.items() if i not in unclear} == {i: v for i, v in start.items() if i not in unclear}
