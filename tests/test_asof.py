"""As-of joins against a plain search, with ties, missing values and keys that span many periods."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from blotter.operators.asof import as_of_join

START = dt.datetime(1969, 12, 1)


@pytest.mark.parametrize("period_days", [1, 30, 10_000])
def test_each_row_gets_the_version_in_force(spark, period_days):
    rng = random.Random(period_days)
    moment = lambda: rng.choice([None, *(START + dt.timedelta(hours=rng.randint(0, 2000)) for _ in range(30))])
    key = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])
    versions = [(key(), moment(), rng.choice(["a", "b", None])) for _ in range(150)]
    rows = [(key(), moment(), n) for n in range(400)] + [(4, START, 400), (1, START, 401), (1, START, 401)]
    made = as_of_join(spark.createDataFrame(rows, "k int, at timestamp_ntz, n int"), spark.createDataFrame(versions, "k int, since timestamp_ntz, v string"),
                      ["k"], "at", "since", "state", period_days)
    want = []
    for k, at, n in rows:
        known = [(since, v or "", v) for own, since, v in versions if None not in (k, at, since) and own == k and since <= at]
        want.append((k, at, n, (max(known)[0], max(known)[2]) if known else None))
    got = [(r.k, r.at, r.n, r.state and tuple(r.state)) for r in made.collect()]
    assert sum(w[3] is not None for w in want) > 200
    assert sorted(got, key=repr) == sorted(want, key=repr)
