"""Property tests on generated rows: merge batching, numbering under repartitioning, filter partitions.

The incident versions generated here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import filters as flt
from blotter.operators.ranking import number_rows
from blotter.operators.versions import merge_versions
from blotter.schema import INCIDENT_TYPES, TYPED_COLUMNS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

_FIELDS = [
    T.StructField(c, T.TimestampNTZType() if c in ("occurred_at", "updated_at") else INCIDENT_TYPES[c], True)
    for c in TYPED_COLUMNS
] + [T.StructField("received_at", T.TimestampNTZType(), True)]
_SCHEMA = T.StructType(_FIELDS)

_version = st.tuples(
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(0, 4)),
    st.sampled_from(["A", "B", "C"]),
    st.integers(0, 3),
)


def _frame(spark, versions):
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i, upd, block, rec in versions:
        d = {c: None for c in _SCHEMA.names}
        d.update(id=i, block=block, updated_at=None if upd is None else base + dt.timedelta(days=upd),
                 received_at=base + dt.timedelta(hours=rec))
        rows.append(tuple(d[c] for c in _SCHEMA.names))
    return spark.createDataFrame(rows, _SCHEMA)


def _table(df):
    return sorted((r.id, r.block, r.updated_at, r.source) for r in df.collect())


@SETTINGS
@given(target=st.lists(_version, max_size=6), changes=st.lists(_version, max_size=12), cut=st.integers(0, 12))
def test_merging_in_batches_equals_merging_at_once(spark, target, changes, cut):
    # One current row per id from the generated table versions, marked as table rows.
    empty = _frame(spark, target).drop("received_at").limit(0)
    tgt = merge_versions(empty, _frame(spark, target)).withColumns(
        {"source": F.lit("table"), "received_at": F.lit(None).cast("timestamp_ntz")}
    )
    first, second = changes[:cut], changes[cut:]
    stepwise = merge_versions(merge_versions(tgt, _frame(spark, first)), _frame(spark, second))
    at_once = merge_versions(tgt, _frame(spark, changes))
    assert _table(stepwise) == _table(at_once)
    assert _table(merge_versions(at_once, _frame(spark, changes))) == _table(at_once)


@SETTINGS
@given(values=st.lists(st.integers(-50, 50), min_size=1, max_size=60), parts=st.integers(1, 7))
def test_numbering_follows_the_sort_whatever_the_partitioning(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v int").repartition(parts)
    got = sorted((r.position, r.v, r.k) for r in number_rows(df, [F.col("v").desc(), F.col("k")]).collect())
    expect = sorted(enumerate(values), key=lambda kv: (-kv[1], kv[0]))
    assert [(p, v, k) for p, v, k in got] == [(n + 1, v, k) for n, (k, v) in enumerate(expect)]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(2000, 2005)), max_size=30),
       value=st.one_of(st.integers(1999, 2006), st.sampled_from(["2001", "2003", "abc", " 2002"]),
                       st.floats(1999, 2006, allow_nan=False)))
def test_gt_lt_eq_split_the_non_null_rows(spark, values, value):
    df = spark.createDataFrame([(v,) for v in values], "year int")
    counts = [f(df, "year", value).count() for f in (flt.filter_gt, flt.filter_lt, flt.filter_eq)]
    converts = not (isinstance(value, str) and not value.strip().lstrip("-").isdigit())
    non_null = sum(v is not None for v in values)
    assert sum(counts) == (non_null if converts else 0)
