"""Every query with reference SQL returns the same rows in Spark as the SQL does in DuckDB."""

from __future__ import annotations

import pytest

from blotter.plans import analytics, basics, feed, models, quality, reports, versions
from blotter.plans.sql import reference_sql

from compare import duckdb_rows, normalize, spark_rows

MODULES = (basics, reports, analytics, quality, versions, feed, models)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, sf001, name):
    sql = reference_sql()[name]
    s_cols, s_rows = spark_rows(job(name)(spark, sf001))
    d_cols, d_rows = duckdb_rows(sf001, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    assert normalize(s_rows) == normalize(d_rows)
