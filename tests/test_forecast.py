"""Monthly forecasts cover every district and month, and learn only from the time before."""

from __future__ import annotations

import pytest

from blotter.models import forecast
from blotter.plans.models import forecast_monthly_counts_by_district


def test_forecasts_are_written_with_their_errors(spark, sf001, tmp_path):
    rows = forecast_monthly_counts_by_district(spark, sf001, str(tmp_path / "model")).collect()
    districts, months = {r.district for r in rows}, {r.month for r in rows}
    assert len(months) == 12 and len(rows) == 12 * len(districts)
    assert all(r.forecast >= 0 for r in rows)
    errors = spark.read.parquet(str(tmp_path / "model" / "errors")).first()
    assert errors.forecast_error == pytest.approx(sum(abs(r.actual - r.forecast) for r in rows) / len(rows))
    assert errors.forecast_error < errors.last_year_error


def test_steady_counts_are_forecast_exactly_and_later_months_are_ignored(spark):
    steady = [(1, month, 30) for month in range(24)]
    for later in ([], [(1, 24, 900), (2, 25, 5)]):
        counts = spark.createDataFrame(steady + later, "district int, month int, n long")
        first = forecast.F.lit(24)
        months = spark.createDataFrame([(1, 24), (2, 24)], "district int, month int")
        found = forecast.forecast(months, forecast.fit_levels(counts, first), forecast.fit_seasons(counts, first))
        assert {r.district: r.forecast for r in found.collect()} == {1: pytest.approx(30), 2: 0}
