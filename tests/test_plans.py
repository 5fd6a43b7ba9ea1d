"""Physical plan properties the jobs rely on at scale: partial aggregation, group limits, pruning, no pair joins."""

from __future__ import annotations

import contextlib
import io

from blotter.plans import analytics, basics, reports, versions
from blotter.plans.common import current_raw_incidents


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _tree(text: str) -> list[str]:
    return [line.strip(" +-:") for line in text.split("\n\n")[0].splitlines()]


def _below_exchange(text: str, op: str) -> bool:
    tree = _tree(text)
    return any(tree[k].startswith("Exchange") and any(t.startswith(op) for t in tree[k + 1:]) for k in range(len(tree)))


def test_current_version_pick_combines_before_shuffle(spark, sf001):
    text = plan(current_raw_incidents(spark, sf001))
    assert _below_exchange(text, "SortAggregate")


def test_counts_combine_before_shuffle(spark, sf001):
    text = plan(reports.arrest_rate_by_year_report(spark, sf001))
    assert _below_exchange(text, "HashAggregate")


def test_top_n_limits_groups_before_shuffle(spark, sf001):
    text = plan(analytics.top_blocks_by_year(spark, sf001))
    assert _below_exchange(text, "WindowGroupLimit")


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(analytics.monthly_counts_by_type(spark, sf001))
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "block" not in schema and "latitude" not in schema and "primary_type" in schema


def test_filters_reach_the_scan(spark, sf001):
    text = plan(basics.filter_eq(spark, sf001))
    assert any(line.startswith("PushedFilters") and "EqualTo(year,2019)" in line for line in text.splitlines())


def test_no_pair_producing_joins(spark, sf001):
    for df in (analytics.nearest_beat_for_position(spark, sf001), versions.enrich_incidents(spark, sf001),
               analytics.incidents_per_km2_by_beat(spark, sf001)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_year_filter_prunes_exported_year_folders(spark, sf001, scratch):
    from blotter.operators import filters as flt
    from blotter.plans.versions import read_by_year, write_by_year

    path = f"{scratch}/by-year"
    write_by_year(current_raw_incidents(spark, sf001), path)
    text = plan(flt.filter_eq(read_by_year(spark, path), "year", "2015"))
    assert any(line.startswith("PartitionFilters") and "2015" in line for line in text.splitlines())
