"""Approximate, sampled and learned results checked against exact counts, bounds and held-out baselines."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from blotter.models.tasks import weighted_rows
from blotter.plans import analytics, models
from blotter.plans.common import current_incidents, loaded_incidents


def test_approx_distinct_blocks_within_five_percent(spark, sf001):
    got = {r.district: r.distinct_blocks for r in analytics.approx_distinct_blocks_by_district(spark, sf001).collect()}
    cur = current_incidents(spark, sf001, ["district", "block"]).filter(F.col("district").isNotNull() & F.col("block").isNotNull())
    exact = {r.district: r.n for r in cur.groupBy("district").agg(F.countDistinct("block").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_blocks_of_any_period_from_daily_sketches(spark, sf001, scratch):
    path = os.path.join(scratch, "sketches")
    by_year = {(r.district, r.year): r.distinct_blocks for r in analytics.distinct_blocks_by_year(spark, sf001, path).collect()}
    rows = current_incidents(spark, sf001, ["district", "block"]).dropna(subset=["district", "block", "occurred_at"]).withColumn("day", F.to_date("occurred_at"))
    exact = {(r.district, r.year): r.n for r in rows.groupBy("district", F.year("day").alias("year")).agg(F.countDistinct("block").alias("n")).collect()}
    assert by_year.keys() == exact.keys()
    assert all(abs(by_year[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    first, last = dt.date(2011, 11, 20), dt.date(2014, 2, 3)
    some = rows.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("district").agg(F.countDistinct("block").alias("n"))
    got = {r.district: r.distinct_blocks for r in analytics.distinct_blocks_between(spark, path, first, last).collect()}
    assert all(abs(got.pop(r.district) - r.n) <= 0.05 * r.n for r in some.collect()) and not got


def test_approx_top_blocks_bounds(spark, sf001):
    cur = current_incidents(spark, sf001, ["block"]).filter(F.col("block").isNotNull())
    n = cur.count()
    exact = {r.block: r["count"] for r in cur.groupBy("block").count().collect()}
    got = {r.block: r.estimated_count for r in analytics.approx_top_blocks(spark, sf001).collect()}
    assert all(b in got for b, c in exact.items() if c >= 0.006 * n)
    assert all(exact[b] >= 0.004 * n and abs(got[b] - exact[b]) <= 0.001 * n for b in got)


def test_delay_quantiles_rank_error(spark, sf001):
    from blotter.functions import delay_days

    cur = current_incidents(spark, sf001, ["primary_type"]).filter(
        F.col("primary_type").isNotNull() & F.col("occurred_at").isNotNull() & F.col("updated_at").isNotNull()
    )
    delays = {}
    for r in cur.select("primary_type", delay_days("occurred_at", "updated_at").alias("d")).collect():
        delays.setdefault(r.primary_type, []).append(r.d)
    for r in analytics.approx_delay_quantiles_by_type(spark, sf001).collect():
        values = sorted(delays[r.primary_type])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_stratified_sample_bounds(spark, sf001):
    sample = analytics.stratified_sample_by_type(spark, sf001)
    again = analytics.stratified_sample_by_type(spark, sf001)
    assert sorted(r.id for r in sample.collect()) == sorted(r.id for r in again.collect())
    assert sample.select("id").distinct().count() == sample.count()
    sizes = {r.primary_type: r["count"] for r in current_incidents(spark, sf001, ["primary_type"]).groupBy("primary_type").count().collect()}
    got = {r.primary_type: r["count"] for r in sample.groupBy("primary_type").count().collect()}
    for t, n in sizes.items():
        k = got.get(t, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_forest_arrest_beats_majority_class(spark, sf001):
    scored = models.rf_arrest(spark, sf001)
    loaded = models.train_test_split(spark, sf001).filter(~F.col("is_train"))
    assert scored.count() == loaded.count()
    labels = scored.groupBy("label").count().collect()
    majority = max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    accuracy = scored.filter(F.col("label") == F.col("prediction")).count() / scored.count()
    assert set(r.prediction for r in scored.select("prediction").distinct().collect()) <= {0.0, 1.0}
    assert accuracy >= majority


def test_forest_type_predictions_are_training_labels(spark, sf001):
    scored = models.rf_primary_type(spark, sf001)
    split = models.train_test_split(spark, sf001)
    train_types = {
        r.primary_type
        for r in loaded_incidents(spark, sf001).join(split.filter("is_train").select("id").distinct(), "id")
        .select("primary_type").distinct().collect()
    }
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= train_types


def test_hotspots_cover_every_positioned_incident_once(spark, sf001):
    spots = models.hotspot_kmeans(spark, sf001, k=6).collect()
    assert len(spots) == 6
    assert all(0.0 <= r.arrest_pct <= 100.0 for r in spots)
    assert sum(r.incidents for r in spots) == current_incidents(spark, sf001, ["latitude"]).filter(F.col("latitude").isNotNull()).count()


def test_tuned_forest_picks_from_its_grid_and_scores_every_test_row(spark, sf001):
    scored = models.rf_arrest_tuned_cv(spark, sf001, depths=(3, 5), trees=(5, 10))
    test_rows = models.train_test_split(spark, sf001).filter(~F.col("is_train")).count()
    assert scored.count() == test_rows
    chosen = scored.select("max_depth", "num_trees").distinct().collect()
    assert len(chosen) == 1 and chosen[0].max_depth in (3, 5) and chosen[0].num_trees in (5, 10)


def test_a_model_learns_from_equal_rows_at_once_and_from_every_row(spark):
    rows = spark.range(1000).select((F.col("id") % 10).alias("x"), (F.col("id") >= 990).cast("double").alias("label"))
    as_they_are = weighted_rows(rows, ["x", "label"], least_parts=1000).collect()
    assert len(as_they_are) == 1000 and {r.weight for r in as_they_are} == {1.0}
    together = weighted_rows(rows, ["x", "label"], least_parts=50).collect()
    assert len(together) == 60 and max(r.weight for r in together) <= 20
    for label, each in ((0.0, 99), (1.0, 1)):
        for x in range(10):
            assert math.isclose(sum(r.weight for r in together if (r.x, r.label) == (x, label)), each)
