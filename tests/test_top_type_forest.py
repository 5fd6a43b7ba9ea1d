"""The forest for the most frequent type predicts every held-out pair once, with types it has seen."""

from __future__ import annotations

from blotter.models.tasks import top_type_task
from blotter.plans.common import loaded_incidents
from blotter.plans.models import rf_top_type


def test_every_held_out_pair_gets_one_known_type(spark, sf001):
    rows = top_type_task(loaded_incidents(spark, sf001)).rows.select("year", "location_description", "label", "is_train").collect()
    held_out = sorted((r.year, r.location_description) for r in rows if not r.is_train)
    predicted = rf_top_type(spark, sf001).collect()
    assert sorted((r.year, r.location_description) for r in predicted) == held_out
    assert {r[-1] for r in predicted} <= {r.label for r in rows if r.is_train}
