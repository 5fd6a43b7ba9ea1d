"""A table maintained by deliveries: counts of each run, stopped runs, and files.  The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import deliveries
from blotter.operators.deliveries import DeliveredTable
from blotter.schema import INCIDENT_TYPES, TYPED_COLUMNS


def _versions(spark, rows):
    """Versions of ids: id, day of the update (None: unknown), block, day of arrival."""
    day = lambda year, d: None if d is None else dt.datetime(year, 1, d)
    known = spark.createDataFrame([(i, day(2020, up), block, day(2021, at)) for i, up, block, at in rows],
                                  "id long, updated_at timestamp_ntz, block string, received_at timestamp_ntz")
    types = {**INCIDENT_TYPES, "occurred_at": "timestamp_ntz"}
    return known.select(*(F.col(c) if c in known.columns else F.lit(None).cast(types[c]).alias(c) for c in TYPED_COLUMNS), "received_at")


def _blocks(table):
    return {r.id: r.block for r in table.read().collect()}


def _runs(table):
    return [(r.delivery, r.inserted, r.updated, r.incidents) for r in table.runs().orderBy("run").collect()]


@pytest.fixture()
def table(spark, scratch):
    made = DeliveredTable(spark, os.path.join(scratch, "t"), pending_share=0.5)
    made.create(_versions(spark, [(i, 5, "old", None) for i in range(1, 8)] + [(8, None, "old", None)]).drop("received_at"))
    return made


FIRST = [(1, 6, "new", 1), (1, 6, "new", 1), (2, 5, "tied", 1), (3, 4, "stale", 1), (8, 1, "dated", 1), (9, None, "first", 1)]


def test_each_run_counts_what_it_changed(spark, table):
    table.merge(_versions(spark, FIRST), "a")
    assert _runs(table) == [(None, 0, 0, 8), ("a", 1, 2, 9)]
    table.merge(_versions(spark, [(1, 6, "received later", 2), (9, 1, "dated", 2)]), "b")
    want = {**{i: "old" for i in range(2, 8)}, 1: "received later", 8: "dated", 9: "dated"}
    assert _runs(table)[2] == ("b", 0, 1, 9) and _blocks(table) == want
    table.merge(_versions(spark, FIRST), "a")
    table.merge(_versions(spark, []), "none")
    assert [r[1:] for r in _runs(table)[3:]] == [(0, 0, 9)] * 2 and _blocks(table) == want
    # Three changes, then two: more than half of the incidents, so the table was written anew.
    assert len(table.last_run().folders) == 1 and table.unneeded_folders() == []


def test_a_stopped_run_leaves_the_table_as_it_was(spark, table, monkeypatch):
    before = _blocks(table)

    def stop(run):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(table, "_finish", stop)
        with pytest.raises(RuntimeError):
            table.merge(_versions(spark, FIRST), "a")
    other = DeliveredTable(spark, table.path, pending_share=0.5)
    assert _blocks(other) == before and len(other.unneeded_folders()) == 1
    other.merge(_versions(spark, FIRST), "a")
    assert _runs(other)[1] == ("a", 1, 2, 9)
    assert len(other.unneeded_folders()) == 1  # made by another session, so only listed


def test_maintained_table_equals_one_merge(spark, sf0001, scratch):
    from blotter.plans import versions

    path = os.path.join(scratch, "maintained")
    runs = versions.maintain_incident_table(spark, sf0001, path).collect()
    assert versions.maintain_incident_table(spark, sf0001, path).collect() == runs  # nothing is left to do
    table, merged = DeliveredTable(spark, path), versions.upsert_feed_into_incidents(spark, sf0001)
    assert table.read().exceptAll(merged).count() == merged.exceptAll(table.read()).count() == 0
    assert merged.count() == max(r.incidents for r in runs) and table.unneeded_folders() == []


def test_finding_delivered_ids_does_not_shuffle_the_table(spark, table, capsys):
    stored = table._rows(table.last_run().folders)
    stored.join(deliveries._ids(_versions(spark, FIRST)), "id", "left_semi").explain()
    assert "BroadcastHashJoin" in (plan := capsys.readouterr().out) and "hashpartitioning" not in plan


@pytest.mark.parametrize("limit", [0, 100])
def test_rewriting_keeps_unchanged_incidents(spark, table, monkeypatch, limit):
    monkeypatch.setattr(deliveries, "BROADCAST_IDS", limit)
    table.pending_share = 0.1
    table.merge(_versions(spark, FIRST), "a")
    assert len(table.last_run().folders) == 1
    assert table._rows(table.last_run().folders).count() == 9
    assert _blocks(table) == {**{i: "old" for i in range(2, 8)}, 1: "new", 8: "dated", 9: "first"}


def test_deliveries_merged_together_equal_one_after_the_other(spark, scratch):
    rng = random.Random(6)
    stored = [(i, rng.choice([None, 3, 5]), f"old {i}", None) for i in range(1, 30)]
    # Ids also come first in a delivery or twice in one, with unknown, equal or older update times; "c" has nothing new.
    parts = {name: [(rng.randrange(1, 40), rng.choice([None, 2, 3, 5, 7]), f"{name} {i}", 3 * turn + i % 3) for i in range(40)] for turn, name in enumerate("bad", 1)}
    parts = {"b": parts["b"], "a": parts["a"], "c": [(1, None, "stale", 1)], "d": parts["d"] + parts["b"][:5]}
    tables = []
    for name in ("apart", "together"):
        tables.append(DeliveredTable(spark, os.path.join(scratch, name), pending_share=0.5))
        tables[-1].create(_versions(spark, stored).drop("received_at"))
    for name, rows in parts.items():
        tables[0].merge(_versions(spark, rows), name)
    named = [_versions(spark, rows).withColumn("delivery", F.lit(name)) for name, rows in parts.items()]
    tables[1].merge(reduce(DataFrame.unionByName, named), *parts)
    assert _runs(tables[1]) == _runs(tables[0]) and [r[0] for r in _runs(tables[1])] == [None, *parts]
    assert _blocks(tables[1]) == _blocks(tables[0]) and tables[1].unneeded_folders() == []


def test_several_deliveries_read_the_table_once(spark, table, monkeypatch):
    read = []
    rows = DeliveredTable._rows
    monkeypatch.setattr(DeliveredTable, "_rows", lambda self, folders: read.append(folders) or rows(self, folders))
    changes = [_versions(spark, [(i, 9, "new", 1)]).withColumn("delivery", F.lit(str(i))) for i in (1, 2, 3, 4, 5)]
    table.merge(reduce(DataFrame.unionByName, changes), "1", "2", "3")
    assert len(read) == 1 and [r[2] for r in _runs(table)] == [0, 1, 1, 1]
    table.merge(reduce(DataFrame.unionByName, changes), "4")
    assert [i for i, block in sorted(_blocks(table).items()) if block == "new"] == [1, 2, 3, 4]
