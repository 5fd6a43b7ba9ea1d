"""Edge cases on small hand-built rows: nulls, bad text, ties, repeats and odd values.

All incident values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter.functions import parse_incident_time
from blotter.models.metrics import accuracy, weighted_f1
from blotter.operators import aggregates as agg
from blotter.operators import filters as flt
from blotter.operators.encoding import encode_category
from blotter.operators.projections import select_columns
from blotter.operators.ranking import number_rows
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.incidents import load_incidents, read_incidents

SPACED = ["ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description", "Location Description",
          "Arrest", "Domestic", "Beat", "District", "Ward", "Community Area", "FBI Code", "X Coordinate",
          "Y Coordinate", "Year", "Updated On", "Latitude", "Longitude", "Location"]

ROW = ["1001", "ZZ000101", "03/14/2019 09:05:00 PM", "012XX N SAMPLE AVE", "042A", "THEFT", "SIMPLE",
       '"PARK, PUBLIC"', "true", "false", "0412", "004", "7", "46", "08B", "1170000", "1880000", "2019",
       "03/21/2019 04:00:00 PM", "41.8", "-87.6", '"(41.8, -87.6)"']


def _csv(folder, name, header, rows):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")
    return path


def test_header_styles_give_same_columns(spark, scratch):
    spaced = _csv(scratch, "a.csv", SPACED, [ROW])
    compact = _csv(scratch, "b.csv", [h.replace(" ", "") for h in SPACED], [ROW])
    snake = _csv(scratch, "c.csv", INCIDENT_COLUMNS, [ROW])
    frames = [read_incidents(spark, p) for p in (spaced, compact, snake)]
    assert all(f.columns == INCIDENT_COLUMNS for f in frames)
    rows = [f.collect()[0] for f in frames]
    assert rows[0] == rows[1] == rows[2]
    assert rows[0]["beat"] == 412 and rows[0]["district"] == 4 and rows[0]["location_description"] == "PARK, PUBLIC"


def test_load_drops_incomplete_and_keeps_bad_dates(spark, scratch):
    missing_lat = list(ROW)
    missing_lat[19] = ""
    bad_date = list(ROW)
    bad_date[0], bad_date[2] = "1002", "02/30/2020 01:00:00 AM"
    path = _csv(scratch, "d.csv", SPACED, [ROW, missing_lat, bad_date])
    loaded = load_incidents(read_incidents(spark, path)).orderBy("id").collect()
    assert [r["id"] for r in loaded] == [1001, 1002]
    assert loaded[1]["occurred_at"] is None and loaded[1]["month"] is None and loaded[1]["hour"] is None
    assert loaded[0]["occurred_at"] == dt.datetime(2019, 3, 14, 21, 5)


def test_twelve_oclock_and_daylight_saving_gap(spark):
    df = spark.createDataFrame([("01/01/2020 12:00:00 AM",), ("01/01/2020 12:30:00 PM",), ("03/08/2020 02:30:00 AM",)], "d string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = [r[0] for r in df.select(parse_incident_time("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2020, 1, 1, 0, 0), dt.datetime(2020, 1, 1, 12, 30), dt.datetime(2020, 3, 8, 2, 30)]


def test_select_columns_empty_list_is_identity(spark):
    df = spark.createDataFrame([(1, "a")], "id long, x string")
    assert select_columns(df, []) is df


def test_contains_uppercases_keyword_only(spark):
    df = spark.createDataFrame([("STREET",), ("SIDE STREET",), ("street",), (None,)], "location_description string")
    got = sorted(r[0] for r in flt.filter_contains(df, "location_description", "street").collect())
    assert got == ["SIDE STREET", "STREET"]


def test_true_false_and_flag(spark):
    from blotter.functions import flag_to_int

    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, arrest boolean")
    assert [r.id for r in flt.filter_true(df, "arrest").collect()] == [1]
    assert [r.id for r in flt.filter_false(df, "arrest").collect()] == [2]
    assert [r[0] for r in df.orderBy("id").select(flag_to_int("arrest")).collect()] == [1, 0, 0]


def test_comparisons_with_text_and_numbers(spark):
    df = spark.createDataFrame([(2014,), (2015,), (2016,), (None,)], "year int")
    assert [r.year for r in flt.filter_eq(df, "year", "2015").collect()] == [2015]
    assert flt.filter_eq(df, "year", "abc").count() == 0
    assert flt.filter_gt(df, "year", 2015.5).count() == 1
    assert flt.filter_lt(df, "year", 2015.5).count() == 2
    assert flt.filter_eq(df, "year", 2015.5).count() == 0
    for v in (2015, "2015"):
        parts = [flt.filter_gt(df, "year", v).count(), flt.filter_lt(df, "year", v).count(), flt.filter_eq(df, "year", v).count()]
        assert sum(parts) == 3
    assert flt.filter_ne(df, "year", "2015").count() == 2


def test_lookup_by_field(spark):
    df = spark.createDataFrame([("5", True), ("05", False), (None, None)], "district string, arrest boolean")
    assert flt.lookup_by_field(df, "nope", "5").count() == 0
    assert flt.lookup_by_field(df, "nope", "5").columns == df.columns
    assert flt.lookup_by_field(df, "district", "5").count() == 1
    assert flt.lookup_by_field(df, "arrest", "TRUE").count() == 1
    assert flt.lookup_by_year(spark.createDataFrame([("2015",), (" 2015",), ("2015.0",)], "year string"), 2015).count() == 1


def test_encode_category_ascending_codes(spark):
    df = spark.createDataFrame([(1, "B"), (2, "A"), (3, "B"), (4, None)], "id int, c string")
    coded, dictionary = encode_category(df, "c")
    assert sorted((r.id, r.c_code) for r in coded.collect()) == [(1, 1), (2, 0), (3, 1)]
    assert dictionary.count() == 2


def test_firearm_counts_skip_handgun_only_years(spark):
    df = spark.createDataFrame(
        [(2001, "UNLAWFUL USE OTHER FIREARM"), (2002, "AGGRAVATED - HANDGUN"), (2003, "replica firearm")],
        "year int, description string",
    )
    assert [(r.year, r.incident_count) for r in agg.firearm_counts_by_year(df).collect()] == [(2001, 1)]


def test_top_value_numeric_text_and_ties(spark):
    rows = [(2020, "THEFT")] * 10 + [(2020, "ARSON")] * 9 + [(2021, "THEFT")] * 3 + [(2021, "ARSON")] * 3
    df = spark.createDataFrame(rows, "year int, primary_type string")
    numeric = dict((r.year, r.top_type) for r in agg.top_value_by(df, ["year"]).collect())
    text = dict((r.year, r.top_type) for r in agg.top_value_by(df, ["year"], count_order="text").collect())
    assert numeric == {2020: "THEFT", 2021: "THEFT"}
    assert text == {2020: "ARSON", 2021: "THEFT"}


def test_arrest_counts_for_absent_year_and_rate(spark):
    df = spark.createDataFrame([(2007, True)] * 244 + [(2007, False)] * 201, "year int, arrest boolean")
    absent = agg.arrest_counts_for_year(df, "1999").collect()
    assert [(r.arrests, r.non_arrests) for r in absent] == [(0, 0)]
    assert agg.arrest_counts_for_year(df, "abc").count() == 1
    rate = agg.arrest_rate_by_year(df).collect()[0]
    assert rate.arrest_pct == 54.831460674157306


def test_metrics(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (1.0, 0.0)], "label double, prediction double")
    assert accuracy(df).collect()[0][0] == pytest.approx(0.75)
    assert weighted_f1(df).collect()[0][0] == pytest.approx(9 / 14)


def test_number_rows_matches_sort_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = sorted((r.position, r.v) for r in number_rows(df.repartition(5), [F.col("v").desc()]).collect())
    assert [p for p, _ in got] == list(range(1, 5001))
    assert [v for _, v in got] == sorted(range(5000), reverse=True)
