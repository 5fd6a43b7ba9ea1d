"""Raw extract lines that are easy to get wrong, and values that look like nulls or flags."""

from __future__ import annotations

from blotter.operators.filters import filter_eq
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.extracts import classify_extract_lines, split_file_lines
from blotter.sources.incidents import drop_incomplete


def line(**values) -> str:
    return ",".join(values.get(c, "") for c in INCIDENT_COLUMNS)


def test_odd_lines(spark):
    long_text = "a, b " * 20_000  # made up for the test, as are all lines here
    header = ",".join(c.replace("_", " ").title() for c in INCIDENT_COLUMNS)
    lines = [
        header, line(id="1", arrest="TRUE"), line(case_number="X"), line(id="3", description=f'"{long_text}"'),
        line(id="4", arrest="yes"), line(id="5", block='"say ""no"""'), line(id="6") + ",", "",
    ]
    files = spark.createDataFrame([("\n".join(lines) + "\n", "extract.csv")], "value string, file_name string")
    found = {r.line_no: r for r in classify_extract_lines(split_file_lines(files)).collect()}
    assert {n: r.status for n, r in found.items()} == {2: "good", 3: "good", 4: "good", 5: "quarantine", 6: "good", 7: "quarantine", 8: "quarantine"}
    assert found[2].arrest is True and found[3].id is None and found[3].case_number == "X"
    assert found[4].description == long_text and found[6].block == 'say "no"'


def test_only_true_and_false_are_flags(spark):
    df = spark.createDataFrame([(True,), (False,)], "arrest boolean")
    assert [filter_eq(df, "arrest", text).count() for text in ("True", "FALSE", "yes", "1", "t")] == [1, 1, 0, 0, 0]


def test_nan_is_not_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)], "x double, y string")
    assert [r.y for r in drop_incomplete(df).collect()] == ["a", "b"]
    assert drop_incomplete(df, ["x"]).count() == 3
