"""Raw CSV extract files: split into numbered lines, map headers by name, type and quarantine.

Each extract file starts with a header in the spaced (``Case Number``) or
compact (``CaseNumber``) style; the data lines follow in the header's order.
Parsing is done with built-in regular-expression and map functions, so every
line is checked and typed on the executors, one line at a time, with no
Python in the hot path.  A line is *good* when it holds exactly 22
well-formed comma-separated fields (double quotes around a field, doubled
quotes inside it) and every non-empty typed field converts; every other line
after the header goes to quarantine with its file name, line number and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.values import to_flag
from blotter.schema import INCIDENT_COLUMNS, INCIDENT_TYPES

# One CSV field: a quoted run (quotes doubled inside) or an unquoted run with
# no comma or quote.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_OF_22 = rf"^{_FIELD}(?:,{_FIELD}){{21}}$"
_FIELD_AFTER_SEP = rf",({_FIELD})"

# Header keys (lower case, no spaces or underscores) to field names, for the
# 22 extract fields.
_HEADER_KEYS = {c.replace("_", ""): c for c in INCIDENT_COLUMNS}


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read extract files into ``(file_name, line_no, line)`` rows, line numbers from 1.

    Each file is read whole by one task (extract files are bounded chunks
    of at most a few thousand lines), which is what makes line numbers
    exact; files are spread over all tasks.
    """
    return split_file_lines(with_file_name(spark.read.text(path, wholetext=True)))


def with_file_name(files: DataFrame) -> DataFrame:
    """Whole-file text rows with the file's base name as ``file_name``."""
    return files.select("value", F.col("_metadata.file_name").alias("file_name"))


def split_file_lines(files: DataFrame) -> DataFrame:
    """Whole-file text rows (``value``, ``file_name``) to numbered ``(file_name, line_no, line, names)`` rows.

    ``names`` are the fields that the file's first line names (see ``_field_names``).
    """
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    lines = files.select("file_name", F.split(body, r"\r?\n", -1).alias("lines"))
    # The names are made once a file, before its lines are parted; after that, each line would carry the whole file.
    named = lines.select("file_name", _field_names(F.col("lines")[0]).alias("names"), "lines")
    return named.select("file_name", "names", F.posexplode("lines").alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "names"
    )


def _field_names(header: Column) -> Column:
    """The fields in a header's order, matched without spaces and case; null unless it names all 22 once."""
    known = F.create_map(*[x for k, v in _HEADER_KEYS.items() for x in (F.lit(k), F.lit(v))])
    names = F.transform(F.split(header, ","), lambda h: F.element_at(known, F.lower(F.regexp_replace(F.trim(h), r"[\s_\"]", ""))))
    return F.when((F.size(names) == 22) & (F.size(F.array_distinct(F.array_compact(names))) == 22), names)


def _fields(line: Column) -> Column:
    # A leading comma gives every field, an empty first one too, a separator of its own.
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_SEP), 1)


def _unquote(field: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; an empty unquoted field is null."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"'))
    return (
        F.when(F.startswith(field, F.lit('"')), inner)
        .when(field == F.lit(""), F.lit(None).cast("string"))
        .otherwise(field)
    )


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        return to_flag(text)
    return text.try_cast(dtype)


def classify_extract_lines(lines: DataFrame) -> DataFrame:
    """Type every data line of the extract files and mark it good or quarantined, in one pass.

    ``lines`` has ``file_name``, ``line_no`` and ``line``, and should have ``names`` from
    ``split_file_lines``; without it, lines are joined to their file's first one.  Line 1 of each
    file is its header; columns are matched by name after removing spaces and
    ignoring case, never by position.  The result has ``status`` (``good`` or
    ``quarantine``), ``file_name``, ``line_no``, the 22 typed fields, and for
    quarantined lines their ``line`` text and ``reason``.
    """
    if "names" not in lines.columns:
        headers = lines.where("line_no = 1").select("file_name", _field_names(F.col("line")).alias("names"))
        lines = lines.join(headers, "file_name", "left")
    body = lines.where("line_no > 1")
    well_formed = F.coalesce(F.col("line").rlike(_LINE_OF_22), F.lit(False)) & F.col("names").isNotNull()
    parsed = body.withColumn("ok_shape", well_formed).withColumn(
        "record",
        F.when(
            F.col("ok_shape"),
            F.map_from_arrays(F.col("names"), F.transform(_fields(F.col("line")), _unquote)),
        ),
    )
    typed_cols = []
    checks = []
    for c in INCIDENT_COLUMNS:
        text = F.element_at(F.col("record"), F.lit(c))
        value = _convert(text, INCIDENT_TYPES[c])
        typed_cols.append(value.alias(c))
        checks.append(text.isNull() | value.isNotNull())
    converts = checks[0]
    for ch in checks[1:]:
        converts = converts & ch
    staged = parsed.select(
        "file_name", "line_no", "line", "ok_shape", *typed_cols, F.coalesce(converts, F.lit(False)).alias("ok_values")
    )
    good = F.col("ok_shape") & F.col("ok_values")
    return staged.select(
        F.when(good, F.lit("good")).otherwise(F.lit("quarantine")).alias("status"),
        "file_name",
        "line_no",
        *INCIDENT_COLUMNS,
        F.when(~good, F.col("line")).alias("line"),
        F.when(~F.col("ok_shape"), F.lit("malformed_line")).when(~good, F.lit("bad_value")).alias("reason"),
    )


def parse_extract_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split extract lines into typed good rows and quarantined bad lines.

    Returns ``(good, bad)``: ``good`` has ``file_name``, ``line_no`` and the
    22 typed fields; ``bad`` has ``file_name``, ``line_no``, ``line`` and a
    short ``reason``.  See ``classify_extract_lines`` for the rules.
    """
    classified = classify_extract_lines(lines)
    return good_lines(classified), quarantined_lines(classified)


def good_lines(classified: DataFrame) -> DataFrame:
    """The typed rows of lines that parsed."""
    return classified.filter(F.col("status") == "good").select("file_name", "line_no", *INCIDENT_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """The lines that did not parse, with their text and the reason."""
    return classified.filter(F.col("status") == "quarantine").select("file_name", "line_no", "line", "reason")


def ingest_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read extract files at ``path`` and classify their lines (see ``classify_extract_lines``)."""
    return classify_extract_lines(read_extract_lines(spark, path))
