"""Incident extracts: name mapping, declared types, null removal and time parsing."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import parse_incident_time
from blotter.functions.values import to_flag
from blotter.schema import INCIDENT_COLUMNS, INCIDENT_TYPES, header_mapping
from blotter.storage import materialize


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename spaced, compact or snake case headers to the snake case field names.

    Unknown columns are kept under their own names.  Two headers naming the
    same field raise an error rather than silently picking one.
    """
    mapping = header_mapping(df.columns)
    renames = {h: n for h, n in mapping.items() if h != n}
    return df.withColumnsRenamed(renames) if renames else df


def cast_incident_columns(df: DataFrame) -> DataFrame:
    """Give every known incident column its declared type, by name.

    Text such as ``0412`` becomes the integer 412; text that does not convert
    becomes null (and a later null check removes the row).  Columns already
    of the right type are left alone.
    """
    exprs = []
    for c in df.columns:
        want = INCIDENT_TYPES.get(c)
        have = df.schema[c].dataType
        if want is None or have == want:
            exprs.append(F.col(c))
        elif isinstance(want, T.BooleanType) and isinstance(have, T.StringType):
            exprs.append(to_flag(c).alias(c))
        else:
            exprs.append(F.col(c).try_cast(want).alias(c))
    return df.select(*exprs)


def _first_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The first line with text of each file: columns header, file.

    A session of its own makes each file one task and sends a line at a time, so that a task
    reads no further than it has to.
    """
    own = spark.newSession()
    for name in ("maxPartitionBytes", "openCostInBytes"):
        own.conf.set(f"spark.sql.files.{name}", str(1 << 40))
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    lines = own.read.text(paths).where("_metadata.file_block_start = 0 and trim(value) <> ''")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from islice((b for b in batches if b.num_rows), 1)

    return lines.select(F.trim("value").alias("header"), F.col("_metadata.file_path").alias("file")).mapInArrow(first, "header string, file string")


def _read_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files under standard names; files with different headers are read apart and joined by name."""

    def read(files: list[str]) -> DataFrame:
        return standardize_columns(spark.read.csv(files, header=True, quote='"', escape='"', multiLine=False, mode="PERMISSIVE"))

    if len(spark.read.text(paths).inputFiles()) < 2:
        return read(paths)
    firsts = materialize(_first_lines(spark, paths))
    headers = [r.header for r in firsts.select("header").distinct().orderBy("header").collect()]
    if len(headers) < 2:
        return read(paths)
    files = [[r.file for r in firsts.where(F.col("header") == h).select("file").collect()] for h in headers]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(read, files))


def read_incidents(spark: SparkSession, path: str | Sequence[str], fmt: str | None = None) -> DataFrame:
    """Read an incident extract with fixed names and declared types.

    ``path`` names files or folders.  ``fmt`` is ``"csv"`` or ``"parquet"``; by
    default it follows the extension of the files found.  CSV is read with its
    header and every field as text, so no inference pass runs over the data;
    fields are then cast by name, not by position, which lets files use any of
    the three naming styles and any order of columns.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt is None:
        files = spark.read.text(paths).inputFiles()  # lists them, reads nothing
        fmt = "csv" if files and all(re.search(r"\.csv(\.\w+)?$", f.lower()) for f in files) else "parquet"
    raw = _read_csv(spark, paths) if fmt == "csv" else standardize_columns(spark.read.format(fmt).load(paths))
    df = cast_incident_columns(raw)
    known = [c for c in INCIDENT_COLUMNS if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop every row with a null in any column, or in any column of ``subset``.

    Empty text and NaN are values, not nulls.  Repeated rows stay.
    """
    return df.where(reduce(and_, (df[c].isNotNull() for c in subset or df.columns)))


def load_incidents(df: DataFrame) -> DataFrame:
    """Clean a typed incident table into the loaded form every report starts from.

    Rows with a null in any of the 22 fields are dropped first.  ``date`` is
    then replaced in place by ``occurred_at``, a wall-clock timestamp; text
    that is not a real time gives null and the row stays.  ``month`` (1-12)
    and ``hour`` (0-23) are appended.
    """
    present = [c for c in INCIDENT_COLUMNS if c in df.columns]
    clean = drop_incomplete(df.select(*present), present)
    # Parse once; month and hour are read from the parsed column.
    parsed = clean.select(*[parse_incident_time("date").alias("occurred_at") if c == "date" else F.col(c) for c in present])
    return parsed.withColumns({"month": F.month("occurred_at"), "hour": F.hour("occurred_at")})


def read_and_load_incidents(spark: SparkSession, path: str | Sequence[str], fmt: str | None = None) -> DataFrame:
    """The jobs' shared first step: read an extract and load it (see ``load_incidents``)."""
    return load_incidents(read_incidents(spark, path, fmt))
