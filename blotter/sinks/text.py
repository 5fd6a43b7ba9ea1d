"""Report writers: delimited exports, indexed CSV, text lines and fixed-width previews.

Every writer refuses to overwrite an existing path unless ``mode`` says so.
Writing is parallel by default; ``single_file=True`` gathers the rows into
one part file in the requested order, which is meant for small report
outputs such as per-year counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.ranking import number_rows
from blotter.storage import materialize

ColumnOrName = str | Column


def _arrange(df: DataFrame, order: Sequence[ColumnOrName] | None, single_file: bool) -> DataFrame:
    if single_file:
        df = df.repartition(1)
        return df.sortWithinPartitions(*order) if order else df
    return df.orderBy(*order) if order else df


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "|",
    header: bool = False,
    order: Sequence[ColumnOrName] | None = None,
    single_file: bool = False,
    mode: str = "errorifexists",
    columns: Sequence[str] | None = None,
) -> None:
    """Write rows as delimited text; values holding the separator or quotes are quoted.

    ``order`` may name columns that ``columns`` then leaves out of the file.
    """
    arranged = _arrange(df, order, single_file)
    (
        (arranged.select(*columns) if columns else arranged)
        .write.mode(mode)
        .csv(path, sep=sep, header=header, quote='"', escape='"', emptyValue="", nullValue="")
    )


def write_indexed_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[tuple[str, str]],
    order: Sequence[ColumnOrName],
    single_file: bool = True,
    mode: str = "errorifexists",
) -> None:
    """Write chosen columns under new header names, after an unnamed 0-based index column.

    ``columns`` pairs a column name with its header text; ``order`` fixes the
    index order.  The index header cell is empty.
    """
    numbered = number_rows(df.select(*[c for c, _ in columns]), order, name="_index", start=0)
    out = numbered.select(F.col("_index").alias(""), *[F.col(c).alias(h) for c, h in columns])
    write_delimited(out, path, sep=",", header=True, order=[F.col("")], single_file=single_file, mode=mode)


def write_lines(lines: DataFrame, path: str, order: Sequence[ColumnOrName] | None = None,
                single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a one-column text DataFrame, one record per line."""
    col = lines.columns[0]
    _arrange(lines, order, single_file).select(F.col(col).cast("string")).write.mode(mode).text(path)


def render_preview(df: DataFrame, order: Sequence[ColumnOrName] | None = None, n: int = 20,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """A fixed-width text table of the first ``n`` rows, values untruncated.

    Returns a DataFrame of ``(line_no, line)``: a border, the header, a
    border, one line per row and a closing border.  Only the ``n`` previewed
    rows are formatted, so the work is bounded by ``n``.
    """
    cols = list(columns or df.columns)
    top = (df.orderBy(*order) if order else df).limit(n)
    text = top.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")).alias(c) for c in cols],
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = materialize(text.withColumn("_row", F.row_number().over(Window.orderBy("_seq"))))
    widths = numbered.agg(
        *[F.greatest(F.max(F.length(c)), F.lit(len(c))).alias(c) for c in cols]
    ).collect()[0]
    border = "+" + "+".join("-" * widths[c] for c in cols) + "+"
    head = "|" + "|".join(c.ljust(widths[c]) for c in cols) + "|"
    body = numbered.select(
        (F.col("_row") + F.lit(3)).alias("line_no"),
        F.concat(F.lit("|"), F.concat_ws("|", *[F.rpad(F.col(c), widths[c], " ") for c in cols]), F.lit("|")).alias("line"),
    )
    frame = df.sparkSession.createDataFrame([(1, border), (2, head), (3, border)], "line_no int, line string")
    last = body.agg(F.coalesce(F.max("line_no"), F.lit(3)).alias("m")).select(
        (F.col("m") + 1).cast("int").alias("line_no"), F.lit(border).alias("line")
    )
    return frame.unionByName(body.select(F.col("line_no").cast("int"), "line")).unionByName(last)


def write_preview(df: DataFrame, path: str, order: Sequence[ColumnOrName] | None = None, n: int = 20,
                  mode: str = "errorifexists", columns: Sequence[str] | None = None) -> None:
    """Write ``render_preview`` as one text file."""
    write_lines(render_preview(df, order, n, columns).select("line", "line_no"), path, order=["line_no"],
                single_file=True, mode=mode)
