"""Grouped reports: counts, most frequent values, arrest counts and rates.

Every report is one scan and one shuffle of partial aggregates: Spark
combines counts on the map side, so a value holding a third of all rows
costs no more to shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import coerce_value
from blotter.operators.ranking import number_rows


def count_by(
    df: DataFrame,
    keys: str | Sequence[str],
    count_name: str = "incident_count",
    ascending: bool = False,
    position: str | None = "position",
) -> DataFrame:
    """Row count per value of one or more columns.

    Values compare exactly (variant spellings are separate groups) and null
    is a group of its own.  With ``position``, rows are numbered 1, 2, ... by
    count (descending unless ``ascending``), ties by the key values ascending.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    if not position:
        return counts
    first = F.col(count_name).asc() if ascending else F.col(count_name).desc()
    return number_rows(counts, [first, *[F.col(k).asc_nulls_first() for k in keys]], name=position)


def firearm_counts_by_year(df: DataFrame, keyword: str = "FIREARM", column: str = "description") -> DataFrame:
    """Per year, rows whose description contains ``keyword`` (case-sensitive); years without one are absent."""
    return (
        df.filter(F.col(column).contains(F.lit(keyword)))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def top_value_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "primary_type",
    name: str = "top_type",
    count_order: str = "numeric",
) -> DataFrame:
    """The most frequent ``value`` for each group of ``keys``.

    Counts compare as numbers by default; ``count_order="text"`` compares
    them as decimal text, so 9 beats 10.  Among equal counts the greatest
    value wins.  Both steps are partial aggregations.
    """
    if count_order not in ("numeric", "text"):
        raise ValueError("count_order must be 'numeric' or 'text'")
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    rank = F.col("_n") if count_order == "numeric" else F.col("_n").cast("string")
    return counts.groupBy(*keys).agg(F.max(F.struct(rank.alias("_k"), F.col(value).alias("_v"))).alias("_top")).select(
        *keys, F.col("_top._v").alias(name)
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, compared exactly, null included, unordered."""
    return df.select(column).distinct()


def _arrest_aggs(flag: str = "arrest") -> list[Column]:
    return [
        F.count_if(F.col(flag)).cast("bigint").alias("arrests"),
        F.count_if(~F.col(flag)).cast("bigint").alias("non_arrests"),
    ]


def arrest_counts_for_year(df: DataFrame, year: Any, year_column: str = "year") -> DataFrame:
    """Arrest and non-arrest counts for one year; always exactly one row.

    ``year`` may be an integer or decimal text; text that is not an integer
    matches no year.  An absent year gives 0 and 0 (the aggregate has no
    grouping key, so its one row survives an empty input).
    """
    value = coerce_value(df, year_column, year)
    return (
        df.filter(F.col(year_column) == value)
        .agg(*_arrest_aggs())
        .select(value.cast("int").alias("year"), "arrests", "non_arrests")
    )


def arrest_counts_by_year(df: DataFrame) -> DataFrame:
    """Arrest and non-arrest counts for every year present."""
    return df.groupBy("year").agg(*_arrest_aggs())


def with_arrest_pct(counts: DataFrame) -> DataFrame:
    """Add ``arrest_pct`` = arrests / (arrests + non_arrests) * 100, dividing first, unrounded."""
    total = F.col("arrests") + F.col("non_arrests")
    return counts.withColumn("arrest_pct", F.try_divide(F.col("arrests").cast("double"), total.cast("double")) * F.lit(100.0))


def arrest_rate_by_year(df: DataFrame) -> DataFrame:
    """Per year: arrests, non_arrests and the unrounded arrest percentage."""
    return with_arrest_pct(arrest_counts_by_year(df))


def share_by(df: DataFrame, keys: Sequence[str], flag: Column, total_name: str, flagged_name: str, pct_name: str) -> DataFrame:
    """Per group: row count, rows where ``flag`` is true, and their percentage of the group."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(total_name), F.count_if(flag).cast("bigint").alias(flagged_name))
        .withColumn(pct_name, F.col(flagged_name) / F.col(total_name) * F.lit(100.0))
    )


def arrest_report_lines(counts: DataFrame) -> DataFrame:
    """Three text lines per year: a heading, then the arrest and non-arrest counts.

    Returns ``(year, line_no, line)`` so a writer can keep each year's lines
    together and in order.
    """
    # The report's fixed text: heading, then the true and false counts.
    lines = F.array(
        F.concat(F.lit("Number of Arrests from year "), F.coalesce(F.col("year").cast("string"), F.lit("null"))),
        F.concat(F.lit(" Arrest = TRUE -> "), F.col("arrests").cast("string")),
        F.concat(F.lit(" Arrest = FALSE -> "), F.col("non_arrests").cast("string")),
    )
    return counts.select("year", F.posexplode(lines).alias("line_no", "line"))


def count_lines(counts: DataFrame, key: str = "year", count: str = "incident_count") -> DataFrame:
    """One ``key,count`` text record per row."""
    return counts.select(key, F.concat_ws(",", F.col(key).cast("string"), F.col(count).cast("string")).alias("line"))
