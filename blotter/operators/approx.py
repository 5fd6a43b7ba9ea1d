"""Approximate and sampled summaries: distinct counts, heavy hitters, stratified samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01, name: str | None = None) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of the distinct values (relative standard deviation ``rsd``)."""
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias(name or f"distinct_{value}"))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.005, name: str = "estimated_count") -> DataFrame:
    """Values holding at least ``share`` of the non-null rows, with their counts.

    Counts are exact: a partial aggregation combines them on every map task,
    so the shuffle carries one row per distinct value and task, which is
    what a sketch would carry for a key space of this size, and the
    threshold is applied to true counts.  The total is a scalar subquery over
    the same aggregate.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name)).scalar()
    return counts.filter(F.col(name) >= total * F.lit(share))


def stratified_sample(df: DataFrame, fraction: float, seed: int, key: str = "id") -> DataFrame:
    """Keep each row with probability ``fraction``, independently and repeatably.

    The draw is a hash of ``(seed, key)`` mapped to [0, 1), so every row of
    every stratum has the same chance, and the same seed and input give the
    same sample whatever the partitioning.  Strata need no driver-side list
    of fractions, so a null stratum is just another stratum.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.filter(u < F.lit(fraction))


def distinct_sketches(df: DataFrame, by: Sequence[str], value: str, lg_size: int = 14) -> DataFrame:
    """One mergeable sketch of the distinct ``value``s per group, to be stored and counted later.

    A sketch holds at most about 2 ** (lg_size - 1) bytes, however many rows it stands for; small
    groups take less.  Counts from merged sketches have a relative standard error of about
    1.04 / 2 ** (lg_size / 2), 0.8 percent by default.  Rows without a group or value are ignored.
    """
    return df.dropna(subset=[*by, value]).groupBy(*by).agg(F.hll_sketch_agg(value, lg_size).alias("sketch"))


def count_sketched(sketches: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """The estimated number of distinct values per group, over all of its sketches."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name))
