"""As-of joins: to each row, the latest row of another table with the same key and no later time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import wall_seconds


def as_of_join(rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, version_time: str, name: str,
               period_days: int = 365) -> DataFrame:
    """Add ``name``, a struct of the version in force at ``time``, or null if there is none yet.

    ``versions`` has the keys, ``version_time`` (a TIMESTAMP_NTZ, as is ``time``) and any other
    columns that can be ordered; of versions with equal times the greatest is taken.  Rows with a
    null key or time get null, and versions with one are ignored.

    No pairs are made: both tables are put together, sorted, and each row takes the last version
    before it.  Keys are cut into periods, so a key with very many rows is spread over tasks;
    the last version of the periods before is brought in from one row per key and period.
    """
    keys = list(keys)
    values = [version_time, *(c for c in versions.columns if c not in (*keys, version_time))]
    period = lambda at: F.floor(wall_seconds(at) / (period_days * 86_400)).alias("_period")
    version = F.struct(*values)
    known = versions.dropna(subset=[*keys, version_time]).select(*keys, period(version_time), F.col(version_time).alias("_at"), version.alias("_version"))
    # Rows that can't have a version are spread over periods before all others.
    complete = F.col(time).isNotNull()
    for key in keys:
        complete &= F.col(key).isNotNull()
    spread = F.when(complete, period(time)).otherwise(-1_000_000 - F.pmod(F.xxhash64(*rows.columns), F.lit(1000)))
    asked = rows.select(*[F.col(k) for k in keys], spread.alias("_period"), F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row"))

    # At equal times, versions (without a row) come first: they are in force from their own time on.
    both = asked.unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_period").orderBy("_at", F.col("_row").isNotNull(), "_version").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_found", F.last("_version", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())

    last = known.groupBy(*keys, "_period").agg(F.max("_version").alias("_last"))
    periods = asked.where(F.col("_at").isNotNull()).select(*keys, "_period").distinct().unionByName(last, allowMissingColumns=True)
    ends = periods.groupBy(*keys, "_period").agg(F.max("_last").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_period", F.last("_last", ignorenulls=True).over(before).alias("_carried")).where("_carried is not null")
    found = within.join(carried, [*keys, "_period"], "left")
    return found.select("_row.*", F.coalesce("_found", "_carried").alias(name))
