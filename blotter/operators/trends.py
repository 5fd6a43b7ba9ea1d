"""Long-run patterns: how soon incidents lead to an arrest, where they cluster, and when their level changed.

Each report first counts incidents per type and day, map cell, or week, which is all that the
windows and the search for changes see.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import delay_days
from blotter.operators.versions import undisputed_values


def time_to_arrest(records: DataFrame) -> DataFrame:
    """Per primary type, the share of incidents that led to an arrest within so many days.

    ``records`` are all versions of the incidents, as in a version table.  An incident counts as
    arrested from its earliest record that says so; the others are followed up to the last update
    of any record and leave the comparison then (the Kaplan-Meier estimate), so recent incidents
    don't lower the share.  Incidents whose type or time is null or disputed, whose arrest has no
    date, or that end before they occurred, are left out.
    """
    known = undisputed_values(records, ["occurred_at", "primary_type"]).dropna()
    arrested = F.coalesce("arrest", F.lit(False))
    ends = records.groupBy("id").agg(F.max(arrested).alias("arrested"), F.min(F.when(arrested, F.col("updated_at"))).alias("arrested_at"))
    last = records.agg(F.max("updated_at")).scalar()
    days = F.floor(delay_days("occurred_at", F.when(F.col("arrested"), F.col("arrested_at")).otherwise(last))).cast("int")
    counts = known.join(ends, "id").select("primary_type", days.alias("days"), "arrested").where("days >= 0").groupBy("primary_type", "days").agg(
        F.count("*").alias("n"), F.count_if("arrested").alias("arrests")
    )
    by_type = Window.partitionBy("primary_type")
    at_risk = F.sum("n").over(by_type.orderBy(F.desc("days")))
    left = F.product(1 - F.col("arrests") / F.col("at_risk")).over(by_type.orderBy("days"))
    return counts.withColumn("at_risk", at_risk).where("arrests > 0").select("primary_type", "days", "at_risk", "arrests", (1 - left).alias("arrested_share"))


def significant_cells(current: DataFrame, box: Column, least_score: float = 1.96) -> DataFrame:
    """Grid cells of 0.01 degrees that have, with their neighbours, unusually many incidents in a year.

    The score is the Getis-Ord statistic over each cell and those that touch it, within the cells
    from the south-west to the north-east corner of ``box`` (see ``places.city_box``).  Cells
    without incidents count; incidents elsewhere don't.
    """
    cell = lambda c: F.floor(c * 100.0).cast("int")
    edges = {"south": box["lat_lo"], "north": box["lat_hi"], "west": box["lon_lo"], "east": box["lon_hi"]}
    rows = current.dropna(subset=["year", "latitude", "longitude"]).select("year", cell(F.col("latitude")).alias("lat_cell"), cell(F.col("longitude")).alias("lon_cell"))
    counts = rows.groupBy("year", "lat_cell", "lon_cell").agg(F.count("*").alias("x")).withColumns({k: cell(v) for k, v in edges.items()})
    inside = F.col("lat_cell").between(F.col("south"), F.col("north")) & F.col("lon_cell").between(F.col("west"), F.col("east"))
    counts = counts.where(inside)

    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = counts.withColumn("step", F.explode(steps)).withColumns({
        "lat_cell": F.col("lat_cell") + F.col("step.i"), "lon_cell": F.col("lon_cell") + F.col("step.j"), "own": (F.col("step.i") == 0) & (F.col("step.j") == 0),
    })
    sums = around.where(inside).groupBy("year", "lat_cell", "lon_cell", *edges).agg(
        F.sum("x").alias("s"), F.coalesce(F.sum(F.when(F.col("own"), F.col("x"))), F.lit(0)).alias("incident_count")
    )
    reach = lambda at, low, high: F.least(F.col(at) + 1, F.col(high)) - F.greatest(F.col(at) - 1, F.col(low)) + 1
    totals = counts.groupBy("year").agg(F.sum("x").alias("sum_x"), F.sum(F.col("x") * F.col("x")).alias("sum_x2"))
    scored = sums.join(totals, "year").withColumns({
        "n": (F.col("north") - F.col("south") + 1).cast("long") * (F.col("east") - F.col("west") + 1),
        "w": (reach("lat_cell", "south", "north") * reach("lon_cell", "west", "east")).cast("long"),
    })
    deviation = F.sqrt(F.expr("n * sum_x2 - sum_x * sum_x")) / F.col("n")
    spread = F.sqrt(F.expr("(n * w - w * w) / (n - 1)"))
    score = F.try_divide(F.col("s") - F.col("sum_x") / F.col("n") * F.col("w"), deviation * spread)
    return scored.where("n > 1").select("year", "lat_cell", "lon_cell", "incident_count", score.alias("z_score")).where(F.col("z_score") >= least_score)


def level_cuts(counts: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where to cut a series so that squared deviations from each part's mean, plus ``penalty`` a cut, are least.

    Every part has at least ``least`` values.  The best cuts of each beginning of the series are
    found from those of shorter ones.
    """
    n = len(counts)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, counts * counts))
    cost, back = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = -penalty
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        total = cost[start] + penalty + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        back[end] = total.argmin()
        cost[end] = total[back[end]]
    cuts = []
    while n and (n := int(back[n])):
        cuts.append(n)
    return cuts[::-1]


def level_shifts(current: DataFrame, group: str = "district", least_weeks: int = 13, strictness: float = 3.0) -> DataFrame:
    """Weeks in which a group's usual weekly number of incidents changed for good.

    All groups have a count for each week (from Monday) from the first to the last of any group.
    A level lasts ``least_weeks`` at least.  Each change costs ``strictness`` times the noise of
    the series (half the mean squared difference of successive weeks) times the logarithm of its
    length.  Rows without group or occurrence time are ignored.
    """
    week = F.to_date(F.date_trunc("week", "occurred_at"))
    weekly = current.dropna(subset=[group, "occurred_at"]).groupBy(group, week.alias("week")).agg(F.count("*").alias("n"))
    span = weekly.agg(F.struct(F.min("week").alias("first"), F.max("week").alias("last"))).scalar()
    weekly = weekly.select(group, "n", F.expr("unix_date(week)").alias("day"), F.unix_date(span["first"]).alias("first"), F.unix_date(span["last"]).alias("last"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        first = int(rows["first"].iloc[0])
        counts = np.zeros((int(rows["last"].iloc[0]) - first) // 7 + 1)
        counts[(rows["day"] - first) // 7] = rows["n"]
        noise = (np.diff(counts) ** 2).mean() / 2 if len(counts) > 1 else 0.0
        cuts = level_cuts(counts, least_weeks, strictness * noise * np.log(len(counts)))
        means = [part.mean() for part in np.split(counts, cuts)]
        days = [dt.date(1970, 1, 1) + dt.timedelta(first + 7 * c) for c in cuts]
        return pd.DataFrame({group: rows[group].iloc[0], "week_start": pd.Series(days, dtype=object), "level_before": means[:-1], "level_after": means[1:]})

    kind = current.schema[group].dataType.simpleString()
    return weekly.groupBy(group).applyInPandas(shifts, f"{group} {kind}, week_start date, level_before double, level_after double")
