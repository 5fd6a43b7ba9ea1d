"""Incidents that recur: at one address, near each other, or more often than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import wall_seconds
from blotter.storage import materialize


def _plain_text(column: str) -> Column:
    """Upper-case text with single spaces inside and none outside."""
    return F.upper(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")))


def repeat_addresses(current: DataFrame, days: int = 30) -> DataFrame:
    """Addresses (block and location type) where an incident follows an earlier one within ``days``.

    Spellings that differ in case or white space are one address.  Incidents of the same moment
    don't repeat each other.  Rows without block, location type or occurrence time are ignored.
    """
    address = ["block", "location_description"]
    rows = current.dropna(subset=[*address, "occurred_at"]).select(*[_plain_text(c).alias(c) for c in address], "occurred_at")
    # The latest earlier moment is found among all rows, so that they are dealt out by address only, once.
    earlier = Window.partitionBy(*address).orderBy("seconds").rangeBetween(Window.unboundedPreceding, -1)
    timed = rows.withColumn("seconds", wall_seconds("occurred_at"))
    gaps = timed.withColumn("gap", F.col("seconds") - F.max("seconds").over(earlier))
    repeats = F.col("gap") <= days * 86_400
    found = gaps.groupBy(*address).agg(
        F.count("*").alias("incident_count"),
        F.count_if(repeats).alias("repeat_count"),
        (F.min("gap") / 86_400).alias("shortest_gap_days"),
        F.max(F.when(repeats, F.col("occurred_at"))).alias("last_repeat_at"),
    )
    return found.where("repeat_count > 0")


def _meeting_cells(moments: DataFrame, days: int, feet: float) -> tuple[DataFrame, DataFrame]:
    """Later and earlier moments, each copied to the cells where it may meet one within the limits.

    Cells are twice as wide as ``feet``, so what is near a moment lies in two cells along each axis.
    A later moment is copied along y and an earlier one along x, so a pair meets in just one cell
    and neither side needs a copy for every cell around it.
    """
    side = 2 * feet * 1.001  # a little larger, so that rounding never parts neighbours by two cells
    period = F.floor(F.col("t") / (days * 86_400))

    def own(axis: str) -> Column:
        return F.floor(F.col(axis) / side)

    def near(axis: str) -> Column:
        first = F.floor(F.col(axis) / side - 0.5)
        return F.explode(F.array(first, first + 1))

    later = moments.select("primary_type", "x", "y", "t", own("x").alias("cell_x"), near("y").alias("cell_y"), period.alias("period"))
    earlier = moments.select("*", own("y").alias("cell_y"), near("x").alias("cell_x")).withColumn("period", F.explode(F.array(period, period + 1)))
    return later, earlier.withColumnsRenamed({"x": "x0", "y": "y0", "t": "t0"})


def near_repeats(current: DataFrame, days: int = 14, feet: float = 1000.0) -> DataFrame:
    """Incidents that follow others of their type within ``days`` and ``feet``, with how many and how near.

    Incidents of the same type, place and moment are joined as one row with a count.  The few columns
    needed are stored first, since both sides of the join and the result start from them.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("x_coordinate", "y_coordinate")]
    rows = current.dropna(subset=["primary_type", "occurred_at"]).where(finite[0] & finite[1]).select(
        "id", "primary_type", (F.col("x_coordinate") + 0.0).alias("x"), (F.col("y_coordinate") + 0.0).alias("y"), wall_seconds("occurred_at").alias("t")
    )
    rows, place = materialize(rows), ["primary_type", "x", "y", "t"]
    later, earlier = _meeting_cells(rows.groupBy(*place).agg(F.count("*").alias("n")), days, feet)
    distance = F.sqrt((F.col("x") - F.col("x0")) ** 2 + (F.col("y") - F.col("y0")) ** 2)
    pairs = later.join(earlier, ["primary_type", "cell_x", "cell_y", "period"]).where((F.col("t0") < F.col("t")) & (F.col("t") - F.col("t0") <= days * 86_400))
    near = pairs.withColumn("feet", distance).where(F.col("feet") <= feet)
    found = near.groupBy(*place).agg(F.sum("n").alias("precursors"), F.min("feet").alias("nearest_feet"))
    return rows.join(found, place).select("id", "primary_type", "precursors", "nearest_feet")


def weekly_surges(current: DataFrame, weeks: int = 52) -> DataFrame:
    """How far each week's count per district and primary type lies from that of the ``weeks`` before.

    ``surge_score`` is the distance from their mean in sample standard deviations, null if they
    are all alike.  Weeks start on Monday; those without incidents count as 0 and get no row, nor
    do weeks with fewer than ``weeks`` weeks of data before them.
    """
    group = ["district", "primary_type"]
    week = F.to_date(F.date_trunc("week", F.to_date("occurred_at")))
    counts = current.dropna(subset=[*group, "occurred_at"]).groupBy(*group, week.alias("week_start")).agg(F.count("*").alias("incident_count"))
    before = Window.partitionBy(*group).orderBy(F.unix_date("week_start")).rangeBetween(-7 * weeks, -7)
    total = F.coalesce(F.sum("incident_count").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("incident_count") * F.col("incident_count")).over(before), F.lit(0))
    scored = counts.select("*", total.alias("total"), squares.alias("squares"))
    deviation = F.sqrt((weeks * F.col("squares") - F.col("total") * F.col("total")) / (weeks * (weeks - 1)))
    usual = F.col("total") / weeks
    first = counts.agg(F.date_add(F.min("week_start"), 7 * weeks)).scalar()
    return scored.where(F.col("week_start") >= first).select(
        *group, "week_start", "incident_count", usual.alias("usual_count"), F.try_divide(F.col("incident_count") - usual, deviation).alias("surge_score")
    )
