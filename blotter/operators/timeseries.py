"""Time-based reports over current incident versions: delays, months, rolling windows, weekday profile.

Rolling and year-over-year figures are computed on pre-aggregated daily or
yearly counts, so a window never holds more than one row per day (or year)
of a group, however many incidents fall in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import delay_days


def report_delay_by_year(current: DataFrame) -> DataFrame:
    """Per stored year: incidents and the min, mean and max days from occurrence to last update."""
    rows = current.filter(F.col("occurred_at").isNotNull() & F.col("updated_at").isNotNull() & F.col("year").isNotNull())
    delay = delay_days("occurred_at", "updated_at")
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.min(delay).alias("min_delay_days"),
        F.avg(delay).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )


def approx_delay_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per primary type: row count and approximate 50th, 90th and 99th percentile update delay in days.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges sketches across tasks; its rank error is at most ``1/accuracy``
    of the group's rows.
    """
    rows = current.filter(
        F.col("primary_type").isNotNull() & F.col("occurred_at").isNotNull() & F.col("updated_at").isNotNull()
    )
    q = F.percentile_approx(delay_days("occurred_at", "updated_at"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("primary_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "primary_type", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def monthly_counts_by_type(current: DataFrame) -> DataFrame:
    """Incident counts per calendar year, month of occurrence and primary type."""
    rows = current.filter(F.col("occurred_at").isNotNull() & F.col("primary_type").isNotNull())
    return rows.groupBy(
        F.year("occurred_at").alias("year"), F.month("occurred_at").alias("month"), "primary_type"
    ).agg(F.count(F.lit(1)).alias("incident_count"))


def rolling_counts(current: DataFrame, group: str = "district", days: int = 28) -> DataFrame:
    """For each group and day with incidents: the day's count and the count over ``days`` days ending that day."""
    rows = current.filter(F.col(group).isNotNull() & F.col("occurred_at").isNotNull())
    daily = rows.groupBy(group, F.to_date("occurred_at").alias("day")).agg(F.count(F.lit(1)).alias("day_count"))
    w = Window.partitionBy(group).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn(f"rolling_{days}", F.sum("day_count").over(w))


def hour_weekday_profile(current: DataFrame) -> DataFrame:
    """Share of incidents per weekday (1 = Monday .. 7 = Sunday) and hour of occurrence."""
    rows = current.filter(F.col("occurred_at").isNotNull())
    counts = rows.groupBy(
        (F.weekday("occurred_at") + 1).alias("weekday"), F.hour("occurred_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("incident_count"))
    # At most 7 x 24 rows reach this window.
    total = F.sum("incident_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.col("incident_count") / total * F.lit(100.0))


def year_over_year_change(current: DataFrame, group: str = "primary_type") -> DataFrame:
    """Per group and stored year: count, the previous year's count (0 if none) and the change in percent."""
    rows = current.filter(F.col(group).isNotNull() & F.col("year").isNotNull())
    counts = rows.groupBy(group, "year").agg(F.count(F.lit(1)).alias("incident_count"))
    prev = counts.select(group, (F.col("year") + 1).alias("year"), F.col("incident_count").alias("prev_count"))
    return (
        counts.join(prev, [group, "year"], "left")
        .withColumn("prev_count", F.coalesce(F.col("prev_count"), F.lit(0)).cast("bigint"))
        .withColumn(
            "change_pct",
            F.when(F.col("prev_count") > 0, (F.col("incident_count") - F.col("prev_count")) / F.col("prev_count") * F.lit(100.0)),
        )
    )
