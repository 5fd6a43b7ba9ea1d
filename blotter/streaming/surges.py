"""Alerts while the feed comes in: days on which a district has unusually many incidents.

A day's count holds the incidents received within two days of its end.  It is unusual if it
is at least ``LEAST_COUNT`` and more than three standard deviations above the mean of 28
earlier days, all of which are complete when the day begins.  So an alert can be raised
during the day, at the record that makes the count unusual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.versions import latest_by
from blotter.sources.feed import normalize_feed
from blotter.streaming.changelog import batch_writer, read_batches
from blotter.streaming.feed import DEFAULT_TRIGGER, read_feed_stream

#: The days compared with, as days before the one judged.
FIRST_PAST_DAY, LAST_PAST_DAY = 30, 3
PAST_DAYS = FIRST_PAST_DAY - LAST_PAST_DAY + 1
LEAST_COUNT = 3
ON_TIME_DAYS = 2

_ARRIVALS = "district int, day date, id long, received_at timestamp_ntz, batch_id int, year int"
_CHANGES = "district int, day date, incident_count long, usual_count double, raised_at timestamp_ntz, change string"
_VALUES = ["incident_count", "usual_count", "raised_at"]


def on_time_arrivals(records: DataFrame) -> DataFrame:
    """When each incident of a district and day was first received, for those received on time."""
    typed, _ = normalize_feed(records)
    day = F.to_date("occurred_at")
    on_time = F.col("received_at") <= F.to_timestamp_ntz(F.date_add(day, 1 + ON_TIME_DAYS))
    rows = typed.where(F.col("district").isNotNull() & on_time).select("district", day.alias("day"), "id", "received_at")
    return rows.groupBy("district", "day", "id").agg(F.min("received_at").alias("received_at"))


def _unusual(count: Column) -> Column:
    """Whether ``count`` is above mean + 3 * deviation of the past days, in whole numbers.

    With ``total`` and ``squares`` summed over n past days, n * count - total is n times the
    distance from the mean, and n * squares - total ** 2 is n * (n - 1) times the variance.
    """
    above = PAST_DAYS * count - F.col("total")
    spread = PAST_DAYS * F.col("squares") - F.col("total") * F.col("total")
    return (count >= LEAST_COUNT) & (above > 0) & ((PAST_DAYS - 1) * above * above > 9 * PAST_DAYS * spread)


def surge_alerts(arrivals: DataFrame) -> DataFrame:
    """One row per district and day with unusually many incidents, and when that first showed.

    ``arrivals`` has the rows of ``on_time_arrivals``, in any order, repeated or not.
    """
    firsts = arrivals.groupBy("district", "day", "id").agg(F.min("received_at").alias("received_at"))
    moments = firsts.groupBy("district", "day", "received_at").agg(F.count("id").alias("n"))
    past = Window.partitionBy("district").orderBy(F.unix_date("day")).rangeBetween(-FIRST_PAST_DAY, -LAST_PAST_DAY)
    counts = firsts.groupBy("district", "day").agg(F.count("id").alias("incident_count"))
    surges = counts.select(
        "district", "day", "incident_count",
        F.coalesce(F.sum("incident_count").over(past), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("incident_count") * F.col("incident_count")).over(past), F.lit(0)).alias("squares"),
    ).where(_unusual(F.col("incident_count")))
    so_far = F.sum("n").over(Window.partitionBy("district", "day").orderBy("received_at"))
    reached = moments.join(surges, ["district", "day"]).withColumn("so_far", so_far).where(_unusual(F.col("so_far")))
    return reached.groupBy("district", "day", "incident_count", (F.col("total") / PAST_DAYS).alias("usual_count")).agg(
        F.min("received_at").alias("raised_at")
    )


def _known_alerts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The last change of every alert, withdrawn ones included (their values are null)."""
    rows = read_batches(spark, path, spark.createDataFrame([], _CHANGES))
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return latest_by(rows, ["district", "day"], [F.col("batch_id")], _VALUES)


def _alert_changes(spark: SparkSession, out_path: str, batch_id: int) -> DataFrame:
    """What a batch's arrivals change in the alerts of earlier batches."""
    arrivals = spark.read.schema(_ARRIVALS).parquet(f"{out_path}/arrivals").where(F.col("batch_id") <= batch_id)
    first, last = arrivals.where(F.col("batch_id") == batch_id).agg(F.min("day"), F.max("day")).first()
    if first is None:
        return spark.createDataFrame([], _CHANGES)
    # A day's count bears on itself and on the days that are compared with it.
    judged = F.col("day").between(F.lit(first), F.date_add(F.lit(last), FIRST_PAST_DAY))
    earliest, latest = F.date_sub(F.lit(first), FIRST_PAST_DAY), F.date_add(F.lit(last), FIRST_PAST_DAY)
    read = arrivals.where(F.col("year").between(F.year(earliest), F.year(latest)) & F.col("day").between(earliest, latest))
    found = surge_alerts(read).where(judged)
    known = _known_alerts(spark, f"{out_path}/alerts", before=batch_id).where(judged)
    old = known.select("district", "day", F.struct(*_VALUES).alias("old"))
    new = found.select("district", "day", F.struct(*_VALUES).alias("new"))
    change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("updated")
    differs = ~F.col("old.incident_count").eqNullSafe(F.col("new.incident_count"))
    for value in _VALUES[1:]:
        differs |= ~F.col(f"old.{value}").eqNullSafe(F.col(f"new.{value}"))
    return new.join(old, ["district", "day"], "full").where(differs).select("district", "day", "new.*", change.alias("change"))


def start_surge_alerts(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write alerts to ``<out_path>/alerts`` while the feed comes in.

    Each batch adds its changes there: ``raised`` once per district and day, ``updated`` when
    later records change the count, and ``withdrawn`` if records read out of order show that the
    count was not unusual.  A batch replayed after a stop replaces its own changes, so no alert
    is lost or repeated.  Arrivals are kept by year; a batch reads only the years near its days.
    """
    keep, publish = batch_writer(f"{out_path}/arrivals", partition_by=["year"]), batch_writer(f"{out_path}/alerts")

    def apply(batch: DataFrame, batch_id: int) -> None:
        keep(on_time_arrivals(batch).withColumn("year", F.year("day")).hint("rebalance", "year"), batch_id)
        publish(_alert_changes(batch.sparkSession, out_path, batch_id), batch_id)

    records = read_feed_stream(spark, source_dir, max_files_per_trigger)
    return (
        records.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_surge_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts that stand now, with the latest count of their day."""
    return _known_alerts(spark, f"{out_path}/alerts").where(F.col("incident_count").isNotNull())
