"""Jobs over the JSON incident feed: typed records, lookups, late first deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import delay_days
from blotter.operators import filters as flt
from blotter.plans.common import current_incidents, raw_incidents
from blotter.sources.feed import feed_records, normalize_feed, read_feed_json
from blotter.storage import new_location


def json_records(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every JSON incident record at ``path`` as it is, with the declared record schema."""
    return read_feed_json(spark, path, multi_line)


def normalize_feed_records(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Feed records as typed incident columns; records with a non-integer key are written to quarantine."""
    typed, bad = normalize_feed(feed_records(spark, tables_dir))
    bad.write.mode("errorifexists").parquet(quarantine_path or new_location(spark, "feed-quarantine"))
    return typed


def json_lookup_by_year(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """Feed records whose year text is exactly the given year."""
    return flt.lookup_by_year(feed_records(spark, tables_dir), year)


def json_lookup_by_field(spark: SparkSession, tables_dir: str, field: str = "primary_type", value: str = "THEFT") -> DataFrame:
    """Feed records whose ``field`` equals ``value`` as text."""
    return flt.lookup_by_field(feed_records(spark, tables_dir), field, value)


def late_feed_arrivals(spark: SparkSession, tables_dir: str, late_days: float = 30.0) -> DataFrame:
    """Per occurrence year, incidents first known through the feed and first delivered late.

    Feed-only ids are found with an anti-join against the distinct table ids;
    each id's first record (earliest ``received_at``, then earliest
    ``occurred_at``) is picked with a partial ``min`` aggregation.
    """
    typed, _ = normalize_feed(feed_records(spark, tables_dir))
    first = typed.groupBy("id").agg(
        F.min(F.struct("received_at", F.col("occurred_at").isNull().alias("_nul"), "occurred_at")).alias("_f")
    ).select("id", F.col("_f.received_at").alias("received_at"), F.col("_f.occurred_at").alias("occurred_at"))
    table_ids = raw_incidents(spark, tables_dir).select("id").distinct()
    feed_only = first.join(table_ids, "id", "left_anti").filter(F.col("occurred_at").isNotNull())
    delay = delay_days("occurred_at", "received_at")
    late = feed_only.withColumn("delay_days", delay).filter(F.col("delay_days") > F.lit(late_days))
    return late.groupBy(F.year("occurred_at").alias("year")).agg(
        F.count(F.lit(1)).alias("late_ids"), F.max("delay_days").alias("max_delay_days")
    )


def feed_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occurrence year of the feed record: records that insert, revise, or arrive stale.

    A record inserts when its id is not in the incident table, revises when
    its ``updated_at`` is later than the current table version's (or the
    table version has no readable update time), and is stale otherwise.  The
    current versions have one row per id, so the join never repeats feed
    records; adaptive execution splits a hot id's partition if one id holds
    many records.
    """
    typed, _ = normalize_feed(feed_records(spark, tables_dir))
    table = current_incidents(spark, tables_dir, []).select("id", F.col("updated_at").alias("_table_updated"), F.lit(True).alias("_known"))
    joined = typed.select("id", "occurred_at", "updated_at").join(table, "id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    newer = F.col("updated_at").isNotNull() & (F.col("_table_updated").isNull() | (F.col("updated_at") > F.col("_table_updated")))
    return joined.groupBy(F.year("occurred_at").alias("year")).agg(
        F.count_if(~known).cast("bigint").alias("new_records"),
        F.count_if(known & newer).cast("bigint").alias("revisions"),
        F.count_if(known & ~newer).cast("bigint").alias("stale_records"),
    )


def feed_revision_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occurrence year of the feed record: how long after the table version its revisions were made.

    A revision is a feed record for an id in the table whose ``updated_at`` is
    later than the current table version's.  The lag is the time between the
    two update times, in days.
    """
    typed, _ = normalize_feed(feed_records(spark, tables_dir))
    table = current_incidents(spark, tables_dir, []).select("id", F.col("updated_at").alias("_table_updated"))
    revisions = typed.select("id", "occurred_at", "updated_at").join(table, "id").filter(
        F.col("updated_at") > F.col("_table_updated")
    )
    lag = delay_days("_table_updated", "updated_at")
    return revisions.groupBy(F.year("occurred_at").alias("year")).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min(lag).alias("min_lag_days"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )
