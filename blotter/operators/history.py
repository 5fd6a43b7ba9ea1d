"""The past states of incidents, and the repair of fields that are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parse_incident_time
from blotter.operators.versions import latest_by
from blotter.schema import INCIDENT_COLUMNS, TYPED_COLUMNS

STATE = ["arrest", "iucr", "primary_type"]


def state_periods(table: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per incident and period in which its arrest flag and classification stayed the same.

    Both inputs have ``id``, ``updated_at`` and the state's columns, ``feed`` also ``received_at``.
    Of records with the same update time a table row counts before a feed record, then the feed
    record received last.  The last period has no end.
    """
    columns = ["id", "updated_at", *STATE]
    rows = table.select(*columns, F.lit(True).alias("stored"), F.lit(None).cast("timestamp_ntz").alias("received_at"))
    rows = rows.unionByName(feed.select(*columns, F.lit(False).alias("stored"), "received_at"))
    states = latest_by(rows, ["id", "updated_at"], [F.col("stored"), F.col("received_at").isNotNull(), F.col("received_at")], STATE)
    in_order = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())
    state = F.struct(*STATE)
    starts = states.withColumn("same", state.eqNullSafe(F.lag(state).over(in_order))).where("not same")
    return starts.select("id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_order).alias("valid_to"), *STATE)


def repair_fields(current: DataFrame, beats: DataFrame, codes: DataFrame) -> DataFrame:
    """Fill null fields from the incident's beat, offense code and occurrence time.

    Fields with a value never change.  ``filled`` lists the fields filled, in alphabetical order;
    ``complete`` tells whether no field is null any more.
    """
    by_beat, by_code = ["district", "ward", "community_area"], ["primary_type", "description", "fbi_code"]
    known = lambda table, key, names: table.select(key, *[F.col(c).alias(f"known_{c}") for c in names])
    joined = current.join(known(beats, "beat", by_beat), "beat", "left").join(known(codes, "iucr", by_code), "iucr", "left")
    joined = joined.withColumn("known_year", F.year(parse_incident_time("date")))
    names = sorted([*by_beat, *by_code, "year"])
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull() & F.col(f"known_{c}").isNotNull(), F.lit(c)) for c in names]))
    repaired = joined.select(*[F.coalesce(c, f"known_{c}").alias(c) if c in names else F.col(c) for c in INCIDENT_COLUMNS], filled.alias("filled"))
    complete = F.lit(True)
    for c in INCIDENT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return repaired.withColumn("complete", complete)


def change_log(table: DataFrame, feed: DataFrame) -> DataFrame:
    """What each feed record changed when it arrived, with the new values.

    ``table`` holds one typed version per id, ``feed`` typed records with ``received_at``.  Records
    apply in order of arrival: one that is newer than the version held replaces it, and so does an
    equally new one if that version came from the feed.  Records that change no value leave no row.
    ``changed_fields`` lists the columns with a new value in alphabetical order, for a new id those
    that are not null; ``previous_updated_at`` is the replaced version's update time.
    """
    fields = sorted(c for c in TYPED_COLUMNS if c != "id")
    held = table.join(feed.select("id").distinct(), "id", "left_semi").select("id", *fields, F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(True).alias("stored"))
    rows = held.unionByName(feed.select("id", *fields, "received_at", F.lit(False).alias("stored")))
    # A table row arrives first; records of one moment follow in a fixed order.
    in_order = Window.partitionBy("id").orderBy(F.desc("stored"), "received_at", "updated_at", F.xxhash64(*fields))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    age = F.struct(F.col("updated_at").isNotNull().alias("known"), "updated_at")
    rows = rows.withColumns({"newest": F.max(age).over(earlier), "from_table": F.max(F.when(F.col("stored"), age)).over(earlier)})
    applies = F.col("newest").isNull() | (age > F.col("newest")) | (age.eqNullSafe(F.col("newest")) & ~F.col("newest").eqNullSafe(F.col("from_table")))
    versions = rows.where(applies).withColumn("before", F.lag(F.struct(*fields)).over(in_order))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in fields]))
    log = versions.where("not stored").withColumn("changed_fields", changed).where("size(changed_fields) > 0 or before is null")
    return log.select(
        "id", "received_at", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
        "changed_fields", F.col("before.updated_at").alias("previous_updated_at"), *fields,
    )
