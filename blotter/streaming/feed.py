"""Streaming jobs over the incident feed: continuous upsert, daily counts by district, arrest rate by year.

The feed arrives as Parquet files in a folder, read in arrival order.  Each
job keeps its progress (and, where it aggregates, its state) in a checkpoint
folder, so a stopped job resumes where it left off without losing or
re-applying records.  Jobs run with an ``availableNow`` trigger by default:
they process everything present and stop, which suits scheduled runs; pass
``trigger={"processingTime": "1 minute"}`` to keep one running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.aggregates import with_arrest_pct
from blotter.operators.versions import merge_into_table
from blotter.schema import FEED_SCHEMA
from blotter.sources.feed import normalize_feed
from blotter.streaming.changelog import batch_writer, read_latest

DEFAULT_TRIGGER = {"availableNow": True}
#: Bytes of feed files in a micro-batch, about.
BATCH_BYTES = 256 << 20


def read_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of delivered records, oldest files first, ``BATCH_BYTES`` at a time or so many files."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source_dir)


def _start(df: DataFrame, checkpoint: str, foreach, mode: str, trigger: dict | None) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(foreach)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_feed_upsert(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of feed records into the version table at ``table_path``.

    The table must exist (see ``operators.versions.create_version_table``).
    The merge keeps the greatest ``updated_at`` per id and is idempotent, so
    a batch replayed after a crash changes nothing, and the final table does
    not depend on how records were cut into batches.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        typed, _ = normalize_feed(batch)
        merge_into_table(table_path, typed)

    return _start(read_feed_stream(spark, source_dir, max_files_per_trigger), checkpoint, apply, "append", trigger)


def start_feed_quarantine(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write the feed records that the other jobs can't use, those without an integer key, to ``out_path``.

    Run it beside any of them, over the same folder.
    """
    _, unusable = normalize_feed(read_feed_stream(spark, source_dir, max_files_per_trigger))
    return unusable.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start(out_path)


def daily_counts_stream(records: DataFrame, on_time_hours: int = 48) -> DataFrame:
    """Streaming distinct-id counts per (district, occurrence day), all and on time.

    A record is on time when received no later than ``on_time_hours`` after
    the end of its day.  An id is counted at its first record of the day, and
    again at the first that is on time; the state store remembers both.  No
    watermark is set, so a day stays open for records that arrive months late.
    """
    typed, _ = normalize_feed(records)
    rows = typed.filter(F.col("occurred_at").isNotNull() & F.col("district").isNotNull()).select(
        "district", F.to_date("occurred_at").alias("day"), "id", "received_at"
    )
    deadline = F.to_timestamp_ntz(F.date_add("day", 1)) + F.make_dt_interval(F.lit(0), F.lit(on_time_hours))
    counted = F.when(F.col("received_at") <= deadline, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    firsts = rows.select("district", "day", "id", F.explode(counted).alias("on_time")).dropDuplicates()
    return firsts.groupBy("district", "day").agg(
        F.count_if(~F.col("on_time")).alias("incidents"), F.count_if("on_time").alias("on_time_incidents")
    )


def start_daily_counts(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Run ``daily_counts_stream``; each batch's changed days go to a replay-safe changelog at ``out_path``."""
    counts = daily_counts_stream(read_feed_stream(spark, source_dir, max_files_per_trigger))
    return _start(counts, checkpoint, batch_writer(out_path, keys=["district", "day"]), "update", trigger)


def read_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current count of every (district, day) written by ``start_daily_counts``."""
    empty = spark.createDataFrame([], "district int, day date, incidents bigint, on_time_incidents bigint")
    return read_latest(spark, out_path, ["district", "day"], empty).select("district", "day", "incidents", "on_time_incidents")


def latest_record_stream(records: DataFrame) -> DataFrame:
    """Streaming per-id state: the latest record's year and arrest flag, and whether it is ambiguous.

    The latest record has the greatest ``updated_at`` (null lowest), then the
    latest ``received_at``.  Two running maxima over the same ordering, one
    breaking ties by the greatest record hash and one by the least, detect
    distinct records tied for latest (``tied``).
    """
    typed, _ = normalize_feed(records)
    content = F.shiftright(F.xxhash64(F.to_json(F.struct(*[c for c in typed.columns if c != "received_at"]), {"ignoreNullFields": "false"})), 1)
    upd, rec = F.col("updated_at"), F.col("received_at")
    order = [upd.isNotNull().alias("a"), upd.alias("b"), rec.isNotNull().alias("c"), rec.alias("d")]
    state = typed.groupBy("id").agg(
        F.max(F.struct(*order, content.alias("h"), F.col("year").alias("year"), F.col("arrest").alias("arrest"))).alias("hi"),
        F.max(F.struct(*order, (-content).alias("h"))).alias("lo"),
    )
    return state.select(
        "id",
        F.col("hi.year").alias("year"),
        F.col("hi.arrest").alias("arrest"),
        (F.col("hi.h") != -F.col("lo.h")).alias("tied"),
    )


def start_arrest_rate(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Run ``latest_record_stream``; each batch's changed ids go to a replay-safe changelog at ``out_path``."""
    state = latest_record_stream(read_feed_stream(spark, source_dir, max_files_per_trigger))
    return _start(state, checkpoint, batch_writer(out_path, keys=["id"]), "update", trigger)


def read_arrest_rate(spark: SparkSession, out_path: str) -> DataFrame:
    """Per year, arrest and non-arrest counts of ids (by their latest record) and the arrest percentage."""
    empty = spark.createDataFrame([], "id bigint, year int, arrest boolean, tied boolean")
    latest = read_latest(spark, out_path, ["id"], empty)
    usable = latest.filter(~F.col("tied") & F.col("year").isNotNull() & F.col("arrest").isNotNull())
    counts = usable.groupBy("year").agg(
        F.count_if(F.col("arrest")).cast("bigint").alias("arrests"),
        F.count_if(~F.col("arrest")).cast("bigint").alias("non_arrests"),
    )
    return with_arrest_pct(counts)
