"""Incident versions: keep the current one per id, and merge change records into a table.

An incident id can appear many times (earlier versions and exact repeats),
and one id could in principle hold a large share of all rows.  Picking the
current version is therefore a grouped ``max`` over a struct whose leading
fields are the ordering keys: Spark runs it as a partial aggregation on every
map task before the shuffle, so each task sends at most one row per id
however skewed the ids are, and the pick is repeatable because the struct
compares every field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse_incident_time
from blotter.schema import INCIDENT_COLUMNS, TYPED_COLUMNS


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[Column], columns: Sequence[str],
              count_name: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values, with ``columns``.

    ``order`` entries compare in turn; put ``x.isNotNull()`` before a
    nullable key to rank null lowest.  Ties on ``order`` go to the greatest
    remaining column values.  ``count_name`` adds the number of rows per key.
    """
    keys = list(key)
    payload = [c for c in columns if c not in keys]
    names = [f"_o{i}" for i in range(len(order))]
    # The ordering keys are computed once per row, before the aggregate.
    staged = df.select(*keys, *[o.alias(n) for o, n in zip(order, names)], *payload)
    best = F.max(F.struct(*[F.col(n) for n in names], *[F.col(c) for c in payload])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_name)] if count_name else [])
    out = staged.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload], *([count_name] if count_name else []))


def current_versions(df: DataFrame, columns: Sequence[str] | None = None, count_name: str | None = "version_count") -> DataFrame:
    """The current version of each incident: the row with the latest ``updated_on``.

    ``updated_on`` is read like occurrence times; null or unreadable text
    ranks below every time.  Exact repeats collapse.  ``columns`` limits the
    carried columns (the scan then reads only those); by default all 22.
    ``version_count`` counts the id's rows, repeats included.
    """
    cols = [c for c in (INCIDENT_COLUMNS if columns is None else columns) if c != "id"]
    staged = df.withColumn("_upd", parse_incident_time("updated_on"))
    return latest_by(staged, ["id"], [F.col("_upd").isNotNull(), F.col("_upd")], cols, count_name)


def typed_current_versions(df: DataFrame, columns: Sequence[str] | None = None,
                           count_name: str | None = None) -> DataFrame:
    """Current versions with ``occurred_at`` and ``updated_at`` parsed from ``date`` and ``updated_on``.

    ``columns`` names the raw columns to carry (``date`` and ``updated_on``
    are always carried); the result replaces them by the parsed times.
    """
    cols = list(dict.fromkeys(list(INCIDENT_COLUMNS if columns is None else columns) + ["date", "updated_on"]))
    cur = current_versions(df, cols, count_name)
    out = []
    for c in cur.columns:
        if c == "date":
            out.append(parse_incident_time("date").alias("occurred_at"))
        elif c == "updated_on":
            out.append(parse_incident_time("updated_on").alias("updated_at"))
        else:
            out.append(F.col(c))
    return cur.select(*out)


def merge_versions(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge typed change records into typed current versions, one row per id.

    For each id the version with the greatest ``updated_at`` wins (null
    lowest).  A tie keeps the row that came from the incident table; among
    tied change records the one received last wins.  ``source`` records
    where the kept version came from, and ``received_at`` stays with change
    records, so a row merged earlier ranks exactly as it did when it arrived.
    The merge is one grouped ``max`` over a total order, so it is
    order-independent and idempotent: the result does not depend on how the
    changes are cut into batches, and merging the same changes again changes
    nothing.
    """
    return latest_versions(_with_origin(target, "table").unionByName(_with_origin(changes.drop("source"), "feed")))


def _with_origin(df: DataFrame, source: str) -> DataFrame:
    """The stored columns; rows without an origin get ``source``, and a null arrival time if they have none."""
    return df.select(
        *TYPED_COLUMNS,
        (F.col("source") if "source" in df.columns else F.lit(source)).alias("source"),
        (F.col("received_at") if "received_at" in df.columns else F.lit(None).cast("timestamp_ntz")).alias("received_at"),
    )


def latest_versions(rows: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """The row of each id, or other ``key``, that wins by the rules of ``merge_versions``, from rows of version tables."""
    order = [
        F.col("updated_at").isNotNull(),
        F.col("updated_at"),
        F.col("source") == F.lit("table"),
        F.col("received_at").isNotNull(),
        F.col("received_at"),
    ]
    return latest_by(rows, key, order, [c for c in rows.columns if c not in key])


def create_version_table(target: DataFrame, path: str) -> None:
    """Write typed current versions as a table that ``merge_into_table`` adds changes to."""
    _with_origin(target, "table").write.mode("errorifexists").parquet(path)


def merge_into_table(path: str, changes: DataFrame) -> None:
    """Add typed change records to the version table at ``path``.

    Changes are appended, so a batch costs what it holds, however large the
    table is, and no stored file is ever replaced.  Readers pick each id's
    version.  Adding the same changes again, or all of them after a stop
    half-way, gives the same versions.
    """
    _with_origin(changes.drop("source"), "feed").write.mode("append").parquet(path)


def read_version_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every id in a version table (see ``merge_versions`` for which one wins)."""
    return latest_versions(spark.read.parquet(path)).select(*TYPED_COLUMNS, "source")


def compact_version_table(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the current versions of the table at ``path`` as a new table, which later merges go to.

    Run it now and then, so that reading does not slow down with the number of past changes.
    """
    create_version_table(latest_versions(spark.read.parquet(path)), new_path)


def undisputed_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each id's ``columns`` in its latest record, without ids whose latest records differ in them.

    ``records`` are the rows of a version table; which ones are latest follows ``merge_versions``.
    """
    rank = F.struct(F.col("updated_at").isNotNull(), "updated_at", F.col("source") == "table", F.col("received_at").isNotNull(), "received_at")
    values = F.struct(*columns)
    ranked = records.groupBy("id", rank.alias("rank")).agg(F.min(values).alias("least"), F.max(values).alias("most"))
    latest = ranked.groupBy("id").agg(F.max(F.struct("rank", "least", "most")).alias("latest"))
    return latest.where(F.col("latest.least").eqNullSafe(F.col("latest.most"))).select("id", "latest.least.*")
