"""A version table kept up to date by deliveries, with a record of every run beside it.

The table is a folder.  ``runs`` holds one row per finished run, with the names of the data
folders that make up the table after it; the other folders hold data.  A run first writes its
data and adds its row last, in a single file.  So a run that stops half-way leaves the table
as it was, and can be repeated.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.versions import create_version_table, latest_versions
from blotter.schema import TYPED_COLUMNS
from blotter.storage import new_location

#: Up to so many ids are sent to all tasks, so that the table isn't shuffled to find them.
BROADCAST_IDS = 2_000_000

_RUNS = "run int, delivery string, inserted long, updated long, incidents long, pending long, folders array<string>"


def _updated(rows: str = "") -> Column:
    """When a version was updated, null lowest."""
    at = F.col(f"{rows}updated_at")
    return F.struct(at.isNotNull().alias("has_update"), at.alias("updated_at"))


def _rank() -> Column:
    """What decides between versions of an incident, as in ``merge_versions``."""
    return F.struct(
        _updated().alias("updated"), (F.col("source") == "table").alias("stored"),
        F.col("received_at").isNotNull().alias("has_arrival"), F.col("received_at").alias("received_at"),
    )


def _ids(rows: DataFrame) -> DataFrame:
    """The ids of a few of the table's incidents, to be joined to all of its rows without sorting these."""
    ids = rows.select("id")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("shuffle_hash")


def changes_that_count(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The versions among ``changes`` that win over the stored ones, one per id and ``turn``.

    Turns are merged in ascending order, so a version also has to win over those of earlier turns.
    ``change`` is ``inserted`` for a new id, ``updated`` for a later update time, and ``replaced``
    where a record with the same update time arrived later.  Only the ids and times of the
    stored rows are read, once for all turns, and only delivered ids are grouped.
    """
    latest = latest_versions(changes.select(*TYPED_COLUMNS, F.lit("feed").alias("source"), "received_at", "turn"), ["id", "turn"])
    known = stored.join(_ids(changes), "id", "left_semi").groupBy("id").agg(F.max(_rank()).alias("stored_rank"))
    earlier = F.max("rank").over(Window.partitionBy("id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1))
    ranked = latest.join(known, "id", "left").withColumn("rank", _rank()).withColumn("known", F.greatest("stored_rank", earlier))
    change = F.when(F.col("known").isNull(), "inserted").when(_updated() > F.col("known.updated"), "updated").otherwise("replaced")
    return ranked.where(F.col("known").isNull() | (F.col("rank") > F.col("known"))).withColumn("change", change).drop("stored_rank", "rank", "known")


class DeliveredTable:
    """The version table in the folder ``path``.

    ``pending_share`` is the share of the incidents that may have changed since the table was
    last written as a whole; beyond it, the next run writes it anew.  So reading stays cheap, and
    the cost of rewriting is spread over as many changes as it serves.
    """

    def __init__(self, spark: SparkSession, path: str, pending_share: float = 0.1) -> None:
        self.spark, self.path, self.pending_share = spark, path.rstrip("/"), pending_share
        self._made: set[str] = set()

    def create(self, target: DataFrame) -> None:
        """Write typed current versions as the start of the table."""
        folder = self._new_folder("base")
        create_version_table(target, f"{self.path}/{folder}")
        self._finish(Row(run=0, delivery=None, inserted=0, updated=0, incidents=self._rows([folder]).count(), pending=0, folders=[folder]))

    def merge(self, changes: DataFrame, *deliveries: str) -> None:
        """Merge typed change records by the rules of ``merge_versions`` and record a run for each delivery.

        A column ``delivery`` of ``changes`` tells several deliveries apart; records of others than
        the given ones are left out.  They are merged in the given order, but compared with the table
        together, so that it is read once and not once a run, and only the last run may write it anew.
        """
        several = len(deliveries) > 1
        if several or "delivery" in changes.columns:
            turn = F.array_position(F.array(*map(F.lit, deliveries)), F.col("delivery")).cast("int")
            changes = changes.withColumn("turn", turn).where("turn > 0")
        else:
            changes = changes.withColumn("turn", F.lit(1))
        found = changes_that_count(self._rows(self.last_run().folders), changes)
        if several:
            compared = new_location(self.spark, "changes-by-turn")
            found.write.partitionBy("turn").parquet(compared)
            found = self.spark.read.schema(found.schema).parquet(compared)
        for i, delivery in enumerate(deliveries, 1):
            part = found.where(F.col("turn") == i) if several else found
            self._add(part.drop("turn"), delivery, may_rewrite=i == len(deliveries))

    def _add(self, found: DataFrame, delivery: str, may_rewrite: bool) -> None:
        """Add the winning versions of a delivery to the table and record the run."""
        last = self.last_run()
        folder = self._new_folder("changes")
        found.write.parquet(f"{self.path}/{folder}")
        counts = dict(self.spark.read.parquet(f"{self.path}/{folder}").groupBy("change").count().collect())
        inserted, pending = counts.get("inserted", 0), last.pending + sum(counts.values())
        incidents = last.incidents + inserted
        folders = last.folders + [folder] if counts else last.folders
        if may_rewrite and pending > self.pending_share * incidents:
            whole = self._new_folder("base")
            self._merged(folders).write.parquet(f"{self.path}/{whole}")
            folders, pending = [whole], 0
        self._finish(Row(run=last.run + 1, delivery=delivery, inserted=inserted, updated=counts.get("updated", 0),
                         incidents=incidents, pending=pending, folders=folders))

    def runs(self) -> DataFrame:
        """The record of runs; run 0 created the table."""
        return self.spark.read.schema(_RUNS).parquet(f"{self.path}/runs")

    def last_run(self) -> Row | None:
        """The latest finished run, or None before the table is created."""
        return self.runs().orderBy(F.desc("run")).first() if "runs" in self._stored_folders() else None

    def read(self) -> DataFrame:
        """The current version of every incident.  Read it before the next run, which may remove its files."""
        return self._versions(self.last_run().folders).select(*TYPED_COLUMNS, "source")

    def unneeded_folders(self) -> list[str]:
        """Data folders that are not part of the table, such as those of stopped runs.

        A run removes only folders that this object made.  Those of earlier sessions are listed
        here, for whoever looks after the storage.
        """
        needed = {"runs", *self.last_run().folders}
        return sorted(f"{self.path}/{name}" for name in self._stored_folders() if name not in needed)

    def _rows(self, folders: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return rows.select(*TYPED_COLUMNS, "source", "received_at")

    def _versions(self, folders: list[str]) -> DataFrame:
        return latest_versions(self._rows(folders))

    def _merged(self, folders: list[str]) -> DataFrame:
        """All current versions, to be written as a whole.

        The first folder has one version of each incident, and a later one only those that won over
        all before it.  So incidents without changes are copied, and only changes are grouped.
        """
        changes = self._rows(folders[1:])
        return self._rows(folders[:1]).join(_ids(changes), "id", "left_anti").unionByName(latest_versions(changes))

    def _new_folder(self, kind: str) -> str:
        folder = f"{kind}-{uuid.uuid4().hex[:12]}"
        self._made.add(folder)
        return folder

    def _finish(self, run: Row) -> None:
        self.spark.createDataFrame([run], _RUNS).coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        for folder in self._made - set(run.folders):
            path, files = self._hadoop_path(f"{self.path}/{folder}")
            files.delete(path, True)
            self._made.discard(folder)

    def _hadoop_path(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _stored_folders(self) -> list[str]:
        path, files = self._hadoop_path(self.path)
        return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
