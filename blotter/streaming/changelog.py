"""A replay-safe sink for streaming updates, and reading its latest rows.

Each micro-batch is written to its own folder ``batch_id=<n>``, replacing
that folder if the batch is replayed after a restart, so a batch is never
applied twice.  Reading keeps, per key, the row of the highest batch.  Now and
then these rows are written as a snapshot, and reading starts from the latest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.versions import latest_by


#: Batches between two snapshots.
SNAPSHOT_BATCHES = 50


def batch_writer(path: str, partition_by: Sequence[str] = (), keys: Sequence[str] = (),
                 snapshot_batches: int = SNAPSHOT_BATCHES) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``, optionally partitioned.

    With ``keys``, every ``snapshot_batches`` batches the latest row of each key is written as a snapshot.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
        if keys and (batch_id + 1) % snapshot_batches == 0:
            latest = read_latest(batch.sparkSession, path, keys, before=batch_id)
            latest.write.mode("overwrite").parquet(_snapshot_path(path, batch_id))

    return write


def _snapshot_path(path: str, batch_id: int | str) -> str:
    return f"{path.rstrip('/')}/_snapshots/through={batch_id}"


def _last_snapshot(spark: SparkSession, path: str, before: int | None) -> int | None:
    """The last batch that a finished snapshot covers, of those older than ``before``."""
    done = spark._jvm.org.apache.hadoop.fs.Path(_snapshot_path(path, "*") + "/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    batches = [int(status.getPath().getParent().getName().split("=")[1]) for status in found]
    return max((b for b in batches if before is None or b < before), default=None)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, path: str, empty: DataFrame | None = None) -> DataFrame:
    """All rows written by ``batch_writer``, with their ``batch_id``.

    Before the first batch is written the folder does not exist; then the
    rows of ``empty`` (a DataFrame with the batch schema, usually with no
    rows) are returned with a null ``batch_id``.
    """
    if empty is not None and not _exists(spark, path):
        return empty.withColumn("batch_id", F.lit(None).cast("int"))
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], empty: DataFrame | None = None,
                before: int | None = None) -> DataFrame:
    """Per key, the row from the latest batch that wrote it.  ``before`` leaves out snapshots of that batch and later ones."""
    rows = read_batches(spark, path, empty)
    last = _last_snapshot(spark, path, before)
    if last is not None:
        old = spark.read.parquet(_snapshot_path(path, last)).withColumn("batch_id", F.lit(last))
        rows = rows.where(F.col("batch_id") > last).unionByName(old)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return latest_by(rows, list(keys), [F.col("batch_id")], cols)
