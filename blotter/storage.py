"""Where jobs keep written tables, checkpoints and stream progress.

Written data goes under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``, so every executor can read it and a lost executor
cannot take it away.  A new sub-folder is taken for every run; nothing that
a run did not make itself is ever removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints.

    Uses the SparkContext checkpoint folder (set from ``spark.checkpoint.dir``).
    Only a local session with no folder configured gets a fresh one in the
    local temp folder; a cluster session without one is an error, since a
    machine-local folder would be lost with its executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) read the setting from the session.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once and must not be recomputed
    differently, or where a job overwrites the data it was computed from.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
