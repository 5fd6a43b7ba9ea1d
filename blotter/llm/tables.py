"""Tables that an operator writes for itself while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.storage import new_location


def written(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write a table to the cluster's shared folder and read it again.

    It is computed once, outlives lost executors, and the planner knows its size.  ``options``
    go to the Parquet writer.
    """
    path = new_location(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
