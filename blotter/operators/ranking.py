"""Global row numbering and per-group top-n, without funnelling rows into one task.

``number_rows`` gives consecutive positions in a global order.  A window
with no partition key would move every row into one task; instead the rows
are range-partitioned and sorted by Spark, each partition's rows are counted,
and each row's position is its index inside its partition plus the number of
rows in all earlier partitions.  Only the per-partition counts (one row per
partition, a proven bound) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.storage import materialize

ColumnOrName = str | Column


def number_rows(df: DataFrame, order: Sequence[ColumnOrName], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name`` = ``start``, ``start`` + 1, ... following ``order`` over the whole DataFrame.

    ``order`` must be a total order for positions to be repeatable; the
    caller adds tie-breaking keys.
    """
    tagged = materialize(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    index_in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .select(*df.columns, (index_in_part + F.col("_offset") + F.lit(start)).cast("int").alias(name))
    )


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` and number them 1..n.

    Spark plans the ``row_number() <= n`` filter as a window group limit,
    which keeps only each group's leading rows on the map side before the
    shuffle, so a group holding a third of the data still sends only ``n``
    rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)
