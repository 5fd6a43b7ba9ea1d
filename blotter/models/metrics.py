"""Classification metrics computed from a confusion table, with no rows collected.

The confusion table has one row per (label, prediction) pair that occurs,
so its size is bounded by the square of the class count, whatever the
number of scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(F.count(F.lit(1)).alias("n"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label (a null label is a miss)."""
    hit = F.coalesce(F.col(label) == F.col(prediction), F.lit(False))
    return df.agg((F.count_if(hit) / F.count(F.lit(1))).cast("double").alias("accuracy"))


def weighted_f1(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: per-class F1 weighted by each class's number of true rows.

    With n_c true rows, m_c predicted rows and t_c correct rows of class c,
    the result is sum_c n_c * 2 t_c / (n_c + m_c) / sum_c n_c.
    """
    cm = confusion(df, label, prediction)
    true_rows = cm.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("n_c"))
    predicted = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("m_c"))
    correct = cm.filter(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("n").alias("t_c"))
    per_class = (
        true_rows.join(predicted, "c", "left")
        .join(correct, "c", "left")
        .select("n_c", F.coalesce("m_c", F.lit(0)).alias("m_c"), F.coalesce("t_c", F.lit(0)).alias("t_c"))
    )
    return per_class.agg(
        (F.sum(F.col("n_c") * 2.0 * F.col("t_c") / (F.col("n_c") + F.col("m_c"))) / F.sum("n_c")).cast("double").alias("weighted_f1")
    )


def scores(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with ``accuracy`` and ``weighted_f1``."""
    return accuracy(df, label, prediction).join(weighted_f1(df, label, prediction))
