"""How categories change the odds of an outcome when the others stay equal."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.storage import materialize

RESULT = "factor string, level string, incident_count long, odds_ratio double"


def odds_factors(rows: DataFrame, outcome: str, factors: Sequence[str]) -> DataFrame:
    """Odds ratio of each level of each factor against the factor's most frequent level.

    A logistic model with one effect per level, fitted to all rows; effects cost half their
    squares, which keeps rare levels near 1.  Equal rows are counted first, so the fit reads each
    combination of levels once.  Returns factor, level, incident_count and odds_ratio.  Rows with a
    null in ``outcome`` or a factor are ignored; if all rows have the same outcome, the result is
    empty.  The model holds a number per level on Spark's driver, as MLlib's models do.
    """
    spark = rows.sparkSession
    cells = rows.select(F.col(outcome).cast("double").alias("label"), *[F.col(c).cast("string").alias(c) for c in factors]).dropna()
    cells = materialize(cells.groupBy("label", *factors).agg(F.count("*").alias("n")))
    outcomes, total = cells.agg(F.count_distinct("label"), F.sum("n")).first()
    if outcomes < 2:
        return spark.createDataFrame([], RESULT)

    pairs = cells.select("n", F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("level")) for c in factors])).alias("at"))
    levels = pairs.groupBy("at.factor", "at.level").agg(F.sum("n").alias("incident_count"))
    # The most frequent level comes last, where the encoder leaves it out.
    order = levels.orderBy("factor", "incident_count", F.desc("level")).collect()
    by_factor = {c: [r.level for r in order if r.factor == c] for c in factors}
    varied = [c for c in factors if len(by_factor[c]) > 1]
    effects = {}
    if varied:
        for c in varied:
            index = spark.createDataFrame([(level, float(i)) for i, level in enumerate(by_factor[c])], f"`{c}` string, `{c}_index` double")
            cells = cells.join(index, c)
        columns = [f"{c}_effects" for c in varied]
        stages = [
            OneHotEncoder(inputCols=[f"{c}_index" for c in varied], outputCols=columns),
            VectorAssembler(inputCols=columns, outputCol="features"),
            # MLlib averages the loss over the rows, so the penalty is divided by their number too.
            LogisticRegression(weightCol="n", regParam=1.0 / total, standardization=False, tol=1e-13, maxIter=1000),
        ]
        fitted = Pipeline(stages=stages).fit(cells).stages[-1].coefficients.toArray().tolist()
        effects = dict(zip([(c, level) for c in varied for level in by_factor[c][:-1]], fitted, strict=True))
    return spark.createDataFrame([(r.factor, r.level, r.incident_count, math.exp(effects.get((r.factor, r.level), 0.0))) for r in order], RESULT)
