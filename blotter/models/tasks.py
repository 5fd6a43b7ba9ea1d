"""The three prediction tasks, their features, and training and scoring with MLlib.

* Arrest: one row per loaded incident; label 1/0 for arrest; features
  primary type code, domestic 1/0, beat, district code, ward, community area,
  year.
* Type: one row per loaded incident; label the primary type text; features
  arrest 1/0, domestic 1/0, beat, district code, ward, community area, year.
* Top type: one row per year and location (the most frequent type there);
  label that type; features year and location code.

Codes number a column's distinct values in ascending order over all task
rows.  Rows are split 70/30 by a hash of their key with seed 100, so the
split never depends on partitioning.  Text labels are numbered by training
frequency (ties by text) on the training rows only, and predictions are
decoded back to text, so a label seen only in test rows is simply a miss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from blotter.functions import flag_to_int, is_train
from blotter.operators.aggregates import top_value_by
from blotter.operators.encoding import category_dictionaries, encode_category
from blotter.storage import materialize

ARREST_FEATURES = ["primary_type_code", "domestic_flag", "beat", "district_code", "ward", "community_area", "year"]
TYPE_FEATURES = ["arrest_flag", "domestic_flag", "beat", "district_code", "ward", "community_area", "year"]
TOP_TYPE_FEATURES = ["year", "location_code"]


#: Forests learn from at least so many parts of a larger input.
LEAST_PARTS = 250_000


@dataclass
class TaskData:
    """Rows of one task: keys, label, feature columns, and whether the row trains."""

    rows: DataFrame
    keys: list[str]
    label: str
    features: list[str]
    text_label: bool
    dictionaries: dict[str, DataFrame] = field(default_factory=dict)


@dataclass
class TrainedTask:
    """A fitted model with its codes, and the scored test rows."""

    model: Model
    predictions: DataFrame
    task: TaskData
    labels: list[str] | None = None


def arrest_task(loaded: DataFrame, dictionaries: dict[str, DataFrame] | None = None, seed: int = 100) -> TaskData:
    d = dict(dictionaries or {})
    missing = [c for c in ("primary_type", "district") if c not in d]
    if missing:
        d.update(category_dictionaries(loaded, missing))
    rows, _ = encode_category(loaded, "primary_type", d["primary_type"])
    rows, _ = encode_category(rows, "district", d["district"])
    rows = rows.select(
        "id",
        flag_to_int("arrest").cast("double").alias("label"),
        *[flag_to_int("domestic").alias("domestic_flag") if c == "domestic_flag" else F.col(c) for c in ARREST_FEATURES],
        is_train("id", seed).alias("is_train"),
    )
    return TaskData(rows, ["id"], "label", ARREST_FEATURES, False, d)


def type_task(loaded: DataFrame, seed: int = 100) -> TaskData:
    rows, district = encode_category(loaded, "district")
    flags = {"arrest_flag": flag_to_int("arrest"), "domestic_flag": flag_to_int("domestic")}
    rows = rows.select(
        "id",
        F.col("primary_type").alias("label"),
        *[flags[c].alias(c) if c in flags else F.col(c) for c in TYPE_FEATURES],
        is_train("id", seed).alias("is_train"),
    )
    return TaskData(rows, ["id"], "label", TYPE_FEATURES, True, {"district": district})


def top_type_task(loaded: DataFrame, seed: int = 100) -> TaskData:
    pairs = top_value_by(loaded, ["year", "location_description"], count_order="numeric")
    rows, locations = encode_category(pairs, "location_description", code_name="location_code")
    key = F.concat_ws(":", F.col("year").cast("string"), F.col("location_description"))
    rows = rows.select(
        "year",
        "location_description",
        F.col("top_type").alias("label"),
        *TOP_TYPE_FEATURES[1:],
        is_train(key, seed).alias("is_train"),
    )
    return TaskData(rows, ["year", "location_description"], "label", TOP_TYPE_FEATURES, True,
                    {"location_description": locations})


def naive_bayes() -> NaiveBayes:
    """Multinomial naive Bayes with add-one smoothing."""
    return NaiveBayes(smoothing=1.0, modelType="multinomial")


def random_forest(seed: int = 100, **params) -> RandomForestClassifier:
    """A random forest with Spark's defaults (20 trees, depth 5, 32 bins, Gini) and a fixed seed."""
    return RandomForestClassifier(seed=seed, **params)


def weighted_rows(rows: DataFrame, columns: list[str], least_parts: int = LEAST_PARTS) -> DataFrame:
    """``columns`` of ``rows`` with a ``weight``, so that a model learns from equal rows at once.

    Every row counts.  Equal rows are put together in parts, each weighing at most a
    ``least_parts``-th of all rows (rounded up), since a forest draws whole parts for its trees.
    Up to ``least_parts`` rows stay as they are, each with weight 1.
    """
    size = -(-rows.count() // least_parts)
    if size <= 1:
        return rows.select(*columns, F.lit(1.0).alias("weight"))
    # In a fixed order, since a forest's draws depend on it.
    groups = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).sortWithinPartitions(*columns)
    parts = F.ceil(F.col("_n") / size).cast("int")
    return groups.select(*columns, F.explode(F.array_repeat(F.col("_n") / parts, parts)).alias("weight"))


def fit_and_score(task: TaskData, estimator, persist_training: bool = False) -> TrainedTask:
    """Fit ``estimator`` on the task's training rows and predict its test rows.

    Returns the fitted pipeline and ``keys..., label, prediction`` for each
    test row; text labels are numbered on the training rows and predictions
    decoded to text.
    """
    assembler = VectorAssembler(inputCols=task.features, outputCol="features")
    # The narrow task rows are written once; fitting and scoring read them
    # instead of rescanning and re-coding the source table.
    rows = materialize(task.rows)
    train = rows.filter(F.col("is_train"))
    test = rows.filter(~F.col("is_train"))
    labels = None
    if task.text_label:
        indexer = StringIndexer(inputCol=task.label, outputCol="label_index", stringOrderType="frequencyDesc").fit(train)
        labels = list(indexer.labels)
        train = indexer.transform(train)
        estimator = estimator.setLabelCol("label_index")
        decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    else:
        estimator = estimator.setLabelCol(task.label)
    fitted_input = assembler.transform(train).select("features", estimator.getLabelCol())
    if persist_training:
        fitted_input = fitted_input.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=[estimator]).fit(fitted_input)
    finally:
        if persist_training:
            fitted_input.unpersist()
    scored = model.transform(assembler.transform(test))
    if task.text_label:
        scored = decode.transform(scored)
        predictions = scored.select(*task.keys, F.col(task.label).alias("label"), F.col("predicted_label").alias("prediction"))
    else:
        predictions = scored.select(*task.keys, F.col(task.label).cast("double").alias("label"), F.col("prediction"))
    return TrainedTask(model, predictions, task, labels)


def assembled_features(task: TaskData) -> DataFrame:
    """Task rows with the feature columns packed into one unscaled numeric array."""
    vec = VectorAssembler(inputCols=task.features, outputCol="features").transform(task.rows)
    return vec.select(*task.keys, vector_to_array("features").alias("features"))
