"""Model jobs: features, label index, split, naive Bayes and forest classifiers, metrics, feed scoring.

Each ``nb_*`` / ``rf_*`` query returns the scored test rows.  ``train_*``
functions return the fitted model, its category codes and the scores, for
callers that want to keep the model or score new data.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import flag_to_int, is_train
from blotter.models import forecast, metrics
from blotter.models.tasks import (
    ARREST_FEATURES,
    TrainedTask,
    arrest_task,
    assembled_features,
    fit_and_score,
    naive_bayes,
    random_forest,
    top_type_task,
    type_task,
    weighted_rows,
)
from blotter.operators import encoding
from blotter.operators.places import city_box, inside_box
from blotter.operators.ranking import number_rows
from blotter.operators.versions import latest_by
from blotter.plans.common import current_incidents, loaded_incidents, raw_incidents
from blotter.schema import TYPED_COLUMNS
from blotter.sources.feed import feed_records, normalize_feed
from blotter.sources.incidents import read_and_load_incidents
from blotter.sources.reference import read_beats
from blotter.storage import materialize, new_location


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded incidents with category codes and 0/1 flags."""
    coded, _ = encoding.prepare_features(loaded_incidents(spark, tables_dir))
    return coded.select("id", "primary_type_code", "district_code", "location_code", "description_code",
                        "domestic_flag", "arrest_flag")


def encode_category(spark: SparkSession, tables_dir: str, column: str = "primary_type") -> DataFrame:
    """Incidents with ``column`` replaced by codes 0..k-1 in ascending value order (null rows dropped)."""
    coded, _ = encoding.encode_category(raw_incidents(spark, tables_dir), column)
    return coded.select("id", column, f"{column}_code")


def index_label(spark: SparkSession, tables_dir: str, column: str = "primary_type") -> DataFrame:
    """Label index by descending frequency, ties by text: the numbering ``StringIndexer`` uses."""
    counts = loaded_incidents(spark, tables_dir).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    numbered = number_rows(counts, [F.col("row_count").desc(), F.col(column).asc()], name="label_index", start=0)
    return numbered.select(column, "row_count", F.col("label_index").cast("double"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Arrest-task features of every loaded incident as one unscaled numeric array."""
    return assembled_features(arrest_task(loaded_incidents(spark, tables_dir)))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 100, train_pct: int = 70) -> DataFrame:
    """Training or test side of every loaded incident, from a hash of its id."""
    return loaded_incidents(spark, tables_dir).select("id", is_train("id", seed, train_pct).alias("is_train"))


def train_nb_arrest(spark: SparkSession, tables_dir: str) -> TrainedTask:
    return fit_and_score(arrest_task(loaded_incidents(spark, tables_dir)), naive_bayes())


def nb_arrest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_nb_arrest(spark, tables_dir).predictions


def nb_primary_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_and_score(type_task(loaded_incidents(spark, tables_dir)), naive_bayes()).predictions


def nb_top_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_and_score(top_type_task(loaded_incidents(spark, tables_dir)), naive_bayes()).predictions


def rf_arrest(spark: SparkSession, tables_dir: str, seed: int = 100) -> DataFrame:
    return fit_and_score(arrest_task(loaded_incidents(spark, tables_dir)), random_forest(seed), True).predictions


def rf_primary_type(spark: SparkSession, tables_dir: str, seed: int = 100) -> DataFrame:
    return fit_and_score(type_task(loaded_incidents(spark, tables_dir)), random_forest(seed), True).predictions


def rf_top_type(spark: SparkSession, tables_dir: str, seed: int = 100) -> DataFrame:
    return fit_and_score(top_type_task(loaded_incidents(spark, tables_dir)), random_forest(seed), True).predictions


def rf_arrest_tuned_cv(spark: SparkSession, tables_dir: str, seed: int = 100, folds: int = 3,
                       depths: tuple[int, ...] = (4, 8), trees: tuple[int, ...] = (10, 30)) -> DataFrame:
    """Choose forest depth and tree count by k-fold cross-validation on the training rows, then score the test rows.

    The result carries the chosen ``max_depth`` and ``num_trees`` beside each
    test row's label and prediction.  Equal training rows are weighted together,
    so that the forests' work grows with the different rows.
    """
    task = arrest_task(loaded_incidents(spark, tables_dir))
    rf = random_forest(seed).setLabelCol("label").setWeightCol("weight")
    grid = ParamGridBuilder().addGrid(rf.maxDepth, list(depths)).addGrid(rf.numTrees, list(trees)).build()
    cv = CrossValidator(
        estimator=rf,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(labelCol="label", weightCol="weight", metricName="f1"),
        numFolds=folds,
        seed=seed,
        parallelism=2,
    )
    assembler = VectorAssembler(inputCols=task.features, outputCol="features")
    rows = weighted_rows(task.rows.filter(F.col("is_train")), [*task.features, "label"])
    train = assembler.transform(rows).select("features", "label", "weight").persist()
    try:
        best = cv.fit(train).bestModel
    finally:
        train.unpersist()
    scored = best.transform(assembler.transform(task.rows.filter(~F.col("is_train"))))
    return scored.select(
        "id", "label", "prediction",
        F.lit(best.getOrDefault("maxDepth")).alias("max_depth"),
        F.lit(best.getNumTrees).alias("num_trees"),
    )


def evaluate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the arrest naive Bayes model on its test rows."""
    return metrics.accuracy(nb_arrest(spark, tables_dir))


def evaluate_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of the arrest naive Bayes model on its test rows."""
    return metrics.weighted_f1(nb_arrest(spark, tables_dir))


def score_feed_arrest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each feed id's latest record with the arrest model trained on the incident table.

    The latest record per id has the greatest ``updated_at`` (null lowest),
    then the latest ``received_at``.  Records with a null feature, or a type
    or district the model's codes do not know, are skipped.
    """
    trained = train_nb_arrest(spark, tables_dir)
    typed, _ = normalize_feed(feed_records(spark, tables_dir))
    upd, rec = F.col("updated_at"), F.col("received_at")
    latest = latest_by(typed, ["id"], [upd.isNotNull(), upd, rec.isNotNull(), rec],
                       [c for c in TYPED_COLUMNS if c != "id"] + ["received_at"])
    needed = ["primary_type", "domestic", "beat", "district", "ward", "community_area", "year"]
    complete = latest.na.drop(how="any", subset=needed)
    task = arrest_task(complete, trained.task.dictionaries)
    scored = trained.model.transform(VectorAssembler(inputCols=ARREST_FEATURES, outputCol="features").transform(task.rows))
    labels = complete.select("id", F.col("arrest").cast("double").alias("label"))
    return scored.select("id", "prediction").join(labels, "id").select("id", "label", "prediction")


def hotspot_kmeans(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 100) -> DataFrame:
    """Cluster positioned current incidents into ``k`` spatial hot spots.

    Clusters and their centres come from positions inside the city (the box
    of beat centres widened by 0.05 degrees), so that stray coordinates cannot
    claim a cluster.  Every positioned incident is then counted in the nearest
    one.  Returns each cluster's centre, size and arrest share.
    """
    cur = current_incidents(spark, tables_dir, ["latitude", "longitude", "arrest"])
    rows = cur.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    inside = rows.filter(inside_box(city_box(read_beats(spark, tables_dir))))
    to_points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(to_points(inside))
    centers = [center.tolist() for center in model.clusterCenters()]
    center_of = F.element_at(F.lit(centers), F.col("cluster") + 1)
    return model.transform(to_points(rows)).groupBy("cluster").agg(
        F.first(center_of[0]).alias("center_latitude"),
        F.first(center_of[1]).alias("center_longitude"),
        F.count(F.lit(1)).alias("incidents"),
        (F.avg(flag_to_int("arrest")) * F.lit(100.0)).alias("arrest_pct"),
    )


TASKS = {"arrest": arrest_task, "type": type_task, "top_type": top_type_task}
ESTIMATORS = {"naive_bayes": naive_bayes, "random_forest": random_forest}


def run_model_job(spark: SparkSession, input_path: str, task: str = "arrest", estimator: str = "naive_bayes",
                  model_dir: str | None = None, fmt: str | None = None) -> DataFrame:
    """Train a classifier on an incident extract and report its test scores.

    Loads the extract as every job does, builds the task's rows, fits on the
    training side and scores the test side.  Returns one row with
    ``accuracy`` and ``weighted_f1``.  With ``model_dir``, the fitted
    pipeline is saved under ``model_dir/model``, each category dictionary
    under ``model_dir/codes/<column>`` and the label numbering (text labels)
    under ``model_dir/labels``, so new rows can be coded and scored the same
    way.
    """
    loaded = read_and_load_incidents(spark, input_path, fmt)
    trained = fit_and_score(TASKS[task](loaded), ESTIMATORS[estimator](), persist_training=estimator == "random_forest")
    if model_dir:
        trained.model.write().overwrite().save(f"{model_dir}/model")
        for column, dictionary in trained.task.dictionaries.items():
            dictionary.write.mode("overwrite").parquet(f"{model_dir}/codes/{column}")
        if trained.labels is not None:
            spark.createDataFrame(list(enumerate(trained.labels)), "label_index int, label string").write.mode(
                "overwrite"
            ).parquet(f"{model_dir}/labels")
    return metrics.scores(trained.predictions)


def forecast_monthly_counts_by_district(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Forecast each district's incidents in the last 12 months from the time before, next to what happened.

    The model (``levels``, ``seasons``) and the mean absolute errors of the forecast and of last
    year's counts (``errors``) are written as tables under ``path``.
    """
    path = path or new_location(spark, "monthly-forecast")
    counts = materialize(forecast.monthly_counts(current_incidents(spark, tables_dir, ["district"])))
    last = counts.agg(F.coalesce(F.max("month"), F.lit(0))).first()[0]
    forecast.fit_levels(counts, F.lit(last - 11)).write.parquet(f"{path}/levels")
    forecast.fit_seasons(counts, F.lit(last - 11)).write.parquet(f"{path}/seasons")

    months = counts.select("district").distinct().withColumn("month", F.explode(F.sequence(F.lit(last - 11), F.lit(last))))
    past = counts.select("district", (F.col("month") + 12).alias("month"), F.col("n").alias("last_year"))
    known = months.join(counts, ["district", "month"], "left").join(past, ["district", "month"], "left").fillna(0, ["n", "last_year"])
    expected = forecast.forecast(known, spark.read.parquet(f"{path}/levels"), spark.read.parquet(f"{path}/seasons"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    found = materialize(expected.select("district", first_day.alias("month"), F.col("n").alias("actual"), "last_year", "forecast"))
    errors = [F.avg(F.abs(F.col("actual") - F.col(c))).alias(f"{c}_error") for c in ("forecast", "last_year")]
    found.agg(*errors).write.parquet(f"{path}/errors")
    return found
