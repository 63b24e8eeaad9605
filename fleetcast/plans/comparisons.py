"""Other ways to train the seven-day model, each compared with the saved one on the same
test rows: one model per aircraft type, with recent history, and other classifiers.

The saved model stays as it is. Loops run once per aircraft type or classifier; the
rows of each trial stay in Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, KEY
from fleetcast.operators import metrics, model, sampling
from fleetcast.plans import management as mgmt
from fleetcast.plans.analysis import ensure_model, store_tuning, weighted_rows
from fleetcast.plans.forecasts import BINARY_LABEL, QUALITY
from fleetcast.plans.reviews import build_history_training_set
from fleetcast.sources.store import store_for
from fleetcast.sources.tables import read_table

#: History features. An aircraft without a past week counts as unchanged and idle, one
#: without a known interruption as ten years without.
HISTORY_FEATURES = ("sensor_change", "week_hours", "quiet_days")
FILL_HISTORY = """SELECT *, coalesce(Sensor_avg - sensor_avg_7d, 0D) AS sensor_change,
    coalesce(flighthours_7d, 0D) AS week_hours, coalesce(days_since_interruption, 3650) AS quiet_days FROM __THIS__"""


def classifiers() -> dict[str, Estimator]:
    """The classifiers tried beside the decision tree, with fixed settings."""
    common = dict(labelCol="label", featuresCol="features", weightCol="weight")
    return {
        "random_forest": RandomForestClassifier(**common, numTrees=30, maxDepth=5, minInstancesPerNode=14, seed=model.TREE_SEED),
        "gradient_boosted_trees": GBTClassifier(**common, maxIter=10, maxDepth=3, minInstancesPerNode=14, seed=model.TREE_SEED),
        "logistic_regression": LogisticRegression(**common, maxIter=50, regParam=0.01),
    }


def _by_type(rows: DataFrame, prefix: str) -> DataFrame:
    """Quality per aircraft type, its columns marked with whose model it is."""
    report = metrics.quality_report(rows, by=("aircraft_type",), score="probability")
    return report.select("aircraft_type", *[F.col(c).alias(f"{prefix}_{c}") for c in QUALITY[1:]])


# ---------------------------------------------------------------- queries

def train_by_aircraft_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model per aircraft type beside the fleet's, on the type's test rows.

    A type whose train rows hold one class has no model of its own.
    """
    fleet, _ = ensure_model(spark, data_dir)
    register = read_table(spark, data_dir, "aircraft_register").where("aircraft_type is not null")
    training = mgmt.ensure_training_set(spark, data_dir)
    rows = sampling.assign_folds(sampling.assign_split(training.join(register.drop("fleet"), "aircraftid"))).persist()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    kept = ("aircraft_type", "label")
    types = train.groupBy("aircraft_type").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    scored = [model.predict(fleet, test.limit(0), keep=kept)]
    try:
        with store_for(spark, data_dir).run("type_models") as results:
            for n, (name, *_) in enumerate(types.orderBy("aircraft_type").collect()):
                own = sampling.with_class_weights(train.where(F.col("aircraft_type") == name))
                tuned = model.tune(own.withMetadata("label", BINARY_LABEL))
                place = f"type-{n}"
                model.save(tuned.model, results.path(f"{place}/model"))
                results.write(spark.createDataFrame([(name, model.feature_order(tuned.model))], "aircraft_type string, features array<string>"), f"{place}/info")
                scored.append(model.predict(tuned.model, test.where(F.col("aircraft_type") == name), keep=kept))
            counts = rows.groupBy("aircraft_type").agg(
                F.count_distinct("aircraftid").alias("n_aircraft"),
                F.count("*").alias("n_rows"),
                F.count_if(F.col("label") == 1.0).alias("n_positive"),
                F.count_if(F.col("split") == "test").alias("n_test"),
            )
            own_quality = _by_type(reduce(DataFrame.unionByName, scored), "type")
            fleet_quality = _by_type(model.predict(fleet, test, keep=kept), "fleet")
            results.write(counts.join(own_quality, "aircraft_type", "left").join(fleet_quality, "aircraft_type", "left"), "quality")
    finally:
        rows.unpersist()
    return results.read("quality")


def train_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model beside one that also knows each aircraft's recent history."""
    same_day, _ = ensure_model(spark, data_dir)
    rows = weighted_rows(build_history_training_set(spark, data_dir)).persist()
    try:
        with store_for(spark, data_dir).run("history_model") as results:
            tuned = model.tune(
                rows.where("split = 'train'"), features=(*FEATURES, *HISTORY_FEATURES), prepare=(SQLTransformer(statement=FILL_HISTORY),)
            )
            model.save(tuned.model, results.path("model"))
            store_tuning(tuned, results)
            test = rows.where("split = 'test'")
            scored = reduce(DataFrame.unionByName, [
                model.predict(m, test, keep=("label",)).withColumn("feature_set", F.lit(name))
                for name, m in (("same_day", same_day), ("history", tuned.model))
            ])
            quality = metrics.quality_report(scored, by=("feature_set",), score="probability")
            results.write(quality.select("feature_set", F.lit(rows.count()).alias("n_rows"), F.col("n_rows").alias("n_test"), *QUALITY), "quality")
    finally:
        rows.unpersist()
    return results.read("quality")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved tree beside three other classifiers; the best by cross-validation is saved."""
    tree, run = ensure_model(spark, data_dir)
    rows = weighted_rows(mgmt.ensure_training_set(spark, data_dir)).withMetadata("label", BINARY_LABEL).persist()
    fitted = {"decision_tree": (tree, run.read("cv_grid").where("is_best").first()["mean_f1"])}
    try:
        for name, classifier in classifiers().items():
            pipeline = model.ParallelPipeline(stages=[model.assembler(), classifier])
            found = model.cross_validate(rows.where("split = 'train'"), pipeline, [{}])
            fitted[name] = (found.bestModel, float(found.avgMetrics[0]))
        best = max(fitted, key=lambda name: fitted[name][1])
        with store_for(spark, data_dir).run("best_classifier") as results:
            model.save(fitted[best][0], results.path("model"))
            scored = reduce(DataFrame.unionByName, [
                model.predict(m, rows.where("split = 'test'"), keep=("label",)).withColumn("model", F.lit(name)) for name, (m, _) in fitted.items()
            ])
            scores = spark.createDataFrame([(name, f1, name == best) for name, (_, f1) in fitted.items()], "model string, cv_f1 double, is_best boolean")
            quality = metrics.quality_report(scored, by=("model",), score="probability")
            results.write(scores.join(quality, "model").select("model", "cv_f1", "is_best", F.col("n_rows").alias("n_test"), *QUALITY), "quality")
    finally:
        rows.unpersist()
    return results.read("quality")
