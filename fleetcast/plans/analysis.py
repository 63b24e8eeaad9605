"""Data analysis: weigh, split, tune, save and evaluate the decision tree.

The stored training set is read once and cached for the 27 cross-validation
fits and the refit; the data are aircraft-days, bounded by fleet size and
calendar. Split and folds come from key hashes, so a rerun on the same input
gives the same model. The tuned model, its feature order, the grid scores
and the quality table are stored as one run and shared by every scoring job. A run
that fails leaves the last complete one in use.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, FOLD_SEED, KEY, SPLIT_SEED
from fleetcast.operators import metrics, model, sampling
from fleetcast.plans.management import ensure_training_set
from fleetcast.sources.store import TableStore, store_for


def weighted_rows(training: DataFrame, weighting: str = "balanced") -> DataFrame:
    """Training rows with class weight, split and fold."""
    rows = sampling.with_class_weights(training, weighting)
    return sampling.assign_folds(sampling.assign_split(rows))


def _quality_table(scored: DataFrame, score: str, area_name: str) -> DataFrame:
    report = metrics.quality_report(scored, by=("split",), score=score)
    return report.withColumnRenamed("area_under_pr", area_name)


def run_training(spark: SparkSession, data_dir: str) -> TableStore:
    """Tune on the train split; store the model with its quality on train and test."""
    rows = weighted_rows(ensure_training_set(spark, data_dir)).persist()
    try:
        with store_for(spark, data_dir).run("training_run") as results:
            tuned = model.tune(rows.where(F.col("split") == "train"))
            model.save(tuned.model, results.path("model"))
            store_tuning(tuned, results)
            scored = model.predict(tuned.model, rows, keep=(*KEY, "label", "split"))
            quality = _quality_table(scored, "probability", "area_under_pr").select(
                "split",
                "n_rows",
                "accuracy",
                "recall",
                "area_under_pr",
                F.lit(tuned.best_max_depth).alias("best_max_depth"),
                F.lit(tuned.best_min_rows).alias("best_min_rows"),
            )
            results.write(quality, "metrics")
    finally:
        rows.unpersist()
    return results


def store_tuning(tuned: model.TunedModel, results: TableStore) -> None:
    """Store the grid scores and what the model was trained with."""
    spark, best = results.spark, (tuned.best_max_depth, tuned.best_min_rows)
    grid = spark.createDataFrame(
        [(d, m, s, (d, m) == best) for d, m, s in tuned.grid],
        "max_depth int, min_rows_per_node int, mean_f1 double, is_best boolean",
    )
    results.write(grid, "cv_grid")
    info = spark.createDataFrame(
        [(model.feature_order(tuned.model), *best, SPLIT_SEED, FOLD_SEED)],
        "features array<string>, best_max_depth int, best_min_rows int, "
        "split_seed int, fold_seed int",
    )
    results.write(info, "model_info")


def ensure_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, TableStore]:
    """The tuned model of ``data_dir``, trained first if absent, and the results of
    the run that made it."""
    results = store_for(spark, data_dir).latest_run("training_run") or run_training(spark, data_dir)
    return model.load(results.path("model")), results


# ---------------------------------------------------------------- queries

def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_training(spark, data_dir).read("metrics")


def cross_validation_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, results = ensure_model(spark, data_dir)
    return results.read("cv_grid")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.assign_split(ensure_training_set(spark, data_dir)).select(*KEY, "split")


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    train = sampling.assign_split(ensure_training_set(spark, data_dir)).where(
        F.col("split") == "train"
    )
    return sampling.assign_folds(train).select(*KEY, "fold")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.class_counts(ensure_training_set(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sampling.with_class_weights(ensure_training_set(spark, data_dir), "balanced")
    return rows.select(*KEY, "label", "weight")


def class_weights_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sampling.with_class_weights(ensure_training_set(spark, data_dir), "uniform")
    return rows.select(*KEY, "label", "weight")


def class_counts_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.class_counts_by(ensure_training_set(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled feature vector of every training row, as an array."""
    from pyspark.ml.functions import vector_to_array

    packed = model.assembler().transform(ensure_training_set(spark, data_dir))
    return packed.select(*KEY, vector_to_array("features").alias("features"), "label")


def evaluate_as_coded(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Uniform weights, a random 80/20 split, random folds, and the area
    under PR ranked by each row's raw class-1 leaf weight."""
    rows = sampling.with_class_weights(ensure_training_set(spark, data_dir), "uniform").persist()
    try:
        with store_for(spark, data_dir).run("training_run_as_coded") as results:
            train, test = rows.randomSplit([0.8, 0.2], seed=seed)
            tuned = model.tune(train, fold_col=None, seed=seed)
            model.save(tuned.model, results.path("model"))
            labelled = train.withColumn("split", F.lit("train")).unionByName(
                test.withColumn("split", F.lit("test"))
            )
            scored = model.predict(tuned.model, labelled, keep=("label", "split"))
            quality = _quality_table(scored, "raw_score", "area_under_pr_raw").select(
                "split", "n_rows", "accuracy", "area_under_pr_raw"
            )
            results.write(quality, "metrics")
    finally:
        rows.unpersist()
    return results.read("metrics")


def decision_tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    tuned, results = ensure_model(spark, data_dir)
    return model.tree_nodes(spark, results.path("model"), tuned)


def save_and_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the tuned setting, save it in place of the last copy, reload it and
    compare the predictions of both on every training row."""
    _, results = ensure_model(spark, data_dir)
    info = results.read("model_info").first()
    rows = weighted_rows(ensure_training_set(spark, data_dir))
    fitted = model.fit(
        rows.where(F.col("split") == "train"),
        weight_col="weight",
        maxDepth=info["best_max_depth"],
        minInstancesPerNode=info["best_min_rows"],
    )
    store = store_for(spark, data_dir)
    with store.run("model_copy") as copy:
        model.save(fitted, copy.path("model"))
    reloaded = model.load(store.latest_run("model_copy").path("model"))
    if model.feature_order(reloaded) != list(FEATURES):
        raise ValueError("reloaded model packs features in a different order")
    before = model.predict(fitted, rows, keep=KEY).withColumnRenamed(
        "prediction", "prediction_before"
    )
    after = model.predict(reloaded, rows, keep=KEY).withColumnRenamed(
        "prediction", "prediction_after"
    )
    return before.select(*KEY, "prediction_before").join(
        after.select(*KEY, "prediction_after"), list(KEY)
    )


def fit_save_reload_predict(
    df: DataFrame, model_path: str, max_depth: int = 2
) -> DataFrame:
    """Fit an unweighted tree on ``df``'s label, save, reload and predict.

    One class in ``df`` is an error: a tree cannot learn a rule from it.
    """
    counts = sampling.class_counts(df).first()
    if counts["n_negative"] == 0 or counts["n_positive"] == 0:
        raise ValueError("the rows hold a single class; no rule can be learned")
    fitted = model.fit(df, weight_col=None, maxDepth=max_depth)
    model.save(fitted, model_path)
    reloaded = model.load(model_path)
    return model.predict(reloaded, df, keep=(*KEY, "label")).select(*KEY, "label", "prediction")


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned tree's importance of each feature, in training order.

    Importances are the tree's gain-weighted split shares and sum to 1 when
    the tree splits at all; the vector has one entry per feature.
    """
    tuned, _ = ensure_model(spark, data_dir)
    importances = tuned.stages[-1].featureImportances.toArray()
    rows = [
        (i, name, float(importances[i])) for i, name in enumerate(model.feature_order(tuned))
    ]
    return spark.createDataFrame(rows, "position int, feature string, importance double")
