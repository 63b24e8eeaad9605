"""Decision-tree model: assemble, tune by cross-validation, save, load,
predict and export the tree.

The model is stored as a ``PipelineModel`` of the feature assembler and the
tree, so the feature order travels with the tree and scoring can never pack
the features differently from training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, MAX_DEPTHS, MIN_ROWS_PER_NODE, NUM_FOLDS

TREE_SEED = 2023


def assembler(features: tuple[str, ...] = FEATURES) -> VectorAssembler:
    """Packs the features, in order, into ``features``; NULL or NaN is an error."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def tree(weight_col: str | None = "weight", seed: int = TREE_SEED, **params) -> DecisionTreeClassifier:
    """A binary decision tree: Gini impurity, 32 bins, minimum gain 0."""
    kwargs = dict(labelCol="label", featuresCol="features", seed=seed, **params)
    if weight_col:
        kwargs["weightCol"] = weight_col
    return DecisionTreeClassifier(**kwargs)


def selection_metric() -> MulticlassClassificationEvaluator:
    """Support-weighted F1 of the predicted class; rows are not weighted."""
    return MulticlassClassificationEvaluator(
        labelCol="label", predictionCol="prediction", metricName="f1"
    )


@dataclass
class TunedModel:
    model: PipelineModel
    grid: list[tuple[int, int, float]]
    best_max_depth: int
    best_min_rows: int


class ParallelPipeline(Pipeline):
    """A pipeline that can be fitted in several threads of a ``CrossValidator``.

    These share one set of Spark's local properties, where one thread could clear the
    query id that another is about to read. Each fit therefore begins with a copy.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return inheritable_thread_target(dataset.sparkSession)(super()._fit)(dataset)


def cross_validate(
    train: DataFrame,
    pipeline: Estimator,
    grid: list[dict],
    num_folds: int = NUM_FOLDS,
    fold_col: str | None = "fold",
    parallelism: int = 9,
    seed: int = TREE_SEED,
) -> CrossValidatorModel:
    """Score every setting of ``grid`` by k-fold CV and refit the best on all of ``train``.

    With ``fold_col`` the folds are the given column (repeatable); without
    it CrossValidator draws random folds from ``seed``. The first setting wins on ties.
    """
    cv_args = dict(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=selection_metric(),
        numFolds=num_folds,
        parallelism=parallelism,
        seed=seed,
    )
    if fold_col:
        cv_args["foldCol"] = fold_col
    cached = train.persist()
    try:
        return CrossValidator(**cv_args).fit(cached)
    finally:
        cached.unpersist()


def tune(
    train: DataFrame,
    features: tuple[str, ...] = FEATURES,
    max_depths: tuple[int, ...] = MAX_DEPTHS,
    min_rows: tuple[int, ...] = MIN_ROWS_PER_NODE,
    fold_col: str | None = "fold",
    weight_col: str | None = "weight",
    seed: int = TREE_SEED,
    prepare: tuple[Transformer, ...] = (),
) -> TunedModel:
    """Grid search over depth x minimum rows per node by k-fold CV.

    The setting with the highest mean F1 wins, the first in grid order (depth, then
    minimum rows) on ties. ``prepare`` are steps that derive features; they are saved
    with the model.
    """
    dt = tree(weight_col, seed)
    pipeline = ParallelPipeline(stages=[*prepare, assembler(features), dt])
    grid = (
        ParamGridBuilder()
        .addGrid(dt.maxDepth, list(max_depths))
        .addGrid(dt.minInstancesPerNode, list(min_rows))
        .build()
    )
    cv_model = cross_validate(train, pipeline, grid, fold_col=fold_col, seed=seed)
    scores = [
        (pm[dt.maxDepth], pm[dt.minInstancesPerNode], float(m))
        for pm, m in zip(grid, cv_model.avgMetrics)
    ]
    best = max(range(len(scores)), key=lambda i: (scores[i][2], -i))
    return TunedModel(
        model=cv_model.bestModel,
        grid=scores,
        best_max_depth=scores[best][0],
        best_min_rows=scores[best][1],
    )


def fit(
    train: DataFrame,
    features: tuple[str, ...] = FEATURES,
    weight_col: str | None = None,
    **params,
) -> PipelineModel:
    """Fit assembler and tree with fixed parameters."""
    return Pipeline(stages=[assembler(features), tree(weight_col, **params)]).fit(train)


def save(model: PipelineModel, path: str) -> None:
    """Write the model to the new folder ``path``; an existing one is an error."""
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_order(model: PipelineModel) -> list[str]:
    packing = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return list(packing.getInputCols())


def predict(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Class-1 probability, raw class-1 leaf weight and predicted class.

    ``prediction`` is the class with the higher probability, 0.0 on a tie.
    """
    out = model.transform(df)
    return out.select(
        *keep,
        vector_to_array("probability")[1].alias("probability"),
        vector_to_array("rawPrediction")[1].alias("raw_score"),
        F.col("prediction"),
    )


def tree_nodes(spark: SparkSession, model_path: str, model: PipelineModel) -> DataFrame:
    """The saved tree's nodes as a table.

    Reads the node table that the tree writer stores with the model:
    node_id, is_leaf, split_feature (by name), threshold (rows with a value
    <= threshold go left), left_child, right_child, prediction, impurity,
    gain, the weighted class counts and n_rows.
    """
    dt = model.stages[-1]
    stage_dir = f"{model_path.rstrip('/')}/stages/{len(model.stages) - 1}_{dt.uid}/data"
    names = F.array(*[F.lit(c) for c in feature_order(model)])
    nodes = spark.read.parquet(stage_dir)
    is_leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.element_at(names, F.col("split.featureIndex") + 1)).alias(
            "split_feature"
        ),
        F.when(~is_leaf, F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        "prediction",
        "impurity",
        F.when(~is_leaf, F.col("gain")).alias("gain"),
        F.element_at("impurityStats", 1).alias("weight_class0"),
        F.element_at("impurityStats", 2).alias("weight_class1"),
        F.col("rawCount").alias("n_rows"),
    )
