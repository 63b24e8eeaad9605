"""Metric tables on fixed scores, against hand values and MLlib."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleetcast.operators import metrics

EXAMPLE = [(0.0, 0.9), (1.0, 0.8), (1.0, 0.8), (0.0, 0.8), (1.0, 0.3), (0.0, 0.1)]


def _scored(spark, rows, threshold=0.5):
    df = spark.createDataFrame(rows, "label double, score double")
    return df.withColumn("prediction", (F.col("score") >= threshold).cast("double"))


def test_hand_example(spark):
    r = metrics.quality_report(_scored(spark, EXAMPLE)).first()
    assert r.n_rows == 6
    assert r.accuracy == pytest.approx(0.5)
    assert r.precision == pytest.approx(0.5)
    assert r.recall == pytest.approx(2 / 3)
    assert r.weighted_f1 == pytest.approx(17 / 35)
    assert r.area_under_pr == pytest.approx(0.35)


def _random_rows(seed, n, distinct):
    rng = random.Random(seed)
    return [
        (float(rng.random() < 0.3), round(rng.random(), distinct)) for _ in range(n)
    ]


@pytest.mark.parametrize("seed,n,digits", [(1, 500, 2), (2, 3000, 6), (3, 50, 1)])
def test_area_equals_mllib(spark, seed, n, digits):
    df = _scored(spark, _random_rows(seed, n, digits))
    ours = metrics.area_under_pr(df, num_ranges=16).first().area_under_pr
    mllib = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderPR", numBins=0
    ).evaluate(df)
    assert ours == pytest.approx(mllib, rel=1e-9)


def test_area_per_group(spark):
    rows = [("a", *r) for r in EXAMPLE] + [("b", 1.0, 0.5), ("b", 0.0, 0.4)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    got = {r.g: r.area_under_pr for r in metrics.area_under_pr(df, by=("g",)).collect()}
    assert got["a"] == pytest.approx(0.35) and got["b"] == pytest.approx(1.0)


def test_binned_area_is_close(spark):
    df = _scored(spark, _random_rows(4, 20000, 6))
    exact = metrics.area_under_pr(df).first().area_under_pr
    binned = metrics.area_under_pr_binned(df, num_bins=1000).first()
    assert binned.n_rows == 20000
    assert binned.area_under_pr == pytest.approx(exact, rel=0.02)


def test_weighted_f1_equals_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    df = _scored(spark, _random_rows(5, 800, 3), threshold=0.6)
    ours = metrics.quality_report(df).first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ours.weighted_f1 == pytest.approx(ev.evaluate(df, {ev.metricName: "f1"}))
    assert ours.accuracy == pytest.approx(ev.evaluate(df, {ev.metricName: "accuracy"}))
