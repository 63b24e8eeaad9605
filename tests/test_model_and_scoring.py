"""Split stability, weights, model round trip, request answers, failures
and plan shape."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import time

import pytest
from pyspark.ml import Transformer
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, KEY
from fleetcast.operators import model, sampling
from fleetcast.plans import analysis, management, runtime
from fleetcast.sources.tables import SCHEMAS

from fleet_tables import data_dir


def _rule_rows(spark, n=240, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cycles = float(rng.randint(0, 6))
        rows.append(
            (dt.date(2024, 1, 1) + dt.timedelta(days=i % 60), f"XY-{i // 60:03d}",
             rng.random(), rng.random() * 10, cycles, float(rng.randint(0, 90)),
             float(cycles >= 3))
        )
    schema = "timeid date, aircraftid string, " + ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, schema + ", label double")


def test_split_is_stable_and_complete(spark):
    rows = management.ensure_training_set(spark, data_dir("sf0.01"))
    a = sampling.assign_split(rows).select(*KEY, "split")
    b = sampling.assign_split(rows.repartition(7, "aircraftid").orderBy(F.rand(3))).select(
        *KEY, "split"
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == rows.count() == a.select(*KEY).distinct().count()
    folds = sampling.assign_folds(a.where("split = 'train'"))
    assert {r.fold for r in folds.select("fold").distinct().collect()} == {0, 1, 2}


def test_weights_reject_one_class_and_empty(spark):
    one = spark.createDataFrame([(0.0,), (0.0,)], "label double")
    with pytest.raises(ValueError, match="single class"):
        sampling.with_class_weights(one)
    with pytest.raises(ValueError, match="no training rows"):
        sampling.with_class_weights(one.limit(0))
    assert {r.weight for r in sampling.with_class_weights(one, "uniform").collect()} == {0.5}


def test_rule_is_recovered_after_save_and_load(spark):
    rows = _rule_rows(spark)
    path = tempfile.mkdtemp(prefix="rule-model-") + "/model"
    out = analysis.fit_save_reload_predict(rows, path, max_depth=1)
    assert out.where("prediction <> label").count() == 0
    assert model.feature_order(model.load(path)) == list(FEATURES)


def test_one_class_rule_is_an_error(spark):
    rows = _rule_rows(spark).withColumn("label", F.lit(0.0))
    with pytest.raises(ValueError, match="single class"):
        analysis.fit_save_reload_predict(rows, tempfile.mkdtemp() + "/m")


def test_tree_nodes_name_the_split(spark):
    rows = _rule_rows(spark)
    path = tempfile.mkdtemp(prefix="tree-") + "/model"
    fitted = model.fit(rows, maxDepth=1)
    model.save(fitted, path)
    nodes = model.tree_nodes(spark, path, fitted).collect()
    root = [n for n in nodes if not n.is_leaf][0]
    assert root.split_feature == "flightcycles" and 2 <= root.threshold < 3
    assert sum(n.n_rows for n in nodes if n.is_leaf) == 240


def test_request_answers(spark):
    rows = _rule_rows(spark)
    fitted = model.fit(rows, maxDepth=2)
    features = rows.drop("label").unionByName(
        spark.createDataFrame(
            [(dt.date(2024, 6, 1), "XY-000", 0.5, None, 1.0, 1.0)],
            "timeid date, aircraftid string, " + ", ".join(f"{c} double" for c in FEATURES),
        )
    )
    day = rows.first().timeid.isoformat()
    plane = rows.first().aircraftid
    # requests as users might type them; made up for the test
    requests = spark.createDataFrame(
        [
            (1, plane, day, None),
            (2, plane, day, None),
            (3, plane, " " + day, None),
            (4, None, day, None),
            (5, "XY-999", day, None),
            (6, plane, "2024-02-30", None),
            (7, "XY-000", "2024-6-1", None),
            (8, plane.lower(), day, None),
        ],
        SCHEMAS["scoring_requests"],
    )
    got = {r.request_id: r for r in runtime.answer_requests(requests, fitted, features).collect()}
    assert len(got) == 8
    assert [got[i].status for i in range(1, 9)] == [
        "scored", "scored", "invalid_request", "invalid_request",
        "no_record", "invalid_request", "no_record", "no_record",
    ]
    assert got[1].prediction == got[2].prediction == rows.first().label
    assert got[1].verdict.endswith("in the next 7 days for that flight.")
    assert got[7].timeid == dt.date(2024, 6, 1) and got[7].prediction is None


def test_build_plan_stays_in_the_jvm(spark):
    d = data_dir("sf0.01")
    plan = management.features(spark, d)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    days = management.nav_days(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(subsystem), EqualTo(subsystem,3453)]" in days


def test_stored_training_set_errors_when_missing(spark):
    from fleetcast.sources.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="empty-store-"))
    with pytest.raises(FileNotFoundError):
        management.read_training_set(store)


def test_a_failed_training_run_leaves_the_last_model(spark, monkeypatch):
    d = data_dir("sf0.001")
    before = analysis.train_and_evaluate(spark, d)
    tuned, results = analysis.ensure_model(spark, d)
    held = analysis.decision_tree_structure(spark, d)

    def fail(*args, **kwargs):
        raise RuntimeError("made to fail after the model is saved")

    with monkeypatch.context() as patched:
        patched.setattr(analysis, "_quality_table", fail)
        with pytest.raises(RuntimeError, match="made to fail"):
            analysis.train_and_evaluate(spark, d)
    after, still = analysis.ensure_model(spark, d)
    assert still.root == results.root and after.stages[-1].uid == tuned.stages[-1].uid
    assert still.read("metrics").collect() == before.collect()
    analysis.train_and_evaluate(spark, d)
    assert analysis.ensure_model(spark, d)[1].root != results.root
    assert held.count() >= 1 and before.count() == 2


def test_parallel_fits_keep_their_own_local_properties(spark):
    kept = []

    class Noting(Transformer):
        """Sets a local property and looks whether it stays while other fits run."""

        def _transform(self, dataset):
            mine = str(random.random())
            spark.sparkContext.setLocalProperty("mine", mine)
            time.sleep(0.2)
            kept.append(spark.sparkContext.getLocalProperty("mine") == mine)
            return dataset

    rows = [(*[float(i + k) for k in range(len(FEATURES))], float(i % 2), i // 2 % 2) for i in range(40)]
    train = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES) + ", label double, fold int")
    pipeline = model.ParallelPipeline(stages=[Noting(), model.assembler(), model.tree(None)])
    model.cross_validate(train, pipeline, [{}, {}, {}], num_folds=2)
    assert len(kept) == 13 and all(kept)
