"""Other ways to train the model, beside the saved one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleet_tables import data_dir
from fleetcast.config import FEATURES
from fleetcast.operators import model
from fleetcast.plans import analysis, comparisons
from fleetcast.sources.store import store_for


@pytest.fixture(scope="module")
def saved(spark):
    tuned, results = analysis.ensure_model(spark, data_dir("sf0.001"))
    yield results.read("metrics").where("split = 'test'").first()
    kept = analysis.ensure_model(spark, data_dir("sf0.001"))[1]
    assert kept.root.endswith(results.root.rpartition("/")[2])


def test_each_aircraft_type_has_its_own_model(spark, saved):
    found = comparisons.train_by_aircraft_type(spark, data_dir("sf0.001")).collect()
    assert {r.aircraft_type for r in found} == {"TN-140", "KV-70", "TN-180"}
    for r in found:
        assert r.n_positive <= r.n_rows and r.n_test <= r.n_rows
        assert (r.fleet_recall is None) == (r.n_test == 0)
    run = store_for(spark, data_dir("sf0.001")).latest_run("type_models")
    names = run.read("type-0/info").first()
    assert names.features == model.feature_order(model.load(run.path("type-0/model"))) == list(FEATURES)


def test_history_enters_training_and_scoring_alike(spark, saved):
    found = {r.feature_set: r for r in comparisons.train_with_history(spark, data_dir("sf0.001")).collect()}
    assert found["same_day"].accuracy == pytest.approx(saved.accuracy)
    assert found["same_day"].n_test == found["history"].n_test == saved.n_rows
    run = store_for(spark, data_dir("sf0.001")).latest_run("history_model")
    reloaded = model.load(run.path("model"))
    assert model.feature_order(reloaded) == [*FEATURES, *comparisons.HISTORY_FEATURES]
    rows = store_for(spark, data_dir("sf0.001")).read("history_training_set")
    unknown = rows.where(F.col("sensor_avg_7d").isNull())
    assert model.predict(reloaded, unknown).where("prediction is null").count() == 0 < unknown.count()


def test_classifiers_are_compared_on_the_same_rows(spark, saved):
    found = {r.model: r for r in comparisons.compare_classifiers(spark, data_dir("sf0.001")).collect()}
    assert set(found) == {"decision_tree", *comparisons.classifiers()}
    assert {r.n_test for r in found.values()} == {saved.n_rows}
    assert found["decision_tree"].recall == pytest.approx(saved.recall)
    best = max(r.cv_f1 for r in found.values())
    assert [r.cv_f1 for r in found.values() if r.is_best] == [best]
