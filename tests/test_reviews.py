"""Fleet and data reviews against SQL, and on small cases made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from fleet_tables import assert_same_rows, data_dir, duck
from fleetcast.config import FEATURES
from fleetcast.operators import drift, history
from fleetcast.plans import reviews, reviews_sql
from fleetcast.sources.tables import SCHEMAS

CASES = {
    "fleet_reliability_report": (reviews.fleet_reliability_report, reviews_sql.FLEET_RELIABILITY_REPORT),
    "feature_drift_report": (reviews.feature_drift_report, reviews_sql.FEATURE_DRIFT_REPORT),
    "build_history_training_set": (reviews.build_history_training_set, reviews_sql.BUILD_HISTORY_TRAINING_SET),
    "replay_daily_scoring": (
        lambda *args: reviews.replay_daily_scoring(*args).drop("prediction", "prediction_then"), reviews_sql.READINGS_KNOWN_THEN
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_review_equals_sql(spark, scale, name):
    job, statement = CASES[name]
    assert_same_rows(job(spark, data_dir(scale)), duck(data_dir(scale)), statement)


@pytest.mark.parametrize("factor", [1, 1000])
def test_drift_of_equal_and_moved_quarters(spark, factor):
    values = {date(2024, 1, 5): (1, 2, 2, 4), date(2024, 4, 5): (2, 4), date(2024, 7, 5): (1, 2, 2, 2, 4, 4)}
    rows = [(day, *[float(v * factor)] * 4) for day, vs in values.items() for v in vs]
    frame = spark.createDataFrame(rows, "timeid date, " + ", ".join(f"{c} double" for c in FEATURES))
    found = {(r.quarter_start.month, r.feature): (r.n_before, r.n_now, r.drift) for r in drift.feature_drift(frame).collect()}
    assert len(found) == 12
    for feature in FEATURES:
        assert [found[month, feature] for month in (1, 4, 7)] == [(0, 4, None), (4, 2, 0.25), (6, 6, 0.0)]


def test_history_knows_only_what_was_entered(spark):
    """An interruption on the 2nd that was entered on the 5th, and one entered at once."""
    days = [(date(2024, 3, d), "XY-AAA") for d in range(1, 9)]
    rows = spark.createDataFrame(days, "timeid date, aircraftid string")
    daily = rows.selectExpr("*", "cast(day(timeid) as double) as Sensor_avg")
    kpis = rows.selectExpr("*", "if(day(timeid) = 2, null, 1.5D) as flighthours")
    reports = spark.createDataFrame(
        [(datetime(2024, 3, d, 10), "XY-AAA", "3453", None, None, None, datetime(2024, 3, at, 11), None) for d, at in ((2, 5), (2, 5), (6, 6))],
        SCHEMAS["operation_interruption"],
    )
    found = sorted(history.add_history(rows, daily, kpis, reports).collect())
    assert [r.days_since_interruption for r in found] == [None, None, None, None, 3, 4, 1, 2]
    assert found[0].sensor_avg_7d is None and found[7].sensor_avg_7d == 4.0
    assert found[7].flighthours_7d == 9.0
