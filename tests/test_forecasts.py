"""Reports on the days before interruptions, and forecasts of unseen quarters."""

from __future__ import annotations

from datetime import date, timedelta

from fleet_tables import assert_same_rows, data_dir, duck
from fleetcast.operators import lookback
from fleetcast.plans import forecasts
from fleetcast.plans.forecasts_sql import PRE_INTERRUPTION_FEATURE_PROFILE
from fleetcast.plans.management import TRAINING_SET_SCHEMA

INTERRUPTIONS = "timeid date, aircraftid string, n_events bigint"


def test_warnings_before_each_interruption(spark):
    scored = spark.createDataFrame(
        [
            (date(2024, 3, 1), "XY-AAA", 1.0),  # one day too early for the 8th
            (date(2024, 3, 4), "XY-AAA", 1.0),
            (date(2024, 3, 6), "XY-AAA", 0.0),
            (date(2024, 3, 8), "XY-AAA", 1.0),
            (date(2024, 3, 8), "XY-BBB", 0.0),
        ],
        "timeid date, aircraftid string, prediction double",
    )
    days = spark.createDataFrame(
        [(date(2024, 3, 8), "XY-AAA", 2), (date(2024, 3, 9), "XY-AAA", 1),
         (date(2024, 3, 8), "XY-BBB", 1), (date(2024, 3, 8), "XY-CCC", 1)],
        INTERRUPTIONS,
    )
    got = {(r[0], r[1].day): tuple(r)[2:] for r in lookback.warning_report(days, scored).collect()}
    assert got == {
        ("XY-AAA", 8): (3, 2, date(2024, 3, 4), 4),
        ("XY-AAA", 9): (3, 2, date(2024, 3, 4), 5),
        ("XY-BBB", 8): (1, 0, None, None),
        ("XY-CCC", 8): (0, 0, None, None),
    }


def test_feature_profile_equals_sql(spark):
    for scale in ("sf0.001", "odd"):
        profile = forecasts.pre_interruption_feature_profile(spark, data_dir(scale))
        assert profile.count() == 56
        assert_same_rows(profile, duck(data_dir(scale)), PRE_INTERRUPTION_FEATURE_PROFILE)


def test_feature_profile_without_interruptions(spark):
    rows = spark.createDataFrame([(date(2024, 3, 1), "XY-AAA", 1.0, 2.0, 3.0, 4.0, 0.0)], TRAINING_SET_SCHEMA)
    profile = lookback.feature_profile(spark.createDataFrame([], INTERRUPTIONS), rows).collect()
    assert len(profile) == 56
    assert {tuple(r)[2:] for r in profile} == {(0, None, None)}


def test_quarters_are_tested_on_earlier_days_only(spark):
    """A made-up aircraft whose label follows its flight cycles."""
    first = date(2024, 1, 1)
    rows = [
        (first + timedelta(days=i), "XY-AAA", 0.5, 1.0, float(i % 4), 0.0, float(i % 4 == 3)) for i in range(182)
    ]
    winter, spring = sorted(forecasts.walk_forward(spark.createDataFrame(rows, TRAINING_SET_SCHEMA)).collect())
    assert tuple(winter) == (first, 0, 0, 91, 22, None, None, None, None)
    # The last six days of the first quarter have labels that look into the second.
    assert (spring.quarter_start, spring.n_train, spring.n_test) == (date(2024, 4, 1), 85, 91)
    assert (spring.accuracy, spring.precision, spring.recall, spring.area_under_pr) == (1.0, 1.0, 1.0, 1.0)
