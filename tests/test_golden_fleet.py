"""The hand-computed fleet: every label mode and the balanced weights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcast.config import KEY
from fleetcast.operators import features as feat
from fleetcast.operators import ingest, interruptions, labels, sampling

import golden


@pytest.fixture(scope="module")
def parts(spark):
    lines, util, reports = golden.frames(spark)
    readings = ingest.sensor_readings(ingest.classify_sensor_lines(lines))
    joined = feat.join_features(feat.daily_sensor_avg(readings), feat.conform_kpis(util))
    days = interruptions.interruption_days(interruptions.subsystem_reports(reports))
    return feat.complete_rows(joined), days


def _labels(df, column="label"):
    return sorted((r.aircraftid, r.timeid.day, r.Sensor_avg, r[column]) for r in df.collect())


def test_default_labels(parts):
    complete, days = parts
    got = _labels(labels.horizon_labels(complete, days))
    assert got == [(a, d, m, lab) for a, d, m, lab, _, _ in golden.EXPECTED]


def test_event_anchor_labels(parts):
    complete, days = parts
    got = _labels(labels.horizon_labels(complete, days, anchor="event"))
    assert got == [(a, d, m, ev) for a, d, m, _, ev, _ in golden.EXPECTED]


def test_fan_out_repeats_rows_per_report(parts):
    complete, days = parts
    rows = labels.horizon_labels(complete, days, keep_duplicates=True).collect()
    counts = {}
    for r in rows:
        counts[(r.aircraftid, r.timeid.day)] = counts.get((r.aircraftid, r.timeid.day), 0) + 1
    assert counts == {(a, d): n for a, d, _, _, _, n in golden.EXPECTED}


def labels_by_expansion(same_day):
    """The horizon label by joining back the days that each positive reaches."""
    reached = labels.horizon_days_distinct(labels.expand_prior_days(labels.positive_samples(same_day)))
    joined = same_day.join(reached.withColumn("reached", F.lit(1)), list(KEY), "left")
    return joined.withColumn("label", F.greatest("label", F.coalesce("reached", F.lit(0))).cast("double"))


def test_window_equals_expansion(parts):
    complete, days = parts
    same_day = labels.same_day_labels(complete, days)
    window = _labels(labels.horizon_labels(complete, days))
    expansion = _labels(labels_by_expansion(same_day))
    assert window == expansion


def test_unknown_days_are_absent(parts):
    complete, _ = parts
    keys = {(r.aircraftid, r.timeid.day) for r in complete.collect()}
    assert ("XY-BBB", 4) not in keys and ("XY-BBB", 6) not in keys


def test_balanced_weights(parts):
    complete, days = parts
    weighted = sampling.with_class_weights(labels.horizon_labels(complete, days))
    w = {r.label: r.weight for r in weighted.select("label", "weight").distinct().collect()}
    assert w == pytest.approx({0.0: 7 / 8, 1.0: 7 / 6})
    sums = weighted.groupBy("label").agg(F.sum("weight").alias("s")).collect()
    assert all(r.s == pytest.approx(7 / 2) for r in sums)


def test_anchor_comparison_names_earliest_event(parts):
    complete, days = parts
    both = labels.anchor_comparison(complete, days)
    diff = both.where((F.col("label") == 0) & (F.col("label_event") == 1)).collect()
    assert [(r.aircraftid, r.timeid.day, r.event_day.day) for r in diff] == [("XY-BBB", 3, 5)]
