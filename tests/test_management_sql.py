"""Each data-management job equals its SQL statement, on clean and odd data."""

from __future__ import annotations

import pytest

from fleetcast.plans import management as m
from fleetcast.plans import management_sql as sql

from fleet_tables import assert_same_rows, data_dir, duck

CASES = {
    "ingest_sensor_files": (m.ingest_sensor_files, sql.INGEST_SENSOR_FILES),
    "sensor_line_quarantine": (m.sensor_line_quarantine, sql.SENSOR_LINE_QUARANTINE),
    "daily_sensor_avg": (m.daily_sensor_avg, sql.DAILY_SENSOR_AVG),
    "aircraft_day_features": (m.aircraft_day_features, sql.AIRCRAFT_DAY_FEATURES),
    "interruption_days": (m.interruption_days, sql.INTERRUPTION_DAYS),
    "project_interruptions": (m.project_interruptions, sql.PROJECT_INTERRUPTIONS),
    "load_utilization_kpis": (m.load_utilization_kpis, sql.LOAD_UTILIZATION_KPIS),
    "same_day_labels": (m.same_day_labels, sql.SAME_DAY_LABELS),
    "same_day_labels_as_coded": (m.same_day_labels_as_coded, sql.SAME_DAY_LABELS_AS_CODED),
    "build_training_set": (m.build_training_set, sql.BUILD_TRAINING_SET),
    "build_training_set_as_coded": (m.build_training_set_as_coded, sql.BUILD_TRAINING_SET_AS_CODED),
    "build_training_set_event_anchor": (
        m.build_training_set_event_anchor,
        sql.BUILD_TRAINING_SET_EVENT_ANCHOR,
    ),
    "read_stored_training_set": (m.read_stored_training_set, sql.READ_STORED_TRAINING_SET),
    "incomplete_feature_rows": (m.incomplete_feature_rows, sql.INCOMPLETE_FEATURE_ROWS),
    "positive_samples": (m.positive_samples, sql.POSITIVE_SAMPLES),
    "expand_prior_days": (m.expand_prior_days, sql.EXPAND_PRIOR_DAYS),
    "horizon_days_distinct": (m.horizon_days_distinct, sql.HORIZON_DAYS_DISTINCT),
    "feature_coverage_report": (m.feature_coverage_report, sql.FEATURE_COVERAGE_REPORT),
    "unsampled_interruptions": (m.unsampled_interruptions, sql.UNSAMPLED_INTERRUPTIONS),
    "label_anchor_differences": (m.label_anchor_differences, sql.LABEL_ANCHOR_DIFFERENCES),
    "interruption_duplicates": (m.interruption_duplicates, sql.INTERRUPTION_DUPLICATES),
    "late_interruption_reports": (m.late_interruption_reports, sql.LATE_INTERRUPTION_REPORTS),
    "aircraft_from_filename": (m.aircraft_from_filename, sql.AIRCRAFT_FROM_FILENAME),
    "sensor_file_inventory": (m.sensor_file_inventory, sql.SENSOR_FILE_INVENTORY),
    "resent_sensor_files": (m.resent_sensor_files, sql.RESENT_SENSOR_FILES),
    "late_sensor_files": (m.late_sensor_files, sql.LATE_SENSOR_FILES),
    "sensor_daily_statistics": (m.sensor_daily_statistics, sql.SENSOR_DAILY_STATISTICS),
    "interruption_registration_normalization": (
        m.interruption_registration_normalization,
        sql.INTERRUPTION_REGISTRATION_NORMALIZATION,
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, scale, name):
    job, statement = CASES[name]
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), statement)
