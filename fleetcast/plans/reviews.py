"""Reviews of the fleet and of the data behind the model: reliability per aircraft
type, drift of the features, each aircraft's recent history, and how past verdicts
would have read with the sensor files that had arrived by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, KEY
from fleetcast.operators import drift, history, model, reliability
from fleetcast.operators import features as feat
from fleetcast.plans import management as mgmt
from fleetcast.plans.analysis import ensure_model
from fleetcast.sources.store import store_for
from fleetcast.sources.tables import read_table


def fleet_reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interruptions per 1,000 flight hours for each aircraft type and month."""
    return reliability.fleet_reliability(
        read_table(spark, data_dir, "aircraft_utilization"),
        mgmt.reports(spark, data_dir),
        read_table(spark, data_dir, "aircraft_register"),
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of a quarter has moved from all earlier data."""
    return drift.feature_drift(feat.complete_rows(mgmt.features(spark, data_dir)))


def build_history_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set with each aircraft's recent history, stored beside it."""
    rows = history.add_history(
        mgmt.ensure_training_set(spark, data_dir),
        feat.daily_sensor_avg(mgmt.readings(spark, data_dir)),
        mgmt.kpis(spark, data_dir),
        mgmt.reports(spark, data_dir),
    )
    store = store_for(spark, data_dir)
    store.write(rows.select(*KEY, *FEATURES, *history.HISTORY, "label"), "history_training_set")
    return store.read("history_training_set")


def replay_daily_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row scored with all readings, and with those in files that had
    arrived by the next day. Rows without late files keep their mean to the last bit."""
    tuned, _ = ensure_model(spark, data_dir)
    known = history.readings_known_by(mgmt.readings(spark, data_dir), read_table(spark, data_dir, "sensor_files"))
    complete = F.col("n_readings_then") == F.col("n_readings")
    rows = mgmt.ensure_training_set(spark, data_dir).join(known, list(KEY)).withColumn(
        "Sensor_avg_then", F.when(complete, F.col("Sensor_avg")).otherwise(F.col("Sensor_avg_then"))
    )
    kept = (*KEY, "n_readings_then", "Sensor_avg_then", "Sensor_avg", "label")
    now = model.predict(tuned, rows, keep=(*kept, *FEATURES[1:])).select(*kept, *FEATURES[1:], F.col("prediction").alias("now"))
    # The model takes no NULL, so rows without readings are scored on any value and their class is dropped.
    then = now.withColumn("mean", F.col("Sensor_avg")).withColumn("Sensor_avg", F.coalesce("Sensor_avg_then", "mean"))
    scored = model.predict(tuned, then, keep=(*kept, "mean", "now"))
    return scored.select(
        *KEY, "n_readings_then", "Sensor_avg_then", F.col("mean").alias("Sensor_avg"),
        F.when(F.col("Sensor_avg_then").isNotNull(), F.col("prediction")).alias("prediction_then"),
        F.col("now").alias("prediction"), "label",
    )
