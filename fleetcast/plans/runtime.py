"""Run-time classification: answer scoring requests with the stored model.

Requests are a table, not one typed-in pair: every request gets one answer
row with a status, so unknown aircraft, bad days and missing records are
reported instead of dropped. Only complete feature rows are scored, and the
answers are left-joined back to the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, KEY
from fleetcast.functions.parsing import parse_day
from fleetcast.functions.verdict import verdict
from fleetcast.operators import features as feat
from fleetcast.operators import model
from fleetcast.plans import management as mgmt
from fleetcast.plans.analysis import ensure_model
from fleetcast.sources.tables import read_table


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with timeid (the day, if exactly a real y-m-d date) and
    whether the request can be answered at all."""
    timeid = parse_day("day")
    return requests.select(
        "request_id",
        "aircraftid",
        "day",
        timeid.alias("timeid"),
        (F.col("aircraftid").isNotNull() & timeid.isNotNull()).alias("_valid"),
    )


def with_status(requests: DataFrame, complete: DataFrame) -> DataFrame:
    """Left-join complete feature rows to parsed requests and add status."""
    found = complete.withColumn("_found", F.lit(True))
    joined = requests.join(found, list(KEY), "left")
    status = (
        F.when(~F.col("_valid"), F.lit("invalid_request"))
        .when(F.col("_found").isNull(), F.lit("no_record"))
        .otherwise(F.lit("scored"))
    )
    return joined.withColumn("status", status)


def _request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with status, looked up in the stored daily features."""
    requests = parsed_requests(read_table(spark, data_dir, "scoring_requests"))
    wanted = requests.where("_valid").select(*KEY)
    found = mgmt.features(spark, data_dir).join(wanted.distinct(), list(KEY), "left_semi")
    return with_status(requests, feat.complete_rows(found))


def with_verdict(df: DataFrame, prediction: str = "prediction") -> DataFrame:
    return df.withColumn("verdict", verdict(prediction))


# ---------------------------------------------------------------- queries

def request_record_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _request_features(spark, data_dir).select("request_id", "timeid", "status")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _request_features(spark, data_dir)
        .where(F.col("status") == "scored")
        .select("request_id", *KEY, *FEATURES)
    )


def answer_requests(requests: DataFrame, tuned, stored_features: DataFrame) -> DataFrame:
    """One answer row per raw request: status, prediction and verdict.

    Only the requested keys are taken from the stored features; the scored
    rows are left-joined back, so unknown keys keep their request row.
    """
    parsed = parsed_requests(requests)
    wanted = parsed.where("_valid").select(*KEY).distinct()
    complete = feat.complete_rows(stored_features.join(wanted, list(KEY), "left_semi"))
    scored = model.predict(tuned, complete, keep=KEY).select(*KEY, "prediction")
    return with_verdict(with_status(parsed, scored)).select(
        "request_id", "aircraftid", "day", "timeid", "status", "prediction", "verdict"
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer per request, scored from the stored daily features."""
    tuned, _ = ensure_model(spark, data_dir)
    return answer_requests(read_table(spark, data_dir, "scoring_requests"), tuned, mgmt.features(spark, data_dir))


def score_all_aircraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    tuned, _ = ensure_model(spark, data_dir)
    rows = mgmt.ensure_training_set(spark, data_dir)
    return model.predict(tuned, rows, keep=KEY).select(*KEY, "probability", "prediction")


def fleet_risk_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's most recent training day, scored.

    ``max_by`` picks the latest row per aircraft in one partial aggregation,
    so only one row per aircraft reaches the model.
    """
    tuned, _ = ensure_model(spark, data_dir)
    rows = mgmt.ensure_training_set(spark, data_dir)
    latest = rows.groupBy("aircraftid").agg(
        F.max_by(F.struct(*FEATURES, "timeid"), "timeid").alias("_r")
    )
    latest = latest.select("aircraftid", *[F.col(f"_r.{c}").alias(c) for c in (*FEATURES, "timeid")])
    return model.predict(tuned, latest, keep=("aircraftid", "timeid")).select(
        "aircraftid", "timeid", "probability", "prediction"
    )


def backtest_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    tuned, _ = ensure_model(spark, data_dir)
    rows = mgmt.ensure_training_set(spark, data_dir)
    scored = model.predict(tuned, rows, keep=("aircraftid", "label"))
    y, p = F.col("label") == 1.0, F.col("prediction") == 1.0
    return scored.groupBy("aircraftid").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(y).alias("n_positive"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )
