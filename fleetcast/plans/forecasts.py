"""How well the model forecasts: other label horizons, quarters it has not seen,
and the days before real interruptions.

The trials here tune models of their own and store none of them, so the saved
model and training set stay as they are. Their loops run once per horizon or
calendar quarter; the rows of each trial stay in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import HORIZON_DAYS
from fleetcast.operators import labels, lookback, metrics, model, sampling
from fleetcast.plans import management as mgmt
from fleetcast.plans.analysis import weighted_rows
from fleetcast.plans.runtime import score_all_aircraft_days

#: Declares both classes, so a fold that happens to hold only one can be fitted.
BINARY_LABEL = {"ml_attr": {"type": "binary"}}
QUALITY = ("accuracy", "precision", "recall", "area_under_pr")


def forecast_quality(train: DataFrame, test: DataFrame) -> Row:
    """Quality on ``test`` of a model tuned on ``train``, which has weights and folds."""
    tuned = model.tune(train.withMetadata("label", BINARY_LABEL))
    scored = model.predict(tuned.model, test, keep=("label",))
    return metrics.quality_report(scored, score="probability").first()


def compare_horizons(
    training: DataFrame, interruptions: DataFrame, horizons: tuple[int, ...] = (3, 7, 14)
) -> DataFrame:
    """Relabel, retrain and test once per label horizon, on the same split."""
    results = []
    for days in horizons:
        rows = weighted_rows(labels.horizon_labels(training, interruptions, horizon_days=days))
        test = rows.where(F.col("split") == "test")
        everything, held_out = sampling.class_counts(rows).first(), sampling.class_counts(test).first()
        quality = forecast_quality(rows.where(F.col("split") == "train"), test)
        results.append(
            (days, everything["n_rows"], everything["n_positive"], held_out["n_rows"],
             held_out["n_positive"], *[quality[c] for c in QUALITY])
        )
    return training.sparkSession.createDataFrame(
        results,
        "horizon_days int, n_rows bigint, n_positive bigint, n_test bigint, n_test_positive bigint, "
        "accuracy double, precision double, recall double, area_under_pr double",
    )


def walk_forward(training: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Test each calendar quarter on a model trained on earlier days only.

    A training day's label looks ``horizon_days - 1`` days ahead, so days whose
    label would look into the quarter are left out. Quality is NULL for a quarter
    whose earlier days do not hold both classes.
    """
    quarter = F.trunc("timeid", "quarter")
    quarters = training.select(quarter.alias("start")).distinct().orderBy("start").collect()
    results = []
    for (start,) in quarters:
        test = training.where(quarter == F.lit(start))
        train = training.where(F.date_add("timeid", horizon_days - 1) < F.lit(start))
        past, held_out = sampling.class_counts(train).first(), sampling.class_counts(test).first()
        quality = dict.fromkeys(QUALITY)
        if past["n_negative"] and past["n_positive"]:
            weighted = sampling.assign_folds(sampling.with_class_weights(train))
            quality = forecast_quality(weighted, test)
        results.append(
            (start, past["n_rows"], past["n_positive"], held_out["n_rows"],
             held_out["n_positive"], *[quality[c] for c in QUALITY])
        )
    return training.sparkSession.createDataFrame(
        results,
        "quarter_start date, n_train bigint, n_train_positive bigint, n_test bigint, "
        "n_test_positive bigint, accuracy double, precision double, recall double, area_under_pr double",
    )


# ---------------------------------------------------------------- queries

def label_horizon_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives and test quality for label horizons of 3, 7 and 14 days."""
    return compare_horizons(mgmt.ensure_training_set(spark, data_dir), mgmt.nav_days(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward(mgmt.ensure_training_set(spark, data_dir))


def interruption_warning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and when the saved model warned of each navigation interruption."""
    return lookback.warning_report(
        mgmt.nav_days(spark, data_dir), score_all_aircraft_days(spark, data_dir)
    )


def pre_interruption_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each feature on the 14 days up to an interruption, beside its usual level."""
    return lookback.feature_profile(
        mgmt.nav_days(spark, data_dir), mgmt.ensure_training_set(spark, data_dir)
    )
