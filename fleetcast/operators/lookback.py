"""The days before an interruption: what the model said and how the features moved.

Each interruption day is expanded to a fixed number of calendar days before it,
which are then joined on the exact key. This replaces a range join, and a day
before several interruptions counts for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, HORIZON_DAYS, KEY


def days_up_to(interruptions: DataFrame, n_days: int) -> DataFrame:
    """Every interruption day as itself and the ``n_days - 1`` days before it:
    aircraftid, event_day, days_before and timeid."""
    expanded = interruptions.select(
        "aircraftid",
        F.col("timeid").alias("event_day"),
        F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("days_before"),
    )
    return expanded.withColumn("timeid", F.date_sub("event_day", F.col("days_before")))


def warning_report(
    interruptions: DataFrame, scored: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Per interruption day: scored days within the horizon, those on which the
    model warned, the first of these and how many days ahead it was.

    An interruption without scored days keeps its row, with counts of 0.
    """
    warned = F.col("prediction") == 1.0
    found = days_up_to(interruptions, horizon_days).join(
        scored.select(*KEY, "prediction"), list(KEY), "left"
    )
    return (
        found.groupBy("aircraftid", "event_day")
        .agg(
            F.count("prediction").alias("n_scored_days"),
            F.count_if(warned).alias("n_warned_days"),
            F.min(F.when(warned, F.col("timeid"))).alias("first_warning_day"),
        )
        .withColumn("lead_days", F.date_diff("event_day", "first_warning_day"))
    )


def feature_profile(interruptions: DataFrame, rows: DataFrame, n_days: int = 14) -> DataFrame:
    """Per feature and number of days before an interruption: matched feature
    rows, their mean, and the mean of the same aircraft's usual levels.

    ``rows`` has one row per key. Every combination is returned; without a match
    its count is 0 and both means are NULL.
    """
    usual = rows.groupBy("aircraftid").agg(*[F.avg(c).alias(f"usual_{c}") for c in FEATURES])
    matched = (
        days_up_to(interruptions, n_days)
        .join(rows.select(*KEY, *FEATURES), list(KEY))
        .join(usual, "aircraftid")
    )
    measures = [name for c in FEATURES for name in (c, f"usual_{c}")]
    by_distance = matched.groupBy("days_before").agg(
        F.count(F.lit(1)).alias("n_days"), *[F.avg(c).alias(c) for c in measures]
    )
    distances = rows.sparkSession.range(n_days).select(F.col("id").cast("int").alias("days_before"))
    per_feature = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(c).alias("mean_value"),
                F.col(f"usual_{c}").alias("usual_value"),
            )
            for c in FEATURES
        ]
    )
    return (
        distances.join(by_distance, "days_before", "left")
        .select("days_before", F.coalesce("n_days", F.lit(0)).alias("n_days"), F.inline(per_feature))
        .select("feature", "days_before", "n_days", "mean_value", "usual_value")
    )
