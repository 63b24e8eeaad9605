"""Daily features per aircraft: sensor means joined with utilization KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, KEY, KPIS


def daily_sensor_avg(readings: DataFrame) -> DataFrame:
    """Mean value per (timeid, aircraftid), pooled over every file's readings.

    A file with more readings weighs more, a flight crossing midnight feeds
    both days, resent files count each time. ``avg`` and ``count`` aggregate
    partially before the shuffle, so a high-rate aircraft sends one partial
    row per day and task, not one per reading.
    """
    return readings.groupBy(*KEY).agg(
        F.avg("value").alias("Sensor_avg"), F.count(F.lit(1)).alias("n_readings")
    )


def conform_kpis(utilization: DataFrame) -> DataFrame:
    """Key and the three KPIs as doubles, NULL kept NULL."""
    return utilization.select(*KEY, *[F.col(k).cast("double").alias(k) for k in KPIS])


def join_features(daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Sensor means inner-joined with KPIs on the exact key.

    Unmatched days on either side drop out, as do NULL keys.
    """
    return daily.join(kpis, list(KEY), "inner").select(*KEY, *FEATURES)


def is_complete(features: tuple[str, ...] = FEATURES):
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(features: DataFrame) -> DataFrame:
    """Rows whose four features are all non-NULL: the rows a model can use."""
    return features.where(is_complete())


def incomplete_rows(features: DataFrame) -> DataFrame:
    """Rows with a NULL feature, naming the NULL KPIs in column order."""
    missing = F.array_compact(
        F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in KPIS])
    )
    return features.where(~is_complete()).select(*KEY, *FEATURES, missing.alias("missing"))


def feature_coverage(daily: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per aircraft: days with sensor data, KPIs, both, or only one.

    One full outer join of the two key sets and one aggregation.
    """
    s = daily.select(*KEY, F.lit(True).alias("_s"))
    k = kpis.select(*KEY, F.lit(True).alias("_k"))
    both = F.col("_s").isNotNull() & F.col("_k").isNotNull()
    return (
        s.join(k, list(KEY), "full")
        .groupBy("aircraftid")
        .agg(
            F.count("_s").alias("sensor_days"),
            F.count("_k").alias("kpi_days"),
            F.count_if(both).alias("matched_days"),
            F.count_if(F.col("_k").isNull()).alias("sensor_only_days"),
            F.count_if(F.col("_s").isNull()).alias("kpi_only_days"),
        )
    )


def daily_sensor_statistics(readings: DataFrame) -> DataFrame:
    """Spread of the readings per aircraft-day: count, mean, min, max and
    sample standard deviation (NULL for a single reading). All are partial
    aggregates."""
    return readings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
