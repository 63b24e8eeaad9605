"""Interruption reports: navigation-subsystem days, duplicates, late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.config import KEY, NAV_SUBSYSTEM

REPORT_COLUMNS = (
    "starttime",
    "aircraftregistration",
    "subsystem",
    "kind",
    "duration_min",
    "airport",
    "reported_at",
    "remarks",
)


def subsystem_reports(events: DataFrame, subsystem: str = NAV_SUBSYSTEM) -> DataFrame:
    """Reports whose subsystem equals ``subsystem`` exactly, as (timeid,
    aircraftid), one row per report. The day is the calendar date of
    starttime as written, with no zone shift; the registration is kept as
    typed."""
    return events.where(F.col("subsystem") == subsystem).select(
        F.to_date("starttime").alias("timeid"),
        F.col("aircraftregistration").alias("aircraftid"),
    )


def interruption_days(reports: DataFrame) -> DataFrame:
    """One row per (timeid, aircraftid) with the number of reports, n_events."""
    return reports.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_events"))


def duplicate_reports(events: DataFrame) -> DataFrame:
    """Reports entered more than once, identical in every column.

    Grouping treats NULL as equal to NULL; the count is a partial
    aggregation, so even a group holding a large share of rows is combined
    map-side.
    """
    return (
        events.groupBy(*REPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def late_reports(
    events: DataFrame, min_lag_days: int = 7, subsystem: str = NAV_SUBSYSTEM
) -> DataFrame:
    """Subsystem reports entered ``min_lag_days`` or more after they started."""
    lag = F.date_diff(F.to_date("reported_at"), F.to_date("starttime")).cast("int")
    return (
        events.where(F.col("subsystem") == subsystem)
        .select("starttime", "aircraftregistration", "reported_at", lag.alias("lag_days"))
        .where(F.col("lag_days") >= min_lag_days)
    )


def near_miss_registrations(events: DataFrame, known_aircraft: DataFrame) -> DataFrame:
    """Registrations that match no known aircraft exactly but do once both are upper-
    cased and trimmed, with the aircraft they mean and their report count.

    The exact-match label join drops these reports; this shows how many. Of several
    known aircraft that differ only so, the first in order is named.
    """
    known = known_aircraft.select("aircraftid").distinct()
    typed = events.groupBy("aircraftregistration").agg(F.count(F.lit(1)).alias("n_reports"))
    unmatched = typed.join(
        known.withColumnRenamed("aircraftid", "aircraftregistration"),
        "aircraftregistration",
        "left_anti",
    )
    meant = known.groupBy(F.upper(F.trim("aircraftid")).alias("_clean")).agg(F.min("aircraftid").alias("aircraftid"))
    return unmatched.withColumn("_clean", F.upper(F.trim("aircraftregistration"))).join(meant, "_clean").select(
        "aircraftregistration", "aircraftid", "n_reports"
    )
