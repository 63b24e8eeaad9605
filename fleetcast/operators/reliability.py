"""Interruption rates per aircraft type and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.config import NAV_SUBSYSTEM
from fleetcast.operators.interruptions import REPORT_COLUMNS


def _per_thousand_hours(interruptions: Column, hours: Column) -> Column:
    return F.when(hours > 0, 1000 * interruptions / hours)


def fleet_reliability(utilization: DataFrame, reports: DataFrame, register: DataFrame, months: int = 3) -> DataFrame:
    """Flight hours, interruptions and their rate per 1,000 hours for each aircraft type
    and month, and the rate over the last ``months`` calendar months.

    Reports that repeat another in every column count once. Aircraft that the
    register lacks, or lists without a type, form a group of their own. Everything is
    summed up per aircraft and month before the register is joined.
    """
    hours = utilization.select(
        "aircraftid", F.trunc("timeid", "month").alias("month"), "flighthours", F.lit(0).alias("any"), F.lit(0).alias("navigation")
    )
    events = reports.select(*REPORT_COLUMNS).distinct().select(
        F.col("aircraftregistration").alias("aircraftid"), F.trunc("starttime", "month").alias("month"),
        F.lit(0).cast("decimal(7,2)").alias("flighthours"), F.lit(1).alias("any"),
        F.coalesce(F.col("subsystem") == NAV_SUBSYSTEM, F.lit(False)).cast("int").alias("navigation"),
    )
    measures = ("flighthours", "any", "navigation")
    per_aircraft = hours.unionByName(events).groupBy("aircraftid", "month").agg(*[F.sum(c).alias(c) for c in measures])
    per_type = (
        per_aircraft.join(register.select("aircraftid", "aircraft_type"), "aircraftid", "left")
        .groupBy("aircraft_type", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])
    )
    number = 12 * F.year("month") + F.month("month")
    recent = Window.partitionBy("aircraft_type").orderBy(number).rangeBetween(1 - months, 0)
    total = lambda c: F.sum(c).over(recent).cast("double")
    return per_type.select(
        "aircraft_type",
        "month",
        F.col("flighthours").cast("double").alias("flight_hours"),
        F.col("any").alias("n_interruptions"),
        F.col("navigation").alias("n_navigation"),
        _per_thousand_hours(F.col("any"), F.col("flighthours").cast("double")).alias("rate"),
        _per_thousand_hours(total("any"), total("flighthours")).alias(f"rate_{months}m"),
    )
