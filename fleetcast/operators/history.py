"""What was known about an aircraft on a day: its recent history, and the sensor files
that had arrived by then.

History comes from windows over each aircraft's calendar. A report counts from the day
on which it was both past and entered, so later entries never reach back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.config import KEY, NAV_SUBSYSTEM

#: Days before a row that its history looks back on.
HISTORY_DAYS = 7
HISTORY = ("sensor_avg_7d", "flighthours_7d", "days_since_interruption")


def known_interruptions(reports: DataFrame, subsystem: str = NAV_SUBSYSTEM) -> DataFrame:
    """Interruption days with the first day that may know of them, as ``timeid``."""
    started, entered = F.to_date("starttime"), F.to_date("reported_at")
    return reports.where(F.col("subsystem") == subsystem).select(
        F.greatest(F.date_add(started, 1), entered).alias("timeid"),
        F.col("aircraftregistration").alias("aircraftid"),
        started.alias("interruption_day"),
    )


def add_history(rows: DataFrame, daily: DataFrame, kpis: DataFrame, reports: DataFrame) -> DataFrame:
    """``rows`` with the mean sensor value and the flight hours of the week before, and
    the days since the last interruption known by then; each NULL if there is none.

    ``daily`` and ``kpis`` have one row per aircraft-day; days without a row in ``rows``
    count too. A window partition holds one aircraft's days, which the calendar bounds.
    """
    facts = (
        daily.select(*KEY, "Sensor_avg")
        .unionByName(kpis.select(*KEY, "flighthours"), allowMissingColumns=True)
        .unionByName(known_interruptions(reports), allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(*[F.max(c).alias(c) for c in ("Sensor_avg", "flighthours", "interruption_day")])
    )
    days = Window.partitionBy("aircraftid").orderBy(F.unix_date("timeid"))
    week = days.rangeBetween(-HISTORY_DAYS, -1)
    so_far = days.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    history = facts.select(
        *KEY,
        F.avg("Sensor_avg").over(week).alias("sensor_avg_7d"),
        F.sum("flighthours").over(week).alias("flighthours_7d"),
        F.date_diff("timeid", F.max("interruption_day").over(so_far)).alias("days_since_interruption"),
    )
    return rows.join(history, list(KEY))


def readings_known_by(readings: DataFrame, files: DataFrame, days_later: int = 1) -> DataFrame:
    """Per aircraft-day, the number and mean of all readings, and of those whose file
    had arrived ``days_later`` days after the day or earlier.

    Readings are summed up per file and day first, so the arrival log is joined to one
    row per file and day. A file that the log lacks had not arrived.
    """
    by_file = readings.groupBy("file_path", *KEY).agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    arrived = by_file.join(files.select("file_path", F.to_date("received_at").alias("received")), "file_path", "left")
    known = F.col("received") <= F.date_add("timeid", days_later)
    return arrived.groupBy(*KEY).agg(
        F.sum("n").alias("n_readings"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("n_readings_then"),
        F.sum(F.when(known, F.col("sum"))).alias("sum_then"),
    ).select(*KEY, "n_readings", "n_readings_then", F.try_divide("sum_then", "n_readings_then").alias("Sensor_avg_then"))
