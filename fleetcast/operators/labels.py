"""Labels: same-day interruption flags and the seven-day horizon label.

A feature row (a, d) is positive when aircraft a has an anchor on a day d'
with d <= d' <= d + horizon - 1. By default (``anchor="sample"``) an anchor
is an interruption day that is itself a feature row; with
``anchor="event"`` every interruption day counts. The horizon is computed
with one window per aircraft over a RANGE frame of calendar days, so
missing days are never created and never shift the frame. A window
partition holds one aircraft's days, which the calendar bounds, however many
readings a high-rate aircraft logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, HORIZON_DAYS, KEY

ANCHOR_MODES = ("sample", "event")


def _horizon_window(horizon_days: int):
    return (
        Window.partitionBy("aircraftid")
        .orderBy(F.unix_date("timeid"))
        .rangeBetween(0, horizon_days - 1)
    )


def _fan_out(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row ``times`` times (at least once), then drop the count."""
    n = F.greatest(F.coalesce(F.col(times), F.lit(1)), F.lit(1))
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), n.cast("int")))).drop(
        "_copy", times
    )


def same_day_labels(
    features: DataFrame, days: DataFrame, keep_duplicates: bool = False
) -> DataFrame:
    """Feature rows with label 1 when an interruption started that day.

    With ``keep_duplicates`` a row repeats once per report on its day, as
    a plain left join of reports would give.
    """
    joined = features.join(days.select(*KEY, "n_events"), list(KEY), "left")
    labelled = joined.select(
        *KEY,
        *FEATURES,
        F.col("n_events").isNotNull().cast("int").alias("label"),
        "n_events",
    )
    if keep_duplicates:
        return _fan_out(labelled, "n_events")
    return labelled.drop("n_events")


def horizon_labels(
    features: DataFrame,
    days: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    anchor: str = "sample",
    keep_duplicates: bool = False,
) -> DataFrame:
    """Feature rows with the seven-day label as a double.

    ``features`` must hold complete rows, one per key; ``days`` is the
    interruption-day table (timeid, aircraftid, n_events).
    """
    if anchor not in ANCHOR_MODES:
        raise ValueError(f"anchor must be one of {ANCHOR_MODES}, got {anchor!r}")
    marked = features.withColumn("_f", F.lit(True))
    how = "left" if anchor == "sample" else "full"
    joined = marked.join(days.select(*KEY, "n_events"), list(KEY), how)
    is_anchor = F.col("n_events").isNotNull().cast("int")
    label = F.max(is_anchor).over(_horizon_window(horizon_days)).cast("double")
    out = joined.select(*KEY, *FEATURES, label.alias("label"), "n_events", "_f").where(
        F.col("_f").isNotNull()
    )
    out = out.drop("_f")
    if keep_duplicates:
        return _fan_out(out, "n_events")
    return out.drop("n_events")


def anchor_comparison(
    features: DataFrame, days: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Both labels of every feature row in one window pass.

    Columns: key, label (sample anchors), label_event (every interruption
    day), sample_day and event_day (the earliest anchor of each kind inside
    the horizon, NULL if none).
    """
    marked = features.select(*KEY).withColumn("_f", F.lit(True))
    joined = marked.join(days.select(*KEY, "n_events"), list(KEY), "full")
    w = _horizon_window(horizon_days)
    event = F.col("n_events").isNotNull()
    sample = event & F.col("_f").isNotNull()
    return joined.select(
        *KEY,
        "_f",
        F.max(sample.cast("int")).over(w).cast("double").alias("label"),
        F.max(event.cast("int")).over(w).cast("double").alias("label_event"),
        F.min(F.when(sample, F.col("timeid"))).over(w).alias("sample_day"),
        F.min(F.when(event, F.col("timeid"))).over(w).alias("event_day"),
    ).where(F.col("_f").isNotNull()).drop("_f")


def positive_samples(same_day: DataFrame) -> DataFrame:
    """Feature rows on which an interruption started: the label seeds."""
    return same_day.where(F.col("label") == 1).select(*KEY, *FEATURES).dropDuplicates(list(KEY))


def expand_prior_days(positives: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Each positive row as the ``horizon_days - 1`` calendar days before it.

    Days are produced whether or not they have data. The fan-out per row is
    fixed by the horizon.
    """
    back = horizon_days - 1
    days = F.sequence(F.date_sub("timeid", back), F.date_sub("timeid", 1))
    return positives.select(
        "aircraftid",
        F.col("timeid").alias("source_day"),
        F.explode(days).alias("timeid"),
    )


def horizon_days_distinct(expanded: DataFrame) -> DataFrame:
    """Distinct aircraft-days that some positive's horizon reaches."""
    return expanded.select(*KEY).distinct()


def unsampled_interruptions(
    days: DataFrame, daily: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Interruption days that are not complete feature rows, so label nothing
    by default, with whether sensor data and a KPI row exist for them."""
    s = daily.select(*KEY, F.lit(True).alias("has_sensor"))
    complete_kpi = F.col("flighthours").isNotNull() & F.col("flightcycles").isNotNull() & F.col(
        "delayedminutes"
    ).isNotNull()
    k = kpis.select(*KEY, F.lit(True).alias("has_kpi"), complete_kpi.alias("_kpi_complete"))
    joined = days.select(*KEY, "n_events").join(s, list(KEY), "left").join(k, list(KEY), "left")
    has_sensor = F.coalesce(F.col("has_sensor"), F.lit(False))
    has_kpi = F.coalesce(F.col("has_kpi"), F.lit(False))
    usable = has_sensor & has_kpi & F.coalesce(F.col("_kpi_complete"), F.lit(False))
    return joined.where(~usable).select(
        *KEY, "n_events", has_sensor.alias("has_sensor"), has_kpi.alias("has_kpi")
    )
