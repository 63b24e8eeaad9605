"""Drift of features between earlier data and each calendar quarter.

The measure is the greatest difference between the two cumulative distributions.
Rows are reduced to counts per distinct value; the values are cut into ranges at
approximate quantiles, and running counts are taken inside each range in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.config import FEATURES


def feature_drift(rows: DataFrame, features: tuple[str, ...] = FEATURES, num_ranges: int = 64) -> DataFrame:
    """Per quarter with rows and feature: rows and mean before and in the quarter, and
    the drift between them, which is NULL without earlier rows.

    ``rows`` has a ``timeid`` and no NULL features.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
    counts = (
        rows.select(F.trunc("timeid", "quarter").alias("quarter"), values.alias("v"))
        .groupBy("quarter", F.col("v.feature").alias("feature"), F.col("v.value").alias("value"))
        .agg(F.count("*").alias("n"))
    )
    # One row, which the calendar bounds.
    quarters = counts.agg(F.array_sort(F.collect_set("quarter")).alias("quarters"))
    cuts = counts.groupBy("feature").agg(
        F.percentile_approx("value", [i / num_ranges for i in range(1, num_ranges)], F.lit(100 * num_ranges)).alias("cuts")
    )
    now = F.col("quarter") == F.col("quarter_start")
    points = (
        counts.join(F.broadcast(quarters), F.size("quarters") > 0)
        .withColumn("quarter_start", F.explode(F.filter("quarters", lambda q: q >= F.col("quarter"))))
        .groupBy("quarter_start", "feature", "value")
        .agg(F.sum(F.when(now, 0).otherwise(F.col("n"))).alias("before"), F.sum(F.when(now, F.col("n")).otherwise(0)).alias("now"))
        .join(F.broadcast(cuts), "feature")
        .withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    )
    group = ("quarter_start", "feature")
    ranges = points.groupBy(*group, "range").agg(
        F.sum("before").alias("range_before"), F.sum("now").alias("range_now"),
        F.sum(F.col("before") * F.col("value")).alias("sum_before"), F.sum(F.col("now") * F.col("value")).alias("sum_now"),
    )
    whole = Window.partitionBy(*group)
    lower = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        *group, "range",
        *[F.coalesce(F.sum(f"range_{c}").over(lower), F.lit(0)).alias(f"lower_{c}") for c in ("before", "now")],
        *[F.sum(f"range_{c}").over(whole).alias(f"n_{c}") for c in ("before", "now")],
        *[F.sum(f"sum_{c}").over(whole).alias(f"sum_{c}") for c in ("before", "now")],
    )
    inside = Window.partitionBy(*group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c: F.try_divide(F.col(f"lower_{c}") + F.col(f"upto_{c}"), F.col(f"n_{c}"))
    upto = points.select(*group, "range", *[F.sum(c).over(inside).alias(f"upto_{c}") for c in ("before", "now")])
    return upto.join(offsets, [*group, "range"]).groupBy(*group).agg(
        F.max("n_before").alias("n_before"),
        F.max("n_now").alias("n_now"),
        F.max(F.try_divide("sum_before", "n_before")).alias("mean_before"),
        F.max(F.try_divide("sum_now", "n_now")).alias("mean_now"),
        F.max(F.abs(share("before") - share("now"))).alias("drift"),
    )
