"""Classification quality as tables: confusion counts, accuracy, precision,
recall, weighted F1 and the area under the precision-recall curve.

The exact area is computed without sorting all scores in one task. Rows are
first reduced to one row per distinct score (partial aggregation), the
distinct scores are cut into ranges at approximate quantiles, cumulative
counts are taken inside each range in parallel, and each range's offset
comes from a table with one row per range. The binned variant reduces the
curve to at most ``num_bins`` thresholds for very large scored tables.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def confusion_counts(
    pred: DataFrame, by: tuple[str, ...] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """n_rows, tp, fp, tn, fn per group."""
    y, p = F.col(label) == 1.0, F.col(prediction) == 1.0
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )


def quality_from_counts(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Accuracy, class-1 precision and recall, and support-weighted F1.

    A ratio with a zero denominator is 0, as is F1 when precision + recall
    is 0. F1 of each class is weighted by its number of labelled rows.
    """
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n_rows"))

    def f1(prec: Column, rec: Column) -> Column:
        return F.when(prec + rec == 0, F.lit(0.0)).otherwise(2 * prec * rec / (prec + rec))

    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    weighted_f1 = _safe_ratio((tp + fn) * f1(p1, r1) + (tn + fp) * f1(p0, r0), n)
    return counts.select(
        *by,
        "n_rows",
        _safe_ratio(tp + tn, n).alias("accuracy"),
        p1.alias("precision"),
        r1.alias("recall"),
        weighted_f1.alias("weighted_f1"),
    )


def _segment() -> Column:
    """Trapezoid between one threshold's (recall, precision) and the previous.

    Each row of a points table holds, for one threshold, the cumulative true
    and false positives at it (tp, fp), the counts it adds (pos, neg) and the
    group's total positives P. The point before the first threshold is
    (0, precision of the first), so no ordering is needed at this stage.
    """
    tp, fp, pos, neg, total = (F.col(c) for c in ("tp", "fp", "pos", "neg", "P"))
    prev_tp, prev_fp = tp - pos, fp - neg
    recall = F.try_divide(tp, total)
    precision = tp / (tp + fp)
    prev_recall = F.try_divide(prev_tp, total)
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(
        prev_tp / (prev_tp + prev_fp)
    )
    return (recall - prev_recall) * (precision + prev_precision) / 2.0


def _area_from_cumulative(points: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return points.groupBy(*by).agg(F.sum(_segment()).alias("area_under_pr"))


def _score_points(scored: DataFrame, score: str, label: str, by: tuple[str, ...]) -> DataFrame:
    y = (F.col(label) == 1.0).cast("long")
    return scored.groupBy(*by, F.col(score).alias("_score")).agg(
        F.sum(y).alias("pos"), F.sum(1 - y).alias("neg")
    )


def _splits(values: list[float]) -> list[float]:
    inner = sorted({float(v) for v in values}) or [0.0]
    return [float("-inf"), *inner, float("inf")]


def area_under_pr(
    scored: DataFrame,
    score: str = "score",
    label: str = "label",
    by: tuple[str, ...] = (),
    num_ranges: int = 256,
) -> DataFrame:
    """Exact area under the precision-recall curve, per group.

    For each distinct score t from highest to lowest, the point is the
    (recall, precision) of predicting rows with score >= t positive; the
    curve starts at (0, precision of the highest t) and the points are joined
    by straight lines.
    """
    points = _score_points(scored, score, label, by)
    cuts = points.approxQuantile(
        "_score", [i / num_ranges for i in range(1, num_ranges)], 1.0 / (4 * num_ranges)
    )
    ranged = Bucketizer(
        splits=_splits(cuts), inputCol="_score", outputCol="_range", handleInvalid="keep"
    ).transform(points)

    inside = (
        Window.partitionBy(*by, "_range")
        .orderBy(F.col("_score").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranged = ranged.withColumn("_tp_in", F.sum("pos").over(inside)).withColumn(
        "_fp_in", F.sum("neg").over(inside)
    )

    totals = ranged.groupBy(*by, "_range").agg(
        F.sum("pos").alias("_rpos"), F.sum("neg").alias("_rneg")
    )
    before = (
        Window.partitionBy(*by)
        .orderBy(F.col("_range").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_range",
        F.coalesce(F.sum("_rpos").over(before), F.lit(0)).alias("_tp_off"),
        F.coalesce(F.sum("_rneg").over(before), F.lit(0)).alias("_fp_off"),
        F.sum("_rpos").over(group).alias("P"),
    )
    cumulative = ranged.join(offsets, [*by, "_range"]).select(
        *by,
        "pos",
        "neg",
        "P",
        (F.col("_tp_off") + F.col("_tp_in")).alias("tp"),
        (F.col("_fp_off") + F.col("_fp_in")).alias("fp"),
    )
    return _area_from_cumulative(cumulative, by)


def area_under_pr_binned(
    scored: DataFrame, score: str = "score", label: str = "label", num_bins: int = 1000
) -> DataFrame:
    """Area under the curve drawn through at most ``num_bins`` thresholds.

    Thresholds are approximate quantiles of the scores plus the lowest
    score, so the last point predicts every row positive. Each row counts at
    the highest threshold not above its score; the curve then has at most
    ``num_bins`` points, and the cumulative counts run over that small table.
    """
    lowest = scored.agg(F.min(score)).first()[0]
    if lowest is None:
        return scored.sparkSession.createDataFrame(
            [(0, None)], "n_rows bigint, area_under_pr double"
        )
    probs = [i / (num_bins - 1) for i in range(num_bins)]
    qs = scored.approxQuantile(score, probs, 1.0 / (2 * num_bins))
    thresholds = sorted({float(lowest), *[q for q in qs if q >= lowest]})
    splits = [float("-inf"), *thresholds, float("inf")]
    binned = Bucketizer(
        splits=splits, inputCol=score, outputCol="_bin", handleInvalid="keep"
    ).transform(scored.select(F.col(score).cast("double").alias(score), label))
    y = (F.col(label) == 1.0).cast("long")
    per_bin = binned.groupBy("_bin").agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))
    down = Window.orderBy(F.col("_bin").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    everything = Window.partitionBy()
    cumulative = per_bin.select(
        "pos",
        "neg",
        F.sum("pos").over(everything).alias("P"),
        F.sum("pos").over(down).alias("tp"),
        F.sum("neg").over(down).alias("fp"),
    )
    return cumulative.agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n_rows"),
        F.sum(_segment()).alias("area_under_pr"),
    )


def quality_report(
    pred: DataFrame,
    by: tuple[str, ...] = (),
    label: str = "label",
    prediction: str = "prediction",
    score: str = "score",
) -> DataFrame:
    """Confusion-based quality and the exact area under PR, per group."""
    quality = quality_from_counts(confusion_counts(pred, by, label, prediction), by)
    area = area_under_pr(pred, score, label, by)
    if by:
        return quality.join(area, list(by), "left")
    return quality.select(
        "*", F.lit(area.first()["area_under_pr"]).cast("double").alias("area_under_pr")
    )
