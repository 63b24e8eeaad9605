"""Repeatable train/test split, cross-validation folds and class weights.

Split and fold depend only on a row's key and a seed: the first eight hex
digits of an MD5 of the key text, read as a number. The same input gives the
same assignment under any partitioning or row order, unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.config import FOLD_SEED, KEY, NUM_FOLDS, SPLIT_SEED, TEST_FRACTION

_TWO_TO_32 = 4294967296.0


def key_hash(salt: str, key: tuple[str, ...] = KEY) -> Column:
    """A uniform integer in [0, 2^32) from the salt and the key columns."""
    text = F.concat_ws("|", F.lit(salt), *[F.col(c).cast("string") for c in key])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def assign_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    key: tuple[str, ...] = KEY,
) -> DataFrame:
    """Add ``split``: 'test' for about ``test_fraction`` of keys, else 'train'."""
    u = key_hash(f"split:{seed}", key) / F.lit(_TWO_TO_32)
    return df.withColumn("split", F.when(u < test_fraction, "test").otherwise("train"))


def assign_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = FOLD_SEED, key: tuple[str, ...] = KEY
) -> DataFrame:
    """Add ``fold`` in [0, num_folds), from a hash salted apart from the split."""
    fold = F.pmod(key_hash(f"fold:{seed}", key), F.lit(num_folds)).cast("int")
    return df.withColumn("fold", fold)


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: n_rows, n_negative (label 0) and n_positive (label 1)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 0.0).alias("n_negative"),
        F.count_if(F.col(label) == 1.0).alias("n_positive"),
    )


def class_counts_by(df: DataFrame, by: str = "aircraftid", label: str = "label") -> DataFrame:
    """Per group: days, positives, positive share and the span of days."""
    return (
        df.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(F.col(label) == 1.0).alias("n_positive"),
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
        )
        .select(
            by,
            "n_days",
            "n_positive",
            (F.col("n_positive") / F.col("n_days")).alias("positive_share"),
            "first_day",
            "last_day",
        )
    )


def balanced_weights(df: DataFrame, label: str = "label") -> tuple[float, float]:
    """Weights N / (2 n_c) of class 0 and class 1.

    The class counts are one aggregate row; a single class or an empty input
    is an error, since balancing is then undefined.
    """
    row = class_counts(df, label).first()
    n, n0, n1 = row["n_rows"], row["n_negative"], row["n_positive"]
    if n == 0:
        raise ValueError("no training rows: cannot weigh classes")
    if n0 == 0 or n1 == 0:
        raise ValueError(f"training rows hold a single class ({n0} negative, {n1} positive)")
    if n0 + n1 != n:
        raise ValueError("labels must be 0.0 or 1.0")
    return n / (2.0 * n0), n / (2.0 * n1)


def with_class_weights(
    df: DataFrame, weighting: str = "balanced", label: str = "label", weight: str = "weight"
) -> DataFrame:
    """Add ``weight``: balanced N / (2 n_c), or 0.5 for every row ('uniform',
    which is what counting a comparison instead of its true rows gives)."""
    if weighting == "uniform":
        return df.withColumn(weight, F.lit(0.5))
    if weighting != "balanced":
        raise ValueError(f"weighting must be 'balanced' or 'uniform', got {weighting!r}")
    w0, w1 = balanced_weights(df, label)
    return df.withColumn(weight, F.when(F.col(label) == 1.0, F.lit(w1)).otherwise(F.lit(w0)))
