"""Batch-versioned Parquet tables written by streaming sinks.

A table is a folder of ``batch=<id>`` partitions. Appending tables are read
whole; upserted tables keep, per key, the row of the highest batch id. A batch that is
replayed after a failure is written anew, and only its last complete write counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetcast.sources.store import TableStore


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Make ``df`` the output of batch ``batch_id``; return the folder it is in."""
    return TableStore(df.sparkSession, root).write(df, f"batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType, after: int = -1, name: str = "batch") -> DataFrame:
    """All rows of the batches after ``after``, with their ``batch`` id; empty if none."""
    schema_with_batch = StructType([*schema.fields, StructField(name, LongType())])
    folders = [f for f in TableStore(spark, root).latest_of_each(f"{name}=*") if batch_of(f) > after]
    if not folders:
        return spark.createDataFrame([], schema_with_batch).withColumnRenamed(name, "batch")
    rows = spark.read.schema(schema_with_batch).option("basePath", root).parquet(*folders)
    return rows.select(*schema.fieldNames(), F.col(name).alias("batch"))


def batch_of(folder: str) -> int:
    """The batch whose output is in ``folder``."""
    return int(folder.split("/")[-2].partition("=")[2])


@dataclass(frozen=True)
class Log:
    """Aircraft-days that batches add to, stored by month.

    ``combine`` reduces all rows of a key to one and keeps ``batch``. Every
    ``compact_every`` batches the rows so far are combined into one summary, so a
    reader opens one summary and few batches, and of these only the months it needs.
    """

    root: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    compact_every: int = 20

    def _stored(self) -> StructType:
        return StructType([*self.schema.fields, StructField("month", StringType())])

    def _write(self, rows: DataFrame, name: str) -> str:
        by_month = rows.select(*self.schema.fieldNames(), F.date_format("timeid", "yyyy-MM").alias("month"))
        return TableStore(rows.sparkSession, self.root).write(by_month, name, partition_by=("month",))

    def append(self, rows: DataFrame, batch_id: int) -> str:
        """Store what batch ``batch_id`` adds; return its folder."""
        if batch_id and batch_id % self.compact_every == 0:
            self._write(self.read(rows.sparkSession, upto=batch_id - 1), f"through={batch_id - 1}")
        return self._write(rows, f"batch={batch_id}")

    def read(self, spark: SparkSession, upto: int | None = None, months: list[str] | None = None) -> DataFrame:
        """One row per key from all batches up to ``upto``, of the given months."""
        summaries = [batch_of(f) for f in TableStore(spark, self.root).latest_of_each("through=*")]
        last = max((b for b in summaries if upto is None or b <= upto), default=-1)
        rows = read_batches(spark, self.root, self._stored(), after=last)
        if upto is not None:
            rows = rows.where(F.col("batch") <= upto)
        if last >= 0:
            summary = read_batches(spark, self.root, self._stored(), after=last - 1, name="through")
            rows = rows.unionByName(summary.where(F.col("batch") == last))
        if months is not None:
            rows = rows.where(F.col("month").isin(months))
        return self.combine(rows)


def latest_per_key(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Per key, the columns of the row with the highest batch id.

    ``max_by`` is a partial aggregation, so versions are combined map-side.
    """
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*columns), F.col("batch")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in columns])


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
