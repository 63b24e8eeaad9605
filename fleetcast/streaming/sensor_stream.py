"""Continuous sensor ingest and daily means from arriving sensor files.

The landing folder receives sensor lines (file_path, line_no, line) as Parquet files,
all lines of a sensor file in one of them. Each sensor file is processed once,
however late it is: copies of its lines count once within a batch, and a file that an
earlier batch had is left out. What a stream remembers is one row per sensor file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from fleetcast.config import KEY
from fleetcast.operators import ingest
from fleetcast.sources.tables import SCHEMAS
from fleetcast.streaming.batches import read_batches, write_batch

INGEST_SCHEMA = StructType(
    [
        StructField("file_path", SCHEMAS["sensor_lines"]["file_path"].dataType),
        StructField("line_no", SCHEMAS["sensor_lines"]["line_no"].dataType),
        StructField("aircraftid", SCHEMAS["sensor_lines"]["file_path"].dataType),
        StructField("timeid", SCHEMAS["aircraft_utilization"]["timeid"].dataType),
        StructField("value", DoubleType()),
        StructField("line", SCHEMAS["sensor_lines"]["line"].dataType),
        StructField("reason", SCHEMAS["sensor_lines"]["line"].dataType),
    ]
)

MEANS_SCHEMA = StructType(
    [
        StructField("timeid", SCHEMAS["aircraft_utilization"]["timeid"].dataType),
        StructField("aircraftid", SCHEMAS["sensor_lines"]["file_path"].dataType),
        StructField("value_sum", DoubleType()),
        StructField("n_readings", LongType()),
    ]
)


def sensor_line_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["sensor_lines"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def repeated_files(known: DataFrame, batch_id: int) -> DataFrame:
    """Paths of the batch's files that an earlier batch had; ``known`` has all of both."""
    # All files so far are small on disk, but too large in memory to send to every task.
    earlier = known.where(F.col("batch") < batch_id).hint("merge")
    return known.where(F.col("batch") == batch_id).join(earlier, "file_path", "left_semi").select("file_path")


def unseen_files(batch: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
    """The batch's lines of sensor files that no earlier batch had, which it notes."""
    log = f"{output_dir.rstrip('/')}/files"
    write_batch(batch.select("file_path").distinct(), log, batch_id)
    known = read_batches(batch.sparkSession, log, StructType([SCHEMAS["sensor_lines"]["file_path"]]))
    again = repeated_files(known, batch_id)
    found = again.limit(ingest.LISTED_FILES + 1).collect()
    if not found:
        return batch
    if len(found) <= ingest.LISTED_FILES:
        again = F.broadcast(batch.sparkSession.createDataFrame(found, again.schema))
    return batch.join(again, "file_path", "left_anti")


def _start(
    spark: SparkSession, name: str, process: Callable[[DataFrame], DataFrame], landing_dir: str, output_dir: str,
    checkpoint_dir: str, available_now: bool, max_files: int | None,
) -> StreamingQuery:
    """Write what ``process`` makes of each batch's classified lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_sensor_lines(unseen_files(batch, output_dir, batch_id))
        write_batch(process(classified), f"{output_dir.rstrip('/')}/rows", batch_id)

    writer = (
        sensor_line_stream(spark, landing_dir, max_files)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(name).start()


def _rows(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    return read_batches(spark, f"{output_dir.rstrip('/')}/rows", schema)


def start_sensor_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each batch's readings and quarantined lines to ``output_dir``."""
    return _start(
        spark, "sensor_ingest", ingest.ingest_table, landing_dir, output_dir, checkpoint_dir, available_now, max_files
    )


def ingested_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    return ingest.readings_from_ingest(_rows(spark, output_dir, INGEST_SCHEMA))


def ingested_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return ingest.quarantine_from_ingest(_rows(spark, output_dir, INGEST_SCHEMA))


def daily_sums(readings: DataFrame) -> DataFrame:
    """Sum and number of readings per aircraft-day, which add up over batches."""
    return readings.groupBy(*KEY).agg(F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("n_readings"))


def start_daily_means(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append the sums and counts that each batch adds to its aircraft-days.

    A file arriving months late still updates the days it touches.
    """
    return _start(
        spark, "daily_means", lambda classified: daily_sums(ingest.sensor_readings(classified)),
        landing_dir, output_dir, checkpoint_dir, available_now, max_files,
    )


def current_daily_means(spark: SparkSession, output_dir: str) -> DataFrame:
    """The mean of every day over all batches."""
    return (
        _rows(spark, output_dir, MEANS_SCHEMA)
        .groupBy(*KEY)
        .agg(
            (F.sum("value_sum") / F.sum("n_readings")).alias("Sensor_avg"),
            F.sum("n_readings").alias("n_readings"),
        )
    )
