"""Continuous answers to scoring requests with a fixed, once-loaded model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetcast.plans.runtime import answer_requests
from fleetcast.sources.tables import SCHEMAS
from fleetcast.streaming.batches import read_batches, write_batch

ANSWER_SCHEMA = StructType(
    [
        StructField("request_id", SCHEMAS["scoring_requests"]["request_id"].dataType),
        StructField("aircraftid", SCHEMAS["scoring_requests"]["aircraftid"].dataType),
        StructField("day", SCHEMAS["scoring_requests"]["day"].dataType),
        StructField("timeid", SCHEMAS["aircraft_utilization"]["timeid"].dataType),
        StructField("status", SCHEMAS["scoring_requests"]["day"].dataType),
        StructField("prediction", DoubleType()),
        StructField("verdict", SCHEMAS["scoring_requests"]["day"].dataType),
    ]
)


def start_request_scoring(
    spark: SparkSession,
    landing_dir: str,
    tuned: PipelineModel,
    stored_features: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Answer each batch of arriving requests; one folder per batch."""
    reader = spark.readStream.schema(SCHEMAS["scoring_requests"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    requests = reader.parquet(landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(answer_requests(batch, tuned, stored_features), output_dir, batch_id)

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName("request_scoring").start()


def answered_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, ANSWER_SCHEMA).drop("batch")
