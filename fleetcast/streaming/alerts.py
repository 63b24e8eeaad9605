"""Seven-day risk alerts raised as interruption reports arrive.

Reports stream in by arrival; each navigation report on a complete feature
day is an anchor, and every complete feature day of that aircraft in the
six days before it, and the day itself, gets an alert with the earliest
anchor day seen. Late reports update their days; nothing is cut off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from fleetcast.config import HORIZON_DAYS, KEY, NAV_SUBSYSTEM
from fleetcast.operators import interruptions as intr
from fleetcast.sources.tables import SCHEMAS
from fleetcast.streaming.batches import read_batches, write_batch

ALERT_SCHEMA = StructType(
    [
        StructField("timeid", SCHEMAS["aircraft_utilization"]["timeid"].dataType),
        StructField("aircraftid", SCHEMAS["aircraft_utilization"]["aircraftid"].dataType),
        StructField("event_day", SCHEMAS["aircraft_utilization"]["timeid"].dataType),
    ]
)


def start_maintenance_alerts(
    spark: SparkSession,
    landing_dir: str,
    feature_keys: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    horizon_days: int = HORIZON_DAYS,
    subsystem: str = NAV_SUBSYSTEM,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream-static joins against the complete feature keys, then the
    earliest anchor per alerted day in streaming state."""
    keys = feature_keys.select(*KEY).distinct()
    reports = spark.readStream.schema(SCHEMAS["operation_interruption"]).parquet(landing_dir)
    anchors = intr.subsystem_reports(reports, subsystem).join(keys, list(KEY), "left_semi")
    reached = anchors.select(
        "aircraftid",
        F.col("timeid").alias("event_day"),
        F.explode(F.sequence(F.date_sub("timeid", horizon_days - 1), F.col("timeid"))).alias(
            "timeid"
        ),
    ).join(keys, list(KEY), "left_semi")
    earliest = reached.groupBy(*KEY).agg(F.min("event_day").alias("event_day"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_dir, batch_id)

    writer = (
        earliest.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName("maintenance_alerts").start()


def current_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """One alert per day: the earliest anchor day over all batches."""
    alerts = read_batches(spark, output_dir, ALERT_SCHEMA)
    return alerts.groupBy(*KEY).agg(F.min("event_day").alias("event_day"))
