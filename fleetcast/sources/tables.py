"""Fixed schemas of the input tables and a reader that enforces them.

Reading with a declared schema skips schema inference and makes a changed
upstream type fail at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # One row per physical line of a per-flight sensor file.
    "sensor_lines": _schema(
        ("file_path", StringType()), ("line_no", IntegerType()), ("line", StringType())
    ),
    # Arrival log of the sensor files.
    "sensor_files": _schema(
        ("file_path", StringType()),
        ("received_at", TimestampNTZType()),
        ("upload_kind", StringType()),
    ),
    # Daily utilization KPIs from the warehouse.
    "aircraft_utilization": _schema(
        ("timeid", DateType()),
        ("aircraftid", StringType()),
        ("flighthours", DecimalType(7, 2)),
        ("flightcycles", IntegerType()),
        ("delayedminutes", IntegerType()),
    ),
    # Interruption reports from the maintenance system.
    "operation_interruption": _schema(
        ("starttime", TimestampNTZType()),
        ("aircraftregistration", StringType()),
        ("subsystem", StringType()),
        ("kind", StringType()),
        ("duration_min", IntegerType()),
        ("airport", StringType()),
        ("reported_at", TimestampNTZType()),
        ("remarks", StringType()),
    ),
    # Requests to score an aircraft on a day, as typed by users.
    "scoring_requests": _schema(
        ("request_id", LongType()),
        ("aircraftid", StringType()),
        ("day", StringType()),
        ("requested_at", TimestampNTZType()),
    ),
    # Master data of the operator's aircraft.
    "aircraft_register": _schema(
        ("aircraftid", StringType()), ("aircraft_type", StringType()), ("fleet", StringType())
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
