"""Keep the stored training set current as its inputs arrive.

Arrivals are one stream of tagged rows: sensor lines (``source='sensor'``),
utilization rows (``'utilization'``) and interruption reports
(``'interruption'``). Each batch

1. appends its daily sensor sums, KPI rows and interruption days to logs;
2. finds the touched aircraft-days and, because a new anchor relabels the
   six days before it, expands each touched day to itself and those six;
3. recomputes features and labels of exactly those days from the logs, of which it
   reads only the months around them;
4. upserts them into the training table by (timeid, aircraftid).

A key enters the set once it has a reading and a complete KPI row and never
leaves it, and labels only rise as anchors arrive, so upserts never delete.
After all input, the table equals the batch build in any batching.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from fleetcast.config import FEATURES, HORIZON_DAYS, KEY, KPIS
from fleetcast.operators import features as feat
from fleetcast.operators import ingest
from fleetcast.operators import interruptions as intr
from fleetcast.operators import labels
from fleetcast.sources.tables import SCHEMAS
from fleetcast.streaming.batches import Log, latest_per_key

_L, _U, _I = SCHEMAS["sensor_lines"], SCHEMAS["aircraft_utilization"], SCHEMAS["operation_interruption"]

ARRIVAL_SCHEMA = StructType(
    [
        StructField("source", _L["line"].dataType),
        _L["file_path"],
        _L["line_no"],
        _L["line"],
        _U["timeid"],
        _U["aircraftid"],
        _U["flighthours"],
        _U["flightcycles"],
        _U["delayedminutes"],
        _I["starttime"],
        _I["aircraftregistration"],
        _I["subsystem"],
    ]
)

_SUMS = StructType(
    [_U["timeid"], _U["aircraftid"], StructField("value_sum", DoubleType()), StructField("n", LongType())]
)
_KPIS = StructType([_U["timeid"], _U["aircraftid"], *[StructField(k, DoubleType()) for k in KPIS]])
_DAYS = StructType([_U["timeid"], _U["aircraftid"], StructField("n_events", LongType())])
_TABLE = StructType(
    [_U["timeid"], _U["aircraftid"], *[StructField(c, DoubleType()) for c in FEATURES],
     StructField("label", DoubleType())]
)


def _sum_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.sum("value_sum").alias("value_sum"), F.sum("n").alias("n"))


def _count_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.sum("n_events").alias("n_events"))


def logs(state_dir: str) -> dict[str, Log]:
    """What the merge keeps: daily sums, KPI rows, interruption days and the table."""
    root = state_dir.rstrip("/")
    return {
        "sums": Log(f"{root}/sums", _SUMS, _sum_up),
        "kpis": Log(f"{root}/kpis", _KPIS, lambda rows: latest_per_key(rows, list(KEY), list(KPIS))),
        "days": Log(f"{root}/days", _DAYS, _count_up),
        "table": Log(f"{root}/table", _TABLE, lambda rows: latest_per_key(rows, list(KEY), [*FEATURES, "label"])),
    }


def merge_batch(
    spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: int,
    horizon_days: int = HORIZON_DAYS,
) -> None:
    """Apply one batch of arrivals to the logs and upsert the touched days."""
    kept = logs(state_dir)
    batch = batch.persist()
    try:
        src = F.col("source")
        lines = batch.where(src == "sensor").select("file_path", "line_no", "line")
        readings = ingest.sensor_readings(ingest.classify_sensor_lines(lines))
        sums = readings.groupBy(*KEY).agg(
            F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("n")
        )
        kpis = feat.conform_kpis(batch.where(src == "utilization").select(*KEY, *KPIS))
        reports = batch.where(src == "interruption").select(
            "starttime", "aircraftregistration", "subsystem"
        )
        days = intr.interruption_days(intr.subsystem_reports(reports))
        written = [kept[name].append(part, batch_id) for name, part in (("sums", sums), ("kpis", kpis), ("days", days))]
    finally:
        batch.unpersist()

    touched = reduce(
        DataFrame.unionByName,
        [spark.read.schema(StructType([_U["timeid"], _U["aircraftid"]])).parquet(folder).select(*KEY) for folder in written],
    )
    reach = horizon_days - 1

    def around(before: int, after: int) -> DataFrame:
        every = F.sequence(F.date_sub("timeid", before), F.date_add("timeid", after))
        return touched.select("aircraftid", F.explode(every).alias("timeid")).distinct()

    # A label looks ``reach`` days ahead, so the days after a touched one matter too.
    affected, needed = around(reach, 0), around(reach, reach)
    months = [m for (m,) in needed.select(F.date_format("timeid", "yyyy-MM")).distinct().collect()]

    def current(name: str) -> DataFrame:
        return kept[name].read(spark, upto=batch_id, months=months).join(needed, list(KEY), "left_semi")

    means = current("sums").select(*KEY, (F.col("value_sum") / F.col("n")).alias("Sensor_avg"))
    complete = feat.complete_rows(feat.join_features(means, current("kpis")))
    relabelled = labels.horizon_labels(complete, current("days"), horizon_days)
    kept["table"].append(relabelled.join(affected, list(KEY), "left_semi"), batch_id)


def start_training_set_merge(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    arrivals = spark.readStream.schema(ARRIVAL_SCHEMA).parquet(landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, state_dir, batch_id)

    writer = arrivals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.queryName("training_set_merge").start()


def current_training_set(spark: SparkSession, state_dir: str) -> DataFrame:
    """The upserted table: per key, the row of its latest batch."""
    return logs(state_dir)["table"].read(spark)
