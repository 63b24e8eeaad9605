"""Data management: from raw sensor lines, utilization KPIs and interruption
reports to the stored, labelled aircraft-day training set.

The build job runs as four stored steps, each a single Spark plan:

1. ingest: classify every sensor line once; readings and quarantined lines
   are written as one table;
2. features: daily sensor means (partial aggregation per aircraft-day) inner
   joined with the KPIs on the exact key;
3. rejected: joined rows with a NULL feature;
4. training set: complete rows labelled by one window per aircraft.

Later steps read the stored tables, so a lost executor recomputes from the
last stored step, and the expensive scan of raw lines runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from fleetcast.config import FEATURES, KEY
from fleetcast.operators import features as feat
from fleetcast.operators import ingest
from fleetcast.operators import interruptions as intr
from fleetcast.operators import labels
from fleetcast.sources.store import TableStore, store_for
from fleetcast.sources.tables import read_table

TRAINING_SET_SCHEMA = StructType(
    [
        StructField("timeid", DateType(), True),
        StructField("aircraftid", StringType(), True),
        *[StructField(c, DoubleType(), True) for c in FEATURES],
        StructField("label", DoubleType(), True),
    ]
)

TRAINING_SETS = {
    # stored name: (anchor, keep_duplicates)
    "training_set": ("sample", False),
    "training_set_as_coded": ("sample", True),
    "training_set_event_anchor": ("event", False),
}


# ---------------------------------------------------------------- inputs

def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor line with its outcome."""
    return ingest.classify_sensor_lines(sensor_lines(spark, data_dir))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings, parsed first if these inputs have not been yet."""
    return ingest.readings_from_ingest(ensure_ingest(spark, data_dir, store_for(spark, data_dir)))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.conform_kpis(read_table(spark, data_dir, "aircraft_utilization"))


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operation_interruption")


def nav_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return intr.interruption_days(intr.subsystem_reports(reports(spark, data_dir)))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored aircraft-day features."""
    return ensure_features(spark, data_dir, store_for(spark, data_dir))


# ---------------------------------------------------------- stored steps

def run_ingest(lines: DataFrame, store: TableStore, has_copies: bool = True) -> None:
    """Classify all sensor lines once and store readings and quarantine."""
    store.write(ingest.ingest_table(ingest.classify_sensor_lines(lines, has_copies)), "ingest")


def ensure_ingest(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    if not store.has("ingest"):
        run_ingest(sensor_lines(spark, data_dir), store)
    return store.read("ingest")


def run_features(utilization: DataFrame, store: TableStore) -> None:
    """Join the stored readings' daily means with the KPIs; store the features
    and the rows rejected for a NULL feature."""
    stored_readings = ingest.readings_from_ingest(store.read("ingest"))
    joined = feat.join_features(feat.daily_sensor_avg(stored_readings), utilization)
    store.write(joined, "features")
    store.write(feat.incomplete_rows(store.read("features")), "rejected")


def ensure_features(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    if not (store.has("features") and store.has("rejected")):
        ensure_ingest(spark, data_dir, store)
        run_features(kpis(spark, data_dir), store)
    return store.read("features")


def run_training_set(
    days: DataFrame, store: TableStore, name: str = "training_set"
) -> DataFrame:
    """Label the complete stored features by the interruption ``days`` and
    overwrite stored set ``name``."""
    anchor, keep_duplicates = TRAINING_SETS[name]
    complete = feat.complete_rows(store.read("features"))
    labelled = labels.horizon_labels(complete, days, anchor=anchor, keep_duplicates=keep_duplicates)
    store.write(labelled.select(*TRAINING_SET_SCHEMA.fieldNames()), name)
    return read_training_set(store, name)


def read_training_set(store: TableStore, name: str = "training_set") -> DataFrame:
    """The stored training set with its fixed schema; an empty one is an error."""
    df = store.read(name, TRAINING_SET_SCHEMA)
    if df.limit(1).count() == 0:
        raise ValueError(f"stored training set {name!r} at {store.path(name)} is empty")
    return df


def ensure_training_set(
    spark: SparkSession, data_dir: str, name: str = "training_set"
) -> DataFrame:
    store = store_for(spark, data_dir)
    if store.has(name):
        return read_training_set(store, name)
    return label_features(spark, data_dir, name)


def label_features(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Training set ``name`` anew, from the stored features."""
    store = store_for(spark, data_dir)
    ensure_features(spark, data_dir, store)
    return run_training_set(nav_days(spark, data_dir), store, name)


def training_set_from(
    lines: DataFrame, utilization: DataFrame, interruptions: DataFrame, store: TableStore,
    has_copies: bool = True,
) -> DataFrame:
    """The whole build from inputs of any source, such as a folder of sensor files
    or tables read over JDBC; every step is stored in ``store``. A folder of files has
    no copies of lines, so ``has_copies`` can be False for it."""
    run_ingest(lines, store, has_copies)
    run_features(feat.conform_kpis(utilization), store)
    return run_training_set(intr.interruption_days(intr.subsystem_reports(interruptions)), store)


# ---------------------------------------------------------------- queries

def ingest_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all sensor lines; store readings and quarantine; return readings."""
    store = store_for(spark, data_dir)
    run_ingest(sensor_lines(spark, data_dir), store)
    return ingest.readings_from_ingest(store.read("ingest"))


def sensor_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sensor lines with the reason, from the stored ingest."""
    store = store_for(spark, data_dir)
    return ingest.quarantine_from_ingest(ensure_ingest(spark, data_dir, store))


def daily_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.daily_sensor_avg(readings(spark, data_dir))


def aircraft_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir)


def load_utilization_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the warehouse KPI table and store it as Parquet."""
    store = store_for(spark, data_dir)
    store.write(kpis(spark, data_dir), "utilization")
    return store.read("utilization")


def project_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Navigation reports as (timeid, aircraftid), stored as Parquet."""
    store = store_for(spark, data_dir)
    store.write(intr.subsystem_reports(reports(spark, data_dir)), "nav_reports")
    return store.read("nav_reports")


def interruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return nav_days(spark, data_dir)


def interruption_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return intr.duplicate_reports(reports(spark, data_dir))


def late_interruption_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return intr.late_reports(reports(spark, data_dir))


def same_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.same_day_labels(features(spark, data_dir), nav_days(spark, data_dir))


def same_day_labels_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.same_day_labels(
        features(spark, data_dir), nav_days(spark, data_dir), keep_duplicates=True
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, rejected rows and training set anew, from the stored readings."""
    store = store_for(spark, data_dir)
    ensure_ingest(spark, data_dir, store)
    run_features(kpis(spark, data_dir), store)
    return run_training_set(nav_days(spark, data_dir), store)


def build_training_set_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_features(spark, data_dir, "training_set_as_coded")


def build_training_set_event_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_features(spark, data_dir, "training_set_event_anchor")


def read_stored_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_training_set(spark, data_dir)


def incomplete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with a NULL feature, from the stored rejected table."""
    store = store_for(spark, data_dir)
    ensure_features(spark, data_dir, store)
    return store.read("rejected")


def positive_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.positive_samples(same_day_labels(spark, data_dir))


def expand_prior_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.expand_prior_days(positive_samples(spark, data_dir))


def horizon_days_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.horizon_days_distinct(expand_prior_days(spark, data_dir))


def feature_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = feat.daily_sensor_avg(readings(spark, data_dir))
    return feat.feature_coverage(daily, kpis(spark, data_dir))


def unsampled_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = feat.daily_sensor_avg(readings(spark, data_dir))
    return labels.unsampled_interruptions(nav_days(spark, data_dir), daily, kpis(spark, data_dir))


def label_anchor_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows negative with sample anchors but positive when every
    interruption day counts, with the earliest such interruption day."""
    complete = feat.complete_rows(features(spark, data_dir))
    both = labels.anchor_comparison(complete, nav_days(spark, data_dir))
    return both.where((F.col("label") == 0.0) & (F.col("label_event") == 1.0)).select(
        *KEY, "event_day"
    )


def aircraft_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.file_aircraft(sensor_lines(spark, data_dir))


def sensor_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.sensor_file_inventory(
        classified_lines(spark, data_dir), read_table(spark, data_dir, "sensor_files")
    )


def resent_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.resent_sensor_files(
        sensor_lines(spark, data_dir), read_table(spark, data_dir, "sensor_files")
    )


def late_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.late_sensor_files(sensor_file_inventory(spark, data_dir))


def sensor_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft-day spread of the readings, beside the mean."""
    return feat.daily_sensor_statistics(readings(spark, data_dir))


def interruption_registration_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose registration misses the fleet only by case or spaces."""
    fleet = ingest.file_aircraft(sensor_lines(spark, data_dir)).select("aircraftid").unionByName(
        read_table(spark, data_dir, "aircraft_utilization").select("aircraftid")
    )
    return intr.near_miss_registrations(reports(spark, data_dir), fleet)
