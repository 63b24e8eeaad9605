"""Changed inputs, repeated rows and rebuilds of stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcast.operators import ingest
from fleetcast.plans import management
from fleetcast.sources.store import TableStore
from fleetcast.sources.tables import SCHEMAS
from fleetcast.streaming.batches import read_batches, write_batch

NAME = "acms/x/flight-QF-YYB.csv"


def _lines(spark, *values):
    """Made-up sensor lines: a header, then one reading per value."""
    rows = [(NAME, 0, "time;channel;value")]
    rows += [(NAME, i, f"2024-03-05 08:00:0{i};N1;{v}") for i, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, SCHEMAS["sensor_lines"])


def test_a_replaced_input_gives_new_readings(spark, tmp_path):
    path = str(tmp_path / "sensor_lines.parquet")
    _lines(spark, 1, 2, 3).write.parquet(path)
    assert management.ingest_sensor_files(spark, str(tmp_path)).count() == 3
    _lines(spark, 7, 8, 9).write.mode("overwrite").parquet(path)
    assert {r.value for r in management.ingest_sensor_files(spark, str(tmp_path)).collect()} == {7.0, 8.0, 9.0}
    assert management.daily_sensor_avg(spark, str(tmp_path)).first().Sensor_avg == 8.0


def test_copies_of_a_line_count_once(spark):
    lines = _lines(spark, 1, 1, "ERR")
    counts = ingest.classify_sensor_lines(lines.union(lines).union(lines)).groupBy("outcome").count().collect()
    # Equal texts on different lines are two readings; copies of a row are not.
    assert dict(counts) == {"header": 1, "reading": 2, "bad_value": 1}


def test_held_results_survive_a_rebuild_and_a_failed_write(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(5), "t")
    held = store.read("t")
    store.write(spark.range(9), "t")
    assert (held.count(), store.read("t").count()) == (5, 9)
    with pytest.raises(Exception, match="made to fail"):
        store.write(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), "t")
    assert store.read("t").count() == 9


def test_an_empty_batch_table_keeps_its_schema(spark, tmp_path):
    schema, root = spark.range(1).schema, str(tmp_path / "batches")
    for _ in range(2):
        assert read_batches(spark, root, schema).columns == ["id", "batch"]
    write_batch(spark.range(0), root, 0)
    assert read_batches(spark, root, schema).columns == ["id", "batch"]
