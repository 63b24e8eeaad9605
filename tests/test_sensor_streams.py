"""Sensor streams over restarts: late and repeated files, and files sent twice."""

from __future__ import annotations

import pytest

from fleetcast.operators import features, ingest
from fleetcast.sources.tables import SCHEMAS
from fleetcast.streaming import sensor_stream
from fleetcast.streaming.batches import run_to_end


def _file(name, day, *values):
    """A made-up sensor file: a header, then one reading per value."""
    return [(name, 0, "time;channel;value")] + [(name, i, f"{day} 08:00;N1;{v}") for i, v in enumerate(values, 1)]


#: Arrivals: a file with copied lines, a late one with a bad line, then the first again.
FIRST = _file("a/f1-QF-YYB.csv", "2024-03-05", 1, 2)
WAVES = [FIRST + FIRST, _file("a/f2-QF-YYB.csv", "2024-03-05", 6, "ERR"), FIRST + _file("b/f1-QF-YYB.csv", "2024-03-06", 4)]


@pytest.mark.parametrize("start", [sensor_stream.start_sensor_ingest, sensor_stream.start_daily_means])
def test_every_file_counts_once_over_restarts(spark, tmp_path, start):
    landing, output, checkpoint = (str(tmp_path / p) for p in ("landing", "output", "checkpoint"))
    for rows in WAVES:
        spark.createDataFrame(rows, SCHEMAS["sensor_lines"]).coalesce(1).write.mode("append").parquet(landing)
        query = start(spark, landing, output, checkpoint)
        run_to_end(query)
        assert not query.lastProgress["stateOperators"]
    everything = spark.createDataFrame([r for rows in WAVES for r in rows], SCHEMAS["sensor_lines"])
    classified = ingest.classify_sensor_lines(everything)
    if start is sensor_stream.start_sensor_ingest:
        found = sensor_stream.ingested_readings(spark, output)
        assert sorted(found.collect()) == sorted(ingest.sensor_readings(classified).collect())
        bad = sensor_stream.ingested_quarantine(spark, output).collect()
        assert [(r.file_path, r.line_no, r.reason) for r in bad] == [("a/f2-QF-YYB.csv", 2, "bad_value")]
    else:
        want = features.daily_sensor_avg(ingest.sensor_readings(classified))
        assert sorted(sensor_stream.current_daily_means(spark, output).collect()) == sorted(want.collect())


def test_the_list_of_earlier_files_is_not_sent_to_every_task(spark):
    known = spark.createDataFrame([("a", 0), ("b", 0), ("b", 1), ("c", 1)], "file_path string, batch long")
    again = sensor_stream.repeated_files(known, 1)
    assert [r.file_path for r in again.collect()] == ["b"]
    assert "Broadcast" not in again._jdf.queryExecution().executedPlan().toString()
