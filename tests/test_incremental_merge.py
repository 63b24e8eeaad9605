"""The training-set upsert ends at the batch result in any arrival order."""

from __future__ import annotations

import tempfile
from functools import partialmethod

import pytest

from fleetcast.streaming import merge
from fleetcast.streaming.batches import Log

import golden


def _arrivals(spark, source, rows):
    names = merge.ARRIVAL_SCHEMA.fieldNames()
    fields = {
        "sensor": ["file_path", "line_no", "line"],
        "utilization": ["timeid", "aircraftid", "flighthours", "flightcycles", "delayedminutes"],
        "interruption": ["starttime", "aircraftregistration", "subsystem"],
    }[source]
    out = []
    for r in rows:
        values = dict(zip(fields, r))
        out.append(tuple(source if n == "source" else values.get(n) for n in names))
    return spark.createDataFrame(out, merge.ARRIVAL_SCHEMA)


def _apply(spark, batches):
    state = tempfile.mkdtemp(prefix="merge-state-")
    for i, batch in enumerate(batches):
        merge.merge_batch(spark, batch, state, i)
    got = merge.current_training_set(spark, state).collect()
    return sorted((r.aircraftid, r.timeid.day, r.Sensor_avg, r.label) for r in got)


@pytest.fixture(scope="module")
def inputs(spark):
    lines = _arrivals(spark, "sensor", golden.line_rows())
    kpis = _arrivals(spark, "utilization", golden.kpi_rows())
    reports = _arrivals(spark, "interruption", [(r[0], r[1], r[2]) for r in golden.report_rows()])
    return lines, kpis, reports


EXPECTED = sorted((a, d, m, lab) for a, d, m, lab, _, _ in golden.EXPECTED)


def test_reports_before_features(spark, inputs):
    lines, kpis, reports = inputs
    assert _apply(spark, [reports, kpis, lines]) == EXPECTED


def test_everything_at_once(spark, inputs):
    lines, kpis, reports = inputs
    assert _apply(spark, [lines.unionByName(kpis).unionByName(reports)]) == EXPECTED


def test_late_file_and_replayed_batch(spark, inputs):
    lines, kpis, reports = inputs
    late = lines.where("file_path LIKE '%F4-%'")
    early = lines.where("file_path NOT LIKE '%F4-%'")
    state = tempfile.mkdtemp(prefix="merge-state-")
    merge.merge_batch(spark, early.unionByName(kpis), state, 0)
    merge.merge_batch(spark, reports, state, 1)
    merge.merge_batch(spark, late, state, 2)
    merge.merge_batch(spark, late, state, 2)  # a replay of the same batch id
    got = sorted(
        (r.aircraftid, r.timeid.day, r.Sensor_avg, r.label)
        for r in merge.current_training_set(spark, state).collect()
    )
    assert got == EXPECTED


def test_many_small_batches_with_summaries(spark, inputs, monkeypatch):
    """Sensor files in three batches, with a summary after every second batch."""
    monkeypatch.setattr(Log, "__init__", partialmethod(Log.__init__, compact_every=2))
    lines, kpis, reports = inputs
    files = [f for (f,) in lines.select("file_path").distinct().orderBy("file_path").collect()]
    batches = [kpis, reports, *[lines.where(lines.file_path.isin(files[k::3])) for k in range(3)]]
    assert _apply(spark, batches) == EXPECTED
