"""Sensor-line rules on hand-written odd lines, and the raw file reader."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fleet_tables import data_dir, plan_of
from fleetcast.operators import ingest
from fleetcast.sources.tables import SCHEMAS, read_table

# (line, expected outcome, expected day, expected value)
CASES = [
    ("2024-03-05 08:01:02;NAV;0.61", "reading", dt.date(2024, 3, 5), 0.61),
    ("2024-03-05 08:01:02;NAV;0.61\r", "reading", dt.date(2024, 3, 5), 0.61),
    ("2024-03-05;NAV;0.61", "reading", dt.date(2024, 3, 5), 0.61),
    ("2024-3-5 8:01:02;NAV;0.61", "reading", dt.date(2024, 3, 5), 0.61),
    ("2024-03-05 08:01:02;NAV;6.1e-01", "reading", dt.date(2024, 3, 5), 0.61),
    ("2024-03-05 08:01:02;NAV;  0.61  ", "reading", dt.date(2024, 3, 5), 0.61),
    ("2024-03-05 08:01:02;NAV;-1.5;OK;", "reading", dt.date(2024, 3, 5), -1.5),
    ("2024-03-05 08:01:02;NAV;+2;" + "AB" * 1500, "reading", dt.date(2024, 3, 5), 2.0),
    ("", "blank", None, None),
    ("\r", "blank", None, None),
    ("   ", "short_line", None, None),
    ("2024-03-05 08:01:02;NAV", "short_line", None, None),
    ("2024-02-30 08:01:02;NAV;0.61", "bad_date", None, None),
    ("2024-13-01 08:01:02;NAV;0.61", "bad_date", None, None),
    (" 2024-03-05 08:01:02;NAV;0.61", "bad_date", None, None),
    ("05/03/2024 08:01:02;NAV;0.61", "bad_date", None, None),
    ("2024-03-05 08:01:02;NAV;ERR", "bad_value", None, None),
    ("2024-03-05 08:01:02;NAV;-", "bad_value", None, None),
    ("2024-03-05 08:01:02;NAV;", "bad_value", None, None),
    ("2024-03-05 08:01:02;NAV;1,234", "bad_value", None, None),
    ("2024-03-05 08:01:02;NAV;0.5.1", "bad_value", None, None),
    ("2024-03-05 08:01:02;NAV;1e999", "bad_value", None, None),
    ("2024-03-05 08:01:02;NAV;NaN", "bad_value", None, None),
]


def test_line_rules(spark):
    rows = [("acms/x/a-XY-AAA.csv", i + 1, line) for i, (line, *_rest) in enumerate(CASES)]
    rows.append(("acms/x/a-XY-AAA.csv", 0, "2024-03-05 08:01:02;NAV;0.61"))
    df = spark.createDataFrame(rows, SCHEMAS["sensor_lines"])
    got = {r.line_no: r for r in ingest.classify_sensor_lines(df).collect()}
    assert got[0].outcome == "header"
    for i, (line, outcome, day, value) in enumerate(CASES, start=1):
        r = got[i]
        assert r.outcome == outcome, line
        assert r.aircraftid == "XY-AAA"
        if outcome == "reading":
            assert r.timeid == day and abs(r.value - value) < 1e-12, line


def test_every_line_has_exactly_one_outcome(spark):
    lines = read_table(spark, data_dir("odd"), "sensor_lines")
    classified = ingest.classify_sensor_lines(lines)
    assert classified.where("outcome IS NULL").count() == 0
    assert classified.count() == lines.select("file_path", "line_no").distinct().count()


def test_aircraft_from_file_name_any_depth(spark):
    paths = ["acms/resend/x-20240101-QF-YYB.CSV", "acms/a/b/c/d/x-QF-YYB.csv", "x-QF-YYB.csv"]
    df = spark.createDataFrame([(p, 1, "") for p in paths], SCHEMAS["sensor_lines"])
    got = {r.file_path: (r.file_name, r.aircraftid) for r in ingest.file_aircraft(df).collect()}
    assert got[paths[0]] == ("x-20240101-QF-YYB.CSV", "QF-YYB")
    assert {v[1] for v in got.values()} == {"QF-YYB"}


def assert_text_stays_in_its_task(lines):
    """Joined to block offsets by broadcast; only those offsets are shuffled."""
    plan = plan_of(ingest.ingest_table(ingest.classify_sensor_lines(lines, has_copies=False)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_removing_copies_needs_no_sort(spark):
    plan = plan_of(ingest.ingest_table(ingest.classify_sensor_lines(read_table(spark, data_dir("sf0.01"), "sensor_lines"))))
    assert "Sort" not in plan and plan.count("Exchange") == 0


@pytest.mark.parametrize("listed", [0, 1, 100])
def test_copies_count_once_and_other_lines_stay(spark, monkeypatch, listed):
    """However many files have copies, and where a copy hides a missing line number."""
    monkeypatch.setattr(ingest, "LISTED_FILES", listed)
    numbers = {"a-XY-AAA.csv": [0, 1, 1, 3], "b-XY-AAA.csv": [*range(200), 64, 64], "c-XY-AAA.csv": [*range(0, 900, 7)]}
    rows = [(path, n, f"2024-01-01;x;{n}") for path, of_file in numbers.items() for n in of_file]
    rows += [("a-XY-AAA.csv", 5, "made-up bad line")] * 3
    lines = spark.createDataFrame(rows, SCHEMAS["sensor_lines"]).repartition(5)
    found = {r.file_path for r in ingest.files_with_copies(lines).collect()}
    assert found == {"a-XY-AAA.csv", "b-XY-AAA.csv"}
    got = [(r.file_path, r.line_no) for r in ingest.classify_sensor_lines(lines).collect()]
    assert sorted(got) == sorted({(path, n) for path, n, _ in rows})


def test_only_bad_lines_carry_their_text(spark):
    classified = ingest.classify_sensor_lines(read_table(spark, data_dir("sf0.01"), "sensor_lines"))
    bad = classified["outcome"].isin(*ingest.QUARANTINE_REASONS)
    assert classified.where(bad != classified["line"].isNotNull()).count() == 0
