"""A hand-computed fleet, small enough to check every label by eye.

All days are in January 2024. Expected rows, with why each is there:

  XY-AAA 01  mean 30 (10, 20, 60 pooled over two files)  label 0: day +7 is out
  XY-AAA 02  mean 40                                       label 1: day +6 is in
  XY-AAA 07  mean 50 (the flight crosses midnight)         label 1
  XY-AAA 08  mean 70                                       label 1: two reports that day
  XY-AAA 09  mean 80                                       label 0: past reports do not count
  XY-BBB 03  mean 5    label 0 (1 when every report counts: its report day has no features)
  XY-CCC 03  mean 7    label 0: another subsystem
"""

from __future__ import annotations

import datetime as dt

HEADER = "ts;unused;value"

FILES = {
    "acms/2024/F1-XY-AAA.csv": [("01", "08:00", "10"), ("01", "08:05", "20")],
    "acms/F2-XY-AAA.csv": [("01", "15:00", "60")],
    "acms/2024/01/F3-XY-AAA.csv": [("02", "09:00", "40")],
    "acms/F4-XY-AAA.csv": [("07", "23:50", "50"), ("08", "00:10", "70")],
    "acms/F5-XY-AAA.CSV": [("09", "09:00", "80")],
    "acms/F6-XY-BBB.csv": [("03", "09:00", "5")],
    "acms/F7-XY-BBB.csv": [("04", "09:00", "6")],
    "acms/F8-XY-CCC.csv": [("03", "09:00", "7")],
}

KPI_DAYS = {"XY-AAA": [1, 2, 7, 8, 9], "XY-BBB": [3, 6], "XY-CCC": [3]}

REPORTS = [
    ("XY-AAA", 8, "06:00", "3453"),
    ("XY-AAA", 8, "18:00", "3453"),
    ("XY-BBB", 5, "09:00", "3453"),
    ("XY-CCC", 3, "09:00", "2100"),
]

# (aircraft, day, mean, label, label with every report counting, rows with fan-out)
EXPECTED = [
    ("XY-AAA", 1, 30.0, 0.0, 0.0, 1),
    ("XY-AAA", 2, 40.0, 1.0, 1.0, 1),
    ("XY-AAA", 7, 50.0, 1.0, 1.0, 1),
    ("XY-AAA", 8, 70.0, 1.0, 1.0, 2),
    ("XY-AAA", 9, 80.0, 0.0, 0.0, 1),
    ("XY-BBB", 3, 5.0, 0.0, 1.0, 1),
    ("XY-CCC", 3, 7.0, 0.0, 0.0, 1),
]


def day(d: int) -> dt.date:
    return dt.date(2024, 1, d)


def line_rows():
    rows = []
    for path, readings in FILES.items():
        rows.append((path, 0, HEADER))
        for i, (d, t, v) in enumerate(readings, start=1):
            rows.append((path, i, f"2024-01-{d} {t}:00;x;{v}"))
    return rows


def kpi_rows():
    from decimal import Decimal

    return [
        (day(d), a, Decimal("1.00"), 1, 0) for a, days in KPI_DAYS.items() for d in days
    ]


def report_rows():
    rows = []
    for a, d, t, sub in REPORTS:
        start = dt.datetime.combine(day(d), dt.time.fromisoformat(t))
        rows.append((start, a, sub, "delay", 30, "QXX", start + dt.timedelta(hours=2), None))
    return rows


def frames(spark):
    from fleetcast.sources.tables import SCHEMAS

    return (
        spark.createDataFrame(line_rows(), SCHEMAS["sensor_lines"]),
        spark.createDataFrame(kpi_rows(), SCHEMAS["aircraft_utilization"]),
        spark.createDataFrame(report_rows(), SCHEMAS["operation_interruption"]),
    )
