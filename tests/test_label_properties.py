"""Window labels against a brute-force count on random small panels."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetcast.operators import labels

START = dt.date(2024, 1, 1)
KEYS = st.tuples(st.sampled_from(["XY-AAA", "XY-BBB"]), st.integers(0, 25))

FEATURE_SCHEMA = (
    "timeid date, aircraftid string, Sensor_avg double, flighthours double, "
    "flightcycles double, delayedminutes double"
)


def _brute(rows, days, event):
    out = {}
    for a, d in rows:
        anchors = [x for (b, x) in days if b == a and (event or (b, x) in rows)]
        out[(a, d)] = float(any(d <= x <= d + 6 for x in anchors))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.sets(KEYS, min_size=1, max_size=25), days=st.sets(KEYS, max_size=10))
def test_window_matches_brute_force(spark, rows, days):
    feats = spark.createDataFrame(
        [(START + dt.timedelta(d), a, 1.0, 1.0, 1.0, 1.0) for a, d in rows], FEATURE_SCHEMA
    )
    events = spark.createDataFrame(
        [(START + dt.timedelta(d), a, 1) for a, d in days],
        "timeid date, aircraftid string, n_events bigint",
    )
    for event in (False, True):
        got = {
            (r.aircraftid, (r.timeid - START).days): r.label
            for r in labels.horizon_labels(
                feats, events, anchor="event" if event else "sample"
            ).collect()
        }
        assert got == _brute(rows, days, event)
    sample = _brute(rows, days, False)
    assert all(v >= sample[k] for k, v in _brute(rows, days, True).items())
