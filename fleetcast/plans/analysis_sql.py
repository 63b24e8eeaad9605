r"""What the deterministic analysis queries return, as DuckDB SQL over the
input tables. Split and fold use the same MD5 key hash as the Spark jobs."""

from fleetcast.plans.management_sql import BUILD_TRAINING_SET, FEATURE_CTES

# The stored training set as a named CTE.
def _training_ctes() -> str:
    body = BUILD_TRAINING_SET[len("WITH ") :]
    ctes, select = body.rsplit("\nSELECT c.timeid", 1)
    return ctes + ",\ntraining AS (SELECT c.timeid" + select + ")"


TRAINING = _training_ctes()

SPLIT_HASH = (
    "CAST(('0x' || substr(md5(concat_ws('|', 'split:42', CAST(timeid AS VARCHAR), aircraftid)), 1, 8)) AS BIGINT)"
)
FOLD_HASH = (
    "CAST(('0x' || substr(md5(concat_ws('|', 'fold:7', CAST(timeid AS VARCHAR), aircraftid)), 1, 8)) AS BIGINT)"
)

TRAIN_TEST_SPLIT = f"""WITH {TRAINING}
SELECT timeid, aircraftid,
       CASE WHEN {SPLIT_HASH} / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM training"""

CV_FOLD_ASSIGNMENT = f"""WITH {TRAINING}
SELECT timeid, aircraftid, CAST({FOLD_HASH} % 3 AS INTEGER) AS fold
FROM training WHERE {SPLIT_HASH} / 4294967296.0 >= 0.2"""

CLASS_COUNTS = f"""WITH {TRAINING}
SELECT count(*) AS n_rows, count(*) FILTER (WHERE label = 0) AS n_negative,
       count(*) FILTER (WHERE label = 1) AS n_positive
FROM training"""

CLASS_WEIGHTS = f"""WITH {TRAINING},
counts AS (SELECT label, count(*) AS n_c FROM training GROUP BY label),
total AS (SELECT count(*) AS n FROM training)
SELECT t.timeid, t.aircraftid, t.label, total.n / (2.0 * c.n_c) AS weight
FROM training t JOIN counts c ON t.label = c.label, total"""

CLASS_WEIGHTS_AS_CODED = f"""WITH {TRAINING}
SELECT timeid, aircraftid, label, CAST(0.5 AS DOUBLE) AS weight FROM training"""

CLASS_COUNTS_BY_AIRCRAFT = f"""WITH {TRAINING}
SELECT aircraftid, count(*) AS n_days, count(*) FILTER (WHERE label = 1) AS n_positive,
       count(*) FILTER (WHERE label = 1) / count(*) AS positive_share,
       min(timeid) AS first_day, max(timeid) AS last_day
FROM training GROUP BY aircraftid"""

FEATURE_VECTORS = f"""WITH {TRAINING}
SELECT timeid, aircraftid, [Sensor_avg, flighthours, flightcycles, delayedminutes] AS features, label
FROM training"""
