r"""What the request lookups return, as DuckDB SQL over the input tables."""

from fleetcast.plans.management_sql import FEATURE_CTES

REQUESTS = r""",
req AS (
  SELECT request_id, aircraftid, day,
         CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE) END AS timeid
  FROM scoring_requests),
answered AS (
  SELECT r.*, CASE WHEN r.aircraftid IS NULL OR r.timeid IS NULL THEN 'invalid_request'
                   WHEN c.timeid IS NULL THEN 'no_record' ELSE 'scored' END AS status,
         c.Sensor_avg, c.flighthours, c.flightcycles, c.delayedminutes
  FROM req r LEFT JOIN complete c ON r.timeid = c.timeid AND r.aircraftid = c.aircraftid)"""

REQUEST_RECORD_STATUS = (
    "WITH " + FEATURE_CTES.strip() + REQUESTS + "\nSELECT request_id, timeid, status FROM answered"
)

REQUEST_FEATURES = (
    "WITH "
    + FEATURE_CTES.strip()
    + REQUESTS
    + """
SELECT request_id, timeid, aircraftid, Sensor_avg, flighthours, flightcycles, delayedminutes
FROM answered WHERE status = 'scored'"""
)
