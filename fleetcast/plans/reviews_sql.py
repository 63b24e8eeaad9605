"""DuckDB statements of what the reviews return, for tests."""

from fleetcast.plans.analysis_sql import TRAINING

FLEET_RELIABILITY_REPORT = """
WITH facts AS (
  SELECT aircraftid, date_trunc('month', timeid) AS month, flighthours, 0 AS n, 0 AS nav FROM aircraft_utilization
  UNION ALL
  SELECT aircraftregistration, date_trunc('month', starttime), 0, 1, CASE WHEN subsystem = '3453' THEN 1 ELSE 0 END
  FROM (SELECT DISTINCT * FROM operation_interruption)),
months AS (
  SELECT aircraft_type, CAST(month AS DATE) AS month, coalesce(sum(flighthours), 0) AS hours, sum(n) AS n, sum(nav) AS nav
  FROM facts LEFT JOIN aircraft_register USING (aircraftid) GROUP BY ALL)
SELECT aircraft_type, month, CAST(hours AS DOUBLE) AS flight_hours, n AS n_interruptions, nav AS n_navigation,
       CASE WHEN hours > 0 THEN 1000 * n / hours END AS rate,
       (SELECT CASE WHEN sum(hours) > 0 THEN 1000 * sum(n) / sum(hours) END FROM months b
        WHERE b.aircraft_type IS NOT DISTINCT FROM a.aircraft_type
          AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month) AS rate_3m
FROM months a"""

FEATURE_DRIFT_REPORT = f"""
WITH {TRAINING},
measured AS (UNPIVOT (SELECT date_trunc('quarter', timeid) AS q, CAST(Sensor_avg AS DOUBLE) AS Sensor_avg, CAST(flighthours AS DOUBLE) AS flighthours,
                             CAST(flightcycles AS DOUBLE) AS flightcycles, CAST(delayedminutes AS DOUBLE) AS delayedminutes FROM training)
             ON Sensor_avg, flighthours, flightcycles, delayedminutes INTO NAME feature VALUE v),
quarters AS (SELECT DISTINCT q AS quarter_start FROM measured),
counts AS (
  SELECT quarter_start, feature, v, count(*) FILTER (WHERE q < quarter_start) AS b, count(*) FILTER (WHERE q = quarter_start) AS n
  FROM measured JOIN quarters ON q <= quarter_start GROUP BY ALL),
shares AS (
  SELECT *, sum(b) OVER (w ORDER BY v) AS cb, sum(n) OVER (w ORDER BY v) AS cn, sum(b) OVER w AS nb, sum(n) OVER w AS nn
  FROM counts WINDOW w AS (PARTITION BY quarter_start, feature))
SELECT CAST(quarter_start AS DATE) AS quarter_start, feature, max(nb) AS n_before, max(nn) AS n_now,
       CASE WHEN max(nb) > 0 THEN sum(b * v) / max(nb) END AS mean_before, sum(n * v) / max(nn) AS mean_now,
       CASE WHEN max(nb) > 0 THEN max(abs(cb / nb - cn / nn)) END AS drift
FROM shares GROUP BY quarter_start, feature"""

BUILD_HISTORY_TRAINING_SET = f"""
WITH {TRAINING}
SELECT t.timeid, t.aircraftid, Sensor_avg, flighthours, flightcycles, delayedminutes,
       (SELECT avg(d.Sensor_avg) FROM daily d WHERE d.aircraftid = t.aircraftid AND d.timeid BETWEEN t.timeid - 7 AND t.timeid - 1) AS sensor_avg_7d,
       (SELECT sum(k.flighthours) FROM kpis k WHERE k.aircraftid = t.aircraftid AND k.timeid BETWEEN t.timeid - 7 AND t.timeid - 1) AS flighthours_7d,
       (SELECT min(CAST(date_diff('day', CAST(starttime AS DATE), t.timeid) AS INTEGER)) FROM operation_interruption
        WHERE subsystem = '3453' AND aircraftregistration = t.aircraftid
          AND CAST(starttime AS DATE) < t.timeid AND CAST(reported_at AS DATE) <= t.timeid) AS days_since_interruption,
       label
FROM training t"""

#: The replay without its predictions.
READINGS_KNOWN_THEN = f"""
WITH {TRAINING},
known AS (SELECT r.* FROM readings r JOIN sensor_files f USING (file_path) WHERE CAST(received_at AS DATE) <= timeid + 1)
SELECT t.timeid, t.aircraftid, count(k.value) AS n_readings_then, avg(k.value) AS Sensor_avg_then, t.Sensor_avg, t.label
FROM training t LEFT JOIN known k ON k.timeid = t.timeid AND k.aircraftid = t.aircraftid
GROUP BY ALL"""
