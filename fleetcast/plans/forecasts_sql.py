"""DuckDB statements of what the forecast reports return, for tests."""

from fleetcast.plans.management_sql import BUILD_TRAINING_SET, INTERRUPTION_DAYS

PRE_INTERRUPTION_FEATURE_PROFILE = f"""
WITH training AS ({BUILD_TRAINING_SET}), days AS ({INTERRUPTION_DAYS}),
measured AS (UNPIVOT (SELECT timeid, aircraftid, CAST(Sensor_avg AS DOUBLE) AS Sensor_avg,
                             CAST(flighthours AS DOUBLE) AS flighthours,
                             CAST(flightcycles AS DOUBLE) AS flightcycles,
                             CAST(delayedminutes AS DOUBLE) AS delayedminutes FROM training)
             ON Sensor_avg, flighthours, flightcycles, delayedminutes INTO NAME feature VALUE v),
usual AS (SELECT aircraftid, feature, avg(v) AS u FROM measured GROUP BY aircraftid, feature),
matches AS (SELECT m.feature, date_diff('day', m.timeid, d.timeid) AS days_before, v, u
            FROM days d JOIN measured m ON m.aircraftid = d.aircraftid
                 AND m.timeid BETWEEN d.timeid - 13 AND d.timeid
            JOIN usual ON usual.aircraftid = m.aircraftid AND usual.feature = m.feature),
grid AS (SELECT feature, days_before
         FROM (SELECT unnest(['Sensor_avg', 'flighthours', 'flightcycles', 'delayedminutes']) AS feature),
              (SELECT unnest(range(14)) AS days_before))
SELECT feature, CAST(days_before AS INTEGER) AS days_before, count(v) AS n_days,
       avg(v) AS mean_value, avg(u) AS usual_value
FROM grid LEFT JOIN matches USING (feature, days_before)
GROUP BY feature, days_before"""
