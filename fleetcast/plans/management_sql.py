r"""What each data-management query returns, stated as DuckDB SQL over the
input tables registered as views under their own names.

The SQL is independent of the Spark plans: it uses EXISTS and correlated
subqueries where the jobs use windows, so a match is a real cross-check.
"""

# Sensor lines with their outcome, aircraft, reading day and value.
CLASSIFIED_LINES = r"""
split_lines AS (
  SELECT file_path, line_no, line, string_split(line, ';') AS parts,
         string_split(file_path, '/')[-1] AS fname
  FROM (SELECT file_path, line_no, any_value(line) AS line FROM sensor_lines GROUP BY file_path, line_no)),
parsed_lines AS (
  SELECT file_path, line_no, line, len(parts) AS n_fields,
         array_to_string(string_split(substr(fname, 1, greatest(length(fname) - 4, 0)), '-')[-2:], '-') AS aircraftid,
         split_part(parts[1], ' ', 1) AS day_text,
         regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS value_text
  FROM split_lines),
typed_lines AS (
  SELECT file_path, line_no, line, n_fields, aircraftid,
         CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE) END AS timeid,
         CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(value_text AS DOUBLE))
              THEN TRY_CAST(value_text AS DOUBLE) END AS value
  FROM parsed_lines),
classified AS (
  SELECT *,
         CASE WHEN line_no = 0 THEN 'header'
              WHEN line = '' OR line = chr(13) THEN 'blank'
              WHEN n_fields < 3 THEN 'short_line'
              WHEN timeid IS NULL THEN 'bad_date'
              WHEN value IS NULL THEN 'bad_value'
              ELSE 'reading' END AS outcome
  FROM typed_lines),
readings AS (
  SELECT file_path, line_no, aircraftid, timeid, value FROM classified WHERE outcome = 'reading')"""

# Daily means, KPIs, joined features and navigation interruption days.
FEATURE_CTES = CLASSIFIED_LINES + r""",
daily AS (
  SELECT timeid, aircraftid, avg(value) AS Sensor_avg, count(*) AS n_readings
  FROM readings GROUP BY timeid, aircraftid),
kpis AS (
  SELECT timeid, aircraftid, CAST(flighthours AS DOUBLE) AS flighthours,
         CAST(flightcycles AS DOUBLE) AS flightcycles,
         CAST(delayedminutes AS DOUBLE) AS delayedminutes
  FROM aircraft_utilization),
feat AS (
  SELECT d.timeid, d.aircraftid, d.Sensor_avg, k.flighthours, k.flightcycles, k.delayedminutes
  FROM daily d JOIN kpis k ON d.timeid = k.timeid AND d.aircraftid = k.aircraftid),
complete AS (
  SELECT * FROM feat
  WHERE Sensor_avg IS NOT NULL AND flighthours IS NOT NULL
    AND flightcycles IS NOT NULL AND delayedminutes IS NOT NULL),
hit_reports AS (
  SELECT CAST(starttime AS DATE) AS timeid, aircraftregistration AS aircraftid
  FROM operation_interruption WHERE subsystem = '3453'),
hits AS (
  SELECT timeid, aircraftid, count(*) AS n_events FROM hit_reports GROUP BY timeid, aircraftid),
anchors AS (
  SELECT h.timeid, h.aircraftid FROM hits h
  JOIN complete c ON h.timeid = c.timeid AND h.aircraftid = c.aircraftid)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()


def _labelled(anchor_table: str) -> str:
    return f"""
SELECT c.timeid, c.aircraftid, c.Sensor_avg, c.flighthours, c.flightcycles, c.delayedminutes,
       CAST(CASE WHEN EXISTS (
         SELECT 1 FROM {anchor_table} a WHERE a.aircraftid = c.aircraftid
           AND a.timeid BETWEEN c.timeid AND c.timeid + 6) THEN 1 ELSE 0 END AS DOUBLE) AS label
FROM complete c"""


INGEST_SENSOR_FILES = _with(
    CLASSIFIED_LINES, "SELECT file_path, line_no, aircraftid, timeid, value FROM readings"
)

SENSOR_LINE_QUARANTINE = _with(
    CLASSIFIED_LINES,
    """SELECT file_path, line_no, line, outcome AS reason FROM classified
       WHERE outcome IN ('short_line', 'bad_date', 'bad_value')""",
)

DAILY_SENSOR_AVG = _with(FEATURE_CTES, "SELECT * FROM daily")

AIRCRAFT_DAY_FEATURES = _with(FEATURE_CTES, "SELECT * FROM feat")

INTERRUPTION_DAYS = _with(FEATURE_CTES, "SELECT * FROM hits")

PROJECT_INTERRUPTIONS = _with(FEATURE_CTES, "SELECT * FROM hit_reports")

LOAD_UTILIZATION_KPIS = _with(FEATURE_CTES, "SELECT * FROM kpis")

SAME_DAY_LABELS = _with(
    FEATURE_CTES,
    """SELECT f.*, CASE WHEN h.n_events IS NULL THEN 0 ELSE 1 END AS label
       FROM feat f LEFT JOIN hits h ON f.timeid = h.timeid AND f.aircraftid = h.aircraftid""",
)

SAME_DAY_LABELS_AS_CODED = _with(
    FEATURE_CTES,
    """SELECT f.*, CASE WHEN h.timeid IS NULL THEN 0 ELSE 1 END AS label
       FROM feat f LEFT JOIN hit_reports h ON f.timeid = h.timeid AND f.aircraftid = h.aircraftid""",
)

BUILD_TRAINING_SET = _with(FEATURE_CTES, _labelled("anchors"))

BUILD_TRAINING_SET_EVENT_ANCHOR = _with(FEATURE_CTES, _labelled("hits"))

BUILD_TRAINING_SET_AS_CODED = _with(
    FEATURE_CTES + ",\nlabelled AS (" + _labelled("anchors") + ")",
    """SELECT l.* FROM labelled l
       LEFT JOIN hit_reports h ON l.timeid = h.timeid AND l.aircraftid = h.aircraftid""",
)

READ_STORED_TRAINING_SET = BUILD_TRAINING_SET

INCOMPLETE_FEATURE_ROWS = _with(
    FEATURE_CTES,
    """SELECT *, list_filter([
         CASE WHEN flighthours IS NULL THEN 'flighthours' END,
         CASE WHEN flightcycles IS NULL THEN 'flightcycles' END,
         CASE WHEN delayedminutes IS NULL THEN 'delayedminutes' END], lambda x: x IS NOT NULL) AS missing
       FROM feat
       WHERE flighthours IS NULL OR flightcycles IS NULL OR delayedminutes IS NULL""",
)

POSITIVE_SAMPLES = _with(
    FEATURE_CTES,
    """SELECT f.* FROM feat f
       WHERE EXISTS (SELECT 1 FROM hits h WHERE h.timeid = f.timeid AND h.aircraftid = f.aircraftid)""",
)

EXPAND_PRIOR_DAYS = _with(
    FEATURE_CTES,
    """SELECT f.aircraftid, f.timeid AS source_day, CAST(f.timeid - CAST(k AS INTEGER) AS DATE) AS timeid
       FROM feat f, range(1, 7) AS r(k)
       WHERE EXISTS (SELECT 1 FROM hits h WHERE h.timeid = f.timeid AND h.aircraftid = f.aircraftid)""",
)

HORIZON_DAYS_DISTINCT = _with(
    FEATURE_CTES,
    """SELECT DISTINCT CAST(f.timeid - CAST(k AS INTEGER) AS DATE) AS timeid, f.aircraftid
       FROM feat f, range(1, 7) AS r(k)
       WHERE EXISTS (SELECT 1 FROM hits h WHERE h.timeid = f.timeid AND h.aircraftid = f.aircraftid)""",
)

FEATURE_COVERAGE_REPORT = _with(
    FEATURE_CTES,
    """SELECT coalesce(d.aircraftid, k.aircraftid) AS aircraftid,
              count(d.timeid) AS sensor_days, count(k.timeid) AS kpi_days,
              count(*) FILTER (WHERE d.timeid IS NOT NULL AND k.timeid IS NOT NULL) AS matched_days,
              count(*) FILTER (WHERE k.timeid IS NULL) AS sensor_only_days,
              count(*) FILTER (WHERE d.timeid IS NULL) AS kpi_only_days
       FROM daily d FULL JOIN kpis k ON d.timeid = k.timeid AND d.aircraftid = k.aircraftid
       GROUP BY 1""",
)

UNSAMPLED_INTERRUPTIONS = _with(
    FEATURE_CTES,
    """SELECT h.timeid, h.aircraftid, h.n_events,
              EXISTS (SELECT 1 FROM daily d WHERE d.timeid = h.timeid AND d.aircraftid = h.aircraftid) AS has_sensor,
              EXISTS (SELECT 1 FROM kpis k WHERE k.timeid = h.timeid AND k.aircraftid = h.aircraftid) AS has_kpi
       FROM hits h
       WHERE NOT EXISTS (SELECT 1 FROM complete c WHERE c.timeid = h.timeid AND c.aircraftid = h.aircraftid)""",
)

LABEL_ANCHOR_DIFFERENCES = _with(
    FEATURE_CTES,
    """SELECT c.timeid, c.aircraftid,
              (SELECT min(h.timeid) FROM hits h WHERE h.aircraftid = c.aircraftid
                 AND h.timeid BETWEEN c.timeid AND c.timeid + 6) AS event_day
       FROM complete c
       WHERE NOT EXISTS (SELECT 1 FROM anchors a WHERE a.aircraftid = c.aircraftid
                           AND a.timeid BETWEEN c.timeid AND c.timeid + 6)
         AND EXISTS (SELECT 1 FROM hits h WHERE h.aircraftid = c.aircraftid
                       AND h.timeid BETWEEN c.timeid AND c.timeid + 6)""",
)

INTERRUPTION_DUPLICATES = """
SELECT starttime, aircraftregistration, subsystem, kind, duration_min, airport, reported_at, remarks,
       count(*) AS n_copies
FROM operation_interruption
GROUP BY starttime, aircraftregistration, subsystem, kind, duration_min, airport, reported_at, remarks
HAVING count(*) >= 2"""

LATE_INTERRUPTION_REPORTS = """
SELECT starttime, aircraftregistration, reported_at,
       CAST(date_diff('day', CAST(starttime AS DATE), CAST(reported_at AS DATE)) AS INTEGER) AS lag_days
FROM operation_interruption
WHERE subsystem = '3453'
  AND date_diff('day', CAST(starttime AS DATE), CAST(reported_at AS DATE)) >= 7"""

AIRCRAFT_FROM_FILENAME = """
SELECT file_path, fname AS file_name,
       array_to_string(string_split(substr(fname, 1, greatest(length(fname) - 4, 0)), '-')[-2:], '-') AS aircraftid
FROM (SELECT DISTINCT file_path, string_split(file_path, '/')[-1] AS fname FROM sensor_lines)"""

SENSOR_FILE_INVENTORY = _with(
    CLASSIFIED_LINES,
    """SELECT c.file_path, any_value(c.aircraftid) AS aircraftid, any_value(f.received_at) AS received_at,
              count(*) AS n_lines,
              count(*) FILTER (WHERE outcome = 'reading') AS n_readings,
              count(*) FILTER (WHERE outcome = 'blank') AS n_blank,
              count(*) FILTER (WHERE outcome IN ('short_line', 'bad_date', 'bad_value')) AS n_quarantined,
              min(timeid) FILTER (WHERE outcome = 'reading') AS first_day,
              max(timeid) FILTER (WHERE outcome = 'reading') AS last_day
       FROM classified c LEFT JOIN sensor_files f ON c.file_path = f.file_path
       GROUP BY c.file_path""",
)

RESENT_SENSOR_FILES = """
SELECT string_split(p.file_path, '/')[-1] AS file_name, count(*) AS n_paths,
       min(f.received_at) AS first_received_at, max(f.received_at) AS last_received_at
FROM (SELECT DISTINCT file_path FROM sensor_lines) p
LEFT JOIN sensor_files f ON p.file_path = f.file_path
GROUP BY 1 HAVING count(*) >= 2"""

LATE_SENSOR_FILES = (
    "WITH inventory AS ("
    + SENSOR_FILE_INVENTORY
    + """)
SELECT file_path, aircraftid, last_day, received_at,
       CAST(date_diff('day', last_day, CAST(received_at AS DATE)) AS INTEGER) AS lag_days
FROM inventory
WHERE received_at IS NOT NULL AND last_day IS NOT NULL
  AND date_diff('day', last_day, CAST(received_at AS DATE)) > 6"""
)

# Alerted days: positive training rows with their earliest anchor day.
MAINTENANCE_ALERTS = _with(
    FEATURE_CTES,
    """SELECT c.timeid, c.aircraftid,
              (SELECT min(a.timeid) FROM anchors a WHERE a.aircraftid = c.aircraftid
                 AND a.timeid BETWEEN c.timeid AND c.timeid + 6) AS event_day
       FROM complete c
       WHERE EXISTS (SELECT 1 FROM anchors a WHERE a.aircraftid = c.aircraftid
                       AND a.timeid BETWEEN c.timeid AND c.timeid + 6)""",
)

SENSOR_DAILY_STATISTICS = _with(
    CLASSIFIED_LINES,
    """SELECT timeid, aircraftid, count(*) AS n_readings, avg(value) AS mean_value,
              min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS stddev_value
       FROM readings GROUP BY timeid, aircraftid""",
)

INTERRUPTION_REGISTRATION_NORMALIZATION = """
WITH fleet AS (
  SELECT DISTINCT array_to_string(string_split(substr(fname, 1, greatest(length(fname) - 4, 0)), '-')[-2:], '-') AS aircraftid
  FROM (SELECT DISTINCT string_split(file_path, '/')[-1] AS fname FROM sensor_lines)
  UNION
  SELECT aircraftid FROM aircraft_utilization WHERE aircraftid IS NOT NULL),
typed AS (
  SELECT aircraftregistration, count(*) AS n_reports FROM operation_interruption GROUP BY 1)
SELECT t.aircraftregistration, min(f.aircraftid) AS aircraftid, any_value(t.n_reports) AS n_reports
FROM typed t JOIN fleet f ON upper(trim(t.aircraftregistration)) = upper(trim(f.aircraftid))
WHERE t.aircraftregistration NOT IN (SELECT aircraftid FROM fleet)
GROUP BY t.aircraftregistration"""
