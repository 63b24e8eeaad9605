"""fleetcast: predictive maintenance for an aircraft fleet on Spark.

The library turns per-flight sensor file lines, daily utilization KPIs and
interruption reports into one labelled row per aircraft and day, trains and
cross-validates a class-weighted decision tree, reports its quality as tables
and scores any number of aircraft-days for the risk of an unscheduled
interruption within the next seven days.

Layout:

- ``functions``: column expressions (line parsing, file names, verdicts).
- ``sources``: fixed-schema readers and writers, the table store.
- ``operators``: DataFrame-to-DataFrame steps (ingest, features, labels,
  sampling, metrics, model fitting).
- ``plans``: end-to-end jobs that read input tables and write results.
- ``streaming``: Structured Streaming versions of ingest, scoring and alerts.
"""

__version__ = "0.1.0"
