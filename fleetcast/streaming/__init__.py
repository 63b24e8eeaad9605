"""Structured Streaming jobs: sensor ingest, daily means, maintenance
alerts, request scoring and incremental training-set upserts.

Every job reads a landing folder with the file source, keeps its progress
in a checkpoint folder and writes through ``foreachBatch`` into one folder
per batch id with overwrite. A batch replayed after a failure or restart
therefore replaces its own output instead of adding to it: exactly-once
results with plain Parquet.
"""
