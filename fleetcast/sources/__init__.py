"""Readers and writers: fixed-schema input tables, raw sensor files, JDBC
sources and the Parquet table store that the jobs share."""
from fleetcast.sources.store import TableStore, store_for
from fleetcast.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "TableStore", "read_table", "store_for"]
