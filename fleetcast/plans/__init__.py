"""End-to-end jobs. Each takes a session and the folder of input tables,
runs one plan, writes what the job stores and returns its result table."""
