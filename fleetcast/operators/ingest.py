"""Sensor line ingest: classify every raw line, keep valid readings and set
bad lines aside with a reason.

Every line of a sensor file is exactly one of:

- ``header``: line 0;
- ``blank``: empty after removing one trailing carriage return;
- ``reading``: at least 3 ';'-separated fields, a real y-m-d date before the
  first space of field 0 and a finite number in field 2;
- quarantined, with reason ``short_line``, ``bad_date`` or ``bad_value``,
  checked in that order.

Bad lines never abort the job. Rows that are equal in file_path and line_no are
copies of one physical line and count once. A first look at the line numbers finds the
files that have copies. Only their lines are then shuffled to remove them, after parsing,
when only bad lines still carry their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.parsing import (
    EDGE_SPACE,
    aircraft_from_file_name,
    file_name,
    parse_day,
    parse_trimmed_number,
)

QUARANTINE_REASONS = ("short_line", "bad_date", "bad_value")
OUTCOMES = ("reading", "header", "blank", *QUARANTINE_REASONS)

#: Longest list of files that is sent to every task.
LISTED_FILES = 100_000


def files_with_copies(lines: DataFrame) -> DataFrame:
    """Paths of the files of which some line number occurs twice or more.

    Each 64 line numbers of a file are one row: a bit for each of them and how many rows
    they are. Fewer bits than rows mean copies.
    """
    blocks = lines.groupBy("file_path", F.shiftright("line_no", 6)).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or(F.expr("shiftleft(1L, line_no & 63)")).alias("_numbers")
    )
    # NULL numbers set no bit, so their rows count as copies and are compared.
    several = F.coalesce(F.bit_count("_numbers"), F.lit(0)) < F.col("_rows")
    return blocks.where(several).select("file_path").distinct()


def _without_copies(lines: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``parse`` makes of ``lines``, with rows of equal file_path, line_no and line once."""
    key = ["file_path", "line_no", "line"]
    paths = files_with_copies(lines)
    found = paths.limit(LISTED_FILES + 1).collect()
    if not found:
        return parse(lines)
    if len(found) > LISTED_FILES:
        return parse(lines).dropDuplicates(key)
    listed = F.broadcast(lines.sparkSession.createDataFrame(found, paths.schema))
    same = lines["file_path"].eqNullSafe(listed["file_path"])
    copied = parse(lines.join(listed, same, "left_semi")).dropDuplicates(key)
    return parse(lines.join(listed, same, "left_anti")).unionByName(copied)


def classify_sensor_lines(lines: DataFrame, has_copies: bool = True) -> DataFrame:
    """Every sensor line once: file_path, line_no, line, aircraftid, timeid, value and
    outcome.

    ``lines`` has file_path, line_no and line. Set ``has_copies`` to False for a
    source that delivers no line twice, such as a folder of files; nothing is then
    shuffled. ``line`` is NULL except for quarantined lines; timeid and value are only
    meaningful for readings. The projection is staged so that the split, the day
    text and the trimmed value are each computed once per line and then referenced.
    """
    coded = _without_copies(lines, _parse_lines) if has_copies else _parse_lines(lines)
    return coded.select(
        "file_path",
        "line_no",
        "line",
        aircraft_from_file_name(file_name("file_path")).alias("aircraftid"),
        "timeid",
        "value",
        F.get(F.array(*map(F.lit, OUTCOMES)), F.col("_code")).alias("outcome"),
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """The day, value and outcome code of each line, and the text of bad ones."""
    split = lines.select(
        "file_path", "line_no", "line", F.split("line", ";", -1).alias("_parts")
    )
    texts = split.select(
        "file_path",
        "line_no",
        "line",
        F.size("_parts").alias("_n_fields"),
        F.substring_index(F.try_element_at("_parts", F.lit(1)), " ", 1).alias("_day_text"),
        F.regexp_replace(F.try_element_at("_parts", F.lit(3)), EDGE_SPACE, "").alias("_value_text"),
    )
    parsed = texts.select(
        "file_path",
        "line_no",
        "line",
        "_n_fields",
        parse_day("_day_text").alias("timeid"),
        parse_trimmed_number("_value_text").alias("value"),
    )
    code = {name: F.lit(i) for i, name in enumerate(OUTCOMES)}
    outcome = (
        F.when(F.col("line_no") == 0, code["header"])
        .when(F.col("line").isin("", "\r"), code["blank"])
        .when(F.col("_n_fields") < 3, code["short_line"])
        .when(F.col("timeid").isNull(), code["bad_date"])
        .when(F.col("value").isNull(), code["bad_value"])
        .otherwise(code["reading"])
    )
    coded = parsed.select("file_path", "line_no", "line", "timeid", "value", outcome.alias("_code")).withColumn(
        "line", F.when(F.col("_code") >= OUTCOMES.index(QUARANTINE_REASONS[0]), F.col("line"))
    )
    # As a one-row table, so that a later filter on the outcome does not parse the line again.
    return coded.select("file_path", "line_no", F.inline(F.array(F.struct("line", "timeid", "value", "_code"))))


def sensor_readings(classified: DataFrame) -> DataFrame:
    """Valid readings: file_path, line_no, aircraftid, timeid, value."""
    return classified.where(F.col("outcome") == "reading").select(
        "file_path", "line_no", "aircraftid", "timeid", "value"
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither header, blank nor a reading, with the reason."""
    return classified.where(F.col("outcome").isin(*QUARANTINE_REASONS)).select(
        "file_path", "line_no", "line", F.col("outcome").alias("reason")
    )


def ingest_table(classified: DataFrame) -> DataFrame:
    """Readings and quarantined lines as one table, from one scan of the raw lines.

    Readings have no ``reason``; quarantined lines have one, and their text. Header
    and blank lines are not stored.
    """
    is_reading = F.col("outcome") == "reading"
    return classified.where(F.col("outcome").isin("reading", *QUARANTINE_REASONS)).select(
        "file_path",
        "line_no",
        *[F.when(is_reading, F.col(c)).alias(c) for c in ("aircraftid", "timeid", "value")],
        "line",
        F.when(~is_reading, F.col("outcome")).alias("reason"),
    )


def readings_from_ingest(table: DataFrame) -> DataFrame:
    return table.where(F.col("reason").isNull()).select(
        "file_path", "line_no", "aircraftid", "timeid", "value"
    )


def quarantine_from_ingest(table: DataFrame) -> DataFrame:
    return table.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line", "reason"
    )


def file_aircraft(lines: DataFrame) -> DataFrame:
    """One row per distinct file path: file_path, file_name, aircraftid."""
    paths = lines.select("file_path").distinct()
    return paths.select(
        "file_path",
        file_name("file_path").alias("file_name"),
        aircraft_from_file_name(file_name("file_path")).alias("aircraftid"),
    )


def sensor_file_inventory(classified: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: aircraft, arrival time, line counts by outcome, reading span.

    The per-file counts are a partial aggregation, so a very large file costs
    one partial row per task before the shuffle.
    """
    reading = F.col("outcome") == "reading"
    per_file = classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(reading).alias("n_readings"),
        F.count_if(F.col("outcome") == "blank").alias("n_blank"),
        F.count_if(F.col("outcome").isin(*QUARANTINE_REASONS)).alias("n_quarantined"),
        F.min(F.when(reading, F.col("timeid"))).alias("first_day"),
        F.max(F.when(reading, F.col("timeid"))).alias("last_day"),
    )
    arrivals = files.select("file_path", "received_at")
    return per_file.join(arrivals, "file_path", "left").select(
        "file_path",
        aircraft_from_file_name(file_name("file_path")).alias("aircraftid"),
        "received_at",
        "n_lines",
        "n_readings",
        "n_blank",
        "n_quarantined",
        "first_day",
        "last_day",
    )


def resent_sensor_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """File names delivered under two or more paths, with their arrival span."""
    paths = lines.select("file_path").distinct()
    arrivals = files.select("file_path", "received_at")
    return (
        paths.join(arrivals, "file_path", "left")
        .groupBy(file_name("file_path").alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("n_paths"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("n_paths") >= 2)
    )


def late_sensor_files(inventory: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Files that arrived after the label horizon of their last reading."""
    lag = F.date_diff(F.to_date("received_at"), F.col("last_day"))
    return (
        inventory.where(F.col("received_at").isNotNull() & F.col("last_day").isNotNull())
        .select(
            "file_path",
            "aircraftid",
            "last_day",
            "received_at",
            lag.cast("int").alias("lag_days"),
        )
        .where(F.col("lag_days") > horizon_days - 1)
    )
