"""Parsing of sensor file names, sensor lines and typed-in days.

Every function returns a Column built from Spark's own functions, so the
parsing runs inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day written year-month-day: 4-digit year, 1- or 2-digit month and day.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# A finite decimal number: optional sign, digits, optional point and
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Leading or trailing white space, carriage returns included.
EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def aircraft_from_file_name(name: Column | str) -> Column:
    """Aircraft id of a sensor file: drop the 4-character extension, keep the
    last two '-'-separated tokens, joined by '-'."""
    name = _col(name)
    stem = F.left(name, F.greatest(F.length(name) - 4, F.lit(0)))
    return F.substring_index(stem, "-", -2)


def parse_day(text: Column | str) -> Column:
    """A real calendar date written y-m-d, or NULL.

    Month and day may be unpadded; anything before or after the date, or an
    impossible date such as 2024-02-30, gives NULL.
    """
    text = _col(text)
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "y-M-d"))


def parse_trimmed_number(text: Column | str) -> Column:
    """A finite decimal number written exactly, with no surrounding space, or NULL."""
    text = _col(text)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_number(text: Column | str) -> Column:
    """A finite decimal number after trimming white space, or NULL."""
    return parse_trimmed_number(F.regexp_replace(_col(text), EDGE_SPACE, ""))
