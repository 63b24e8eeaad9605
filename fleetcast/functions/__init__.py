"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from fleetcast.functions.parsing import (
    aircraft_from_file_name,
    file_name,
    parse_day,
    parse_number,
    parse_trimmed_number,
)
from fleetcast.functions.verdict import verdict

__all__ = [
    "aircraft_from_file_name",
    "file_name",
    "parse_day",
    "parse_number",
    "parse_trimmed_number",
    "verdict",
]
