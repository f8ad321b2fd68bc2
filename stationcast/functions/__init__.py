"""Reusable Spark column expressions."""

from stationcast.functions.text import (
    ASCII_WHITESPACE,
    is_malformed,
    is_number,
    nonnegative,
    parse_day,
    parse_number,
    station_code,
    trim_ascii,
)

__all__ = [
    "ASCII_WHITESPACE",
    "is_malformed",
    "is_number",
    "nonnegative",
    "parse_day",
    "parse_number",
    "station_code",
    "trim_ascii",
]
