"""Turn raw CSV text into typed values.

Every parser accepts one exact text shape and yields NULL for anything else,
so a malformed field never fails a job and never depends on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes.
UTC_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
LOCAL_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
WALL_CLOCK_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
INTEGER_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str) -> Column:
    """Text with surrounding blanks removed as a 64-bit integer, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_number(c: Column | str) -> Column:
    """Text with surrounding blanks removed as a decimal number (double), else NULL.

    ``NaN``, ``n/a``, ``Infinity`` and other words are not decimal numbers, nor
    is a number beyond the range of doubles.
    """
    t = F.trim(_col(c))
    number = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(number) < F.lit(float("inf"))), number)


def parse_utc(c: Column | str) -> Column:
    """The instant of text exactly ``yyyy-MM-ddTHH:mm:ssZ``; impossible dates give NULL."""
    t = _col(c)
    # The cast reads the zone from the text, much faster than a format does, but allows a line end, which the length rules out.
    return F.when((F.length(t) == 20) & t.rlike(UTC_TEXT), t.try_cast("timestamp"))


def parse_local(c: Column | str) -> Column:
    """The wall clock of text exactly ``yyyy-MM-ddTHH:mm:ss±hh:mm`` as TIMESTAMP_NTZ.

    The offset is checked but not applied: the result is the station's own
    clock, which is what hour-of-day and day/night questions are about.
    """
    t = _col(c)
    return F.when(t.rlike(LOCAL_TEXT), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def parse_wall_clock_prefix(c: Column | str) -> Column:
    """The wall clock in the first 19 characters when they are a valid ``yyyy-MM-ddTHH:mm:ss``."""
    head = F.substring(_col(c), 1, 19)
    return F.when(head.rlike(WALL_CLOCK_TEXT), head.try_cast("timestamp_ntz"))


def parse_flag(c: Column | str) -> Column:
    """True only for the text ``true``; anything else, NULL included, is false."""
    return F.coalesce(_col(c) == F.lit("true"), F.lit(False))


def file_name(path: Column | str) -> Column:
    """The text after the last slash of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
