"""Parsers accept one exact text shape each and give NULL for everything else."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlake.functions.parsing import parse_integer, parse_local, parse_number, parse_utc, parse_wall_clock_prefix


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr("t").alias("v")).first().v


@pytest.mark.parametrize("text,want", [
    ("3100017", 3100017), (" 42 ", 42), ("+7", 7), ("-3", -3), ("7.9", None), ("x1", None), ("", None),
    (None, None), ("location_id", None), ("99999999999999999999", None),
])
def test_parse_integer(spark, text, want):
    assert _one(spark, parse_integer, text) == want


@pytest.mark.parametrize("text,want", [
    ("17.3", 17.3), (" 16.6 ", 16.6), ("-999", -999.0), ("-0.4", -0.4), ("1e3", 1000.0), (".5", 0.5),
    ("NaN", None), ("n/a", None), ("Infinity", None), ("1d", None), ("", None), (None, None), ("1,5", None),
])
def test_parse_number(spark, text, want):
    assert _one(spark, parse_number, text) == want


@pytest.mark.parametrize("text,want", [
    ("2025-01-01T07:43:20Z", dt.datetime(2025, 1, 1, 7, 43, 20)),
    ("2024-02-29T23:00:00Z", dt.datetime(2024, 2, 29, 23, 0, 0)),
    ("2025-02-30T01:00:00Z", None),
    ("2025-01-01 07:43:20Z", None),
    ("2025-01-01T07:43", None),
    ("2025-01-01T07:43:20", None),
    ("2025-01-01T24:00:00Z", None),
    ("2025-01-01T05:00:00Z\n", None),
    (None, None),
])
def test_parse_utc_is_an_instant_whatever_the_session_zone(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(parse_utc("t")).alias("v")).first().v
    assert got == (calendar.timegm(want.timetuple()) * 1_000_000 if want else None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("text,want", [
    ("2025-01-01T02:43:20-05:00", dt.datetime(2025, 1, 1, 2, 43, 20)),
    # A wall clock that does not exist in New York (spring-forward gap) is still the station's clock.
    ("2025-03-09T02:30:00-03:00", dt.datetime(2025, 3, 9, 2, 30, 0)),
    ("2025-11-02T01:30:00-04:00", dt.datetime(2025, 11, 2, 1, 30, 0)),
    ("2025-01-11 21:00:00", None),
    ("2025-01-16T20:00", None),
    ("2025-02-30T01:00:00-05:00", None),
    ("2025-01-01T02:43:20Z", None),
])
def test_parse_local_is_the_wall_clock(spark, zone, text, want):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _one(spark, parse_local, text)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want


@pytest.mark.parametrize("text,hour", [
    ("2025-01-01T02:43:20-05:00", 2), ("2025-01-01T13:00:00", 13), ("2025-01-01T13:00:00 junk", 13),
    ("2025-01-01 13:00:00", None), ("2025-02-30T01:00:00", None), ("2025-01-01T13:00", None),
])
def test_wall_clock_prefix(spark, text, hour):
    got = spark.createDataFrame([(text,)], "t string").select(F.hour(parse_wall_clock_prefix("t")).alias("h"))
    assert got.first().h == hour
