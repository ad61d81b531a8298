"""Validation of landed raw files before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.numeric import percent, rounded_ratio
from airlake.functions.parsing import parse_integer, parse_local, parse_number, parse_utc
from airlake.operators.profiles import utc_date
from airlake.schema import KNOWN_PARAMETERS


def quality_by_file(lines: DataFrame, known=KNOWN_PARAMETERS) -> DataFrame:
    """Per landing key: lines, header lines and, over the other lines, fields cleaning turns to NULL.

    ``lines`` are the lines of the latest copy of each file. A parameter is
    unknown unless it is exactly one of ``known`` (case and blanks count).
    """
    header = F.col("location_id").eqNullSafe(F.lit("location_id"))
    body = ~header

    def nulls(expr):
        return F.count_if(body & expr.isNull())

    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(header).alias("header_lines"),
        nulls(parse_integer("location_id")).alias("null_location_id"),
        nulls(parse_number("value")).alias("null_value"),
        nulls(parse_utc("datetimeUtc")).alias("null_datetime_utc"),
        nulls(parse_local("datetimeLocal")).alias("null_datetime_local"),
        F.count_if(body & ~F.coalesce(F.col("parameter").isin(*known), F.lit(False))).alias("unknown_parameter"),
    )


def station_completeness(trusted: DataFrame) -> DataFrame:
    """Per station, parameter and UTC day: distinct UTC hours with a value, and their share of 24.

    → ``location_id, parameter, day, hours, pct``. Offline sensors and missing
    parameters show as low shares.
    """
    rows = trusted.filter(
        F.col("location_id").isNotNull() & F.col("parameter").isNotNull()
        & F.col("datetime_utc").isNotNull() & F.col("value").isNotNull()
    )
    # One bit per hour of the day: an ordinary aggregate, unlike a distinct count.
    hour = F.pmod(F.floor(F.unix_micros("datetime_utc") / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    out = rows.groupBy("location_id", "parameter", utc_date().alias("day")).agg(
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour))).cast("bigint").alias("hours")
    )
    return out.withColumn("pct", percent(F.col("hours"), F.lit(24)))


def landing_latency(lines: DataFrame) -> DataFrame:
    """Per landed file: its data lines, newest reading, landing time and the hours between them.

    ``lines`` are the lines of the latest copy of each file. → ``file_path,
    landed_at, lines, newest_reading, latency_hours`` (2 decimals; NULL without
    a readable UTC time).
    """
    body = lines.filter(~F.col("location_id").eqNullSafe(F.lit("location_id")))
    out = body.groupBy("file_path", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.max(parse_utc("datetimeUtc")).alias("newest_reading")
    )
    gap = (F.unix_micros("landed_at") - F.unix_micros("newest_reading")).cast("decimal(38,0)")
    return out.withColumn("latency_hours", rounded_ratio(gap, F.lit(3_600_000_000), 2))
