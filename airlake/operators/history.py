"""Every station's past names, places and owners, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from airlake.functions.parsing import parse_integer, parse_number, parse_utc
from airlake.operators.hours import RANGE, hour_of

DETAILS = ("location_name", "latitude", "longitude", "timezone", "owner_name", "provider")


def details_at_instants(lines: DataFrame) -> DataFrame:
    """(location_id, valid_from, details): per column the greatest value among an instant's latest landed lines."""
    coordinates = {c: F.round(parse_number(c), 6).try_cast(DecimalType(10, 6)).alias(c) for c in ("latitude", "longitude")}
    rows = lines.select(parse_integer("location_id").alias("location_id"), parse_utc("datetimeUtc").alias("datetime_utc"), "landed_at",
                        *[coordinates.get(c, F.col(c)) for c in DETAILS]).where("location_id IS NOT NULL AND datetime_utc IS NOT NULL")
    landed = rows.groupBy("location_id", "datetime_utc", "landed_at").agg(*[F.max(c).alias(c) for c in DETAILS])
    return landed.groupBy("location_id", F.col("datetime_utc").alias("valid_from")).agg(F.max_by(F.struct(*DETAILS), "landed_at").alias("details"))


def _changes(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """The rows whose details differ from those before them among rows of equal ``keys``."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    return (rows.withColumn("before", F.lag("details").over(order))
            .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("details"))).drop("before"))


def station_history(lines: DataFrame) -> DataFrame:
    """One row per longest run of a station's successive instants with equal details; the last run has no end.

    Changes are first looked for within ranges of hours, so that no task needs
    all instants of a station that reports very often.
    """
    stretch = F.floor(hour_of("valid_from") / RANGE)
    changes = _changes(_changes(details_at_instants(lines), "location_id", stretch), "location_id")
    following = F.lead("valid_from").over(Window.partitionBy("location_id").orderBy("valid_from"))
    return changes.select("location_id", "details.*", "valid_from", following.alias("valid_to"))
