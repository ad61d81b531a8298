"""Small invented inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airlake.schema import LANDED_SCHEMA, RAW_COLUMNS

# Invented readings on 2024-03-01 at offset -05:00: (station, parameter, local hour, value text).
EDGE_READINGS = [
    ("1", "pm25", 5, "10"),
    ("1", "pm25", 6, "15.04"),
    ("1", "pm25", 17, "20"),
    ("1", "pm25", 18, "15.05"),
    ("1", "pm25", 19, "n/a"),
    ("1", "temperature", 5, "20"),
    ("1", "temperature", 6, "22"),
    ("1", "temperature", 17, "24"),
    ("1", "temperature", 18, "23"),
    ("1", "temperature", 19, "21"),
    ("1", "relativehumidity", 5, "50"),
    ("1", "relativehumidity", 6, "50"),
    ("1", "um003", 5, "1000"),
    ("1", "um003", 6, "1200"),
    ("2", "pm25", 6, "25"),
    ("2", "pm1", 6, "7"),
    ("2", "no2", 6, "3"),
]

LANDED_AT = dt.datetime(2024, 3, 2, 6, 0, 0)


def line(location_id, parameter, value, utc_text, local_text, file_path="landing/airq/csv/2024/03/02/a.csv",
         landed_at=LANDED_AT, **extra):
    """One landed line in the export layout with invented station attributes."""
    row = dict.fromkeys(RAW_COLUMNS)
    row.update(
        location_id=location_id, location_name=f"Station {location_id}", parameter=parameter, value=value,
        unit="u", datetimeUtc=utc_text, datetimeLocal=local_text, timezone="America/Bogota",
        latitude="4.5", longitude="-74.25", owner_name="Owner", provider="Provider",
    )
    row.update(extra)
    return tuple(row[c] for c in RAW_COLUMNS) + (file_path, landed_at)


def edge_lines(spark: SparkSession) -> DataFrame:
    rows = []
    for station, parameter, hour, value in EDGE_READINGS:
        utc = dt.datetime(2024, 3, 1, hour) + dt.timedelta(hours=5)
        rows.append(line(
            station, parameter, value, utc.strftime("%Y-%m-%dT%H:%M:%SZ"), f"2024-03-01T{hour:02d}:00:00-05:00"
        ))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def lines_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, LANDED_SCHEMA)
