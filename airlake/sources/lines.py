"""Landed raw lines as tables: one row per CSV line with its file's provenance.

The lake keeps every upload of a file. A file uploaded again on the same day
lands at the same key (``file_path``) with a later ``landed_at`` and replaces
the earlier copy, so readers keep only the latest copy of each key. Uploads on
different days have different keys and both stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators.sizing import BROADCAST_ROWS, small_side
from airlake.schema import RAW_COLUMNS, UPLOAD_COLUMNS

# Export and sensor-log line tables, by name under a lake root.
EXPORT_LINES = "raw_readings"
LOG_LINES = "sensor_logs"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the lake by name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def align_layout(df: DataFrame) -> DataFrame:
    """Select the 15 export columns by name (missing ones NULL) plus provenance columns present."""
    have = set(df.columns)
    cols = [F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS]
    cols += [F.col(c) for c in UPLOAD_COLUMNS if c in have]
    return df.select(*cols)


def read_lines(spark: SparkSession, root: str, tables=(EXPORT_LINES, LOG_LINES)) -> DataFrame:
    """Lines of the given line tables in the export layout, aligned by column name."""
    frames = [align_layout(read_table(spark, root, t)) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), frames)


def uploads(lines: DataFrame) -> DataFrame:
    """Latest ``landed_at`` per ``file_path``: the surviving copy of every landing key."""
    return lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))


def latest_uploads(lines: DataFrame, broadcast_limit: int = BROADCAST_ROWS) -> DataFrame:
    """Keep only the lines of the latest copy of each ``file_path``.

    The upload list is one row per landing key, far smaller than the lines. It
    is counted first and broadcast only when that count is within
    ``broadcast_limit``; otherwise the semi join shuffles and adaptive execution
    splits a skewed key.
    """
    latest = small_side(uploads(lines), broadcast_limit)
    return lines.join(latest, ["file_path", "landed_at"], "left_semi")
