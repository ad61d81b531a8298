"""The trusted zone: typed readings as Parquet, one directory per parameter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airlake.schema import TRUSTED_COLUMNS, TRUSTED_SCHEMA


def write_trusted(df: DataFrame, path: str) -> int:
    """Replace the zone at ``path`` with ``df``; returns the number of rows written.

    The count is observed during the write, so the data is read once. Rows are
    sorted by station and time inside each file, so Parquet min/max statistics
    let station and time filters skip row groups.
    """
    seen = Observation("trusted_write")
    out = df.select(*TRUSTED_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"))
    (
        out.sortWithinPartitions("parameter", "location_id", "datetime_utc")
        .write.mode("overwrite")
        .option("compression", "snappy")
        .partitionBy("parameter")
        .parquet(path)
    )
    return int(seen.get.get("rows", 0))


def read_trusted(spark: SparkSession, path: str) -> DataFrame:
    """The zone's rows in declared column order; ``parameter`` comes from the directory names."""
    return spark.read.schema(TRUSTED_SCHEMA).parquet(path).select(*TRUSTED_COLUMNS)
