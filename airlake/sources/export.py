"""JSON export of one series, as a lookup endpoint serves it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

MANIFEST_SCHEMA = "parameter string, count bigint"


def export_json(trusted: DataFrame, path: str, parameter: str = "pm25") -> DataFrame:
    """Write the rows of ``parameter`` as JSON lines and a ``parameter, count`` manifest; return the manifest.

    Rows go out one JSON object per line with every column present (NULL as
    ``null``), written by the tasks in parallel; nothing gathers a series into
    one row. Instants carry their UTC offset. The manifest is one row.
    """
    rows = trusted.filter(F.col("parameter") == F.lit(parameter))
    (
        rows.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS")
        .json(f"{path}/rows")
    )
    manifest = rows.agg(F.lit(parameter).alias("parameter"), F.count(F.lit(1)).alias("count"))
    manifest.coalesce(1).write.mode("overwrite").json(f"{path}/manifest")
    return read_manifest(trusted.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The ``parameter, count`` manifest of an export."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest")


# Rows per page of a paged lookup response.
PAGE_ROWS = 1_000


def row_json(df: DataFrame) -> Column:
    """Each row as a JSON object of its columns' text, NULL written as ``null``.

    Instants are written with their UTC offset, so the text names the same
    instant whatever the session time zone; wall clocks are written as they are.
    """
    def text(field):
        c = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssXXX").alias(field.name)
        return c.cast("string").alias(field.name)

    return F.to_json(F.struct(*[text(f) for f in df.schema.fields]), {"ignoreNullFields": "false"})


def lookup_pages(trusted: DataFrame, parameter: str = "pm25", page_rows: int = PAGE_ROWS) -> DataFrame:
    """The lookup response of one parameter in pages → ``parameter, page, count, data``.

    ``data`` is a JSON array of at most ``page_rows`` row objects (values as
    text). Pages are cut inside each task from the row's position in its
    partition, so no page gathers more than ``page_rows`` rows and the series is
    never collected into one row or one task.
    """
    rows = trusted.filter(F.col("parameter") == F.lit(parameter))
    # monotonically_increasing_id keeps the partition in its upper 31 bits and the position in the lower 33.
    rid = F.monotonically_increasing_id()
    page = F.shiftright(rid, 33) * F.lit(1 << 33) + F.floor((rid % F.lit(1 << 33)) / F.lit(page_rows))
    paged = rows.select(page.alias("page"), row_json(rows).alias("row"))
    return paged.groupBy("page").agg(
        F.count(F.lit(1)).alias("count"),
        F.concat(F.lit("["), F.concat_ws(",", F.collect_list("row")), F.lit("]")).alias("data"),
    ).select(F.lit(parameter).alias("parameter"), "page", "count", "data")
