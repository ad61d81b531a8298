"""Single-operator jobs: each building block of cleaning and reporting applied to the lake's tables.

These expose the steps the reports are made of (casts, renames, projections,
filters, labels, parsers) as jobs of their own, so each can be run and checked
over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.labels import PERIOD_LABELS, limit_label, period_label
from airlake.functions.parsing import parse_local, parse_utc
from airlake.operators import association as assoc
from airlake.operators import cleaning, limits, profiles
from airlake.plans.lake_jobs import database_folder, table_name
from airlake.plans.zones import landed_lines, trusted_build, trusted_readings, trusted_zone
from airlake.schema import RAW_COLUMNS, TRUSTED_SCHEMA
from airlake.sources import catalog
from airlake.sources.trusted import read_trusted


def _body(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_header_rows(landed_lines(spark, root)).select(*RAW_COLUMNS)


def drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines without in-file header lines, as text."""
    return _body(spark, root)


def cast_types(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines with station id, value and coordinates typed; bad text NULL."""
    return cleaning.cast_types(_body(spark, root))


def normalize_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines with raw parameter names renamed to trusted ones."""
    return cleaning.normalize_parameter(_body(spark, root))


def trusted_projection(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines reduced to the trusted columns in declared order (values unrounded)."""
    body = cleaning.parse_times(cleaning.cast_types(_body(spark, root)))
    return cleaning.trusted_columns(cleaning.normalize_parameter(body))


def round_values(spark: SparkSession, root: str) -> DataFrame:
    """Trusted rows: values rounded half away from zero to one decimal."""
    return trusted_readings(spark, root)


def parse_utc_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """UTC text of every landed line with its parsed instant."""
    return _body(spark, root).select("datetimeUtc", parse_utc("datetimeUtc").alias("datetime_utc"))


def parse_local_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Local text of every landed line with its parsed wall clock."""
    return _body(spark, root).select("datetimeLocal", parse_local("datetimeLocal").alias("datetime_local"))


def local_hour(spark: SparkSession, root: str) -> DataFrame:
    """Wall clock and local hour of day of every trusted row."""
    return trusted_readings(spark, root).select("datetime_local", profiles.local_hour().alias("hour"))


def filter_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Trusted PM2.5 rows."""
    return profiles.select_parameters(trusted_readings(spark, root), "pm25")


def filter_parameter_set(spark: SparkSession, root: str) -> DataFrame:
    """Trusted PM2.5 and PM1 rows."""
    return profiles.select_parameters(trusted_readings(spark, root), "pm25", "pm1")


def filter_above_limit(spark: SparkSession, root: str) -> DataFrame:
    """Trusted PM2.5 rows strictly above the WHO limit."""
    return limits.above_limit(trusted_readings(spark, root))


def series_projection(spark: SparkSession, root: str) -> DataFrame:
    """The temperature series as station, instant and a renamed value."""
    return assoc.series(trusted_readings(spark, root), "temperature", "temperatura")


def label_period(spark: SparkSession, root: str) -> DataFrame:
    """Trusted rows with their day or night label."""
    t = trusted_readings(spark, root)
    return t.withColumn("period", period_label(profiles.local_hour(), PERIOD_LABELS))


def label_limit(spark: SparkSession, root: str) -> DataFrame:
    """Trusted PM2.5 rows with their WHO-limit label."""
    t = profiles.select_parameters(trusted_readings(spark, root), "pm25")
    return t.withColumn("label", limit_label(F.col("value")))


def etl_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows the batch ETL wrote to the trusted zone, observed during the write."""
    return spark.createDataFrame([(trusted_build(spark, root).rows,)], "rows bigint")


def parquet_write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The trusted zone as written: rows per parameter directory, read back through partition pruning."""
    zone = read_trusted(spark, trusted_zone(spark, root))
    return zone.groupBy("parameter").agg(F.count(F.lit(1)).alias("rows"))


def catalog_external_table(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the external partitioned catalog table over the trusted zone."""
    name = table_name(root, "trusted")
    zone = trusted_zone(spark, root)
    return catalog.register_table(spark, name, zone, TRUSTED_SCHEMA, database_location=database_folder(spark)).select(
        *[f.name for f in TRUSTED_SCHEMA.fields]
    )


def catalog_recover_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Partitions the catalog knows after recovering them from storage."""
    name = table_name(root, "trusted")
    zone = trusted_zone(spark, root)
    catalog.register_table(spark, name, zone, TRUSTED_SCHEMA, database_location=database_folder(spark))
    return spark.sql(f"SHOW PARTITIONS {name}")
