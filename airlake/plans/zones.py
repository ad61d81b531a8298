"""The zones that jobs over a lake root read: landed lines and the trusted zone cleaned from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators.cleaning import RULES, clean
from airlake.operators.curation import curate, read_curated
from airlake.sources.builds import Build, build_once
from airlake.sources.lines import EXPORT_LINES, LOG_LINES, latest_uploads, read_lines
from airlake.sources.trusted import read_trusted, write_trusted


def landed_lines(spark: SparkSession, root: str, tables=(EXPORT_LINES, LOG_LINES)) -> DataFrame:
    """Lines of the latest copy of every landed file, both layouts aligned by name."""
    return latest_uploads(read_lines(spark, root, tables))


def _line_paths(root: str) -> list[str]:
    return [f"{root.rstrip('/')}/{t}.parquet" for t in (EXPORT_LINES, LOG_LINES)]


def trusted_build(spark: SparkSession, root: str) -> Build:
    """The trusted zone of the lines landed under ``root``, cleaned and written once per state of their files."""
    return build_once(spark, f"trusted-{RULES}", _line_paths(root), lambda folder: write_trusted(clean(landed_lines(spark, root)), folder))


def trusted_zone(spark: SparkSession, root: str) -> str:
    """The folder of the trusted zone."""
    return trusted_build(spark, root).folder


def trusted_readings(spark: SparkSession, root: str) -> DataFrame:
    """Trusted rows read from the partitioned zone, so filters on ``parameter`` skip the other partitions."""
    return read_trusted(spark, trusted_zone(spark, root))


def curated_build(spark: SparkSession, root: str) -> Build:
    """The current readings of the lines landed under ``root``, with their quarantine and report, written once per state of the files."""
    return build_once(spark, f"curated-{RULES}", _line_paths(root),
                      lambda folder: curate(clean(landed_lines(spark, root), keep=("landed_at",)), folder).kept)


def curated_readings(spark: SparkSession, root: str) -> DataFrame:
    """One current reading per station, parameter and instant."""
    return read_curated(spark, curated_build(spark, root).folder)
