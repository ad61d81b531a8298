"""Catalog tables over the lake's zones."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None = None,
    partition_by: tuple[str, ...] = ("parameter",),
    database_location: str | None = None,
) -> DataFrame:
    """Create the database and an external Parquet table over ``path`` if absent, then find its partitions.

    An external table of that name over another location is registered anew; its files stay.

    With ``schema`` the table has those columns; without it, columns and
    partition columns are inferred from the files, as a crawler would. A new
    database is placed at ``database_location`` when given (shared storage),
    otherwise in the session's warehouse.
    """
    if "." in name:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}{where}")
    _forget_moved(spark, name, path)
    if not spark.catalog.tableExists(name):
        if schema is not None:
            parts = ", ".join(partition_by)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
                f"OPTIONS ('compression' 'snappy') PARTITIONED BY ({parts}) LOCATION '{path}'"
            )
        else:
            spark.catalog.createTable(name, path=path, source="parquet")
    recover_partitions(spark, name)
    return spark.table(name)


def _forget_moved(spark: SparkSession, name: str, path: str) -> None:
    """Drop the catalog entry of an external table that points elsewhere than ``path``."""
    if not spark.catalog.tableExists(name):
        return
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if urlparse(about.get("Location", "")).path.rstrip("/") == urlparse(path).path.rstrip("/"):
        return
    if about.get("Type") != "EXTERNAL":
        raise ValueError(f"{name} is a managed table, not one over {path}")
    spark.sql(f"DROP TABLE {name}")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition directories present on storage and forget those that are gone."""
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


DESCRIBE_SCHEMA = "col_name string, data_type string, is_partition boolean"


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """``col_name, data_type, is_partition`` for every column of a catalog table."""
    cols = [(c.name, c.dataType, bool(c.isPartition)) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(cols, DESCRIBE_SCHEMA)
