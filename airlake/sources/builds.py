"""Builds of tables derived from input files: made once per state of the input, never overwritten.

Each build has a folder of its own, recorded after it is complete. A later job
over unchanged input reads the recorded build; changed input gives a new one,
while results over the earlier build stay readable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from airlake.sources.workspace import read_parquet_or_empty, run_folder, shared_folder

RECORD_SCHEMA = "folder string, rows bigint"
# Landed lines compress to a few bytes each, so Spark's usual 128 MB of files are more rows than one task can sort in memory.
READ_SIZE, READ_BYTES = "spark.sql.files.maxPartitionBytes", "16MB"


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Let each task read READ_BYTES of input files at most while the steps within run."""
    before = spark.conf.get(READ_SIZE)
    spark.conf.set(READ_SIZE, READ_BYTES)
    try:
        yield
    finally:
        spark.conf.set(READ_SIZE, before)


class Build(NamedTuple):
    """Where a build lies and how many rows it has."""

    folder: str
    rows: int


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A mark of the files under ``paths`` that changes with any path, size or modification time.

    Only the file listing is read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(mark), F.lit(0).cast("decimal(38,0)"))).first()
    return f"{count}_{total}".replace("-", "m")


def build_once(spark: SparkSession, name: str, paths: Sequence[str], write: Callable[[str], int]) -> Build:
    """The build ``name`` of the present files under ``paths``; ``write(folder)`` makes it if there is none.

    ``write`` returns the rows it wrote. A build that stopped half-way was never
    recorded, so it is never read.
    """
    records = f"{shared_folder(spark)}/airlake/builds/{name}-{input_state(spark, paths)}"
    known = read_parquet_or_empty(spark, records, RECORD_SCHEMA).orderBy("folder").first()
    if known:
        return Build(known["folder"], known["rows"])
    folder = run_folder(spark, name)
    with small_reads(spark):
        build = Build(folder, write(folder))
    spark.createDataFrame([build], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(records)
    return build
