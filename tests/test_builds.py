"""Builds of tables derived from input files."""

from __future__ import annotations

from airlake.sources.builds import READ_SIZE, build_once


def test_a_build_reads_many_small_files_in_several_tasks(spark, tmp_path):
    # Numbers made up for the test: 64 files, which Spark counts as 4 MB each at least.
    spark.range(0, 64, 1, 64).write.parquet(f"{tmp_path}/input")
    tasks = []

    def write(folder: str) -> int:
        rows = spark.read.parquet(f"{tmp_path}/input")
        rows.write.parquet(folder)
        tasks.append(rows.rdd.getNumPartitions())
        return rows.count()

    before = spark.conf.get(READ_SIZE)
    assert build_once(spark, "many-files", [f"{tmp_path}/input"], write).rows == 64
    assert tasks[0] >= 16
    assert spark.conf.get(READ_SIZE) == before
