"""The command line lists and runs jobs; the session helper applies its settings."""

from __future__ import annotations

from airlake.__main__ import main
from airlake.session import RECOMMENDED, session


def test_run_writes_the_result(spark, data_dir, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = str(tmp_path / "ranking")
        assert main(["run", "hourly_ranking", f"{data_dir}/sf0.001", "--output", out]) == 0
        got = spark.read.parquet(out)
        assert got.columns == ["hora", "pm25_promedio", "pm25_maximo", "pm25_minimo", "muestras"]
        assert got.count() >= 24
        assert spark.conf.get("spark.sql.session.timeZone") == RECOMMENDED["spark.sql.session.timeZone"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unknown_job_is_refused(data_dir):
    assert main(["run", "no_such_job", f"{data_dir}/sf0.001"]) == 2


def test_session_helper_returns_the_active_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        assert session(shuffle_partitions=8) is spark or session(shuffle_partitions=8).sparkContext is spark.sparkContext
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
