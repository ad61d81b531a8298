"""Zones, catalog, landing and export: written, read back and rerun."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile

from pyspark.sql import functions as F

from airlake.operators.cleaning import clean
from airlake.schema import TRUSTED_SCHEMA
from airlake.sources import catalog
from airlake.sources.export import export_json
from airlake.sources.trusted import read_trusted, write_trusted
from tests.fixtures import edge_lines, line, lines_frame


def _folder(name):
    return tempfile.mkdtemp(prefix=f"airlake-{name}-")


def _odd_trusted(spark):
    rows = [
        line("1", "pm25", "10", "2025-01-01T07:00:00Z", "2025-01-01T02:00:00-05:00"),
        line("1", "pm25 ", "11", "2025-01-01T07:00:00Z", "2025-01-01T02:00:00-05:00"),
        line("1", "PM25", "12", "2025-01-01T07:00:00Z", "2025-01-01T02:00:00-05:00"),
        line("1", None, "13", "2025-01-01T07:00:00Z", "2025-01-01T02:00:00-05:00"),
        line(None, "relativehumidity", None, None, None),
    ]
    return clean(lines_frame(spark, rows))


def test_trusted_zone_round_trip_keeps_parameter_text(spark):
    path = _folder("trusted") + "/zone"
    df = _odd_trusted(spark)
    assert write_trusted(df, path) == 5
    back = read_trusted(spark, path)
    assert back.schema == TRUSTED_SCHEMA
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    # Rerunning replaces the zone with the same rows.
    assert write_trusted(df, path) == 5
    assert read_trusted(spark, path).count() == 5


def test_zone_filters_prune_partitions(spark):
    path = _folder("prune") + "/zone"
    write_trusted(_odd_trusted(spark), path)
    read_trusted(spark, path).filter(F.col("parameter") == "pm25").createOrReplaceTempView("pruned_zone")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM pruned_zone").first()[0]
    assert "PartitionFilters: [isnotnull(parameter" in plan and "= pm25)" in plan


def test_catalog_table_twice_leaves_one_table(spark):
    path = _folder("catalog") + "/zone"
    write_trusted(clean(edge_lines(spark)), path)
    for _ in range(2):
        catalog.register_table(spark, "lake_test.readings", path, TRUSTED_SCHEMA)
        counts = dict(spark.sql("SELECT parameter, count(*) FROM lake_test.readings GROUP BY parameter").collect())
        assert counts["pm25"] == 6 and sum(counts.values()) == 17
    assert [t.name for t in spark.catalog.listTables("lake_test")].count("readings") == 1


def test_inferred_catalog_table(spark):
    path = _folder("inferred") + "/zone"
    write_trusted(clean(edge_lines(spark)), path)
    catalog.register_table(spark, "lake_test.inferred", path)
    cols = {r.col_name: (r.data_type, r.is_partition) for r in catalog.describe_columns(spark, "lake_test.inferred").collect()}
    assert cols["parameter"] == ("string", True)
    assert cols["location_id"] == ("bigint", False)
    assert cols["datetime_utc"] == ("timestamp", False)
    assert cols["datetime_local"] == ("timestamp_ntz", False)
    assert sum(1 for _, p in cols.values() if p) == 1 and len(cols) == 12
    assert spark.table("lake_test.inferred").count() == 17


def test_export_writes_nulls_and_counts(spark):
    out = _folder("export")
    trusted = clean(edge_lines(spark))
    manifest = export_json(trusted, out, "pm25").first()
    assert (manifest.parameter, manifest["count"]) == ("pm25", 6)
    lines = [json.loads(x) for f in glob.glob(f"{out}/rows/*.json") for x in open(f, encoding="utf-8")]
    assert len(lines) == 6 and all(len(o) == 12 for o in lines)
    assert any(o["value"] is None for o in lines)
    assert export_json(trusted, _folder("export0"), "nope").first()["count"] == 0


def test_lookup_pages_cover_every_row_in_bounded_pages(spark):
    from airlake.sources.export import lookup_pages

    trusted = clean(edge_lines(spark)).repartition(3)
    pages = lookup_pages(trusted, "pm25", page_rows=2).collect()
    assert all(p["count"] <= 2 for p in pages)
    objects = [o for p in pages for o in json.loads(p.data)]
    assert len(objects) == sum(p["count"] for p in pages) == 6
    assert all(len(o) == 12 for o in objects)
    assert any(o["value"] is None for o in objects)
    assert all(o["datetime_utc"].endswith("Z") or o["datetime_utc"][-6] in "+-" for o in objects)
    assert {o["datetime_local"][:10] for o in objects} == {"2024-03-01"}


def test_catalog_follows_a_moved_zone_and_forgets_vanished_partitions(spark, tmp_path):
    import shutil

    from airlake.sources import catalog

    for place, n in (("one", 3), ("two", 5)):
        spark.range(n).selectExpr("id", "concat('p', id) AS parameter").write.partitionBy("parameter").parquet(f"{tmp_path}/{place}")
    schema = spark.read.parquet(f"{tmp_path}/one").schema
    assert catalog.register_table(spark, "moved_zone", f"{tmp_path}/one", schema).count() == 3
    assert catalog.register_table(spark, "moved_zone", f"{tmp_path}/two", schema).count() == 5
    shutil.rmtree(f"{tmp_path}/two/parameter=p4")
    catalog.recover_partitions(spark, "moved_zone")
    assert spark.sql("SHOW PARTITIONS moved_zone").count() == 4
    spark.sql("DROP TABLE moved_zone")
