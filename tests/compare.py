"""Row comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("raw_readings", "sensor_logs", "stations", "measurements")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("num", float(v))
    if v is None:
        return ("null", 0)
    return (type(v).__name__, v)


def spark_rows(df) -> list[tuple]:
    """Collect with instants as naive UTC (TIMESTAMP columns) and wall clocks as they are."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    ts_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    if not ts_cols:
        return [tuple(r) for r in df.collect()]
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        text = df.select(*[
            F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) if c in ts_cols else F.col(c)
            for c in df.columns
        ])
        rows = [list(r) for r in text.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    idx = [i for i, c in enumerate(df.columns) if c in ts_cols]
    for r in rows:
        for i in idx:
            if r[i] is not None:
                r[i] = dt.datetime.strptime(r[i], "%Y-%m-%d %H:%M:%S.%f")
    return [tuple(r) for r in rows]


def _key(row):
    return tuple((k, repr(x)) if k != "num" else (k, round(x, 6)) for k, x in (_norm(v) for v in row))


def _close(a, b, rel=1e-9, abs_=1e-9):
    na, nb = _norm(a), _norm(b)
    if na[0] == "num" and nb[0] == "num":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    return na == nb


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: widths differ"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _close(a, b, rel), f"row {i} col {j}: {a!r} != {b!r}\n got {g}\nwant {w}"
