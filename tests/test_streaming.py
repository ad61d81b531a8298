"""Incremental jobs: order of uploads, batch boundaries, restarts and empty runs do not change results."""

from __future__ import annotations

import datetime as dt
import tempfile

from airlake.operators.cleaning import clean
from airlake.operators.profiles import hourly_profile
from airlake.streaming import incremental as inc
from tests.fixtures import line, lines_frame

T0 = dt.datetime(2025, 1, 8, 5, 0)


def _upload(path, landed_at, values, station="1", parameter="pm25"):
    return [
        line(station, parameter, v, f"2025-01-01T{h:02d}:00:00Z", f"2025-01-01T{h:02d}:00:00-05:00",
             file_path=path, landed_at=landed_at)
        for h, v in enumerate(values)
    ]


# Invented uploads: a.csv is uploaded three times the same day (the last wins), b.csv once, c.csv twice.
UPLOADS = [
    _upload("d/a.csv", T0, ["10", "20"]),
    _upload("d/a.csv", T0 + dt.timedelta(hours=1), ["30", "16", "n/a"]),
    _upload("d/a.csv", T0 + dt.timedelta(hours=2), ["14", "15.1"]),
    _upload("d/b.csv", T0, ["40"], station="2"),
    _upload("d/c.csv", T0, ["5", "6", "7"], station="3"),
    _upload("d/c.csv", T0 + dt.timedelta(hours=3), ["50"], station="3"),
]


def _land(spark, landing, uploads):
    for rows in uploads:
        lines_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def _expected_lines(spark):
    return lines_frame(spark, [r for u in (UPLOADS[2], UPLOADS[3], UPLOADS[5]) for r in u])


def _hourly(spark):
    base = tempfile.mkdtemp(prefix="airlake-stream-")
    return inc.MaintainedAggregate(spark, base, inc.hourly_partials, inc.hourly_combine, inc.hourly_output)


def _profile(spark, *uploads):
    p = hourly_profile(clean(lines_frame(spark, [r for u in uploads for r in u])))
    return sorted(map(tuple, p.select("hour", "mean", "max", "min").collect()))


def test_replayed_batch_counts_once_after_another_stream_merged(spark):
    agg = _hourly(spark)
    a, b = lines_frame(spark, UPLOADS[2]), lines_frame(spark, UPLOADS[3])
    agg.handler("logs")(a, 0)
    agg.handler("exports")(b, 0)
    agg.handler("logs")(a, 0)
    assert sorted(map(tuple, agg.read().collect())) == _profile(spark, UPLOADS[2], UPLOADS[3])


def test_batch_stopped_before_its_state_was_recorded_is_merged_once(spark, monkeypatch):
    agg = _hourly(spark)
    agg.handler("exports")(lines_frame(spark, UPLOADS[0]), 0)
    stopped = lines_frame(spark, UPLOADS[1])
    with monkeypatch.context() as broken:
        def stop(*args):
            raise RuntimeError("stopped")

        broken.setattr(agg, "_merge", stop)
        try:
            agg.handler("logs")(stopped, 0)
        except RuntimeError:
            pass
    # The partials of the stopped batch wait while another stream goes on, also through a rebuild.
    agg.handler("exports")(lines_frame(spark, UPLOADS[2] + UPLOADS[3]), 1)
    assert sorted(map(tuple, agg.read().collect())) == _profile(spark, UPLOADS[2], UPLOADS[3])
    agg.handler("logs")(stopped, 0)
    assert sorted(map(tuple, agg.read().collect())) == _profile(spark, UPLOADS[2], UPLOADS[3])


def test_first_batch_without_the_parameter(spark):
    agg = _hourly(spark)
    agg.handler("exports")(lines_frame(spark, _upload("d/x.csv", T0, ["1"], parameter="um003")), 0)
    assert agg.read().collect() == []
    agg.handler("exports")(lines_frame(spark, UPLOADS[3]), 1)
    assert sorted(map(tuple, agg.read().collect())) == _profile(spark, UPLOADS[3])
