"""Streaming jobs over landing folders the tests write: late lines within
the lateness limit are counted, and a restarted stream adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from tripframe import schema as S
from tripframe.streaming import landing as L


def _land(spark, folder, moments):
    """One landed file of made-up lines with the given request moments."""
    rows = []
    for i, moment in enumerate(moments):
        values = {c: None for c in S.RAW_COLUMNS}
        values.update(
            date=moment,
            booking_id=f"{moment}-{i}",
            booking_status="Success",
            source_file=folder,
            received_at=dt.datetime(2024, 1, 11),
        )
        rows.append(tuple(values[c] for c in S.RAW_COLUMNS))
    spark.createDataFrame(rows, S.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def test_hourly_windows_count_lines_within_the_lateness(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, ["2024-01-10 10:00:00", "2024-01-10 12:30:00"])
    _land(spark, landing, ["2024-01-10 11:45:00", "2024-01-10 09:15:00"])
    out = os.path.join(scratch, "windows")
    stream = L.landed_stream(spark, landing, max_files_per_trigger=1)
    L.hourly_windows(stream, out, os.path.join(scratch, "ckpt"), lateness="1 hour")
    got = {r["window_start"].hour: r["bookings"] for r in L.read_hourly_windows(spark, out).collect()}
    # 11:45 arrives after 12:30 but within the hour of lateness, so it counts;
    # 09:15 is later than the limit and may or may not be counted.
    assert {h: got[h] for h in (10, 11, 12)} == {10: 1, 11: 1, 12: 1}
    assert set(got) <= {9, 10, 11, 12} and got.get(9, 1) == 1


def test_status_counts_survive_a_restart(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    _land(spark, landing, ["2024-01-10 10:00:00", "2024-01-10 10:05:00"])
    L.count_statuses(L.landed_stream(spark, landing, 1), out, ckpt)
    _land(spark, landing, ["2024-01-10 11:00:00"])
    L.count_statuses(L.landed_stream(spark, landing, 1), out, ckpt)
    L.count_statuses(L.landed_stream(spark, landing, 1), out, ckpt)
    assert [tuple(r) for r in L.latest_batch(spark, out).collect()] == [("Success", 3)]
