"""Versions of bookings and what was known at a moment."""

from __future__ import annotations

import datetime as dt

from tripframe import schema as S
from tripframe.operators import history as H

START = dt.datetime(2024, 1, 1)


def _lines(spark, rows):
    """Raw lines from (booking_id, status, source_file, minute); made up for the test."""
    full = []
    for booking, status, source, minute in rows:
        values = dict.fromkeys(S.RAW_COLUMNS) | {
            "booking_id": booking,
            "booking_status": status,
            "source_file": source,
            "received_at": START + dt.timedelta(minutes=minute),
        }
        full.append(tuple(values[c] for c in S.RAW_COLUMNS))
    return spark.createDataFrame(full, S.RAW_SCHEMA)


def test_unchanged_lines_start_no_version_and_changes_back_do(spark):
    lines = _lines(
        spark,
        [("a", "Open", "f", 0), ("a", "Open", "g", 5), ("a", "Done", "g", 7), ("a", "Open", "h", 9)]
        + [("a", None, "a", 7), ("b", None, "f", 1), ("b", None, "f", 1), ("b", None, "g", 2)],
    )
    history = H.version_history(lines)
    assert history.columns == H.HISTORY_COLUMNS
    found = sorted(
        (r["booking_id"], r["version"], r["booking_status"], r["source_file"]) for r in history.collect()
    )
    assert found == [("a", 1, "Open", "f"), ("a", 2, "Done", "g"), ("a", 3, "Open", "h"), ("b", 1, None, "f")]
    for minute, expected in [(-1, {}), (0, {"a": "Open"}), (7, {"a": "Done", "b": None}), (99, {"a": "Open", "b": None})]:
        rows = H.as_of(history, START + dt.timedelta(minutes=minute)).collect()
        assert {r["booking_id"]: r["booking_status"] for r in rows} == expected
