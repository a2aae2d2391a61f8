"""Unmet wishes and waiting riders against plain Python, row by row."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re
import unicodedata

import pytest

from tripframe import schema as S
from tripframe.plans import queries as Q


def form(text):
    return unicodedata.normalize("NFC", text).strip().lower()


def moment(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("no such table set")
    return path


def test_repeated_attempts_are_one_wish(spark, folder):
    latest = {}
    for r in spark.read.parquet(f"{folder}/raw_bookings.parquet").collect():
        if r["booking_id"] not in latest or r["received_at"] > latest[r["booking_id"]]["received_at"]:
            latest[r["booking_id"]] = r
    riders = collections.defaultdict(list)
    for r in latest.values():
        at = moment(r["date"])
        if at and r["customer_id"] is not None and r["pickup_location"] is not None:
            ok = r["booking_status"] == "Success"
            riders[r["customer_id"], form(r["pickup_location"])].append((at, r["booking_id"], ok))
    expected = collections.defaultdict(lambda: [0, 0, 0, 0])
    for (_, place), bookings in riders.items():
        before = None
        for at, _, ok in sorted(bookings):
            if before is None or before[1] or at - before[0] > dt.timedelta(minutes=30):
                counts = expected[place, at.hour]
                counts[0] += 1
                counts[1 if ok else 3] += 1
            elif ok:
                counts[2] += 1
                counts[3] -= 1
            before = at, ok
    found = Q.unmet_ride_demand(spark, folder).collect()
    assert {(r["place"], r["hour"]): list(r[2:6]) for r in found} == expected
    assert sum(r["served_later"] for r in found) > 0 or "odd" in folder
    assert all(r["unmet_pct"] == pytest.approx(100 * r["unmet"] / r["wishes"]) for r in found)


def test_peaks_are_the_first_moments_with_most_riders(spark, folder):
    trips = spark.read.parquet(f"{folder}/road_trips.parquet").select(*S.SILVER_VALUE_COLUMNS)
    places = collections.defaultdict(list)
    for r in set(trips.collect()):
        waits = r["driver_time_accept"], r["passenger_time_boarding"]
        if None in (r["date"], r["time"], r["pickup_location"], *waits) or min(waits) < 0 or not any(waits):
            continue
        start = dt.datetime.combine(r["date"], dt.time.fromisoformat(r["time"]))
        places[form(r["pickup_location"])].append((start, start + dt.timedelta(seconds=sum(waits))))
    expected = {}
    for place, spans in places.items():
        waiting, peak, at = 0, 0, None
        changes = collections.Counter()
        for start, end in spans:
            changes[start] += 1
            changes[end] -= 1
        for second in sorted(changes):
            waiting += changes[second]
            if waiting > peak:
                peak, at = waiting, second
        hours = sum((end - start).total_seconds() for start, end in spans) / 3600
        expected[place] = (len(spans), peak, at, pytest.approx(hours))
    found = Q.pickup_zone_peaks(spark, folder).collect()
    assert {r["place"]: tuple(r[1:]) for r in found} == expected
    assert len(found) == len(expected)
