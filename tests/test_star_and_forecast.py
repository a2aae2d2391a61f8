"""The star schema against plain Python, and the forecast against later bookings."""

from __future__ import annotations

import collections
import datetime as dt
import os
import unicodedata

import pytest

from tripframe import schema as S
from tripframe.operators import forecast
from tripframe.operators.star import DETAILS, DIMENSIONS, FIGURES
from tripframe.plans import queries as Q


def form(text):
    return None if text is None else unicodedata.normalize("NFC", text).strip().lower()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_facts_keep_every_trip_and_name_members_by_their_usual_spelling(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    kept = {}
    for row in spark.read.parquet(f"{folder}/road_trips.parquet").collect():
        values = tuple(row[c] for c in S.SILVER_VALUE_COLUMNS)
        if values not in kept or row["id"] < kept[values]["id"]:
            kept[values] = row
    trips = {row["id"]: row for row in kept.values()}
    found = Q.gold_star_schema(spark, folder).collect()
    assert len(found) == len(trips)
    for roles in DIMENSIONS.values():
        spelled = collections.Counter(row[c] for row in trips.values() for c in roles.values())
        usual = {}
        for text, n in sorted(spelled.items(), key=lambda x: (-x[1], x[0] or "")):
            usual.setdefault(form(text), text)
        keys = {}
        for row in found:
            trip = trips[row["id"]]
            assert all(row[c] == trip[c] for c in DETAILS + FIGURES)
            for role, column in roles.items():
                assert row[f"{role}_name"] == usual[form(trip[column])]
                assert keys.setdefault(row[f"{role}_key"], form(trip[column])) == form(trip[column])
        assert len(keys) == len(usual) and None not in keys


def test_forecast_totals_come_near_the_bookings_of_the_next_quarter(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    start, end = dt.date(2024, 10, 1), dt.date(2024, 12, 31)
    rows = Q.pickup_demand_forecast(spark, folder).collect()
    places = {row["place"] for row in rows}
    assert len(rows) == 168 * len(places) == len({tuple(row)[:3] for row in rows})
    dates = collections.Counter((start + dt.timedelta(d)).weekday() for d in range((end - start).days + 1))
    hours, at = collections.Counter(), collections.Counter()
    for row in rows:
        assert row["expected_bookings"] >= 0
        hours[row["hour"]] += row["expected_bookings"] * dates[row["weekday"]]
        at[row["place"]] += row["expected_bookings"] * dates[row["weekday"]]
    raw = spark.read.parquet(f"{folder}/raw_bookings.parquet")
    actual = [r for r in forecast.first_requests(raw).collect() if start <= r["moment"].date() <= end]
    true_hours = collections.Counter(r["moment"].hour for r in actual)
    true_at = collections.Counter(form(r["pickup_location"]) for r in actual)
    assert sum(abs(hours[h] - true_hours[h]) for h in range(24)) <= 0.35 * len(actual)
    busiest = true_at.most_common(5)
    assert sum(abs(at[p] - n) for p, n in busiest) <= 0.45 * sum(n for _, n in busiest)
