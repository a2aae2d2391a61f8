"""Riders and fares over ranges of days, from summaries per day."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from tripframe.operators import daily_summaries as DS
from tripframe.plans import queries as Q

COLUMNS = "date date, customer_id string, booking_status string, booking_value decimal(10,2)"


def exact(trips, first, last):
    """Trips, distinct riders and sorted successful fares of a range of days."""
    rows = [r for r in trips if r[0] is not None and first <= r[0] <= last]
    fares = sorted(float(r[3]) for r in rows if r[2] == "Success" and r[3] is not None)
    return len(rows), len({r[1] for r in rows} - {None}), fares


def assert_close(found, trips, first, last):
    """Exact trips, and quartiles within 2 % of the ranks; returns the riders' error."""
    n_trips, riders, fares = exact(trips, first, last)
    assert found["trips"] == n_trips
    for name, q in DS.QUARTILES.items():
        if not fares:
            assert found[name] is None
            continue
        n, slack = len(fares), max(1, math.floor(0.02 * len(fares)))
        rank = math.ceil(q * n)
        low, high = max(1, rank - slack), min(n, rank + slack)
        assert fares[low - 1] <= found[name] <= fares[high - 1]
    return 0 if abs(found["riders"] - riders) <= 1 else abs(found["riders"] - riders) / riders


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rolling_figures_stay_within_their_errors(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    if not os.path.isdir(folder):
        pytest.skip("no such table set")
    trips = spark.read.parquet(f"{folder}/road_trips.parquet").select(
        "date", "customer_id", "booking_status", "booking_value"
    )
    trips = [tuple(r) for r in trips.collect()]
    rows = Q.rolling_active_riders(spark, folder).collect()
    assert sorted(r["date"] for r in rows) == sorted({r[0] for r in trips} - {None})
    month = dt.timedelta(days=27)
    errors = sorted(assert_close(r, trips, r["date"] - month, r["date"]) for r in rows)
    assert errors[-1] <= 0.1
    assert errors[math.ceil(0.95 * len(errors)) - 1] <= 0.05


def test_loads_of_one_day_merge_and_empty_days_have_no_figures(spark):
    day = dt.date(2024, 2, 28)
    first = [(day, "a", "Success", Decimal(10)), (day, "b", "Incomplete", None), (None, "c", "Success", None)]
    second = [(day, "a", "Success", Decimal(20)), (dt.date(2024, 3, 27), None, "Success", None)]
    loads = [spark.createDataFrame(rows, COLUMNS) for rows in (first, second)]
    table = DS.summarize_days(loads[0]).union(DS.summarize_days(loads[1]))
    assert sorted(map(tuple, DS.rolling(table).collect())) == [
        (day, 3, 2, 10.0, 10.0, 20.0),
        (dt.date(2024, 3, 27), 1, 0, None, None, None),
    ]
    nothing = DS.between(table, dt.date(2025, 1, 1), dt.date(2025, 2, 1)).collect()
    assert list(map(tuple, nothing)) == [(0, 0, None, None, None)]
