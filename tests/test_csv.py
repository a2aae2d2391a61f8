"""The landed CSV reader on small export files the tests write."""

from __future__ import annotations

import os
import tempfile

import pytest

from tripframe import schema as S
from tripframe.sources.csv import read_landed_bookings

HEADER = [
    "Date", "Time", "Booking_ID", "Booking_Status", "Customer_ID", "Vehicle_Type",
    "Pickup_Location", "Drop_Location", "V_TAT", "C_TAT", "Canceled_Rides_by_Customer",
    "Canceled_Rides_by_Driver", "Incomplete_Rides", "Incomplete_Rides_Reason", "Booking_Value",
    "Payment_Method", "Ride_Distance", "Driver_Ratings", "Customer_Rating", "Vehicle Images",
]


def _export(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="landed-")
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def _line(values: list[str]) -> str:
    return ",".join(values) + ","


def test_binds_by_name_and_keeps_export_tokens(spark):
    # Made-up export lines: a null token, an empty quoted text, NULL and nan
    # texts, a quoted comma, and columns in a shuffled order.
    order = list(reversed(HEADER))
    row = {h: f"v{i}" for i, h in enumerate(HEADER)}
    row.update({
        "Booking_ID": "B1",
        "Customer_ID": "null",
        "Pickup_Location": '""',
        "Drop_Location": '"Park, North"',
        "Incomplete_Rides_Reason": "NULL",
        "Booking_Value": "nan",
        "V_TAT": "",
    })
    folder = _export([_line(order), _line([row[h] for h in order])])
    [got] = read_landed_bookings(spark, folder).collect()
    assert list(got.asDict()) == S.RAW_CSV_FIELDS
    assert got["booking_id"] == "B1"
    assert got["customer_id"] is None
    assert got["pickup_location"] == ""
    assert got["drop_location"] == "Park, North"
    assert got["incomplete_rides_reason"] == "NULL"
    assert got["booking_value"] == "nan"
    assert got["v_tat"] is None
    assert got["c20"] is None


def test_short_line_stops_the_read(spark):
    folder = _export([_line(HEADER), _line(["x"] * 5)])
    with pytest.raises(Exception, match="field count differs"):
        read_landed_bookings(spark, folder).collect()


def test_each_file_is_bound_by_its_own_header(spark):
    # Two made-up exports with the same columns in another order and case.
    folder = _export([_line(HEADER), _line([f"{h}-1" for h in HEADER])])
    other = list(reversed(HEADER))
    with open(os.path.join(folder, "second export.csv"), "w", encoding="utf-8") as f:
        f.write(_line([h.upper() for h in other]) + "\n" + _line([f"{h}-2" for h in other]) + "\n")
    rows = {r["booking_id"]: r for r in read_landed_bookings(spark, folder).collect()}
    assert sorted(rows) == ["Booking_ID-1", "Booking_ID-2"]
    for i in (1, 2):
        assert rows[f"Booking_ID-{i}"]["driver_ratings"] == f"Driver_Ratings-{i}"


def test_a_file_lacking_a_column_stops_the_read(spark):
    folder = _export([_line(HEADER), _line(["x"] * len(HEADER))])
    with open(os.path.join(folder, "short.csv"), "w", encoding="utf-8") as f:
        f.write(_line(HEADER[1:]) + "\n")
    with pytest.raises(ValueError, match="date"):
        read_landed_bookings(spark, folder)
