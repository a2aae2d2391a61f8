"""Rows read from a database table come back in the trips table's types."""

from __future__ import annotations

import datetime as dt
import decimal

from tripframe import schema as S
from tripframe.sources.jdbc import as_trip_types


def test_database_types_become_trip_types(spark):
    # A made-up row as a JDBC read returns it: TIME as a timestamp, NUMERIC
    # with a wider scale, INTEGER as int.
    schema = (
        "id long, date date, time timestamp, booking_status string, customer_id string, "
        "vehicle_type string, pickup_location string, drop_location string, "
        "driver_time_accept int, passenger_time_boarding int, canceled_by_customer string, "
        "canceled_by_driver string, incomplete_rides boolean, incomplete_rides_reason string, "
        "booking_value decimal(12,4), payment_method string, ride_distance int, "
        "driver_ratings decimal(5,3), customer_rating decimal(5,3)"
    )
    row = (
        7, dt.date(2024, 3, 1), dt.datetime(1970, 1, 1, 9, 5, 7), "Success", "C1", "Auto",
        "A", "B", 30, 40, None, None, False, None, decimal.Decimal("123.4500"), "UPI", 12,
        decimal.Decimal("4.500"), decimal.Decimal("3.250"),
    )
    out = as_trip_types(spark.createDataFrame([row], schema))
    assert [(f.name, f.dataType) for f in out.schema.fields] == [
        (f.name, f.dataType) for f in S.SILVER_SCHEMA.fields
    ]
    [got] = out.collect()
    assert got["time"] == "09:05:07"
    assert got["booking_value"] == decimal.Decimal("123.45")
    assert got["driver_ratings"] == decimal.Decimal("4.50")
