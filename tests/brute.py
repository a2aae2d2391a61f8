"""Row-at-a-time Python statements of the cleaning and profiling rules.

They restate each rule directly with the standard library, one value at a
time, so the distributed jobs can be checked against an independent,
obviously-correct version on small tables.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re
import unicodedata

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+")
CLOCK = re.compile(r"([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def strip_spaces(text: str) -> str:
    return text.strip(" ")


def date_of(text):
    if text is None:
        return None
    head = text[:10]
    if not DAY.fullmatch(head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def time_of(text):
    if text is None:
        return None
    m = CLOCK.fullmatch(text)
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(4) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return f"{h:02d}:{mi:02d}:{s:02d}"


def whole_of(text):
    if text is None:
        return None
    t = strip_spaces(text)
    if not WHOLE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def decimal_of(text, precision: int, scale: int):
    if text is None:
        return None
    t = strip_spaces(text)
    if not NUMBER.fullmatch(t):
        return None
    v = decimal.Decimal(t).quantize(
        decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP
    )
    if abs(v) >= decimal.Decimal(10) ** (precision - scale):
        return None
    return v


def number_of(text):
    """Text to float when it is a number, else None."""
    if text is None:
        return None
    t = strip_spaces(text)
    return float(t) if NUMBER.fullmatch(t) else None


def sentinel(text):
    return None if text == "NULL" else text


def yes_no(text):
    return {"Yes": True, "No": False}.get(text)


# Typed column, raw source field and rule, in table order.
RULES = [
    ("date", "date", date_of),
    ("time", "time", time_of),
    ("driver_time_accept", "v_tat", whole_of),
    ("passenger_time_boarding", "c_tat", whole_of),
    ("booking_value", "booking_value", lambda t: decimal_of(t, 10, 2)),
    ("ride_distance", "ride_distance", whole_of),
    ("driver_ratings", "driver_ratings", lambda t: decimal_of(t, 3, 2)),
    ("customer_rating", "customer_rating", lambda t: decimal_of(t, 3, 2)),
]


def kept(row) -> bool:
    return row["booking_status"] is not None and row["booking_status"] != "Driver Not Found"


def typed_row(row) -> dict:
    """The typed trip values of one kept raw line, without the id."""
    rules = {name: (src, fn) for name, src, fn in RULES}
    out = {}
    for name in [
        "date", "time", "booking_status", "customer_id", "vehicle_type",
        "pickup_location", "drop_location", "driver_time_accept",
        "passenger_time_boarding", "canceled_by_customer", "canceled_by_driver",
        "incomplete_rides", "incomplete_rides_reason", "booking_value",
        "payment_method", "ride_distance", "driver_ratings", "customer_rating",
    ]:
        if name in rules:
            src, fn = rules[name]
            out[name] = fn(row[src])
        elif name == "canceled_by_customer":
            out[name] = sentinel(row["canceled_rides_by_customer"])
        elif name == "canceled_by_driver":
            out[name] = sentinel(row["canceled_rides_by_driver"])
        elif name == "incomplete_rides_reason":
            out[name] = sentinel(row[name])
        elif name == "incomplete_rides":
            out[name] = yes_no(row[name])
        else:
            out[name] = row[name]
    return out


def rejected(row):
    """(typed column, raw text) for each non-NULL value its rule rejects."""
    return [
        (name, row[src]) for name, src, fn in RULES if row[src] is not None and fn(row[src]) is None
    ]


def normalized_place(text: str) -> str:
    return unicodedata.normalize("NFC", text).strip().lower()
