"""Column names, types and fixed vocabularies of the ride-booking data.

Three layers share these names:

* the raw ("bronze") layer: the 21 text fields of a landed CSV export line,
  named after the export header in lower case, plus two landing columns;
* the typed ("silver") trips table: a generated ``id`` and 18 typed columns;
* reports built over either layer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 CSV fields of a landed export line, in export order.
RAW_CSV_FIELDS = [
    "date",
    "time",
    "booking_id",
    "booking_status",
    "customer_id",
    "vehicle_type",
    "pickup_location",
    "drop_location",
    "v_tat",
    "c_tat",
    "canceled_rides_by_customer",
    "canceled_rides_by_driver",
    "incomplete_rides",
    "incomplete_rides_reason",
    "booking_value",
    "payment_method",
    "ride_distance",
    "driver_ratings",
    "customer_rating",
    "vehicle_images",
    "c20",
]

# Columns added when a line lands: the file it came in and when it arrived.
LANDING_COLUMNS = ["source_file", "received_at"]

RAW_COLUMNS = RAW_CSV_FIELDS + LANDING_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_CSV_FIELDS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# Raw names renamed on the way to the typed layer.
RAW_TO_SILVER_RENAMES = {
    "v_tat": "driver_time_accept",
    "c_tat": "passenger_time_boarding",
    "canceled_rides_by_customer": "canceled_by_customer",
    "canceled_rides_by_driver": "canceled_by_driver",
}

# Raw columns that never reach the typed layer.
RAW_DROPPED = ["booking_id", "vehicle_images", "c20"] + LANDING_COLUMNS

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("time", T.StringType(), True),
        T.StructField("booking_status", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("vehicle_type", T.StringType(), True),
        T.StructField("pickup_location", T.StringType(), True),
        T.StructField("drop_location", T.StringType(), True),
        T.StructField("driver_time_accept", T.IntegerType(), True),
        T.StructField("passenger_time_boarding", T.IntegerType(), True),
        T.StructField("canceled_by_customer", T.StringType(), True),
        T.StructField("canceled_by_driver", T.StringType(), True),
        T.StructField("incomplete_rides", T.BooleanType(), True),
        T.StructField("incomplete_rides_reason", T.StringType(), True),
        T.StructField("booking_value", T.DecimalType(10, 2), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("ride_distance", T.IntegerType(), True),
        T.StructField("driver_ratings", T.DecimalType(3, 2), True),
        T.StructField("customer_rating", T.DecimalType(3, 2), True),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_VALUE_COLUMNS = SILVER_COLUMNS[1:]

# The six measures profiled over successful rides, raw names and typed names
# in the same order.
RAW_MEASURES = [
    "booking_value",
    "ride_distance",
    "v_tat",
    "c_tat",
    "driver_ratings",
    "customer_rating",
]
SILVER_MEASURES = [
    "booking_value",
    "ride_distance",
    "driver_time_accept",
    "passenger_time_boarding",
    "driver_ratings",
    "customer_rating",
]

# Booking statuses named by the cleaning and reporting rules.
STATUS_SUCCESS = "Success"
STATUS_NOT_FOUND = "Driver Not Found"
STATUS_CANCELED_BY_CUSTOMER = "Canceled by Customer"
STATUS_CANCELED_BY_DRIVER = "Canceled by Driver"
STATUS_INCOMPLETE = "Incomplete"

# Literal text used by the export for "no reason given".
NULL_SENTINEL = "NULL"

# Short weekday labels, Monday (0) to Sunday (6), as shown in the reports.
WEEKDAY_LABELS = ["Seg", "Ter", "Qua", "Qui", "Sex", "Sáb", "Dom"]

# Width of each location in a route label, and the arrow between them.
ROUTE_LABEL_WIDTH = 10
ROUTE_ARROW = " → "

SILVER_SCHEMA_DESCRIPTION = "Typed tables that reports read; rebuilt from landed exports"
SILVER_TABLE_DESCRIPTION = (
    "One row per landed booking line that found a driver; unreadable values are NULL"
)

# What each column of the typed trips table holds: unit, values, and what NULL says.
SILVER_COLUMN_DESCRIPTIONS = {
    "id": "Load order: whole numbers from 1 up, larger in later loads; never NULL",
    "date": "Local calendar day of the request; NULL where the export had no valid day",
    "time": "Local clock time of the request, HH:mm:ss text; NULL where unreadable",
    "booking_status": "Outcome: Success, Incomplete, or cancelled by either side, as exported",
    "customer_id": "Rider's key, CUS- and ten digits; business accounts share one key",
    "vehicle_type": "Auto, Bike, eBike, Mini, Sedan, SUV or XL, in the export's spelling",
    "pickup_location": "Starting place in the export's spelling; names may vary in case and accents",
    "drop_location": "Destination in the export's spelling; names may vary in case and accents",
    "driver_time_accept": "Whole seconds from request to acceptance; NULL if no ride began",
    "passenger_time_boarding": "Whole seconds from request to boarding; NULL if no ride began",
    "canceled_by_customer": "Free-text cause when the rider called off; NULL for all other outcomes",
    "canceled_by_driver": "Free-text cause when the driver called off; NULL for all other outcomes",
    "incomplete_rides": "True for a ride broken off on the way, false for one that arrived, else NULL",
    "incomplete_rides_reason": "Free-text cause of a ride broken off on the way; NULL otherwise",
    "booking_value": "Amount in local currency with two decimals; NULL if none or unreadable",
    "payment_method": "Cash, UPI, card or wallet; NULL or empty unless the ride succeeded",
    "ride_distance": "Whole distance units travelled; 0 when no ride began",
    "driver_ratings": "Stars from 3 to 5 for the driver; NULL unless the ride succeeded",
    "customer_rating": "Stars from 3 to 5 for the rider; NULL unless the ride succeeded",
}
