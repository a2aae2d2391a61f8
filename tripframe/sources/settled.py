"""Typed trips kept in step with later corrections of their bookings.

The table holds the newest version of every booking as a typed trip. A refresh types
only the lines it is given and writes only those: a booking's newest version may add a
trip, change it, or remove it where its status no longer belongs in the trips table.
Removed bookings stay behind as versions that readers leave out, so that an older line
that arrives late cannot bring them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe import schema as S
from tripframe.operators.cleaning import typed_columns
from tripframe.operators.quality import latest_versions
from tripframe.sources.bookings import ARRIVAL, KEY, KeyedTable
from tripframe.sources.storage import dealt_by_key

#: What tells versions of a booking apart: arrival, file, and then the line's own text.
VERSION = T.StructType([S.RAW_SCHEMA[name] for name in (*ARRIVAL, *S.RAW_CSV_FIELDS)])

SETTLED_SCHEMA = T.StructType(
    [S.RAW_SCHEMA[KEY], *S.SILVER_SCHEMA.fields[1:]]
    + [T.StructField("in_trips", T.BooleanType()), T.StructField("version", VERSION)]
)


def settled_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SETTLED_SCHEMA, order=("version",))


def typed_versions(lines: DataFrame) -> DataFrame:
    """The newest version of each booking among ``lines``, typed, and whether it
    belongs in the trips table."""
    newest = latest_versions(dealt_by_key(lines.select(*S.RAW_COLUMNS), KEY), KEY, ARRIVAL)
    found = F.col("booking_status") != S.STATUS_NOT_FOUND
    return newest.select(
        KEY,
        *typed_columns(),
        F.coalesce(found, F.lit(False)).alias("in_trips"),
        F.struct(*VERSION.names).alias("version"),
    )


def refresh_settled_trips(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Carry raw lines, first arrivals or corrections, through to the trips at
    ``path``. Lines may come in any order, in batches, or more than once."""
    settled_table(spark, path).merge(typed_versions(lines), one_each=True)


def read_settled_trips(spark: SparkSession, path: str) -> DataFrame:
    """One typed trip per booking, as its newest version has it."""
    trips = settled_table(spark, path).read().where("in_trips")
    return trips.select(KEY, *S.SILVER_VALUE_COLUMNS)
