"""Counts of bookings by status, vehicle, weekday, payment method and route,
each by itself or all in one pass (:func:`group_counts`).

All are hash aggregations with map-side partial aggregation, so a value
that holds a large share of the rows is pre-counted in every task before
the shuffle. Shares of the whole use the total row count as a scalar
subquery, computed once and read as a constant.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.operators.profiling import missing_rows


def successful_rides(df: DataFrame, status: str = S.STATUS_SUCCESS) -> DataFrame:
    """Rows whose status is exactly ``Success`` (case and spaces matter)."""
    return df.where(F.col("booking_status") == F.lit(status))


def _total_rows(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def _counted(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rides"))


def status_distribution(df: DataFrame) -> DataFrame:
    """Rows per exact status (NULL is one status) and their share of all
    rows to one decimal, most frequent first."""
    return status_shares(_counted(df, "booking_status"), _total_rows(df))


def status_shares(counts: DataFrame, total: Column) -> DataFrame:
    """The status distribution from counts per status."""
    return counts.select(
        "booking_status", "rides", X.percent_of("rides", total, 1).alias("share_pct")
    ).orderBy(F.col("rides").desc(), F.col("booking_status").asc_nulls_last())


def vehicle_distribution(df: DataFrame) -> DataFrame:
    """Rows per exact vehicle type (NULL is one type), most frequent first."""
    return _counted(df, "vehicle_type").orderBy(
        F.col("rides").desc(), F.col("vehicle_type").asc_nulls_last()
    )


def weekday_distribution(df: DataFrame, date: Column) -> DataFrame:
    """Rows per weekday of ``date`` (Monday 0), labelled, Monday first; rows
    without a date are left out and empty weekdays are absent."""
    days = df.select(X.weekday_index(date).alias("weekday"))
    return labelled_weekdays(_counted(days, "weekday"))


def labelled_weekdays(counts: DataFrame) -> DataFrame:
    """The weekday distribution from counts per weekday."""
    return (
        counts.where(F.col("weekday").isNotNull())
        .select(
            F.col("weekday").cast("int").alias("weekday"),
            X.weekday_label("weekday").alias("day_name"),
            "rides",
        )
        .orderBy("weekday")
    )


def payment_summary(df: DataFrame, fare: Column) -> DataFrame:
    """Rides and mean fare per exact payment method; the count includes
    missing fares and the mean skips them."""
    return df.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(fare).alias("avg_value")
    )


def route_counts(df: DataFrame) -> DataFrame:
    """Rows per directed (pickup, drop) pair of exact texts, NULL a value."""
    return _counted(df, "pickup_location", "drop_location")


def top_routes(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent routes, ties by pickup then drop ascending
    with NULL last, with a short label. Routes are never merged by label."""
    return busiest(route_counts(df), k)


def busiest(routes: DataFrame, k: int = 10) -> DataFrame:
    """The top routes from counts per route."""
    return (
        routes.orderBy(
            F.col("rides").desc(),
            F.col("pickup_location").asc_nulls_last(),
            F.col("drop_location").asc_nulls_last(),
        )
        .limit(k)
        .withColumn("route_label", X.route_label("pickup_location", "drop_location"))
    )


#: What :func:`group_counts` counts by, and the groups it makes.
GROUP_KEYS = (
    "booking_status",
    "vehicle_type",
    "weekday",
    "payment_method",
    "pickup_location",
    "drop_location",
)
GROUPS = {
    "status": ["booking_status"],
    "vehicle": ["vehicle_type"],
    "weekday": ["weekday"],
    "payment": ["payment_method"],
    "route": ["pickup_location", "drop_location"],
}


def group_counts(df: DataFrame, date: Column, fare: Column) -> DataFrame:
    """Counts by status, vehicle, weekday, payment method and route in one pass.

    ``grouped`` names the group a row belongs to; ``rides`` counts all rows, ``ok`` the
    successful ones, and ``avg_value`` is the mean fare of those."""
    ok = F.col("booking_status") == S.STATUS_SUCCESS
    rows = df.select(
        *[F.col(key) for key in GROUP_KEYS if key != "weekday"],
        X.weekday_index(date).alias("weekday"),
        ok.alias("ok"),
        F.when(ok, fare).alias("fare"),
    )
    sets = [[F.col(key) for key in keys] for keys in GROUPS.values()]
    named = F.coalesce(
        *[
            F.when(F.grouping(keys[0]) == 0, F.lit(group)).alias("grouped")
            for group, keys in GROUPS.items()
        ]
    )
    return rows.groupingSets(sets, *GROUP_KEYS).agg(
        named.alias("grouped"),
        F.count(F.lit(1)).alias("rides"),
        F.count_if("ok").alias("ok"),
        F.avg("fare").alias("avg_value"),
    )


def missing_payment_rows(df: DataFrame) -> DataFrame:
    """Rows whose payment method is NULL or the zero-length text."""
    return missing_rows(df, "payment_method")


def measure_reader(layer: str) -> Callable[[Column], Column]:
    """How a layer's measure columns become doubles: raw text is coerced
    (non-numbers are missing), typed columns are cast."""
    return X.coerce_numeric if layer == "raw" else X.as_double
