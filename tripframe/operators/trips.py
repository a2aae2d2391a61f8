"""Operating reports over the typed trips table.

Every report is a grouping with map-side partial aggregation, so a rider or
place that accounts for a large share of trips is pre-aggregated in each
task before the shuffle. Shares within a group use a window over the
already-aggregated rows, never over trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.functions import expressions as X

MONEY = "decimal(20,2)"


def _is(status: str):
    return F.col("booking_status") == F.lit(status)


def _sum_fares(condition=None):
    fare = F.col("booking_value") if condition is None else F.when(condition, F.col("booking_value"))
    return F.coalesce(F.sum(fare), F.lit(0)).cast(MONEY)


def customer_ride_history(trips: DataFrame) -> DataFrame:
    """Per exact rider id (NULL a value): bookings, successful and
    rider-cancelled counts, spend on successful trips, first and last date."""
    ok = _is(S.STATUS_SUCCESS)
    return trips.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(ok).alias("successful"),
        F.count_if(_is(S.STATUS_CANCELED_BY_CUSTOMER)).alias("customer_cancelled"),
        _sum_fares(ok).alias("spend"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_customers_by_spend(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` riders with the greatest spend on successful trips, ties by
    rider id."""
    ok = _is(S.STATUS_SUCCESS)
    return (
        trips.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_if(ok).alias("successful"), _sum_fares(ok).alias("spend"))
        .orderBy(F.col("spend").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def daily_ride_kpis(trips: DataFrame) -> DataFrame:
    """Per request date (NULL its own row): bookings, outcome counts,
    revenue and mean distance of successful trips."""
    ok = _is(S.STATUS_SUCCESS)
    return trips.groupBy("date").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(ok).alias("successful"),
        F.count_if(_is(S.STATUS_CANCELED_BY_DRIVER)).alias("driver_cancelled"),
        F.count_if(_is(S.STATUS_CANCELED_BY_CUSTOMER)).alias("customer_cancelled"),
        F.count_if(_is(S.STATUS_INCOMPLETE)).alias("incomplete"),
        _sum_fares(ok).alias("revenue"),
        F.avg(F.when(ok, F.col("ride_distance"))).cast("double").alias("avg_distance"),
    )


def hourly_ride_counts(trips: DataFrame) -> DataFrame:
    """Trips and successful trips per hour of the request time."""
    return (
        trips.select(X.hour_of_time("time").alias("hour"), _is(S.STATUS_SUCCESS).alias("ok"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("rides"), F.count_if("ok").alias("successful"))
        .select(
            F.col("hour").cast("int").alias("hour"),
            "rides",
            "successful",
            X.percent_of("successful", "rides").alias("success_pct"),
        )
    )


def weekday_hour_matrix(trips: DataFrame) -> DataFrame:
    """Trips per (weekday, hour) cell for a demand heat map; empty cells are
    absent."""
    return (
        trips.select(
            X.weekday_index("date").alias("weekday"), X.hour_of_time("time").alias("hour")
        )
        .where(F.col("weekday").isNotNull() & F.col("hour").isNotNull())
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("rides"))
        .select(
            F.col("weekday").cast("int").alias("weekday"),
            F.col("hour").cast("int").alias("hour"),
            "rides",
        )
    )


def monthly_status_mix(trips: DataFrame) -> DataFrame:
    """Trips per (month, exact status) and each status's share of its month."""
    per = (
        trips.where(F.col("date").isNotNull())
        .groupBy(X.month_start("date").alias("month"), "booking_status")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    month_total = F.sum("rides").over(Window.partitionBy("month"))
    return per.select(
        "month", "booking_status", "rides", X.percent_of("rides", month_total).alias("share_pct")
    )


def revenue_rollup_month_vehicle(trips: DataFrame) -> DataFrame:
    """Successful rides and revenue per (month, vehicle type), per month and
    in total, marked by ``level``. A NULL vehicle type at the finest level
    is a real value; the grouping id tells the levels apart."""
    ok = trips.where(_is(S.STATUS_SUCCESS) & F.col("date").isNotNull())
    rolled = (
        ok.rollup(X.month_start("date").alias("month"), "vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            _sum_fares().alias("revenue"),
            F.grouping_id().alias("__gid"),
        )
    )
    level = (
        F.when(F.col("__gid") == 0, F.lit("month_vehicle"))
        .when(F.col("__gid") == 1, F.lit("month"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "month", "vehicle_type", "rides", "revenue")


def cancellation_reason_counts(trips: DataFrame) -> DataFrame:
    """Cancellations per side (customer or driver) and exact reason, with
    the reason's share of its side."""
    entries = F.array(
        F.struct(F.lit("customer").alias("side"), F.col("canceled_by_customer").alias("reason")),
        F.struct(F.lit("driver").alias("side"), F.col("canceled_by_driver").alias("reason")),
    )
    per = (
        trips.select(F.inline(entries))
        .where(F.col("reason").isNotNull())
        .groupBy("side", "reason")
        .agg(F.count(F.lit(1)).alias("cancellations"))
    )
    side_total = F.sum("cancellations").over(Window.partitionBy("side"))
    return per.select(
        "side", "reason", "cancellations", X.percent_of("cancellations", side_total).alias("share_pct")
    )


def incomplete_reason_counts(trips: DataFrame) -> DataFrame:
    """Trips per stated incomplete reason and how many are flagged
    incomplete, most frequent first."""
    return (
        trips.where(F.col("incomplete_rides_reason").isNotNull())
        .groupBy(F.col("incomplete_rides_reason").alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(F.col("incomplete_rides") == F.lit(True)).alias("flagged"),
        )
        .orderBy(F.col("rides").desc(), F.col("reason").asc())
    )


def vehicle_fare_quartiles(trips: DataFrame) -> DataFrame:
    """Per vehicle type over successful trips: rides, fares, mean fare and
    exact interpolated fare quartiles."""
    fare = F.col("booking_value").cast("double")
    q = F.percentile(fare, [0.25, 0.5, 0.75])
    return (
        trips.where(_is(S.STATUS_SUCCESS))
        .groupBy("vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count(fare).alias("fares"),
            F.avg(fare).alias("mean_fare"),
            q.alias("__q"),
        )
        .select(
            "vehicle_type",
            "rides",
            "fares",
            "mean_fare",
            F.element_at("__q", 1).alias("q1"),
            F.element_at("__q", 2).alias("median"),
            F.element_at("__q", 3).alias("q3"),
        )
    )


def wait_time_by_vehicle(trips: DataFrame) -> DataFrame:
    """Per vehicle type: count, mean and median of the driver acceptance and
    rider boarding waits."""
    accept = F.col("driver_time_accept").cast("double")
    board = F.col("passenger_time_boarding").cast("double")
    return trips.groupBy("vehicle_type").agg(
        F.count(accept).alias("accept_n"),
        F.avg(accept).alias("accept_mean"),
        F.percentile(accept, 0.5).alias("accept_median"),
        F.count(board).alias("board_n"),
        F.avg(board).alias("board_mean"),
        F.percentile(board, 0.5).alias("board_median"),
    )


def route_fare_stats(trips: DataFrame) -> DataFrame:
    """Per directed successful route: rides, revenue, mean fare and mean
    distance."""
    return (
        trips.where(_is(S.STATUS_SUCCESS))
        .groupBy("pickup_location", "drop_location")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            _sum_fares().alias("revenue"),
            F.avg(F.col("booking_value").cast("double")).alias("avg_fare"),
            F.avg(F.col("ride_distance").cast("double")).alias("avg_distance"),
        )
    )


def cancelled_rides(trips: DataFrame) -> DataFrame:
    """Trips with a cancellation reason from the rider, the driver or both,
    marked by ``cancelled_by``; the status is not consulted."""
    c = F.col("canceled_by_customer").isNotNull()
    d = F.col("canceled_by_driver").isNotNull()
    by = F.when(c & d, F.lit("both")).when(c, F.lit("customer")).otherwise(F.lit("driver"))
    return trips.where(c | d).withColumn("cancelled_by", by)


def trip_lookup(
    trips: DataFrame,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    **equals: str,
) -> DataFrame:
    """Trips with ``date_from <= date <= date_to`` and exact matches on the
    named columns (NULL never matches). On a table partitioned by date the
    date range prunes partitions; the other filters reach the Parquet scan."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (F.col("date") <= F.lit(date_to).cast("date"))
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return trips.where(cond)


def preview(df: DataFrame, n: int = 20, order_by: str = "id") -> DataFrame:
    """The first ``n`` rows by ``order_by``."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def rebooking_after_cancel(
    trips: DataFrame, within_minutes: int = 30, bucket_minutes: int = 60
) -> DataFrame:
    """Cancelled trips that the same rider rebooked within ``within_minutes``.

    A trip's next booking is the rider's trip with the least later request
    moment (ties by smaller id). Only a next booking inside the limit
    matters, so trips are grouped by (rider, time bucket) with buckets at
    least as long as the limit; each trip is also copied into the previous
    bucket as a candidate. Only the first trip of each second can be a next one,
    so a group shrinks to one row per second, and the row after it is the next
    trip. A busy rider's trips are spread over many buckets
    rather than sorted in one task, and no pairs are formed.
    """
    if bucket_minutes < within_minutes:
        raise ValueError("bucket_minutes must be at least within_minutes")
    width = bucket_minutes * 60
    base = (
        trips.where(
            F.col("date").isNotNull() & F.col("time").isNotNull() & F.col("customer_id").isNotNull()
        )
        .select(
            "id",
            "customer_id",
            "booking_status",
            X.trip_moment("date", "time").alias("booked_at"),
        )
        .where(F.col("booked_at").isNotNull())
        .withColumn("__sec", X.epoch_seconds("booked_at"))
        .withColumn("__bucket", F.floor(F.col("__sec") / F.lit(width)))
    )
    cancelled = F.col("booking_status").isin(S.STATUS_CANCELED_BY_CUSTOMER, S.STATUS_CANCELED_BY_DRIVER)
    own = base.withColumn("__anchor", cancelled)
    carried = base.withColumn("__bucket", F.col("__bucket") - 1).withColumn("__anchor", F.lit(False))
    candidate = F.struct(
        F.col("__sec").alias("sec"),
        F.col("id").alias("id"),
        F.col("booked_at").alias("at"),
        F.col("booking_status").alias("status"),
    )
    keys = ["customer_id", "__bucket", "__sec"]
    seconds = own.unionByName(carried).groupBy(*keys).agg(F.min(candidate).alias("__first"))
    later = Window.partitionBy("customer_id", "__bucket").orderBy("__sec")
    following = seconds.withColumn("__next", F.lead("__first").over(later)).where(
        F.col("__next.sec") - F.col("__sec") <= within_minutes * 60
    )
    found = own.where("__anchor").join(following.drop("__first"), keys)
    return found.select(
        "id",
        "customer_id",
        F.col("booked_at").alias("cancelled_at"),
        F.col("__next.id").alias("next_id"),
        F.col("__next.at").alias("next_at"),
        F.col("__next.status").alias("next_status"),
        ((F.col("__next.sec") - F.col("__sec")) / F.lit(60.0)).alias("minutes_between"),
    )


def rider_churn_by_month(trips: DataFrame) -> DataFrame:
    """Riders active in a month, and those of them absent in the next.

    A rider counts under every vehicle type used in the month, and is absent
    without a trip of any type in the next one. The last month is left out, as
    its next is unknown; trips without a date or a rider are too.
    """
    active = (
        trips.where("date IS NOT NULL AND customer_id IS NOT NULL")
        .select(F.trunc("date", "month").alias("month"), "vehicle_type", "customer_id")
        .distinct()
    )
    months = active.groupBy("customer_id", "month").agg(
        F.collect_set("vehicle_type").alias("t"),
        F.max(F.col("vehicle_type").isNull()).alias("untyped"),
    )
    rider = Window.partitionBy("customer_id").orderBy("month")
    types = F.when(F.col("untyped"), F.concat("t", F.array(F.lit(None)))).otherwise(F.col("t"))
    stayed = F.lead("month").over(rider) == F.add_months("month", 1)
    riders = months.withColumn("churned", ~F.coalesce(stayed, F.lit(False)))
    last = active.agg(F.max("month").alias("last"))
    return (
        riders.select("month", "churned", F.explode(types).alias("vehicle_type"))
        .groupBy("month", "vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("active_riders"),
            F.count_if("churned").alias("churned_riders"),
        )
        .join(F.broadcast(last), F.col("month") < F.col("last"))  # one row
        .select(
            "month",
            "vehicle_type",
            "active_riders",
            "churned_riders",
            (F.col("churned_riders") / F.col("active_riders") * 100).alias("churn_pct"),
        )
    )
