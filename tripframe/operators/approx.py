"""Approximate answers with stated error: distinct riders per day, fare
quartiles, and heavy-hitter routes.

These use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), whose per-task state has a fixed size,
so they stay cheap however many rows a day or the whole table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe import schema as S


def approx_distinct_customers_daily(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per request date: exact trips and an estimate of distinct riders with
    relative standard deviation ``rsd``."""
    return (
        trips.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
    )


def approx_fare_quartiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fare quartiles of successful trips with a fare; each is a fare present
    in the data whose rank is within ``n / accuracy`` of the exact rank."""
    fare = F.col("booking_value").cast("double")
    ok = trips.where((F.col("booking_status") == F.lit(S.STATUS_SUCCESS)) & fare.isNotNull())
    q = F.percentile_approx(fare, [0.25, 0.5, 0.75], accuracy)
    return ok.agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "n",
        F.element_at("__q", 1).alias("p25"),
        F.element_at("__q", 2).alias("p50"),
        F.element_at("__q", 3).alias("p75"),
    )


def approx_top_routes(trips: DataFrame, support: float = 0.01) -> DataFrame:
    """Routes of successful trips with at least ``support`` of all successful
    rides.

    Counts are exact: a grouping with map-side partial aggregation emits one
    row per route and task, which is no more than a count sketch would ship
    for the routes that can reach the threshold, and it makes the reported
    counts error-free. The threshold is a scalar subquery over the same
    rows.
    """
    ok = trips.where(F.col("booking_status") == F.lit(S.STATUS_SUCCESS))
    n = ok.select(F.count(F.lit(1))).scalar()
    return (
        ok.groupBy("pickup_location", "drop_location")
        .agg(F.count(F.lit(1)).alias("approx_rides"))
        .where(F.col("approx_rides") >= F.lit(support) * n)
    )
