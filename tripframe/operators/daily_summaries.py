"""Summaries per day that merge, to answer any range of days without the trips.

A day's summary holds its number of trips, a HyperLogLog sketch of its riders and a
KLL sketch of its successful fares. Sketches have a fixed size and merge without
further loss, so a month's riders are counted once each, though every day was
summarized alone. A table may hold several summaries of a day, one per load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe import schema as S

#: Logarithm of the registers of a rider sketch: a standard error near 1 %.
RIDER_REGISTERS = 13

#: Size parameter of a fare sketch: ranks are off by less than 1 %.
FARE_SIZE = 600

QUARTILES = {"fare_p25": 0.25, "fare_p50": 0.5, "fare_p75": 0.75}


def summarize_days(trips: DataFrame) -> DataFrame:
    """One summary per request date; trips without a date are left out.

    ``riders`` is NULL for a day without riders, ``fares`` for one without a
    successful fare.
    """
    fare = F.when(F.col("booking_status") == S.STATUS_SUCCESS, F.col("booking_value").cast("double"))
    return (
        trips.where(F.col("date").isNotNull())
        .select("date", "customer_id", fare.alias("fare"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("customer_id").alias("with_rider"),
            F.hll_sketch_agg("customer_id", RIDER_REGISTERS).alias("riders"),
            F.count("fare").alias("with_fare"),
            F.kll_sketch_agg_double("fare", FARE_SIZE).alias("fares"),
        )
        .withColumn("riders", F.when(F.col("with_rider") > 0, F.col("riders")))
        .withColumn("fares", F.when(F.col("with_fare") > 0, F.col("fares")))
        .select("date", "trips", "riders", "fares")
    )


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """Figures of each group of summaries: ``trips`` (exact), ``riders`` (estimated
    distinct riders) and estimated fare quartiles, NULL without fares."""
    some_fare = F.count("fares") > 0
    grouped = summaries.groupBy(*keys).agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.when(F.count("riders") > 0, F.hll_union_agg("riders")).alias("riders"),
        F.when(some_fare, F.kll_merge_agg_double("fares", FARE_SIZE)).alias("fares"),
    )
    return grouped.select(
        *keys,
        "trips",
        F.coalesce(F.hll_sketch_estimate("riders"), F.lit(0)).alias("riders"),
        *[
            F.kll_sketch_get_quantile_double("fares", F.lit(q)).alias(name)
            for name, q in QUARTILES.items()
        ],
    )


def between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with the figures of all days from ``first`` to ``last``."""
    return merged(summaries.where(F.col("date").between(F.lit(first), F.lit(last))))


def rolling(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For each date that occurs, the figures of the ``days`` days that end with it.

    Every summary goes to the windows it belongs to, so the work depends on the
    number of days and not on the number of trips.
    """
    ends = F.sequence("date", F.date_add("date", days - 1))
    spread = summaries.withColumn("date", F.explode(ends))
    return merged(spread.join(summaries.select("date").distinct(), "date", "left_semi"), "date")
