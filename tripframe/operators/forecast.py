"""Expected bookings per pickup place, weekday and hour.

Most places have few bookings in any one hour of the week, so their own counts say
little. Each rate is therefore drawn towards what the place would see if its bookings were
spread over the week like those of all places; the more weeks were observed, the less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.functions import expressions as X
from tripframe.operators.quality import normalized_name
from tripframe.sources.storage import materialize

#: Weeks of observation that the common pattern of all places counts for.
PRIOR_WEEKS = 26


def first_requests(raw: DataFrame) -> DataFrame:
    """Each booking once, as it first arrived: its ``moment`` and ``pickup_location``.
    Bookings without either are left out."""
    first = raw.groupBy("booking_id").agg(
        F.min(F.struct("received_at", "date", "pickup_location")).alias("line")
    )
    moments = first.select(X.request_moment("line.date").alias("moment"), "line.pickup_location")
    return moments.where("moment IS NOT NULL AND pickup_location IS NOT NULL")


def pickup_demand(raw: DataFrame, until: dt.date, prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """``place, weekday, hour, expected_bookings`` for every hour of the week at every
    place with a booking before ``until``; later bookings play no part.

    Places are told apart by their normalised name. Rows are counted per place and hour of
    the week before anything else, so busy places are no hot keys."""
    cutoff = F.lit(until).cast("timestamp_ntz")
    past = first_requests(raw).where(F.col("moment") < cutoff)
    slot = X.date_parts("moment")
    counted = (
        past.groupBy("pickup_location", slot["weekday"].alias("weekday"), slot["hour"].alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("moment").alias("first"))
        .withColumn("place", normalized_name("pickup_location"))
    )
    counts = materialize(
        counted.groupBy("place", "weekday", "hour").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    )
    seen = counts.agg(F.sum("n").alias("bookings"), F.min("first").alias("first")).first()
    days = (until - seen["first"].date()).days if seen["first"] else 0
    weeks = max(days, 1) / 7
    pattern = counts.groupBy("weekday", "hour").agg(
        (F.sum("n") / F.lit(seen["bookings"] or 1)).alias("share")
    )
    hours = F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot")
    places = counts.groupBy("place").agg(F.sum("n").alias("total")).select("place", "total", hours)
    every = places.select(
        "place", "total", F.expr("slot div 24").cast("int").alias("weekday"), (F.col("slot") % 24).alias("hour")
    )
    usual = F.col("total") / weeks * F.coalesce("share", F.lit(0.0))
    rate = (F.coalesce("n", F.lit(0)) + prior_weeks * usual) / (weeks + prior_weeks)
    return (
        every.join(F.broadcast(pattern), ["weekday", "hour"], "left")
        .join(counts.drop("first"), ["place", "weekday", "hour"], "left")
        .select("place", "weekday", "hour", rate.alias("expected_bookings"))
    )
