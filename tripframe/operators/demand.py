"""Riders who wait and riders who find no ride, by place.

Places that differ only by case, outer white space or Unicode composition are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.operators.quality import normalized_name, remove_repeated_loads


def with_place(df: DataFrame) -> DataFrame:
    """Add ``place``, the common form of the pickup location; rows without one go.

    Each exact spelling is brought to its form once, not once per row.
    """
    names = df.select("pickup_location").distinct()
    return df.join(names.withColumn("place", normalized_name("pickup_location")), "pickup_location")


def unmet_ride_demand(raw: DataFrame, patience: int = 30) -> DataFrame:
    """Wishes for a ride per place and hour, and how many ended without one.

    A rider who books again at the same place within ``patience`` minutes of a
    booking that failed still has the same wish. ``served_at_once`` counts wishes
    whose first booking succeeded, ``served_later`` those in which a later one did.
    A booking counts by its latest line; those without a readable moment, a rider or
    a place are left out.

    Bookings are ordered within a rider and a place, and the windows only look back,
    so a business account's bookings stream through instead of being held at once.
    """
    line = F.struct("date", "customer_id", "pickup_location", "booking_status")
    bookings = (
        raw.groupBy("booking_id")
        .agg(F.max_by(line, "received_at").alias("line"))
        .select("booking_id", "line.*")
        .withColumn("moment", X.request_moment("date"))
        .where(F.col("moment").isNotNull() & F.col("customer_id").isNotNull())
        .withColumn("ok", F.coalesce(F.col("booking_status") == S.STATUS_SUCCESS, F.lit(False)))
    )
    order = Window.partitionBy("customer_id", "place").orderBy("moment", "booking_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag(F.struct("moment", "ok")).over(order)
    waited = F.timestamp_diff("SECOND", F.col("before.moment"), F.col("moment"))
    wishes = (
        with_place(bookings)
        .select("customer_id", "place", "booking_id", "moment", "ok", before.alias("before"))
        .withColumn(
            "first", F.col("before").isNull() | F.col("before.ok") | (waited > 60 * patience)
        )
        .withColumn(
            "hour", F.last(F.when(F.col("first"), F.hour("moment")), ignorenulls=True).over(so_far)
        )
    )
    return (
        wishes.groupBy("place", "hour")
        .agg(
            F.count_if("first").alias("wishes"),
            F.count_if(F.col("first") & F.col("ok")).alias("served_at_once"),
            F.count_if(~F.col("first") & F.col("ok")).alias("served_later"),
        )
        .withColumn("unmet", F.col("wishes") - F.col("served_at_once") - F.col("served_later"))
        .withColumn("unmet_pct", F.col("unmet") / F.col("wishes") * 100)
    )


def pickup_zone_peaks(trips: DataFrame) -> DataFrame:
    """The greatest number of riders that wait at each place at once, and when first.

    A rider waits from the request until boarding, that moment excluded. Trips that
    a repeated load wrote twice count once; those without a moment, a place or both
    waiting times, or with no wait at all, don't count.

    Arrivals and departures are summed per second, then counted up within each day
    from the number that still waited at midnight, so no task sees more than one
    place's seconds of one day, however many riders there are.
    """
    to_accept, to_board = F.col("driver_time_accept"), F.col("passenger_time_boarding")
    waits = (
        remove_repeated_loads(trips)
        .where(F.col("date").isNotNull() & F.col("time").isNotNull())
        .where((to_accept >= 0) & (to_board >= 0))
        .select(
            "pickup_location",
            X.epoch_seconds(X.trip_moment("date", "time")).alias("start"),
            (to_accept.cast("long") + to_board).alias("wait"),
        )
        .where(F.col("start").isNotNull() & (F.col("wait") > 0))
    )
    waits = with_place(waits)
    changes = (
        waits.select(
            "place",
            F.explode(
                F.array(
                    F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
                    F.struct((F.col("start") + F.col("wait")).alias("second"), F.lit(-1).alias("change")),
                )
            ).alias("event"),
        )
        .groupBy("place", F.col("event.second").alias("second"))
        .agg(F.sum("event.change").alias("change"))
        .withColumn("day", F.floor(F.col("second") / 86400))
    )
    days = Window.partitionBy("place").orderBy("day")
    midnights = (
        changes.groupBy("place", "day")
        .agg(F.sum("change").alias("change"))
        .select("place", "day", (F.sum("change").over(days) - F.col("change")).alias("at_midnight"))
    )
    seconds = Window.partitionBy("place", "day").orderBy("second")
    peaks = (
        changes.withColumn("added", F.sum("change").over(seconds))
        .join(midnights, ["place", "day"])
        .groupBy("place")
        .agg(F.max(F.struct(F.col("added") + F.col("at_midnight"), -F.col("second"))).alias("peak"))
        .select("place", F.col("peak.col1").alias("peak_waiting"), (-F.col("peak.col2")).alias("second"))
    )
    totals = waits.groupBy("place").agg(
        F.count(F.lit(1)).alias("riders"), (F.sum("wait") / 3600).alias("waiting_hours")
    )
    return totals.join(peaks, "place").select(
        "place", "riders", "peak_waiting", X.wall_clock("second").alias("peak_at"), "waiting_hours"
    )
