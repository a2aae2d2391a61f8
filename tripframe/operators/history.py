"""Every version of a booking, with the time it was valid.

Versions of a booking follow each other in order of arrival. A line that arrives again
unchanged starts no new version, so the history grows with real changes only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.sources.storage import dealt_by_key

HISTORY_COLUMNS = [
    "booking_id",
    "version",
    "valid_from",
    "valid_to",
    "source_file",
    *[name for name in S.RAW_CSV_FIELDS if name != "booking_id"],
]


def version_history(lines: DataFrame) -> DataFrame:
    """Versions of each booking among raw ``lines``: ``version`` from 1, and the raw
    fields that held from ``valid_from`` until ``valid_to`` (NULL for the newest).

    Of lines of a booking that arrived at the same moment, the one from the greatest
    source file counts, then the one with the greatest field values. Lines are dealt by
    booking once; finding the counting lines and comparing them needs no other shuffle.
    """
    fields = F.struct(*[F.col(name) for name in S.RAW_CSV_FIELDS])
    counting = dealt_by_key(lines, "booking_id").groupBy("booking_id", "received_at").agg(
        F.max(F.struct("source_file", fields.alias("fields"))).alias("line")
    )
    arrivals = Window.partitionBy("booking_id").orderBy("received_at")
    before = F.lag("line.fields").over(arrivals)
    starts = counting.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("line.fields"))
    )
    return (
        starts.withColumn("version", F.row_number().over(arrivals))
        .withColumn("valid_to", F.lead("received_at").over(arrivals))
        .select("*", "line.source_file", "line.fields.*")
        .select(
            F.col("line.fields.booking_id").alias("booking_id"),
            "version",
            F.col("received_at").alias("valid_from"),
            *HISTORY_COLUMNS[3:],
        )
    )


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Each booking as it was known at ``moment``; those that arrived later are absent."""
    at = F.lit(moment).cast("timestamp_ntz")
    ends = F.col("valid_to")
    return history.where((F.col("valid_from") <= at) & (ends.isNull() | (ends > at)))
