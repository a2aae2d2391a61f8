"""How far later corrections change figures that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.sources.storage import dealt_by_key


def restatement_by_month(landed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Successful rides and their revenue per month, as landed and as corrected.

    A booking counts by its latest landed line, and once more by its latest line of
    all. A correction can move it to another month, so each version counts in its
    own; bookings without a readable date share the month NULL, and fares that are
    no fitting amount add nothing. Both versions come from one aggregation over lines
    dealt by booking. Lines that agree up to the fare count alike, so the fields after
    it are left out.
    """
    fields = S.RAW_CSV_FIELDS[: S.RAW_CSV_FIELDS.index("booking_value") + 1]
    compared = [name for name in fields if name != "booking_id"]
    line = F.struct("received_at", "source_file", *compared)
    lines = landed.select("booking_id", line.alias("line"), F.lit(True).alias("landed")).union(
        corrections.select("booking_id", line.alias("line"), F.lit(False).alias("landed"))
    )
    versions = dealt_by_key(lines, "booking_id").groupBy("booking_id").agg(
        F.max(F.when(F.col("landed"), F.col("line"))).alias("first"), F.max("line").alias("last")
    )
    fares = (
        versions.select(
            F.explode(
                F.array(
                    F.struct(F.lit(False).alias("corrected"), F.col("first").alias("line")),
                    F.struct(F.lit(True).alias("corrected"), F.col("last").alias("line")),
                )
            ).alias("version")
        )
        .where(F.col("version.line.booking_status") == S.STATUS_SUCCESS)
        .select(
            X.month_start(X.parse_date(F.col("version.line.date"))).alias("month"),
            F.col("version.corrected").alias("corrected"),
            F.coalesce(
                X.decimal_number(F.col("version.line.booking_value"), 10, 2), F.lit(0)
            ).alias("fare"),
        )
    )

    def revenue(rows):
        total = F.sum(F.when(rows, F.col("fare")))
        return F.coalesce(total, F.lit(0)).cast("decimal(20,2)")

    corrected = F.col("corrected")
    return (
        fares.groupBy("month")
        .agg(
            F.count_if(~corrected).alias("landed_rides"),
            F.count_if(corrected).alias("corrected_rides"),
            revenue(~corrected).alias("landed_revenue"),
            revenue(corrected).alias("corrected_revenue"),
        )
        .withColumn(
            "revenue_change",
            (F.col("corrected_revenue") - F.col("landed_revenue")).cast("decimal(20,2)"),
        )
    )
