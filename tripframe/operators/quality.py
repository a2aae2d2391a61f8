"""Data-quality checks on landed bookings and the trips table: repeated
booking ids, spelling variants of places, late lines, layer row counts,
typing failures, repeated loads and the latest version of each booking.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.operators.cleaning import TYPING_RULES, kept_bookings


def booking_id_repeats(raw: DataFrame) -> DataFrame:
    """Booking ids on more than one landed line: copies, distinct versions of
    the 21 CSV fields (NULL equal to NULL), distinct files, first and last
    arrival.

    Lines are first collapsed per (booking id, version, file), which merges
    exact copies map-side, so a booking id repeated in a large share of all
    lines is mostly pre-aggregated before any shuffle on the id. A digest
    stands for the 21 fields, so that they need not be shuffled.
    """
    version = F.sha2(F.to_json(F.struct(*[F.col(c) for c in S.RAW_CSV_FIELDS])), 256)
    collapsed = raw.groupBy("booking_id", version.alias("__version"), "source_file").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("received_at").alias("__first"),
        F.max("received_at").alias("__last"),
    )
    return (
        collapsed.groupBy("booking_id")
        .agg(
            F.sum("__n").alias("copies"),
            F.count_distinct("__version").alias("versions"),
            F.count_distinct("source_file").alias("files"),
            F.min("__first").alias("first_received_at"),
            F.max("__last").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
    )


@F.pandas_udf(T.StringType())
def normalized_name(values: pd.Series) -> pd.Series:
    """Unicode NFC form, outer white space removed, lower-cased."""
    return values.str.normalize("NFC").str.strip().str.lower()


def location_spelling_variants(raw: DataFrame) -> DataFrame:
    """Place names written in several ways that differ only by case, outer
    white space or Unicode composition.

    Pickup and drop values are pooled and counted per exact spelling first,
    so the Python normalisation runs once per distinct spelling, in Arrow
    batches, instead of once per line.
    """
    return (
        _spelling_counts(raw)
        .withColumn("normalized_name", normalized_name("spelling"))
        .groupBy("normalized_name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("occurrences").alias("occurrences"))
        .where(F.col("spellings") >= 2)
    )


def _spelling_counts(df: DataFrame) -> DataFrame:
    """Occurrences of each exact place spelling, pickups and drops pooled."""
    pooled = df.select(
        F.explode(F.array(F.col("pickup_location"), F.col("drop_location"))).alias("spelling")
    ).where(F.col("spelling").isNotNull())
    return pooled.groupBy("spelling").agg(F.count(F.lit(1)).alias("occurrences"))


def canonical_place_names(df: DataFrame) -> DataFrame:
    """Every exact place spelling with the canonical spelling of its
    normalised form (NFC, outer white space removed, lower case): the form's
    most frequent spelling, ties broken by the smaller text.

    One row per distinct spelling; the window runs over the spellings of one
    form, which are few however many lines use them.
    """
    counted = _spelling_counts(df).withColumn("normalized_name", normalized_name("spelling"))
    best = Window.partitionBy("normalized_name").orderBy(F.desc("occurrences"), F.asc("spelling"))
    return counted.select(
        "spelling",
        "normalized_name",
        F.first("spelling").over(best).alias("canonical_name"),
        "occurrences",
    )


def canonical_route_counts(trips: DataFrame) -> DataFrame:
    """Successful rides per directed route after mapping both places to their
    canonical spellings, so variants of one place count together.

    Rides are counted per exact route first. The spelling map has one row per
    distinct spelling; it is joined to those counts on the exact text, and adaptive execution broadcasts it when its measured size
    is small and splits a skewed place's partition otherwise. A NULL place
    stays NULL.
    """
    routes = (
        trips.where(F.col("booking_status") == F.lit(S.STATUS_SUCCESS))
        .groupBy("pickup_location", "drop_location")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    names = canonical_place_names(trips).select("spelling", "canonical_name")
    pick = names.select(
        F.col("spelling").alias("pickup_location"), F.col("canonical_name").alias("pickup_name")
    )
    drop = names.select(
        F.col("spelling").alias("drop_location"), F.col("canonical_name").alias("drop_name")
    )
    return (
        routes.join(pick, "pickup_location", "left")
        .join(drop, "drop_location", "left")
        .groupBy("pickup_name", "drop_name")
        .agg(F.sum("rides").alias("rides"))
        .withColumnsRenamed({"pickup_name": "pickup_location", "drop_name": "drop_location"})
    )


def late_arrivals(raw: DataFrame, hours: float = 48.0) -> DataFrame:
    """Landed lines that arrived more than ``hours`` after the booking was
    made; lines whose request moment cannot be read are left out."""
    booked = raw.select(
        "booking_id",
        "source_file",
        X.request_moment("date").alias("booked_at"),
        "received_at",
    ).where(F.col("booked_at").isNotNull())
    late = booked.withColumn("hours_late", X.hours_between("booked_at", "received_at"))
    return late.where(F.col("hours_late") > F.lit(hours))


def landing_delay_by_file(raw: DataFrame, hours: float = 48.0) -> DataFrame:
    """Per landed source file: lines with a readable request moment, the
    mean and greatest hours between request and arrival, and how many lines
    arrived more than ``hours`` late; slowest files first.

    One grouping on the file with map-side partial aggregation, so a file
    holding a large share of all lines is reduced before the shuffle.
    """
    booked = raw.select(
        "source_file",
        X.hours_between(X.request_moment("date"), F.col("received_at")).alias("__delay"),
    ).where(F.col("__delay").isNotNull())
    return (
        booked.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("__delay").alias("mean_hours"),
            F.max("__delay").alias("max_hours"),
            F.count_if(F.col("__delay") > F.lit(hours)).alias("late_lines"),
        )
        .orderBy(F.desc("max_hours"), F.asc("source_file"))
    )


def layer_reconciliation(raw: DataFrame) -> DataFrame:
    """One row reconciling raw line counts with the lines the cleaning keeps."""
    status = F.col("booking_status")
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(status == F.lit(S.STATUS_NOT_FOUND)).alias("not_found_rows"),
        F.count_if(status.isNull()).alias("null_status_rows"),
        F.count_if(status == F.lit(S.STATUS_SUCCESS)).alias("successful_rows"),
    ).select(
        "raw_rows",
        "not_found_rows",
        "null_status_rows",
        (F.col("raw_rows") - F.col("not_found_rows") - F.col("null_status_rows")).alias("kept_rows"),
        "successful_rows",
    )


def cast_failure_profile(raw: DataFrame) -> DataFrame:
    """Per typed column: non-NULL raw values checked, how many its rule
    rejects and how many distinct texts are rejected. All eight columns are
    listed, with zeros where nothing was checked.

    Rejected values are first counted per column and text, so the distinct
    count is an ordinary second-level aggregation spread over the texts; good
    values share one group per column, and their texts are not shuffled.
    """
    kept = kept_bookings(raw)
    checks = F.array(
        *[
            F.struct(
                F.lit(r.column_name).alias("column_name"),
                F.col(r.source).alias("value"),
                X.fails(r.source, r.typed()).alias("failed"),
            )
            for r in TYPING_RULES
        ]
    )
    per_text = (
        kept.select(F.inline(checks))
        .where(F.col("value").isNotNull())
        .withColumn("value", F.when(F.col("failed"), F.col("value")))
        .groupBy("column_name", "value", "failed")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_column = per_text.groupBy("column_name").agg(
        F.sum("__n").alias("checked"),
        F.sum(F.when(F.col("failed"), F.col("__n")).otherwise(F.lit(0))).alias("failures"),
        F.count_if(F.col("failed")).alias("distinct_failures"),
    )
    spark = raw.sparkSession
    names = spark.createDataFrame(
        [(i, r.column_name) for i, r in enumerate(TYPING_RULES)], "__pos int, column_name string"
    )
    return (
        F.broadcast(names)
        .join(per_column, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
            F.coalesce("distinct_failures", F.lit(0)).cast("bigint").alias("distinct_failures"),
            "__pos",
        )
        .orderBy("__pos")
        .drop("__pos")
    )


def rejection_rate_by_file(raw: DataFrame) -> DataFrame:
    """Per landed source file: kept lines, lines with at least one value its
    typing rule rejects, rejected values, and the share of lines with a
    rejection (percent, two decimals), worst files first.

    One pass: each kept line counts its own failures, then lines are summed
    per file with map-side partial aggregation, so a file holding a large
    share of all lines is mostly reduced before the shuffle.
    """
    failures = F.aggregate(
        F.array(*[X.fails(r.source, r.typed()).cast("int") for r in TYPING_RULES]),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    per_line = kept_bookings(raw).select("source_file", failures.alias("__failures"))
    return (
        per_line.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("__failures") > 0).alias("lines_rejected"),
            F.sum("__failures").cast("bigint").alias("values_rejected"),
        )
        .withColumn("rejected_pct", X.percent_of("lines_rejected", "lines", 2))
        .orderBy(F.desc("rejected_pct"), F.asc("source_file"))
    )


def rejection_drift_by_month(raw: DataFrame) -> DataFrame:
    """Per request month and typed column: non-NULL raw values checked, how
    many the column's rule rejects, and that share in percent (two
    decimals), to see an export's formats change over time. Lines whose date
    cannot be read fall in a NULL month.

    One pass: each kept line is expanded to its eight checked fields and the
    counts are aggregated map-side per (month, column), a group count that
    does not grow with the data.
    """
    kept = kept_bookings(raw)
    checks = F.array(
        *[
            F.struct(
                F.lit(r.column_name).alias("column_name"),
                F.col(r.source).isNotNull().alias("checked"),
                X.fails(r.source, r.typed()).alias("failed"),
            )
            for r in TYPING_RULES
        ]
    )
    return (
        kept.select(X.month_start(X.parse_date("date")).alias("month"), F.inline(checks))
        .groupBy("month", "column_name")
        .agg(
            F.count_if(F.col("checked")).alias("checked"),
            F.count_if(F.col("failed")).alias("failures"),
        )
        .withColumn("failure_pct", X.percent_of("failures", "checked", 2))
    )


def remove_repeated_loads(trips: DataFrame) -> DataFrame:
    """Keep, among trips equal in every column but ``id`` (NULLs equal), only
    the one with the smallest id.

    A grouping on all value columns with ``min(id)``: copies collapse in the
    map-side partial aggregation, so even one set of copies holding a large
    share of the table does not land in one task.
    """
    values = [c for c in trips.columns if c != "id"]
    return trips.groupBy(*values).agg(F.min("id").alias("id")).select(*trips.columns)


def latest_versions(
    rows: DataFrame, key: str = "booking_id", order: tuple[str, ...] = ("received_at", "source_file"),
    keep: str = "latest",
) -> DataFrame:
    """One row per ``key``: the version with the greatest (``keep='latest'``)
    or least (``'earliest'``) ``order`` columns; remaining ties are broken by
    the row values, so the result is deterministic.

    Computed as ``max`` (or ``min``) of a struct ordered by ``order`` then by
    the values, which Spark aggregates partially in every task before the
    shuffle, so a heavily repeated key is reduced map-side.
    """
    rest = [c for c in rows.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    pick = F.max(packed) if keep == "latest" else F.min(packed)
    return rows.groupBy(key).agg(pick.alias("__v")).select(
        *[F.col(key) if c == key else F.col(f"__v.{c}").alias(c) for c in rows.columns]
    )
