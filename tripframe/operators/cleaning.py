"""Raw booking lines to typed trip rows.

The cleaning is one filter and one projection over the raw lines: no shuffle
except the range partitioning that numbers the rows. Values that break a typing rule become
NULL (lenient mode) or stop the load before anything is written (strict
mode); :func:`rejected_values` lists them either way.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.sources.storage import fresh_location


class CleaningRuleError(ValueError):
    """Raised by a strict load when a raw value breaks its typing rule."""


@dataclass(frozen=True)
class TypingRule:
    """How one typed column is made from one raw field."""

    column_name: str
    source: str
    parse: object  # Callable[[Column], Column]

    def typed(self) -> Column:
        return self.parse(F.col(self.source))


# Typed columns that can reject a raw value, in table order.
TYPING_RULES = [
    TypingRule("date", "date", X.parse_date),
    TypingRule("time", "time", X.parse_time),
    TypingRule("driver_time_accept", "v_tat", X.whole_number),
    TypingRule("passenger_time_boarding", "c_tat", X.whole_number),
    TypingRule("booking_value", "booking_value", lambda c: X.decimal_number(c, 10, 2)),
    TypingRule("ride_distance", "ride_distance", X.whole_number),
    TypingRule("driver_ratings", "driver_ratings", lambda c: X.decimal_number(c, 3, 2)),
    TypingRule("customer_rating", "customer_rating", lambda c: X.decimal_number(c, 3, 2)),
]
_RULES_BY_COLUMN = {r.column_name: r for r in TYPING_RULES}


def kept_bookings(raw: DataFrame, status: str = S.STATUS_NOT_FOUND) -> DataFrame:
    """Drop bookings that found no driver. The comparison is not null-safe,
    so bookings without a status are dropped as well; case variants stay."""
    return raw.where(F.col("booking_status") != F.lit(status))


def typed_columns() -> list[Column]:
    """The 18 typed value columns of the trips table, from raw field names."""
    out: list[Column] = []
    for field in S.SILVER_SCHEMA.fields[1:]:
        name = field.name
        if name in _RULES_BY_COLUMN:
            expr = _RULES_BY_COLUMN[name].typed()
        elif name in ("canceled_by_customer", "canceled_by_driver"):
            source = {v: k for k, v in S.RAW_TO_SILVER_RENAMES.items()}[name]
            expr = X.null_sentinel(source)
        elif name == "incomplete_rides_reason":
            expr = X.null_sentinel(name)
        elif name == "incomplete_rides":
            expr = X.yes_no_boolean(name)
        else:
            expr = F.col(name).cast(T.StringType())
        out.append(expr.cast(field.dataType).alias(name))
    return out


def rejected_values(raw: DataFrame) -> DataFrame:
    """One row per (kept raw line, field) whose non-NULL value its typing rule
    rejects: ``booking_id, received_at, column_name, raw_value``.

    Built as a narrow projection and filter: each line is expanded to its
    eight checked fields and only failures survive, so repeated lines repeat
    their rows.
    """
    kept = kept_bookings(raw)
    checks = F.array(
        *[
            F.struct(
                F.lit(r.column_name).alias("column_name"),
                F.col(r.source).alias("raw_value"),
                X.fails(r.source, r.typed()).alias("failed"),
            )
            for r in TYPING_RULES
        ]
    )
    return (
        kept.select("booking_id", "received_at", F.inline(checks))
        .where(F.col("failed"))
        .drop("failed")
    )


def write_quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write every rejected value of ``raw`` (see :func:`rejected_values`) as
    a Parquet quarantine table at ``path``, appending to what is there, and
    return the rows written, read back."""
    spark = raw.sparkSession
    batch = f"{uuid.uuid4().hex}"
    rejected_values(raw).withColumn("quarantine_batch", F.lit(batch)).write.mode(
        "append"
    ).partitionBy("quarantine_batch").parquet(path)
    return (
        spark.read.parquet(path)
        .where(F.col("quarantine_batch") == F.lit(batch))
        .select("booking_id", "received_at", "column_name", "raw_value")
    )


def check_strict(raw: DataFrame) -> None:
    """Raise :class:`CleaningRuleError` naming a failing column and value if
    any kept raw value breaks its rule. Reads the input once and stops at the
    first failure found."""
    first = rejected_values(raw).limit(1).collect()
    if first:
        row = first[0]
        raise CleaningRuleError(
            f"strict load rejected column {row['column_name']} value "
            f"{row['raw_value']!r} (booking {row['booking_id']})"
        )


def surrogate_key(
    df: DataFrame,
    order_by: list[str],
    start: int | Column = 1,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows densely ``start, start+1, ...`` in ``order_by`` order.

    Rows are range-partitioned on the ordering key plus a row tie-breaker, so
    even a key repeated in a third of all rows is spread over many tasks, and
    each range is written sorted as one Parquet file per task under the
    shared checkpoint folder. Reading it back, a row's place in the global
    order is its file's offset (the rows of all earlier files) plus its row
    index in the file. The only data brought together is one count per file,
    which is broadcast back as offsets.

    Unless ``num_partitions`` is given, there are as many ranges as the input
    has partitions (at least ``spark.sql.shuffle.partitions``), so a range
    holds about as much as one input split whatever the table's size.
    """
    spark = df.sparkSession
    n = num_partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions()
    )
    tie = "__row_tie"
    ranged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(n, *[F.col(c) for c in order_by], F.col(tie))
        .sortWithinPartitions(*order_by, tie)
        .drop(tie)
    )
    folder = fresh_location(spark, "numbered")
    ranged.write.option("maxRecordsPerFile", 0).parquet(folder)
    stored = spark.read.parquet(folder)
    located = stored.select(
        "*",
        _file_rank(F.col("_metadata.file_name")).alias("__file"),
        F.col("_metadata.row_index").alias("__pos"),
    )
    sizes = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__file",
        (F.sum("__n").over(_running_window("__file")) - F.col("__n")).alias("__offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = located.join(F.broadcast(offsets), "__file").withColumn(
        id_col,
        (start_col.cast("long") + F.col("__offset") + F.col("__pos")).cast("long"),
    )
    return numbered.drop("__file", "__pos", "__offset")


def _file_rank(name: Column) -> Column:
    """Order of a written part file: its task number, then its file number
    within the task (``part-<task>-<uuid>-c<file>``)."""
    task = F.regexp_extract(name, r"^part-(\d+)-", 1).cast("long")
    part = F.regexp_extract(name, r"-c(\d+)", 1).cast("long")
    return task * F.lit(1 << 20) + F.coalesce(part, F.lit(0))


def _running_window(order_col: str):
    return Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)


def raw_to_silver(
    raw: DataFrame, strict: bool = False, start_id: int | Column = 1
) -> DataFrame:
    """Turn landed raw lines into typed trip rows.

    Keeps every line whose status is present and not ``Driver Not Found``
    (repeated lines stay), renames the wait and cancellation fields, types
    every value, and numbers rows ``start_id..`` in booking-id order. In
    strict mode the input is checked first and any rejected value raises
    before a row is produced.
    """
    if strict:
        check_strict(raw)
    sources = sorted({c for c in S.RAW_CSV_FIELDS if c not in ("vehicle_images", "c20")})
    kept = kept_bookings(raw).select(*sources)
    numbered = surrogate_key(kept, ["booking_id"], start=start_id)
    return numbered.select(F.col("id"), *typed_columns())
