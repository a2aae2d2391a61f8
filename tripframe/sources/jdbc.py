"""The typed trips table in a relational database, over Spark's JDBC source.

* :func:`read_trips_jdbc` reads the table in parallel: the id range is
  fetched with one small aggregate query, and the read is split into
  ``num_partitions`` id ranges, each fetched by its own task over its own
  connection. The result does not depend on the split.
* :func:`append_trips_jdbc` cleans landed raw lines and inserts them in
  batches of ``batch_size`` rows; the database assigns the ids.

Both take the connection URL, the table name and the connection properties
(``user``, ``password``, ``driver``) as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe import schema as S
from tripframe.operators.cleaning import kept_bookings, typed_columns

INSERT_BATCH_ROWS = 1000


def _id_bounds(
    spark: SparkSession, url: str, table: str, properties: dict[str, str]
) -> tuple[int | None, int | None]:
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) id_bounds", properties=properties
    ).first()
    return bounds[0], bounds[1]


def as_trip_types(df: DataFrame) -> DataFrame:
    """Database column types back to the typed trips schema; a ``TIME``
    column (read as a timestamp) is written as ``HH:mm:ss`` text."""
    time_type = df.schema["time"].dataType
    clock = (
        F.date_format(F.col("time"), "HH:mm:ss")
        if isinstance(time_type, (T.TimestampType, T.TimestampNTZType))
        else F.col("time").cast("string")
    )
    return df.select(
        *[
            (clock if f.name == "time" else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in S.SILVER_SCHEMA.fields
        ]
    )


def read_trips_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Every row of the trips table once, read over ``num_partitions``
    parallel id ranges."""
    lo, hi = _id_bounds(spark, url, table, properties)
    options = dict(properties, fetchsize=str(fetch_size))
    if lo is None:
        return as_trip_types(spark.read.jdbc(url, table, properties=options))
    raw = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, min(num_partitions, int(hi) - int(lo) + 1)),
        properties=options,
    )
    return as_trip_types(raw)


def append_trips_jdbc(
    raw: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = INSERT_BATCH_ROWS,
    num_partitions: int | None = None,
) -> None:
    """Clean ``raw`` with the lenient rules and insert the typed rows into
    ``table`` (its ``id`` generated by the database), ``batch_size`` rows per
    insert batch. Each writing task sends its rows in one transaction;
    ``num_partitions`` bounds how many connections write at once."""
    rows = kept_bookings(raw).select(*typed_columns())
    if num_partitions:
        rows = rows.coalesce(num_partitions)
    options = dict(
        properties,
        batchsize=str(batch_size),
        isolationLevel="READ_COMMITTED",
    )
    rows.write.jdbc(url, table, mode="append", properties=options)
