"""Structured Streaming jobs over landed booking files.

Every job reads the landing folder as a file stream with the raw schema
declared up front (no inference), keeps its progress in a checkpoint folder,
and writes through a sink that is safe to replay: Spark's file sink (which
commits each batch exactly once), or ``foreachBatch`` writes that overwrite
a folder named after the batch id or merge idempotently. Stopping a job at
any point and starting it again with the same checkpoint therefore yields
the same final table, with nothing lost or doubled.

Jobs run with the ``availableNow`` trigger: they consume everything landed
so far, in bounded batches, and stop.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.operators import cleaning as C
from tripframe.sources import bookings as B

BATCH = "batch"
# Ids of trips cleaned from one micro-batch start at (batch id + 1) times
# this stride, so ids from different batches never collide.
ID_STRIDE = 10**12


def landed_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """The landing folder as a stream of raw lines with the declared
    23-column schema; files are taken oldest first."""
    reader = spark.readStream.schema(S.RAW_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to consume its input and stop;
    re-raise its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_bronze(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append every landed line, unchanged, to a Parquet raw table."""
    return run_to_end(
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows written by per-batch ``foreachBatch`` folders, without the batch
    column."""
    return spark.read.parquet(path).select(*columns)


def clean_to_silver(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Clean each micro-batch with the lenient rules and write its typed rows
    to the folder of that batch; ids are dense within a batch and offset by
    the batch id, so a replayed batch rewrites the same rows and ids."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        start = (batch_id + 1) * ID_STRIDE
        typed = C.raw_to_silver(batch, start_id=start)
        typed.write.mode("overwrite").parquet(f"{table_path}/{BATCH}={batch_id}")

    return run_to_end(
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def count_statuses(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Running line counts per exact booking status. The counts live in the
    stream's state store; each batch writes the complete current counts to
    its own folder, and the newest folder is the answer."""
    counts = stream.groupBy("booking_status").agg(F.count(F.lit(1)).alias("rides"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH}={batch_id}")

    return run_to_end(
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest batch folder (complete-mode answers)."""
    rows = spark.read.parquet(path)
    newest = rows.select(F.max(BATCH)).scalar()
    return rows.where(F.col(BATCH) == newest).drop(BATCH)


def hourly_windows(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    lateness: str = "48 hours",
    width: str = "1 hour",
) -> StreamingQuery:
    """Bookings per hour of request time, accepting lines up to
    ``lateness`` behind the latest request moment seen. Every line within
    that limit is counted; a window's state is dropped once the watermark
    passes its end, so memory stays bounded. A line later than the limit is
    not guaranteed to be dropped: as Spark only promises the one direction,
    it may still be counted by the batch it arrives in. Each batch writes the
    windows it updated."""
    # Event time is the wall-clock request moment placed on the UTC time
    # line, so hour windows fall on wall-clock hours whatever the session
    # time zone; window bounds are turned back into wall-clock timestamps.
    timed = stream.select(
        F.timestamp_seconds(X.epoch_seconds(X.request_moment("date"))).alias("event_time")
    ).where(F.col("event_time").isNotNull())
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", width))
        .agg(F.count(F.lit(1)).alias("bookings"))
        .select(
            X.wall_clock(F.unix_seconds(F.col("window.start"))).alias("window_start"),
            X.wall_clock(F.unix_seconds(F.col("window.end"))).alias("window_end"),
            "bookings",
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH}={batch_id}")

    return run_to_end(
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_windows(spark: SparkSession, path: str) -> DataFrame:
    """Each window's count from the newest batch that updated it."""
    rows = spark.read.parquet(path)
    return (
        rows.groupBy("window_start", "window_end")
        .agg(F.max(F.struct(BATCH, "bookings")).alias("__v"))
        .select("window_start", "window_end", F.col("__v.bookings").alias("bookings"))
    )


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a started stream keeps for as long as its checkpoint lasts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]


def merge_into_keyed(
    stream: DataFrame, table_path: str, checkpoint: str, keep: str = "latest"
) -> StreamingQuery:
    """Merge all new rows of a stream into the keyed bookings table: ``latest``
    keeps each booking's newest version (corrections), ``earliest`` its first
    arrival (de-duplication).

    Micro-batches are set down in folders of their own, and the table is merged
    once at the end of the run, with all batches that it does not hold yet. A run
    that stops anywhere loses nothing: the next one finds those folders, and a
    batch that was written twice merges to the same rows. Batches are numbered anew
    with every checkpoint, so folders and the last merged batch are kept per stream.
    """
    spark, folder = stream.sparkSession, f"{table_path}-batches"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"{folder}/{stream_id(spark, checkpoint)}"
        batch.write.parquet(f"{own}/{batch_id}-{uuid.uuid4().hex}")

    query = run_to_end(
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    held = B.merged_batch(spark, table_path, query.id)
    new = {
        name: int(name.rpartition("/")[2].partition("-")[0])
        for name, finished in B.finished_folders(spark, f"{folder}/{query.id}").items()
        if finished
    }
    new = {name: batch for name, batch in new.items() if batch > held}
    if new:
        rows = spark.read.schema(stream.schema).parquet(*new)
        last = (query.id, max(new.values()))
        B.merge_bookings(spark, table_path, rows, keep=keep, batch=last)
    return query
