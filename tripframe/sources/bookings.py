"""Tables that keep one version per booking id, changed by merges.

A merge writes only the rows it is given, to a folder of its own, and leaves all
earlier folders alone: its cost follows the batch, not the table. Which version of a
booking counts is settled when reading: bookings that no later folder mentions pass
straight through, and only the others are compared. When ``SETTLE_AFTER`` merges have
piled up, the next one writes the settled table as a new whole folder.

Readers take the newest whole folder whose write has finished and the finished changes
after it, so a merge that stops halfway changes nothing, and merging the same rows
again, at once or in batches, gives the same table. Older folders stay until someone
removes them.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe import schema as S
from tripframe.operators.quality import latest_versions
from tripframe.sources.storage import dealt_by_key

#: Folder of a finished merge: its number, the greatest stream batch it holds, and
#: whether it holds changes only.
VERSION = re.compile(r"^(\d{8})-(\d+|none)(-changes)?$")

#: Merges of changes after which the whole table is written anew.
SETTLE_AFTER = 8

#: Metadata of the first column: the last merged batch of each stream, and which version
#: of a booking counts. It is written with the rows, so that both are there or neither.
BATCHES, KEEP = "merged_batches", "keep"

KEY = "booking_id"
ARRIVAL = ("received_at", "source_file")


def finished_folders(spark: SparkSession, path: str) -> dict[str, bool]:
    """Folders under ``path`` by full name, and whether Spark finished each."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return {}
    return {
        entry.getPath().toString(): files.exists(hadoop.Path(entry.getPath(), "_SUCCESS"))
        for entry in files.listStatus(root)
        if entry.isDirectory()
    }


def _folders(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The greatest number in use, and the folders that make up the table: the newest
    whole one, if any, and the changes after it, oldest first."""
    used, current = 0, []
    for folder, finished in sorted(finished_folders(spark, path).items()):
        if name := VERSION.match(folder.rpartition("/")[2]):
            used = int(name[1])
            if finished:
                current = [*current, folder] if name[3] else [folder]
    return used, current


class KeyedTable:
    """One version per booking id of rows with these columns, at ``path``.

    ``order`` names the columns that tell versions apart, most important first; ties
    are broken by the other columns. ``keep`` says whether the ``latest`` or the
    ``earliest`` counts in a new table; an existing one knows. One writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType = S.RAW_SCHEMA,
        order: tuple[str, ...] = ARRIVAL,
        keep: str = "latest",
    ):
        self.spark, self.path, self.schema = spark, path, schema
        self.order, self.keep = order, keep

    def _notes(self) -> dict:
        """What the newest folder says of the table."""
        _, folders = _folders(self.spark, self.path)
        if not folders:
            return {}
        return self.spark.read.parquet(folders[-1]).schema[self.schema.names[0]].metadata

    def _one_each(self, rows: DataFrame) -> DataFrame:
        return latest_versions(rows, KEY, self.order, self._notes().get(KEEP, self.keep))

    def read(self) -> DataFrame:
        """The table's rows; none before the first merge."""
        _, folders = _folders(self.spark, self.path)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        parts = [self.spark.read.schema(self.schema).parquet(folder) for folder in folders]
        whole = parts.pop(0) if not folders[0].endswith("-changes") else None
        if not parts:
            return whole
        changes = reduce(DataFrame.union, parts)
        if whole is None:
            return self._one_each(changes)
        changed = changes.select(KEY).distinct()
        touched = whole.join(changed, KEY, "left_semi").select(*whole.columns)
        others = whole.join(changed, KEY, "left_anti").select(*whole.columns)
        return others.union(self._one_each(touched.union(changes)))

    def merged_batches(self) -> dict[str, int]:
        """The last batch that the table holds of each stream, by the stream's id."""
        return self._notes().get(BATCHES, {})

    def write(self, rows: DataFrame) -> None:
        """Replace the whole table by ``rows``, reduced to one version per booking."""
        self._write(self._one_each(rows.select(*self.schema.names)), {}, "")

    def merge(
        self, updates: DataFrame, batch: tuple[str, int] | None = None, one_each: bool = False
    ) -> None:
        """Merge ``updates`` into the table, created if absent.

        ``batch`` names the stream that the updates come from and its last batch among
        them; each stream counts its own. ``one_each`` says that the updates hold no
        booking twice, so they are written without looking for its newest version.
        """
        _, folders = _folders(self.spark, self.path)
        batches = self.merged_batches() | dict([batch] if batch else [])
        updates = updates.select(*self.schema.names)
        kind = "-changes" if folders and len(folders) <= SETTLE_AFTER else ""
        if folders and not kind:
            updates, one_each = self.read().union(updates), False
        self._write(updates if one_each else self._one_each(updates), batches, kind)

    def _write(self, rows: DataFrame, batches: dict[str, int], kind: str) -> None:
        number = _folders(self.spark, self.path)[0] + 1
        first, *others = self.schema.names
        notes = {BATCHES: batches, KEEP: self._notes().get(KEEP, self.keep)}
        noted = rows.select(F.col(first).alias(first, metadata=notes), *others)
        last = max(batches.values(), default="none")
        noted.write.parquet(f"{self.path}/{number:08d}-{last}{kind}")


def create_keyed_bookings(rows: DataFrame, path: str, keep: str = "latest") -> DataFrame:
    """Write raw lines reduced to one version per booking id as the table at
    ``path``; ``keep`` picks the latest or earliest arrival."""
    table = KeyedTable(rows.sparkSession, path, keep=keep)
    table.write(dealt_by_key(rows, KEY))
    return table.read()


def read_keyed_bookings(spark: SparkSession, path: str) -> DataFrame:
    """The table's 23 raw columns; no rows before the first merge."""
    return KeyedTable(spark, path).read()


def merged_batches(spark: SparkSession, path: str) -> dict[str, int]:
    """The last batch that the table holds of each stream, by the stream's id."""
    return KeyedTable(spark, path).merged_batches()


def merged_batch(spark: SparkSession, path: str, stream: str | None = None) -> int:
    """The last batch that the table holds of a stream, or the greatest of all
    streams; -1 for none."""
    batches = merged_batches(spark, path)
    return max(batches.values(), default=-1) if stream is None else batches.get(stream, -1)


def merge_bookings(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keep: str = "latest",
    batch: tuple[str, int] | None = None,
) -> None:
    """Merge raw lines into the table at ``path``, created if absent; see
    :meth:`KeyedTable.merge`."""
    KeyedTable(spark, path, keep=keep).merge(dealt_by_key(updates, KEY), batch)
