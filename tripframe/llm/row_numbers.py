"""Numbers for the rows of a stored table, and picking rows by them.

Keys of a table may be missing or repeated. A row's number comes from its file and its
place there, so every read gives it again and no numbered copy has to be written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.sources.storage import materialize

ROW = "__row"


def numbered(table: DataFrame) -> DataFrame:
    """``table`` with a number of its own, ``__row``, for every row.

    ``table`` is read from Parquet files, with at most rows filtered or columns chosen.
    One that comes from no files is written to some first.
    """
    if not table.inputFiles():
        table = materialize(table)
    path = F.col("_metadata.file_path")
    files = materialize(
        table.select(path.alias("__path"))
        .distinct()
        .select("__path", F.row_number().over(Window.orderBy("__path")).alias("__file"))
    )
    return (
        table.select("*", path.alias("__path"), F.col("_metadata.row_index").alias("__place"))
        .join(F.broadcast(files), "__path")
        .withColumn(ROW, F.expr("shiftleft(bigint(__file), 33) + __place"))
        .select(*table.columns, ROW)
    )


def picked(rows: DataFrame, number: Column, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``number`` is in the only column of ``wanted``.

    Every task gets the wanted numbers as bits, 64 to a word, so the rows themselves are
    not shuffled. That is small where numbers lie close together.
    """
    words = (
        wanted.toDF("__number")
        .groupBy(F.expr("__number div 64").alias("__word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(__number % 64)))").alias("__bits"))
    )
    return (
        rows.withColumn("__number", number)
        .withColumn("__word", F.expr("__number div 64"))
        .join(F.broadcast(words), "__word")
        .where("getbit(__bits, int(__number % 64)) = 1")
        .select(*rows.columns)
    )
