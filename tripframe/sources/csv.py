"""Landed CSV exports to all-text DataFrames.

The export writes a header line, ends every line (the header included) with
a comma, and writes a missing value as the text ``null`` or an empty
unquoted field. The reader takes the column names from the header, reads
every field as text without inferring types, and fails on any line whose
field count differs from the header's, instead of silently padding or
cutting it.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe import schema as S

CORRUPT = "__malformed_line"

# Reader options shared by the header probe and the full read.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "null",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
}


class MalformedCsvError(ValueError):
    """A landed line does not have as many fields as the header."""


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path``, grouped by the names in their header lines.

    A blank name becomes ``_c<i>``. Only first lines reach the driver, one per
    file."""
    lines = (
        spark.read.text(path)
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
        .where("file_block_start = 0")
        .withColumn("at", F.monotonically_increasing_id())
    )
    found: dict[tuple[str, ...], list[str]] = {}
    for file, line in lines.groupBy("file_path").agg(F.min_by("value", "at")).collect():
        names = next(csv.reader([line.lstrip("\ufeff").rstrip("\r")]), [])
        key = tuple(name or f"_c{i}" for i, name in enumerate(names))
        found.setdefault(key, []).append(unquote(file))
    return found


def canonical_name(name: str) -> str:
    """Lower-cased header name; spaces become underscores and a blank
    header's generated ``_c<i>`` name drops its leading underscore."""
    low = name.strip().lower().replace(" ", "_")
    if low.startswith("_c") and low[2:].isdigit():
        return low[1:]
    return low


def read_csv_text(spark: SparkSession, files: list[str], width: int) -> DataFrame:
    """All fields of files with ``width`` columns as text, named ``f0``, ``f1``
    and so on, plus a column holding any line whose field count is wrong."""
    schema = T.StructType(
        [T.StructField(f"f{i}", T.StringType(), True) for i in range(width)]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(files)
    )


def read_landed_bookings(
    spark: SparkSession, path: str, fields: list[str] = S.RAW_CSV_FIELDS
) -> DataFrame:
    """Landed booking exports as the raw layer's 21 text fields.

    Columns are bound by header name, ignoring case and order, in every file by
    its own header; the blank trailing header becomes ``c20``. A file that lacks a
    column stops the read. A line with too few or too many fields stops the job
    with a message raised inside the scan, so no separate pass is needed.

    Quoted values may hold line breaks, so one task reads a file whole: exports
    should land as many moderate files.
    """
    parts = []
    for header, files in sorted(files_by_header(spark, path).items()):
        place = {}
        for i, name in enumerate(header):
            place.setdefault(canonical_name(name), i)
        missing = [f for f in fields if f not in place]
        if missing:
            raise MalformedCsvError(f"header of {files[0]} lacks columns {missing}")
        text = read_csv_text(spark, files, len(header))
        wrong = F.concat(F.lit("field count differs from header: "), F.col(CORRUPT))
        guard = F.when(F.col(CORRUPT).isNotNull(), F.raise_error(wrong))
        checked = text.withColumn(CORRUPT, guard)
        parts.append(
            checked.select(
                *[F.when(F.col(CORRUPT).isNull(), F.col(f"f{place[f]}")).alias(f) for f in fields]
            )
        )
    if not parts:
        raise MalformedCsvError(f"no files under {path}")
    return reduce(DataFrame.unionByName, parts)
