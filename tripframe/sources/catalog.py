"""The typed trips table in the Spark catalog: create, replace, append,
describe, compact and look up.

Replacing the table's rows writes them to a new folder beside the old one and then
points the catalog at it, in one step. A rewrite that stops midway leaves the earlier
table whole, and a query that has begun goes on reading the files it started with.
Folders that no table points at any more stay until someone removes them;
:func:`earlier_versions` lists them.

A new table's files live in the session's warehouse; an existing table stays beside the
location that the catalog names, whichever application made it. Each write deals rows to
files by request date and sorts them by date, status and vehicle type, so a lookup by
date opens few files while the table keeps its 19 columns in order. Row groups are small
and carry Bloom filters on the places, so a lookup of a rare place reads few of them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe import schema as S
from tripframe.operators import cleaning as C
from tripframe.operators import quality as Q

CLUSTER_COLUMNS = ["date", "booking_status", "vehicle_type"]

#: Rows of a file when a table is compacted: about 50 MB.
ROWS_PER_FILE = 1_000_000

#: Bytes of a row group, and the columns that a reader can rule it out by.
ROW_GROUP_BYTES = 8 << 20
PLACES = ["pickup_location", "drop_location"]

#: Ending of a folder that holds a later version of a table.
VERSION = re.compile(r"-version-[0-9a-f]{32}$")

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
    ]
)


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of a catalog table: where it is, or where a new one goes."""
    if spark.catalog.tableExists(name):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        return details.where("col_name = 'Location'").first()["data_type"]
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    database, _, table = name.rpartition(".")
    return f"{warehouse}/{database or 'default'}.db/{table}"


def describe_columns(
    df: DataFrame, descriptions: dict[str, str] = S.SILVER_COLUMN_DESCRIPTIONS
) -> DataFrame:
    """Attach each column's description as its ``comment`` metadata."""
    return df.select(
        *[
            F.col(f"`{c}`").alias(c, metadata={"comment": descriptions[c]})
            if c in descriptions
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def _ensure_database(spark: SparkSession, name: str) -> None:
    if "." in name:
        db = name.split(".", 1)[0]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{db}` COMMENT '{S.SILVER_SCHEMA_DESCRIPTION}'"
        )


def spread_by_date(df: DataFrame, files: int | None = None) -> DataFrame:
    """Rows dealt to files by date; the id spreads a busy day over several.

    Spark sizes the files unless their number is given."""
    by = [files] if files else []
    ranged = df.repartitionByRange(*by, "date", "id")
    return ranged.sortWithinPartitions(*CLUSTER_COLUMNS)


def file_options() -> dict[str, str]:
    """Parquet settings that let a lookup by place skip most row groups."""
    filters = {f"parquet.bloom.filter.enabled#{place}": "true" for place in PLACES}
    return {"parquet.block.size": str(ROW_GROUP_BYTES), **filters}


def write_trips_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    description: str = S.SILVER_TABLE_DESCRIPTION,
    files: int | None = None,
) -> DataFrame:
    """Create the table (and its database) if absent, then replace or append
    its rows; attach the table and column descriptions; return the table.

    ``df`` may read the table that it replaces."""
    spark = df.sparkSession
    _ensure_database(spark, name)
    rows = spread_by_date(describe_columns(df.select(*S.SILVER_COLUMNS)), files)
    known = spark.catalog.tableExists(name)
    if known and mode == "append":
        folder = table_location(spark, name)
        rows.write.mode("append").options(**file_options()).parquet(folder)
    else:
        folder = f"{VERSION.sub('', table_location(spark, name))}-version-{uuid.uuid4().hex}"
        rows.write.options(**file_options()).parquet(folder)
    if known:
        describe_table(spark, name, description)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_escaped(folder)}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, folder, "parquet", rows.schema, description)
    return spark.table(name)


def _escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def describe_table(spark: SparkSession, name: str, description: str) -> None:
    """Give a table, and each of its columns that has none, a description."""
    spark.sql(f"COMMENT ON TABLE {name} IS '{_escaped(description)}'")
    for column in spark.catalog.listColumns(name):
        text = S.SILVER_COLUMN_DESCRIPTIONS.get(column.name)
        if text and not column.description:
            spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column.name}` COMMENT '{_escaped(text)}'")


def earlier_versions(spark: SparkSession, name: str) -> list[str]:
    """Folders beside the table that hold its earlier versions or rewrites that
    stopped midway. Nothing reads them any more once running queries have ended."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    current = hadoop.Path(table_location(spark, name))
    first = VERSION.sub("", current.getName())
    files = current.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(
        entry.getPath().toString()
        for entry in files.listStatus(current.getParent())
        if entry.getPath().getName() != current.getName()
        and VERSION.sub("", entry.getPath().getName()) == first
    )


def compact_trips_table(
    name: str, spark: SparkSession, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite a table grown by many loads into files laid out by request date.

    Every row stays. Any two files have at most one date in common, NULL dates aside,
    and there is one file for about every ``rows_per_file`` rows."""
    table = spark.table(name)
    files = max(1, -(-table.count() // rows_per_file))
    return write_trips_table(table, name, mode="overwrite", files=files)


def trips_at_place(name: str, spark: SparkSession, place: str, payment_method: str) -> DataFrame:
    """All trips from or to exactly ``place`` paid by exactly ``payment_method``,
    whatever their date; NULL never matches.

    Either end is looked up by itself, as a reader can rule a row group out by one
    column's dictionary or Bloom filter, but not by one column's of each."""
    paid = spark.table(name).where(F.col("payment_method") == payment_method)
    start, end = (F.col(column) for column in PLACES)
    return paid.where(start == place).union(paid.where((end == place) & ~start.eqNullSafe(place)))


def rebuild_trips_table(raw: DataFrame, name: str = "silver.road_trips") -> DataFrame:
    """Replace the trips table with the cleaned rows of all landed lines,
    numbered from 1. Running it twice gives the same table."""
    return write_trips_table(C.raw_to_silver(raw), name, mode="overwrite")


def append_to_trips_table(raw: DataFrame, name: str) -> DataFrame:
    """Append the cleaned rows of a new batch of landed lines, numbered on
    from the table's greatest id; existing rows and ids are untouched.
    Assumes a single writer at a time."""
    spark = raw.sparkSession
    top = spark.table(name).agg(F.max("id")).first()[0]
    start = (top or 0) + 1
    return write_trips_table(C.raw_to_silver(raw, start_id=start), name, mode="append")


def remove_repeated_loads_in_table(name: str, spark: SparkSession) -> DataFrame:
    """Rewrite the table without the rows a repeated load wrote twice."""
    return write_trips_table(Q.remove_repeated_loads(spark.table(name)), name, mode="overwrite")


def data_dictionary(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a catalog table in order, with types and the descriptions
    read back from the table's own metadata."""
    cols = spark.catalog.listColumns(name)
    rows = [(i + 1, c.name, c.dataType, c.description) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def table_description(spark: SparkSession, name: str) -> str | None:
    """The table's own description."""
    return spark.catalog.getTable(name).description
