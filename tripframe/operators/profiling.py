"""Column-level profiles of a table: schema, missing values, unusable
columns, summary statistics and distinct values.

Each profile over all columns is a single aggregate, that is one scan of
the input, however many columns it has; the per-column rows are unfolded
from that one aggregate row with ``inline``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions import expressions as X

SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL or, for a text column, the zero-length
    text; spaces and the ``NULL`` token are values."""
    c = _quoted(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        return df.where(c.isNull() | (c == F.lit("")))
    return df.where(c.isNull())


def schema_report(df: DataFrame) -> DataFrame:
    """Columns in table order with their Spark type name and nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def column_counts(df: DataFrame) -> list[Column]:
    """Aggregates over all columns: the number of rows, and per column its NULLs,
    zero-length texts (string columns only), and whether all its values are the same,
    told by the least and greatest of their 64-bit hashes."""
    cells = []
    for f in df.schema.fields:
        c = _quoted(f.name)
        text = isinstance(f.dataType, T.StringType)
        hashed = F.xxhash64(c)
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count_if(c.isNull()).alias("nulls"),
                (F.count_if(c == F.lit("")) if text else F.lit(0)).cast("bigint").alias("empties"),
                (F.min(hashed) == F.max(hashed)).alias("same"),
            )
        )
    return [F.count(F.lit(1)).alias("__rows"), F.array(*cells).alias("__cells")]


def missing_from(counts: DataFrame) -> DataFrame:
    """The missing values per column, from one row of :func:`column_counts`."""
    missing = F.col("nulls") + F.col("empties")
    return counts.select("__rows", F.inline("__cells")).select(
        "column_name",
        "nulls",
        "empties",
        missing.alias("missing"),
        X.percent_of(missing, "__rows", 2).alias("missing_pct"),
    )


def unusable_from(counts: DataFrame) -> DataFrame:
    """The unusable columns, from one row of :func:`column_counts`."""
    reason = F.when(F.col("nulls") == F.col("__rows"), F.lit("all_null")).when(
        (F.col("nulls") == 0) & F.col("same"), F.lit("constant")
    )
    return (
        counts.select("__rows", F.inline("__cells"))
        .select("column_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: NULLs, zero-length texts (string columns only), their sum
    and its share of all rows rounded to two decimals. Unsorted."""
    return missing_from(df.agg(*column_counts(df)))


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing values per column, ascending by total then by name."""
    return missing_counts(df).orderBy(F.col("missing").asc(), F.col("column_name").asc())


def top_missing(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` columns with the most missing values; zeros are not
    excluded and ties go to the smaller name."""
    return missing_counts(df).orderBy(F.col("missing").desc(), F.col("column_name").asc()).limit(k)


def unusable_columns(df: DataFrame) -> DataFrame:
    """Columns with no value in any row (``all_null``) or the same non-NULL
    value in every row (``constant``). An empty table is all ``all_null``."""
    return unusable_from(df.agg(*column_counts(df)))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct value combinations of ``cols``, NULL counted as a value."""
    return df.select(*[_quoted(c) for c in cols]).distinct()


def summary_stats(
    df: DataFrame,
    measures: list[str],
    to_number: Callable[[Column], Column] = X.as_double,
    accuracy: int = 10000,
) -> DataFrame:
    """Count, mean, sample standard deviation, min, approximate quartiles
    and max of each measure, in one pass.

    The quartiles come from ``percentile_approx`` with relative rank error
    ``1 / accuracy`` and are values present in the column.
    """
    cells = []
    for name in measures:
        v = to_number(_quoted(name))
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        cells.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                q.alias("q"),
                F.max(v).alias("max"),
            )
        )
    return (
        df.agg(F.array(*cells).alias("__cells"))
        .select(F.inline("__cells"))
        .select(
            "column_name",
            "count",
            "mean",
            "stddev",
            "min",
            F.element_at("q", 1).alias("p25"),
            F.element_at("q", 2).alias("p50"),
            F.element_at("q", 3).alias("p75"),
            "max",
        )
    )
