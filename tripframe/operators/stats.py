"""Exact quartiles, interquartile-range outliers, box-plot numbers and
Pearson correlations of a set of measures.

Quartiles are exact and interpolate linearly at position ``q * (n - 1)``. They are
selected by rank: rows are first reduced to one count per distinct value, dealt to all
tasks. Parts of the number line, each a few thousandths wide, then say how many values
lie before them, so that only the parts that hold a wanted rank are put in order. No task
sees all distinct values of a measure. Fences, whiskers and outliers follow from the same
counts, so every report reads its input once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions import expressions as X
from tripframe.sources.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

#: Parts of the number line per factor e.
PARTS = 256


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def _numbers(df: DataFrame, measures: list[str], to_number) -> DataFrame:
    """Project each measure to a double once, before any aggregate reads it."""
    return df.select(*[to_number(_quoted(m)).cast("double").alias(m) for m in measures])


def value_counts(
    df: DataFrame,
    measures: list[str],
    to_number: Callable[[Column], Column] = X.as_double,
) -> DataFrame:
    """``column_name, value, n``: how many rows hold each number of each measure, and
    how many hold none (a NULL ``value``). Written once, as every report reads the
    counts several times."""
    cells = [
        F.struct(F.lit(m).alias("column_name"), _quoted(m).alias("value")) for m in measures
    ]
    rows = _numbers(df, measures, to_number).select(F.inline(F.array(*cells)))
    counts = rows.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts, "value-counts")


def _ranked(counts: DataFrame) -> DataFrame:
    """One row per measure with numbers: its exact quartiles, selected by rank."""
    value = F.col("value")
    present = counts.where(value.isNotNull()).withColumn(
        "part", F.signum(value) * F.floor(PARTS * F.log1p(F.abs(value)))
    )
    measure = Window.partitionBy("column_name")
    in_order = measure.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = (
        present.groupBy("column_name", "part")
        .agg(F.sum("n").alias("size"))
        .withColumn("before", F.sum("size").over(in_order) - F.col("size"))
        .withColumn("total", F.sum("size").over(measure))
    )
    at = {name: F.lit(q) * (F.col("total") - 1) for name, q in QUARTILES.items()}
    after = F.col("before") + F.col("size")
    held = [(F.floor(p) < after) & (F.ceil(p) >= F.col("before")) for p in at.values()]
    wanted = parts.where(held[0] | held[1] | held[2])
    within = Window.partitionBy("column_name", "part").orderBy("value")
    running = F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, 0))
    ordered = present.join(F.broadcast(wanted), ["column_name", "part"]).withColumn(
        "last", F.col("before") + running - 1
    )

    def at_rank(rank: Column) -> Column:
        here = (F.col("last") >= rank) & (F.col("last") - F.col("n") < rank)
        return F.max(F.when(here, F.col("value")))

    found = ordered.groupBy("column_name").agg(
        F.any_value("total").alias("total"),
        *[
            F.struct(at_rank(F.floor(p)).alias("low"), at_rank(F.ceil(p)).alias("high")).alias(name)
            for name, p in at.items()
        ],
    )

    def between(name: str) -> Column:
        low, high = F.col(f"{name}.low"), F.col(f"{name}.high")
        share = at[name] - F.floor(at[name])
        return F.when(low == high, low).otherwise((1 - share) * low + share * high).alias(name)

    return found.select("column_name", *map(between, QUARTILES))


def _every_measure(found: DataFrame, measures: list[str]) -> DataFrame:
    """Add rows of NULLs for measures that ``found`` lacks."""
    names = F.explode(F.array(*map(F.lit, measures))).alias("column_name")
    listed = found.sparkSession.range(1).select(names)
    return listed.join(found, "column_name", "left")


def quartiles(
    df: DataFrame,
    measures: list[str],
    to_number: Callable[[Column], Column] = X.as_double,
) -> DataFrame:
    """``column_name, q1, median, q3`` per measure; NULL without values."""
    return _every_measure(_ranked(value_counts(df, measures, to_number)), measures)


def _fences(ranked: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return ranked.select(
        "*",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def fences_of(counts: DataFrame, measures: list[str], k: float = 1.5) -> DataFrame:
    """The fence report (see :func:`fence_report`) from counts per value."""
    fenced = _fences(_ranked(counts), k)
    v, n = F.col("value"), F.col("n")
    low, high = F.col("lower_fence"), F.col("upper_fence")
    seen = (
        counts.join(F.broadcast(fenced), "column_name", "left")
        .groupBy("column_name")
        .agg(
            *[F.any_value(c).alias(c) for c in fenced.columns[1:]],
            F.min(F.when(v >= low, v)).alias("least"),
            F.max(F.when(v <= high, v)).alias("greatest"),
            F.sum(F.when((v < low) | (v > high), n).otherwise(0)).alias("outside"),
            F.sum("n").alias("rows"),
        )
    )
    outliers = F.coalesce("outside", F.lit(0))
    return _every_measure(seen, measures).select(
        "column_name",
        *fenced.columns[1:],
        F.least("q1", "least").alias("whisker_low"),
        F.greatest("q3", "greatest").alias("whisker_high"),
        outliers.alias("outliers"),
        X.percent_of(outliers, "rows").alias("outlier_pct"),
    )


def fence_report(
    df: DataFrame,
    measures: list[str],
    to_number: Callable[[Column], Column] = X.as_double,
    k: float = 1.5,
) -> DataFrame:
    """Per measure, everything the IQR fences give: quartiles, IQR, fences, whisker
    ends, the count of values strictly outside the fences, and that count as a share
    of all input rows (including rows where the measure is missing; NULL for an empty
    input).

    A whisker reaches the most extreme value inside its fence but never
    stops inside the box: ``whisker_low = min(q1, least value >= lower
    fence)`` and ``whisker_high = max(q3, greatest value <= upper fence)``.
    :func:`iqr_outliers` and :func:`boxplot_stats` are projections of it.
    """
    return fences_of(value_counts(df, measures, to_number), measures, k)


IQR_COLUMNS = ["column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence", "outliers", "outlier_pct"]
BOXPLOT_COLUMNS = ["column_name", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]
QUARTILE_COLUMNS = ["column_name", "q1", "median", "q3"]


def iqr_outliers(
    df: DataFrame,
    measures: list[str],
    to_number: Callable[[Column], Column] = X.as_double,
    k: float = 1.5,
) -> DataFrame:
    """Quartiles, IQR, fences and the rows strictly outside them per
    measure. ``outlier_pct`` divides by all input rows, including those
    where the measure is missing; NULL for an empty input."""
    return fence_report(df, measures, to_number, k).select(*IQR_COLUMNS)


def boxplot_stats(
    df: DataFrame,
    measures: list[str],
    to_number: Callable[[Column], Column] = X.as_double,
    k: float = 1.5,
) -> DataFrame:
    """Box (q1, median, q3), whisker ends and outlier count per measure."""
    return fence_report(df, measures, to_number, k).select(*BOXPLOT_COLUMNS)


def outlier_rows(
    df: DataFrame,
    measure: str,
    to_number: Callable[[Column], Column] = X.as_double,
    k: float = 1.5,
) -> DataFrame:
    """Input rows whose measure lies strictly outside its IQR fences, all
    columns unchanged; rows with a missing measure are not listed."""
    fenced = _fences(_ranked(value_counts(df, [measure], to_number)), k)
    fences = fenced.select(F.struct("lower_fence", "upper_fence")).scalar()
    v, bounds = to_number(_quoted(measure)), F.col("__fences")
    outside = (v < bounds["lower_fence"]) | (v > bounds["upper_fence"])
    return df.withColumn("__fences", fences).where(outside).drop("__fences")


def correlation_matrix(
    df: DataFrame,
    measures: list[str],
    to_number: Callable[[Column], Column] = X.as_double,
) -> DataFrame:
    """Pearson correlation of every ordered pair of measures, diagonal
    included, over the rows where both are present; NULL with fewer than two
    such rows or no variance on either side. One aggregate computes each
    unordered pair once and the matrix is mirrored from it, so ``(x, y)``
    equals ``(y, x)`` exactly."""
    df = _numbers(df, measures, to_number)
    values = {m: _quoted(m) for m in measures}
    pair_cols = {}
    for i, a in enumerate(measures):
        for b in measures[i:]:
            x, y = values[a], values[b]
            r = F.try_divide(
                F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
            )
            pair_cols[(a, b)] = r
    keys = list(pair_cols)
    row = df.agg(F.array(*[pair_cols[p] for p in keys]).alias("r"))
    index = {p: i + 1 for i, p in enumerate(keys)}
    cells = []
    for a in measures:
        for b in measures:
            p = (a, b) if (a, b) in index else (b, a)
            cells.append(
                F.struct(
                    F.lit(a).alias("column_x"),
                    F.lit(b).alias("column_y"),
                    F.element_at("r", index[p]).alias("correlation"),
                )
            )
    return row.select(F.inline(F.array(*cells)))
