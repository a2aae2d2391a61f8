"""The whole profile of a layer, as named reports and as one long table.

All reports come from four passes over the input, which run side by side and whose small
results are written once: one aggregate over all columns, one over all pairs of measures,
one over grouping sets for the counts by status, vehicle, weekday, payment method and
route, and one count per value of each measure, which gives quartiles, fences and outliers.

``to_long`` unfolds a report into ``(section, item, metric, value_num, value_text)``
rows: one row per report row and non-key column, numbers and booleans in ``value_num``,
everything else as text. The long tables of all reports are unioned, so the
whole profile can be written or compared as a single table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.operators import distributions as D
from tripframe.operators import profiling as P
from tripframe.operators import stats as ST
from tripframe.sources.storage import materialize

LONG_SCHEMA = "section string, item string, metric string, value_num double, value_text string"


def _reports(
    df: DataFrame,
    measures: list[str],
    to_number: Callable[[Column], Column],
    date: Column,
    fare: Column,
) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every profile of a layer by its plain name, with the report's key."""
    ok = D.successful_rides(df)
    passes = (
        lambda: materialize(df.agg(*P.column_counts(df)), "profile"),
        lambda: materialize(ST.correlation_matrix(ok, measures, to_number), "profile"),
        lambda: materialize(D.group_counts(df, date, fare), "profile"),
        lambda: materialize(
            ST.fences_of(ST.value_counts(ok, measures, to_number), measures), "profile"
        ),
    )
    with ThreadPoolExecutor(len(passes)) as side_by_side:
        columns, matrix, groups, fences = side_by_side.map(lambda one: one(), passes)

    def by(group: str, *others: Column | str) -> DataFrame:
        return groups.where(F.col("grouped") == group).select(*D.GROUPS[group], *others)

    successes = F.col("ok").alias("rides")
    return {
        "schema_report": (P.schema_report(df), ["position"]),
        "unusable_columns": (P.unusable_from(columns), ["column_name"]),
        "missing_profile": (P.missing_from(columns), ["column_name"]),
        "status_distribution": (
            D.status_shares(by("status", "rides"), columns.select("__rows").scalar()),
            ["booking_status"],
        ),
        "vehicle_distribution": (by("vehicle", "rides"), ["vehicle_type"]),
        "weekday_distribution": (D.labelled_weekdays(by("weekday", "rides")), ["weekday"]),
        "quartiles": (fences.select(*ST.QUARTILE_COLUMNS), ["column_name"]),
        "iqr_outliers": (fences.select(*ST.IQR_COLUMNS), ["column_name"]),
        "boxplot_stats": (fences.select(*ST.BOXPLOT_COLUMNS), ["column_name"]),
        "correlation_matrix": (matrix, ["column_x", "column_y"]),
        "payment_summary": (
            by("payment", successes, "avg_value").where("rides > 0"),
            ["payment_method"],
        ),
        "top_routes": (
            D.busiest(by("route", successes).where("rides > 0")),
            ["pickup_location", "drop_location"],
        ),
    }


def raw_reports(raw: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every profile of the landed raw lines, with each report's key."""
    num = X.coerce_numeric
    found = _reports(raw, S.RAW_MEASURES, num, X.parse_date("date"), num("booking_value"))
    return {f"raw_{name}": report for name, report in found.items()}


def silver_reports(trips: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every profile of the typed trips table, with each report's key."""
    found = _reports(trips, S.SILVER_MEASURES, X.as_double, F.col("date"), F.col("booking_value"))
    del found["unusable_columns"]  # only exports have columns without use
    return {f"silver_{name}": report for name, report in found.items()}


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.NumericType, T.BooleanType))


def to_long(report: DataFrame, section: str, keys: list[str]) -> DataFrame:
    """Unfold a report into ``(section, item, metric, value_num,
    value_text)``; ``item`` joins the key values with `` | ``, NULL parts as
    empty text."""
    item = F.concat_ws(
        " | ", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    )
    cells = []
    for f in report.schema.fields:
        if f.name in keys:
            continue
        c = F.col(f.name)
        numeric = _is_numeric(f.dataType)
        cells.append(
            F.struct(
                F.lit(f.name).alias("metric"),
                (c.cast("double") if numeric else F.lit(None).cast("double")).alias("value_num"),
                (F.lit(None).cast("string") if numeric else c.cast("string")).alias("value_text"),
            )
        )
    return report.select(
        F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*cells))
    )


def long_report(reports: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Union of all reports in long form."""
    parts = [to_long(df, name, keys) for name, (df, keys) in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_profile_report(raw: DataFrame) -> DataFrame:
    """The whole raw profile as one long table."""
    return long_report(raw_reports(raw))


def silver_profile_report(trips: DataFrame) -> DataFrame:
    """The whole trips-table profile as one long table."""
    return long_report(silver_reports(trips))
