"""Profile, summary and approximate-answer jobs against direct Python
computations over the collected rows of small tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.functions.expressions import date_parts
from tripframe.operators import stats as ST
from tripframe.operators.profiling import missing_rows
from tripframe.plans import profile as PR
from tripframe.plans import queries as Q
from tripframe.sources.storage import materialize

import brute
from compare import spark_rows


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _rows(spark, data_dir, table):
    return [r.asDict() for r in spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).collect()]


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def _rank_ok(value, values, q, tol):
    """``value`` is present and its rank lies within ``tol`` of ceil(q n)."""
    ordered = sorted(values)
    n = len(ordered)
    if value not in ordered:
        return False
    target = math.ceil(q * n)
    first = ordered.index(value) + 1
    last = n - ordered[::-1].index(value)
    return first - tol * n <= target <= last + tol * n


def _missing_profile(rows, columns, string_columns):
    n = len(rows)
    out = []
    for c in columns:
        nulls = sum(r[c] is None for r in rows)
        empties = sum(r[c] == "" for r in rows) if c in string_columns else 0
        missing = nulls + empties
        pct = round(missing / n * 100, 2) if n else None
        out.append((c, nulls, empties, missing, pct))
    return sorted(out, key=lambda t: (t[3], t[0]))


@pytest.mark.parametrize("layer", ["raw", "silver"])
def test_schema_report(spark, data_dir, layer):
    table = "raw_bookings" if layer == "raw" else "road_trips"
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    job = getattr(Q, f"{layer}_schema_report")(spark, data_dir)
    got = [tuple(r) for r in job.orderBy("position").collect()]
    want = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    assert got == want


@pytest.mark.parametrize("layer", ["raw", "silver"])
def test_missing_profile_and_top_missing(spark, data_dir, layer):
    table = "raw_bookings" if layer == "raw" else "road_trips"
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    want = _missing_profile([r.asDict() for r in df.collect()], df.columns, strings)
    job = getattr(Q, f"{layer}_missing_profile")(spark, data_dir)
    assert [tuple(r) for r in job.collect()] == want
    top = getattr(Q, f"{layer}_top_missing")(spark, data_dir)
    want_top = sorted(want, key=lambda t: (-t[3], t[0]))[:10]
    assert [tuple(r) for r in top.collect()] == want_top


def test_unusable_columns(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "raw_bookings.parquet"))
    rows = [r.asDict() for r in df.collect()]
    want = []
    for c in df.columns:
        values = [r[c] for r in rows]
        if all(v is None for v in values):
            want.append((c, "all_null"))
        elif None not in values and len(set(values)) == 1:
            want.append((c, "constant"))
    got = sorted(tuple(r) for r in Q.raw_unusable_columns(spark, data_dir).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("layer", ["raw", "silver"])
def test_summary_stats(spark, data_dir, layer):
    table, measures = (
        ("raw_bookings", S.RAW_MEASURES) if layer == "raw" else ("road_trips", S.SILVER_MEASURES)
    )
    rows = _rows(spark, data_dir, table)
    got = {r["column_name"]: r for r in getattr(Q, f"{layer}_summary_stats")(spark, data_dir).collect()}
    assert list(got) == measures

    def number(v):
        if layer == "raw":
            return brute.number_of(v)
        return None if v is None else float(v)

    for m in measures:
        values = [v for v in (number(r[m]) for r in rows) if v is not None]
        r = got[m]
        assert r["count"] == len(values)
        if not values:
            assert r["mean"] is None and r["min"] is None and r["p50"] is None
            continue
        assert _close(r["mean"], statistics.fmean(values))
        assert _close(r["stddev"], statistics.stdev(values) if len(values) > 1 else None, 1e-6)
        assert (r["min"], r["max"]) == (min(values), max(values))
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(r[name], values, q, 0.01), (m, name)


def test_approx_fare_quartiles(spark, data_dir):
    fares = [
        float(r["booking_value"])
        for r in _rows(spark, data_dir, "road_trips")
        if r["booking_status"] == "Success" and r["booking_value"] is not None
    ]
    [row] = Q.approx_fare_quartiles(spark, data_dir).collect()
    assert row["n"] == len(fares)
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        if fares:
            assert _rank_ok(row[name], fares, q, 0.01)
        else:
            assert row[name] is None


def test_approx_top_routes(spark, data_dir):
    routes = collections.Counter(
        (r["pickup_location"], r["drop_location"])
        for r in _rows(spark, data_dir, "road_trips")
        if r["booking_status"] == "Success"
    )
    n = sum(routes.values())
    got = {(r[0], r[1]): r[2] for r in Q.approx_top_routes(spark, data_dir).collect()}
    for route, count in routes.items():
        if count >= 0.01 * n:
            assert route in got
    for route, approx in got.items():
        assert routes[route] >= 0.005 * n
        assert abs(approx - routes[route]) <= 0.001 * n


def test_approx_distinct_customers(spark, data_dir):
    per_day = collections.defaultdict(list)
    for r in _rows(spark, data_dir, "road_trips"):
        if r["date"] is not None:
            per_day[r["date"]].append(r["customer_id"])
    got = {r["date"]: r for r in Q.approx_distinct_customers_daily(spark, data_dir).collect()}
    assert set(got) == set(per_day)
    for day, customers in per_day.items():
        exact = len({c for c in customers if c is not None})
        assert got[day]["rides"] == len(customers)
        assert abs(got[day]["approx_customers"] - exact) <= 0.05 * exact


def test_profile_report_unfolds_every_report(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "raw_bookings.parquet"))
    reports = PR.raw_reports(raw)
    long = Q.raw_profile_report(spark, data_dir)
    assert long.columns == ["section", "item", "metric", "value_num", "value_text"]
    counts = dict(long.groupBy("section").count().collect())
    for name, (report, keys) in reports.items():
        width = len(report.columns) - len(keys)
        assert counts.get(name, 0) == report.count() * width, name
    missing = {
        (r["item"], r["metric"]): r["value_num"]
        for r in long.where(F.col("section") == "raw_missing_profile").collect()
    }
    for r in Q.raw_missing_profile(spark, data_dir).collect():
        assert missing[(r["column_name"], "nulls")] == r["nulls"]
        assert _close(missing[(r["column_name"], "missing_pct")], r["missing_pct"])


def test_silver_profile_report_sections(spark, small_dir):
    sections = {r[0] for r in Q.silver_profile_report(spark, small_dir).select("section").distinct().collect()}
    assert sections <= set(PR.silver_reports(spark.read.parquet(os.path.join(small_dir, "road_trips.parquet"))))
    assert {"silver_schema_report", "silver_missing_profile", "silver_quartiles"} <= sections


def test_table_rebuild_matches_cleaning_and_is_repeatable(spark, small_dir):
    first = Q.silver_table_rebuild(spark, small_dir)
    rows1 = sorted(map(tuple, first.drop("id").collect()), key=repr)
    clean = sorted(map(tuple, Q.raw_to_silver_clean(spark, small_dir).drop("id").collect()), key=repr)
    assert rows1 == clean
    assert [(f.name, f.dataType) for f in first.schema.fields] == [
        (f.name, f.dataType) for f in S.SILVER_SCHEMA.fields
    ]
    again = Q.silver_table_rebuild(spark, small_dir)
    assert again.count() == len(rows1)
    assert sorted(r["id"] for r in again.collect()) == list(range(1, len(rows1) + 1))


def test_data_dictionary(spark, small_dir):
    rows = Q.silver_data_dictionary(spark, small_dir).orderBy("position").collect()
    assert [r["column_name"] for r in rows] == S.SILVER_COLUMNS
    assert all(r["description"] for r in rows)


def test_preview_is_first_twenty_by_id(spark, data_dir):
    ids = sorted(r["id"] for r in _rows(spark, data_dir, "road_trips"))[:20]
    assert [r["id"] for r in Q.silver_preview(spark, data_dir).collect()] == ids


def test_missing_rows_by_column_type(spark):
    # Made-up rows for the test: text with NULL, empty, a space and the NULL token.
    df = spark.createDataFrame(
        [(1, None, 1.0), (2, "", None), (3, " ", 2.0), (4, "NULL", 3.0), (5, "Cash", None)],
        "k int, method string, fare double",
    )
    assert sorted(r["k"] for r in missing_rows(df, "method").collect()) == [1, 2]
    assert sorted(r["k"] for r in missing_rows(df, "fare").collect()) == [2, 5]


def test_date_parts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 4, 17, 5, 0),), (None,)], "at timestamp_ntz"
    )
    rows = df.select(date_parts("at").alias("p")).collect()
    assert tuple(rows[0]["p"]) == (3, 0, 17)
    assert tuple(rows[1]["p"]) == (None, None, None)


def test_rebooking_after_cancel(spark, data_dir):
    trips = [
        r for r in _rows(spark, data_dir, "road_trips")
        if r["date"] is not None and r["time"] is not None and r["customer_id"] is not None
    ]
    moments = {}
    for r in trips:
        try:
            moments[r["id"]] = dt.datetime.combine(r["date"], dt.time.fromisoformat(r["time"]))
        except ValueError:
            continue
    by_rider = collections.defaultdict(list)
    for r in trips:
        if r["id"] in moments:
            by_rider[r["customer_id"]].append(r)
    want = set()
    for r in trips:
        if r["id"] not in moments or r["booking_status"] not in ("Canceled by Customer", "Canceled by Driver"):
            continue
        at = moments[r["id"]]
        later = [o for o in by_rider[r["customer_id"]] if moments[o["id"]] > at]
        if not later:
            continue
        nxt = min(later, key=lambda o: (moments[o["id"]], o["id"]))
        minutes = (moments[nxt["id"]] - at).total_seconds() / 60
        if minutes <= 30:
            want.add((r["id"], r["customer_id"], at, nxt["id"], moments[nxt["id"]], nxt["booking_status"], minutes))
    got = {tuple(r) for r in Q.rebooking_after_cancel(spark, data_dir).collect()}
    assert got == want


def test_reports_of_the_whole_profile_equal_the_single_jobs(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "raw_bookings.parquet"))
    trips = spark.read.parquet(os.path.join(data_dir, "road_trips.parquet"))
    for name, (report, _) in {**PR.raw_reports(raw), **PR.silver_reports(trips)}.items():
        single = getattr(Q, name)(spark, data_dir)
        assert report.columns == single.columns, name
        assert spark_rows(report) == spark_rows(single), name


def test_the_whole_profile_takes_few_scans(spark, small_dir, monkeypatch):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_bookings.parquet"))
    plans = []

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, *args, **options)

    monkeypatch.setattr(PR, "materialize", noted)
    monkeypatch.setattr(ST, "materialize", noted)
    plans.append(PR.raw_profile_report(raw)._jdf.queryExecution().executedPlan().toString())
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("raw_bookings" in line for line in scans) <= 4
