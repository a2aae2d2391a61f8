"""The cleaning jobs against row-at-a-time statements of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.operators import cleaning as C
from tripframe.plans import queries as Q

import brute


def _raw_rows(spark, data_dir):
    return [r.asDict() for r in spark.read.parquet(os.path.join(data_dir, "raw_bookings.parquet")).collect()]


def _value_key(d: dict) -> tuple:
    return tuple((v is None, str(v)) for v in d.values())


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_typed_values_match_rules(spark, data_dir):
    out = Q.raw_to_silver_clean(spark, data_dir)
    assert out.columns == S.SILVER_COLUMNS
    assert out.schema == S.SILVER_SCHEMA
    got = sorted(
        (_value_key({k: v for k, v in r.asDict().items() if k != "id"}) for r in out.collect())
    )
    want = sorted(_value_key(brute.typed_row(r)) for r in _raw_rows(spark, data_dir) if brute.kept(r))
    assert got == want


def test_times_follow_their_rule_with_one_match_each(spark):
    # Made-up texts for the test, at and beyond the limits of the rule.
    hours = ["0", "7", "07", "19", "23", "24", "30", "99", "007", "", "-1", "+1", " 7"]
    tails = ["", ":", ":0", ":00", ":59", ":60", ":05:", ":05:9", ":05:09", ":05:60", ":05:09\n", ":05 "]
    texts = [None, "", "NULL", *(hour + tail for hour in hours for tail in tails)]
    typed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", X.parse_time("t").alias("v"))
    assert {r["t"]: r["v"] for r in typed.collect()} == {t: t and brute.time_of(t) for t in texts} | {"": None}
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("rlike|regexp_", plan, re.IGNORECASE)) == 1


def test_ids_are_dense_and_follow_booking_id(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "raw_bookings.parquet"))
    kept = C.kept_bookings(raw)
    numbered = C.surrogate_key(kept.select("booking_id"), ["booking_id"], num_partitions=5)
    rows = sorted((r["id"], r["booking_id"]) for r in numbered.collect())
    assert [i for i, _ in rows] == list(range(1, kept.count() + 1))
    ids = [b for _, b in rows]
    non_null = [b for b in ids if b is not None]
    assert non_null == sorted(non_null)


def test_ids_continue_from_a_start(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_bookings.parquet"))
    out = C.raw_to_silver(raw, start_id=1001)
    low, high, n = out.agg(F.min("id"), F.max("id"), F.count("id")).first()
    assert (low, high) == (1001, 1000 + n)


def test_hot_booking_id_is_numbered_densely(spark):
    # Made-up rows for the test: one booking id holds most lines.
    rows = [("hot",)] * 300 + [(f"b{i:03d}",) for i in range(100)] + [(None,)] * 3
    df = spark.createDataFrame(rows, "booking_id string")
    out = C.surrogate_key(df, ["booking_id"], num_partitions=7).collect()
    assert sorted(r["id"] for r in out) == list(range(1, 404))
    order = [r["booking_id"] for r in sorted(out, key=lambda r: r["id"])]
    assert order[:3] == [None] * 3
    assert order[3:] == sorted(order[3:])


def test_quarantine_lists_every_rejected_value(spark, data_dir):
    got = collections.Counter(
        (r["booking_id"], r["received_at"], r["column_name"], r["raw_value"])
        for r in Q.cast_quarantine(spark, data_dir).collect()
    )
    want = collections.Counter(
        (r["booking_id"], r["received_at"], name, text)
        for r in _raw_rows(spark, data_dir)
        if brute.kept(r)
        for name, text in brute.rejected(r)
    )
    assert got == want


def test_failure_profile_counts(spark, data_dir):
    rows = [r for r in _raw_rows(spark, data_dir) if brute.kept(r)]
    want = []
    for name, src, fn in brute.RULES:
        values = [r[src] for r in rows if r[src] is not None]
        failed = [v for v in values if fn(v) is None]
        want.append((name, len(values), len(failed), len(set(failed))))
    got = [tuple(r) for r in Q.cast_failure_profile(spark, data_dir).collect()]
    assert got == want


def test_strict_load_stops_on_a_bad_value(spark, data_dir):
    bad = Q.cast_quarantine(spark, data_dir).count()
    if bad:
        with pytest.raises(C.CleaningRuleError):
            Q.raw_to_silver_strict(spark, data_dir).count()
    else:
        assert Q.raw_to_silver_strict(spark, data_dir).count() == Q.raw_to_silver_clean(
            spark, data_dir
        ).count()


def test_strict_load_passes_clean_lines(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_bookings.parquet"))
    rejected = C.rejected_values(raw).select("booking_id", "received_at").distinct()
    clean = raw.join(rejected, ["booking_id", "received_at"], "left_anti")
    strict = C.raw_to_silver(clean, strict=True)
    assert strict.count() == C.raw_to_silver(clean).count()


def test_spelling_variants(spark, data_dir):
    pooled = [
        v for r in _raw_rows(spark, data_dir) for v in (r["pickup_location"], r["drop_location"])
        if v is not None
    ]
    forms: dict[str, set] = collections.defaultdict(set)
    counts: collections.Counter = collections.Counter()
    for v in pooled:
        forms[brute.normalized_place(v)].add(v)
        counts[brute.normalized_place(v)] += 1
    want = sorted((k, len(s), counts[k]) for k, s in forms.items() if len(s) >= 2)
    got = sorted(tuple(r) for r in Q.location_spelling_variants(spark, data_dir).collect())
    assert got == want


def test_rejection_rate_by_file(spark, data_dir):
    per_file: dict = collections.defaultdict(lambda: [0, 0, 0])
    for r in _raw_rows(spark, data_dir):
        if brute.kept(r):
            bad = len(brute.rejected(r))
            counts = per_file[r["source_file"]]
            counts[0] += 1
            counts[1] += bad > 0
            counts[2] += bad
    want = sorted(
        (f, n, k, v, round(k / n * 100, 2)) for f, (n, k, v) in per_file.items()
    )
    got = Q.rejection_rate_by_file(spark, data_dir).collect()
    assert sorted(tuple(r) for r in got) == want
    shares = [r["rejected_pct"] for r in got]
    assert shares == sorted(shares, reverse=True)


def test_canonical_route_counts(spark, data_dir):
    trips = [r.asDict() for r in spark.read.parquet(os.path.join(data_dir, "road_trips.parquet")).collect()]
    occurrences = collections.Counter(
        v for r in trips for v in (r["pickup_location"], r["drop_location"]) if v is not None
    )
    best: dict = {}
    for spelling, n in occurrences.items():
        form = brute.normalized_place(spelling)
        cur = best.get(form)
        if cur is None or (-n, spelling) < (-cur[1], cur[0]):
            best[form] = (spelling, n)

    def canon(v):
        return None if v is None else best[brute.normalized_place(v)][0]

    want = collections.Counter(
        (canon(r["pickup_location"]), canon(r["drop_location"]))
        for r in trips
        if r["booking_status"] == "Success"
    )
    got = {(r[0], r[1]): r[2] for r in Q.canonical_route_counts(spark, data_dir).collect()}
    assert got == dict(want)


MOMENT = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})")


def _request_moment(text):
    m = MOMENT.fullmatch(text) if text is not None else None
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    except ValueError:
        return None


def test_landing_delay_by_file(spark, data_dir):
    per_file = collections.defaultdict(list)
    for r in _raw_rows(spark, data_dir):
        at = _request_moment(r["date"])
        if at is not None and r["received_at"] is not None:
            per_file[r["source_file"]].append((r["received_at"] - at).total_seconds() / 3600)
    got = {r["source_file"]: r for r in Q.landing_delay_by_file(spark, data_dir).collect()}
    assert set(got) == set(per_file)
    for f, delays in per_file.items():
        r = got[f]
        assert r["lines"] == len(delays)
        assert abs(r["mean_hours"] - sum(delays) / len(delays)) < 1e-6
        assert abs(r["max_hours"] - max(delays)) < 1e-6
        assert r["late_lines"] == sum(d > 48 for d in delays)


def test_rejection_drift_by_month(spark, data_dir):
    counts = collections.defaultdict(lambda: [0, 0])
    for r in _raw_rows(spark, data_dir):
        if not brute.kept(r):
            continue
        day = brute.date_of(r["date"])
        month = None if day is None else day.replace(day=1)
        for name, src, fn in brute.RULES:
            c = counts[(month, name)]
            if r[src] is not None:
                c[0] += 1
                c[1] += fn(r[src]) is None
    want = {k: tuple(v) for k, v in counts.items()}
    got = {
        (r["month"], r["column_name"]): (r["checked"], r["failures"])
        for r in Q.rejection_drift_by_month(spark, data_dir).collect()
    }
    assert got == want
