"""The keyed bookings table: merges keep one version per booking and are
idempotent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.sources import bookings as B
from tripframe.sources import settled
from tripframe.streaming import landing as L


def _lines(spark, rows):
    """Raw lines from (booking_id, status, source_file, minute) tuples; the
    rows are made up for the test."""
    full = []
    for booking, status, source, minute in rows:
        values = {c: None for c in S.RAW_COLUMNS}
        values.update(
            booking_id=booking,
            booking_status=status,
            source_file=source,
            received_at=dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute),
        )
        full.append(tuple(values[c] for c in S.RAW_COLUMNS))
    return spark.createDataFrame(full, S.RAW_SCHEMA)


def test_merge_keeps_latest_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    base = _lines(
        spark,
        [("hot", "Success", "a", m) for m in range(200)]
        + [("b1", "Success", "a", 0), ("b2", "Incomplete", "a", 1)],
    )
    B.create_keyed_bookings(base, path)
    fixes = _lines(spark, [("b1", "Canceled by Driver", "b", 5), ("b3", "Success", "b", 6), ("hot", "Old", "z", 10)])
    B.merge_bookings(spark, path, fixes)
    first = sorted(map(tuple, B.read_keyed_bookings(spark, path).collect()), key=repr)
    B.merge_bookings(spark, path, fixes)
    again = sorted(map(tuple, B.read_keyed_bookings(spark, path).collect()), key=repr)
    assert first == again
    table = {r["booking_id"]: r for r in B.read_keyed_bookings(spark, path).collect()}
    assert set(table) == {"hot", "b1", "b2", "b3"}
    assert table["b1"]["booking_status"] == "Canceled by Driver"
    assert table["hot"]["received_at"] == dt.datetime(2024, 1, 1) + dt.timedelta(minutes=199)
    assert table["b2"]["booking_status"] == "Incomplete"


def test_earliest_keeps_first_arrival(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    B.merge_bookings(spark, path, _lines(spark, [("x", "Late", "b", 9), ("x", "First", "a", 1)]), keep="earliest")
    B.merge_bookings(spark, path, _lines(spark, [("x", "Later", "c", 20)]), keep="earliest")
    [row] = B.read_keyed_bookings(spark, path).where(F.col("booking_id") == "x").collect()
    assert row["booking_status"] == "First"


def test_merges_write_only_changes_and_settle_now_and_then(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    B.create_keyed_bookings(_lines(spark, [(f"b{i}", "First", "a", 0) for i in range(300)]), path)
    expected = {f"b{i}": "First" for i in range(300)}
    for n in range(B.SETTLE_AFTER + 2):
        booking = f"b{n % 3}"
        B.merge_bookings(spark, path, _lines(spark, [(booking, f"Fix {n}", "b", 10 + n), ("b9", "Old", "b", -5)]))
        expected[booking] = f"Fix {n}"
        found = {r["booking_id"]: r["booking_status"] for r in B.read_keyed_bookings(spark, path).collect()}
        assert found == expected
    rows = [spark.read.parquet(f).count() for f in sorted(B.finished_folders(spark, path))]
    assert rows == [300, *[2] * B.SETTLE_AFTER, 300, 2]


def test_settled_trips_are_the_same_however_corrections_come(spark, small_dir):
    raw, fixes = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("raw_bookings", "booking_corrections"))
    # made-up corrections: one removes a trip, one that arrived earlier must not bring it back
    booking = raw.where("booking_status = 'Success'").first()["booking_id"]
    one = raw.where(F.col("booking_id") == booking).limit(1)
    later = F.col("received_at") + F.expr("INTERVAL 900 DAYS")
    gone = one.withColumns({"received_at": later, "booking_status": F.lit("Driver Not Found")})
    fixes = fixes.union(gone.select(*fixes.columns))
    tables = []
    parts = [fixes.where(f"pmod(hash(booking_id, received_at), 3) = {n}") for n in range(3)]
    for batches in ([fixes], parts, [fixes, one, fixes]):
        path = os.path.join(tempfile.mkdtemp(prefix="settled-"), "trips")
        settled.refresh_settled_trips(spark, path, raw)
        before = settled.read_settled_trips(spark, path).count()
        for batch in batches:
            settled.refresh_settled_trips(spark, path, batch)
        trips = settled.read_settled_trips(spark, path)
        assert trips.where(F.col("booking_id") == booking).count() == 0
        assert before > 0
        tables.append(sorted(map(tuple, trips.collect()), key=repr))
    assert tables[0] == tables[1] == tables[2]
    latest = {}
    for row in raw.union(fixes.select(*raw.columns)).collect():
        order = (row["received_at"], row["source_file"], *((row[c] is not None, row[c] or "") for c in S.RAW_CSV_FIELDS))
        if order >= latest.get(row["booking_id"], (order,))[0]:
            latest[row["booking_id"]] = order, row["booking_status"]
    kept = {b: status for b, (_, status) in latest.items() if status not in (None, "Driver Not Found")}
    names = ["booking_id", *S.SILVER_VALUE_COLUMNS]
    assert {r[0]: r[names.index("booking_status")] for r in tables[0]} == kept


def test_a_refresh_picks_the_newest_versions_once(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="settled-"), "trips")
    first = [("b1", "Success", "a", 0), ("b1", "Success", "a", 0), ("b1", "Late", "b", 5), ("b2", None, "a", 1),
             ("b3", "Success", "a", 2), ("b4", "Success", "a", 9), (None, "No id", "a", 3), (None, "No id", "b", 4)]
    later = [("b2", "Found", "c", 8), ("b2", "Found", "c", 7), ("b3", "Driver Not Found", "c", 8), ("b4", "Old", "c", 8)]
    with monkeypatch.context() as patched:
        # the lines are reduced when they are typed, and need no second look when written
        patched.setattr(B, "latest_versions", None)
        for lines in (first, later):
            settled.refresh_settled_trips(spark, path, _lines(spark, lines))
    found = settled.read_settled_trips(spark, path).select("booking_id", "booking_status").collect()
    assert sorted(map(tuple, found), key=repr) == [("b1", "Late"), ("b2", "Found"), ("b4", "Success"), (None, "No id")]


def test_a_merge_that_stops_halfway_changes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    B.create_keyed_bookings(_lines(spark, [("x", "First", "a", 1), ("y", "Kept", "a", 2)]), path)
    before = sorted(map(tuple, B.read_keyed_bookings(spark, path).collect()), key=repr)
    stopped = os.path.join(path, "00000002-none")
    _lines(spark, [("x", "Half", "b", 9)]).write.parquet(stopped)
    os.rename(os.path.join(stopped, "_SUCCESS"), os.path.join(stopped, "_STOPPED"))
    assert sorted(map(tuple, B.read_keyed_bookings(spark, path).collect()), key=repr) == before
    B.merge_bookings(spark, path, _lines(spark, [("x", "Second", "b", 9)]))
    rows = {r["booking_id"]: r["booking_status"] for r in B.read_keyed_bookings(spark, path).collect()}
    assert rows == {"x": "Second", "y": "Kept"}


def test_a_stream_merges_files_landed_between_runs(spark):
    root = tempfile.mkdtemp(prefix="keyed-stream-")
    landed, table = f"{root}/landed", f"{root}/table"
    for run, rows in enumerate(
        [[("x", "First", "a", 1), ("y", "Only", "a", 2)], [("x", "Second", "b", 9), ("z", "New", "b", 9)], []]
    ):
        if rows:
            _lines(spark, rows).coalesce(1).write.mode("append").parquet(landed)
        stream = spark.readStream.schema(S.RAW_SCHEMA).parquet(landed)
        L.merge_into_keyed(stream, table, f"{root}/checkpoint")
        found = {r["booking_id"]: r["booking_status"] for r in B.read_keyed_bookings(spark, table).collect()}
        expected = {"x": "Second", "y": "Only", "z": "New"} if run else {"x": "First", "y": "Only"}
        assert found == expected
    assert B.merged_batch(spark, table) == 1


def test_streams_with_checkpoints_of_their_own_share_a_table(spark):
    root = tempfile.mkdtemp(prefix="keyed-streams-")
    table, expected = f"{root}/table", {}
    for landed, booking in [("one", "a"), ("one", "b"), ("two", "c"), ("one", "d"), ("two", "e")]:
        lines = _lines(spark, [(booking, "Success", landed, 1)]).coalesce(1)
        lines.write.mode("append").parquet(f"{root}/{landed}")
        stream = spark.readStream.schema(S.RAW_SCHEMA).parquet(f"{root}/{landed}")
        L.merge_into_keyed(stream, table, f"{root}/checkpoint-{landed}")
        expected[booking] = landed
        rows = B.read_keyed_bookings(spark, table).collect()
        assert {r["booking_id"]: r["source_file"] for r in rows} == expected
    assert sorted(B.merged_batches(spark, table).values()) == [1, 2]
