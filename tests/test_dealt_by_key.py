"""Wide booking lines are shuffled once when they are grouped by booking, and not sorted
before that."""

from __future__ import annotations

import datetime as dt

import pytest

from tripframe import schema as S
from tripframe.operators.history import version_history
from tripframe.operators.restatement import restatement_by_month
from tripframe.sources import bookings as B
from tripframe.sources.settled import refresh_settled_trips
from tripframe.sources.storage import PARTITIONS_PER_SPLIT, dealt_by_key


@pytest.fixture
def lines(spark):
    values = {name: None for name in S.RAW_COLUMNS} | {
        "booking_id": "a", "source_file": "f", "received_at": dt.datetime(2024, 1, 1),
    }
    return spark.createDataFrame([tuple(values.values())], S.RAW_SCHEMA)


@pytest.fixture
def written(monkeypatch):
    """What keyed tables would write, instead of writing it."""
    rows = []
    monkeypatch.setattr(
        B.KeyedTable, "_write", lambda table, given, *_: rows.append(table._one_each(given))
    )
    return rows


def assert_dealt_once(rows, capsys):
    capsys.readouterr()
    rows.explain()
    _, *before = capsys.readouterr().out.split("Exchange hashpartitioning(booking_id")
    assert len(before) == 1
    assert "Sort" not in before[0] and "Aggregate" not in before[0]


def test_version_history(lines, capsys):
    assert_dealt_once(version_history(lines), capsys)


def test_restatement(lines, capsys):
    assert_dealt_once(restatement_by_month(lines, lines), capsys)


def test_first_settled_trips(spark, lines, written, tmp_path, capsys):
    refresh_settled_trips(spark, str(tmp_path / "new"), lines)
    assert_dealt_once(written[0], capsys)


def test_first_merge_of_bookings(spark, lines, written, tmp_path, capsys):
    B.merge_bookings(spark, str(tmp_path / "new"), lines, keep="earliest")
    assert_dealt_once(written[0], capsys)


def test_new_table_of_bookings(spark, lines, monkeypatch, tmp_path, written, capsys):
    monkeypatch.setattr(B.KeyedTable, "read", lambda table: None)
    B.create_keyed_bookings(lines, str(tmp_path / "new"))
    assert_dealt_once(written[0], capsys)


def test_partitions_follow_the_input(spark):
    rows = spark.range(0, 100, 1, 20)
    assert dealt_by_key(rows, "id").rdd.getNumPartitions() == 20 * PARTITIONS_PER_SPLIT
