"""The typed trips table: location, layout by date, and removal of repeats."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.functions import expressions as X
from tripframe.sources import catalog as K


def test_append_keeps_the_location_of_a_table_made_elsewhere(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/road_trips.parquet")
    elsewhere = tempfile.mkdtemp(prefix="trips-elsewhere-")
    spark.sql("CREATE DATABASE IF NOT EXISTS layout")
    trips.select(*S.SILVER_COLUMNS).write.mode("overwrite").option(
        "path", f"{elsewhere}/t"
    ).saveAsTable("layout.elsewhere")
    raw = spark.read.parquet(f"{small_dir}/raw_bookings.parquet")
    after = K.append_to_trips_table(raw, "layout.elsewhere")
    assert elsewhere in K.table_location(spark, "layout.elsewhere")
    assert after.count() > trips.count()
    assert after.select("id").distinct().count() == after.count()


def test_files_cover_narrow_date_ranges(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/road_trips.parquet").where("date IS NOT NULL")
    table = K.write_trips_table(trips, "layout.by_date", files=6)
    files = table.groupBy(F.input_file_name()).agg(F.min("date").alias("a"), F.max("date").alias("b"))
    ranges = sorted((r["a"], r["b"]) for r in files.collect())
    assert len(ranges) > 3
    assert all(x[1] <= y[0] for x, y in zip(ranges, ranges[1:], strict=False))


def test_removing_repeated_loads_rewrites_the_table(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/road_trips.parquet")
    K.write_trips_table(trips, "layout.repeated")
    K.remove_repeated_loads_in_table("layout.repeated", spark)
    others = [c for c in S.SILVER_COLUMNS if c != "id"]
    smallest = trips.groupBy(*others).agg(F.min("id").alias("id"))
    table = spark.table("layout.repeated")
    assert sorted(r[0] for r in table.select("id").collect()) == sorted(
        r[0] for r in smallest.select("id").collect()
    )
    described = K.data_dictionary(spark, "layout.repeated").collect()
    assert all(r["description"] for r in described)


def test_a_trailing_line_break_breaks_the_typing_rules(spark):
    row = spark.createDataFrame([("10:30:00\n", "12\n")], "t string, n string").select(
        X.parse_time("t"), X.coerce_numeric("n"), X.is_number_text("n")
    )
    assert tuple(row.first()) == (None, None, False)


def scattered_table(spark, small_dir, name, loads=12):
    """A table whose files each hold trips of all dates, as many loads leave it."""
    trips = spark.read.parquet(f"{small_dir}/road_trips.parquet").select(*S.SILVER_COLUMNS)
    spark.sql("CREATE DATABASE IF NOT EXISTS layout")
    folder = tempfile.mkdtemp(prefix="trips-scattered-")
    trips.repartition(loads).write.option("path", f"{folder}/t").saveAsTable(name)
    return sorted(map(tuple, trips.collect()), key=repr)


def dates_by_file(table):
    files = table.where("date IS NOT NULL").groupBy(F.input_file_name())
    return sorted(tuple(r)[1:] for r in files.agg(F.min("date"), F.max("date")).collect())


def test_compaction_lays_files_out_by_date_and_keeps_every_row(spark, small_dir):
    rows = scattered_table(spark, small_dir, "layout.scattered")
    for _ in range(2):
        table = K.compact_trips_table("layout.scattered", spark, rows_per_file=len(rows) // 7)
        assert table.columns == S.SILVER_COLUMNS
        assert sorted(map(tuple, table.collect()), key=repr) == rows
        ranges = dates_by_file(table)
        assert 6 <= len(ranges) <= 8
        assert all(x[1] <= y[0] for x, y in zip(ranges, ranges[1:], strict=False))
    described = K.data_dictionary(spark, "layout.scattered").collect()
    assert all(r["description"] for r in described)
    assert K.table_description(spark, "layout.scattered") == S.SILVER_TABLE_DESCRIPTION
    assert len(K.earlier_versions(spark, "layout.scattered")) == 2


def test_a_rewrite_that_stops_midway_leaves_the_table_whole(spark, small_dir):
    rows = scattered_table(spark, small_dir, "layout.stopped")
    table = spark.table("layout.stopped")
    stops = F.when(F.col("id") % 97 == 5, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("time"))
    with pytest.raises(Exception, match="stopped midway"):
        K.write_trips_table(table.withColumn("time", stops.cast("string")), "layout.stopped", files=9)
    assert sorted(map(tuple, spark.table("layout.stopped").collect()), key=repr) == rows


def rows_read(df):
    """Rows that the scans of a plan hand on, after skipping row groups."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if "AdaptiveSparkPlan" in plan.nodeName() else plan
    return sum(leaf.metrics().apply("numOutputRows").value() for leaf in _leaves(plan))


def _leaves(plan):
    children = plan.children()
    if children.isEmpty():
        return [plan]
    return [leaf for i in range(children.size()) for leaf in _leaves(children.apply(i))]


def test_a_rare_place_is_found_in_few_row_groups(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/road_trips.parquet")
    some = F.col("id") % 400 == 3
    named = trips.withColumns(
        {
            # made-up places: many common ones, and one that few trips lead from or to
            "pickup_location": F.when(some & (F.col("id") % 800 == 3), "Rare Gate").otherwise(
                F.concat(F.lit("Stop "), F.col("id") % 50)
            ),
            "drop_location": F.when(some, "Rare Gate").otherwise(F.col("drop_location")),
            "payment_method": F.lit("Cash"),
        }
    )
    K.write_trips_table(named, "layout.places", files=40)
    found = K.trips_at_place("layout.places", spark, "Rare Gate", "Cash")
    assert sorted(r["id"] for r in found.collect()) == sorted(r["id"] for r in named.where(some).collect())
    assert rows_read(found) < named.count() / 4
    assert K.trips_at_place("layout.places", spark, "rare gate", "Cash").count() == 0
